"""What lies behind a cohort's net jobs: hirings, separations and wages, kinds of workers, and late declarations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortscope.functions.dates import month_start, months_between_starts, valid_month
from cohortscope.operators.dimensions import MOVEMENT_TABLE_ID
from cohortscope.plans.exposure import cohorts_from_dir
from cohortscope.plans.extract import GROUP_KEYS
from cohortscope.plans.flows import cohort_bridge, cohort_series_updates
from cohortscope.plans.inputs import load
from cohortscope.session import work_dir


def cohort_hiring_and_wages(movements: DataFrame, codes: DataFrame) -> DataFrame:
    """Hirings, separations and their exact median wages per month and cohort.

    ``codes`` holds each (cbo_2002, cat) once. Equal wages are counted before they are ordered, so a median needs
    one sorted pass over the distinct wages of its month and never a whole group in memory.
    """
    group = ["date", "cat", "hired"]
    counts = (movements.where(valid_month("ano", "mes") & (F.col("saldo_movimentacao") != 0))
              .join(codes.select("cbo_2002", "cat"), "cbo_2002")
              .groupBy(month_start("ano", "mes").alias("date"), "cat", (F.col("saldo_movimentacao") > 0).alias("hired"),
                       F.nanvl("salario_mensal", F.lit(None).cast("double")).alias("wage"))
              .agg(F.count("*").alias("rows")))
    known = F.when(F.col("wage").isNotNull(), F.col("rows")).otherwise(0)
    upto = F.sum(known).over(Window.partitionBy(*group).orderBy("wage").rowsBetween(Window.unboundedPreceding, 0))
    placed = counts.withColumn("upto", upto).withColumn("n", F.sum(known).over(Window.partitionBy(*group)))

    def holds(rank: F.Column) -> F.Column:
        return F.max(F.when(F.col("wage").isNotNull() & (rank >= F.col("upto") - F.col("rows")) & (rank < F.col("upto")), F.col("wage")))

    halves = placed.groupBy(*group).agg(F.sum("rows").alias("rows"), ((holds(F.floor((F.col("n") - 1) / 2)) + holds(F.floor(F.col("n") / 2))) / 2).alias("median"))
    hired = F.col("hired")
    return halves.groupBy("date", "cat").agg(
        F.coalesce(F.sum(F.when(hired, F.col("rows"))), F.lit(0)).alias("hirings"),
        F.coalesce(F.sum(F.when(~hired, F.col("rows"))), F.lit(0)).alias("separations"),
        F.max(F.when(hired, F.col("median"))).alias("hiring_wage"),
        F.max(F.when(~hired, F.col("median"))).alias("separation_wage"))


def cohort_hiring_and_wages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly hirings, separations and median wages per cohort."""
    movements, directory, crosswalk = load(spark, data_dir, "job_movements", "occupation_directory", "occupation_crosswalk")
    return cohort_hiring_and_wages(movements, cohort_bridge(directory, crosswalk, cohorts_from_dir(spark, data_dir)))


def cohort_series_vintages(movements: DataFrame, directory: DataFrame, dictionary: DataFrame, crosswalk: DataFrame,
                           cohorts: DataFrame) -> DataFrame:
    """The cohort series as known after each month of receipt, with its revision since the vintage before.

    Movements are summed once by month of receipt; each vintage is the running total of the months up to it.
    """
    vintage = F.add_months(F.trunc(F.col("declared_at").cast("date"), "month"), 1).alias("vintage")
    received = movements.groupBy(vintage, *GROUP_KEYS).agg(F.sum("saldo_movimentacao").alias("saldo_movimentacao")).checkpoint()
    vintages = sorted(r.vintage for r in received.select("vintage").distinct().collect())  # one a calendar month
    new = cohort_series_updates(received, directory, dictionary, crosswalk, cohorts, by=("vintage",)).checkpoint()
    later = F.filter(F.array(*map(F.lit, vintages)).cast("array<date>"), lambda v: v >= F.col("first"))
    grid = new.groupBy("date", "cat").agg(F.min("vintage").alias("first")).select("date", "cat", F.explode(later).alias("vintage"))
    order = Window.partitionBy("date", "cat").orderBy("vintage")
    added = F.coalesce("net_jobs", F.lit(0))
    known = F.sum(added).over(order.rowsBetween(Window.unboundedPreceding, 0))
    revision = F.when(F.row_number().over(order) > 1, added)
    return grid.join(new, ["vintage", "date", "cat"], "left").select("vintage", "date", "cat", known.alias("net_jobs"), revision.alias("revision"))


def cohort_series_vintages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vintage of the cohort series, to show how late declarations revise it."""
    work_dir(spark)
    tables = load(spark, data_dir, "job_movements", "occupation_directory", "code_dictionary", "occupation_crosswalk")
    return cohort_series_vintages(*tables, cohorts_from_dir(spark, data_dir))


CODED_ATTRIBUTES = ("sexo", "grau_instrucao", "categoria", "tipo_estabelecimento", "tipo_movimentacao")
CHANGE_START = "2023-01-01"


def cohort_change_breakdown(movements: DataFrame, dictionary: DataFrame, codes: DataFrame, start: str = CHANGE_START) -> DataFrame:
    """How much each kind of worker, contract and employer adds to the change of a cohort's monthly net jobs.

    One row per cohort, attribute and value found (ages in bands of five years; NULL is a value). The changes of
    every attribute add up to the same total. Movements are summed by occupation, side of ``start`` and value
    before they meet the cohorts; months travel along as one more attribute, so the table is read once.
    """
    date = month_start("ano", "mes")
    band = (F.floor(F.col("idade") / 5) * 5).cast("string")
    values = {"idade": band, "date": date.cast("string"), **{c: F.col(c) for c in CODED_ATTRIBUTES}}
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("attribute"), value.alias("value")) for name, value in values.items()]))
    sums = (movements.where(valid_month("ano", "mes") & (F.col("saldo_movimentacao") != 0))
            .select("cbo_2002", (date < F.lit(start).cast("date")).alias("early"), F.signum("saldo_movimentacao").alias("net"), each.alias("each"))
            .groupBy("cbo_2002", "early", "each").agg(F.sum("net").alias("net"))
            .join(codes.select("cbo_2002", "cat"), "cbo_2002")
            .groupBy("cat", "each.attribute", "each.value").agg(
                F.sum(F.when(F.col("early"), F.col("net")).otherwise(0)).alias("before"),
                F.sum(F.when(F.col("early"), 0).otherwise(F.col("net"))).alias("after")).checkpoint())
    early = F.col("value") < start
    months = sums.where("attribute = 'date'").groupBy("cat").agg(F.count_if(early).alias("n_before"), F.count_if(~early).alias("n_after"))
    labels = (dictionary.where(F.col("id_tabela") == MOVEMENT_TABLE_ID).groupBy("nome_coluna", "chave").agg(F.min("valor").alias("label"))
              .where(F.col("nome_coluna").isin(*CODED_ATTRIBUTES)))
    before, after = F.try_divide("before", "n_before"), F.try_divide("after", "n_after")
    return (sums.where("attribute != 'date'").join(months, "cat")
            .join(labels, (F.col("attribute") == F.col("nome_coluna")) & (F.col("value") == F.col("chave")), "left")
            .select("cat", "attribute", "value", "label", before.alias("net_before"), after.alias("net_after"), (after - before).alias("change")))


def cohort_change_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change of each cohort's net jobs by age, sex, schooling and kinds of contract, employer and movement."""
    work_dir(spark)
    movements, dictionary, directory, crosswalk = load(spark, data_dir, "job_movements", "code_dictionary", "occupation_directory", "occupation_crosswalk")
    return cohort_change_breakdown(movements, dictionary, cohort_bridge(directory, crosswalk, cohorts_from_dir(spark, data_dir)))


def cohort_series_nowcast(movements: DataFrame, codes: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Monthly hirings and separations known before ``as_of``, completed for declarations still to come.

    How much a month's count still grows after d months of delay is learned per cohort from all months that are
    older than that (the chain-ladder method). ``as_of`` is a first of month, by default the one after the last
    month with movements. ``net_jobs_latest`` shows beside it what all rows give, whenever declared.
    """
    received = F.trunc(F.col("declared_at").cast("date"), "month")
    saldo = F.col("saldo_movimentacao")
    cells = (movements.where(valid_month("ano", "mes") & (saldo != 0))
             .groupBy("cbo_2002", month_start("ano", "mes").alias("date"), received.alias("received"))
             .agg(F.count_if(saldo > 0).alias("hirings"), F.count_if(saldo < 0).alias("separations"))
             .join(codes.select("cbo_2002", "cat"), "cbo_2002")
             .groupBy("cat", "date", "received").agg(F.sum("hirings").alias("hirings"), F.sum("separations").alias("separations")).checkpoint())
    if as_of is None:
        as_of = cells.agg(F.add_months(F.max("date"), 1)).first()[0]
    limit = F.lit(as_of).cast("date")
    known = cells.where((F.col("date") < limit) & (F.col("received") < limit))
    delay = F.greatest(months_between_starts("received", "date"), F.lit(0))
    by_delay = known.groupBy("cat", "date", delay.alias("delay")).agg(F.sum("hirings").alias("hirings"), F.sum("separations").alias("separations"))
    age = (months_between_starts(limit, "date") - 1).alias("age")
    grid = known.select("cat", "date", age).distinct().withColumn("delay", F.explode(F.sequence(F.lit(0), "age")))
    so_far = Window.partitionBy("cat", "date").orderBy("delay")
    kinds = ("hirings", "separations")
    upto = grid.join(by_delay, ["cat", "date", "delay"], "left").select(
        "cat", "date", "age", "delay", *[F.sum(F.coalesce(k, F.lit(0))).over(so_far).alias(k) for k in kinds])
    steps = upto.select("*", *[F.lead(k).over(so_far).alias(f"next_{k}") for k in kinds]).where("age > delay")
    growth = steps.groupBy("cat", "delay").agg(*[
        F.when(F.sum(k) > 0, F.sum(f"next_{k}") / F.sum(k)).otherwise(1.0).alias(k) for k in kinds])
    later = Window.partitionBy("cat").orderBy(F.desc("delay"))
    factors = growth.select("cat", F.col("delay").alias("age"), *[F.product(k).over(later).alias(f"{k}_factor") for k in kinds])
    latest = cells.groupBy("cat", "date").agg(F.sum(F.col("hirings") - F.col("separations")).alias("net_jobs_latest"))
    expected = {k: F.col(k) * F.coalesce(f"{k}_factor", F.lit(1.0)) for k in kinds}
    return (upto.where("delay = age").join(factors, ["cat", "age"], "left").join(latest, ["cat", "date"])
            .select("date", "cat", *kinds, *[e.alias(f"{k}_expected") for k, e in expected.items()],
                    (expected["hirings"] - expected["separations"]).alias("net_jobs_expected"), "net_jobs_latest"))


def cohort_series_nowcast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort series with its latest months completed for declarations still to come."""
    work_dir(spark)
    movements, directory, crosswalk = load(spark, data_dir, "job_movements", "occupation_directory", "occupation_crosswalk")
    return cohort_series_nowcast(movements, cohort_bridge(directory, crosswalk, cohorts_from_dir(spark, data_dir)))
