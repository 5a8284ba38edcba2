"""AI exposure of the national occupations, of the towns that hire them, and its effect on hiring wages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.dates import month_start, valid_month
from cohortscope.functions.stats import steady_sum
from cohortscope.functions.text import code_prefix
from cohortscope.operators.absorption import absorbed_regression
from cohortscope.plans.exposure import groups_from_dir
from cohortscope.plans.flows import crosswalk_keys, label_cleaning_map
from cohortscope.plans.inputs import load
from cohortscope.session import work_dir

MEASURES = ("pct_total", "aug", "aut")
STUDY_START = "2023-01-01"
PLACEHOLDER_WAGE = 9_999_999
WORKER_AND_PLACE = ("cbo_2002", "id_municipio", "date", "idade", "sexo", "grau_instrucao", "horas_contratuais")


def occupation_exposure(directory: DataFrame, crosswalk: DataFrame, groups: DataFrame) -> DataFrame:
    """Mean exposure of the US minor groups that each occupation's labels lead to.

    A group counts once however many labels or crosswalk rows lead to it. Occupations without a group get
    ``n_groups`` 0 and NULL scores.
    """
    labels = directory.select("cbo_2002", F.col("descricao_subgrupo_principal").alias("label")).distinct()
    clean = label_cleaning_map(directory)
    scores = groups.select(F.col("minor_group").alias("onet_code"), F.lit(1).alias("known"), *MEASURES)
    reached = crosswalk_keys(crosswalk).join(scores, "onet_code").distinct()
    found = (labels.join(clean, F.col("label") == F.col("raw"), "left")
             .join(reached, F.col("clean") == F.col("__label"), "left")
             .select("cbo_2002", "onet_code", "known", *MEASURES).distinct())
    n = F.count("known")
    return found.groupBy("cbo_2002").agg(n.alias("n_groups"), *[(steady_sum(F.col(m)) / F.when(n > 0, n)).alias(m) for m in MEASURES])


def municipality_exposure(movements: DataFrame, occupations: DataFrame, start: str = STUDY_START) -> DataFrame:
    """Exposure of each town's hirings before ``start``, and its mean monthly net jobs before and from then on.

    Movements are summed by town and occupation before any join, so a common occupation is one row a town.
    """
    rows = (movements.where(valid_month("ano", "mes") & (F.col("saldo_movimentacao") != 0))
            .select("id_municipio", "cbo_2002", "saldo_movimentacao", month_start("ano", "mes").alias("date")))
    before = F.col("date") < F.lit(start).cast("date")
    months = rows.agg(F.count_distinct(F.when(before, F.col("date"))).alias("before"),
                      F.count_distinct(F.when(~before, F.col("date"))).alias("after")).first()
    saldo = F.col("saldo_movimentacao")
    sums = rows.groupBy("id_municipio", "cbo_2002").agg(
        F.count_if(before & (saldo > 0)).alias("hirings"),
        F.sum(F.when(before, saldo).otherwise(0)).alias("before"), F.sum(F.when(before, 0).otherwise(saldo)).alias("after"))
    scored = sums.join(occupations.where("n_groups > 0").select("cbo_2002", *MEASURES), "cbo_2002", "left")
    hirings = F.sum(F.when(F.col("pct_total").isNotNull(), F.col("hirings")).otherwise(0))
    return scored.groupBy("id_municipio").agg(
        hirings.alias("base_hirings"),
        *[(F.sum(F.col(m) * F.col("hirings")) / F.when(hirings > 0, hirings)).alias(m) for m in MEASURES],
        *[(F.sum(side) / F.lit(months[side] or None).cast("double")).alias(f"net_jobs_{side}") for side in ("before", "after")])


def exposure_wage_effect(movements: DataFrame, occupations: DataFrame, start: str = STUDY_START) -> DataFrame:
    """Change of log hiring wages after ``start`` per point of an occupation's exposure, one row a measure.

    Every hiring with a real wage counts. Occupation, town, month and the worker's age, sex, schooling and hours
    have effects of their own; errors are clustered by the code's first two characters.
    """
    wage = F.col("salario_mensal")
    hirings = movements.where(valid_month("ano", "mes") & (F.col("saldo_movimentacao") > 0) & (wage > 0) & (wage < PLACEHOLDER_WAGE))
    date = month_start("ano", "mes")
    after = (date >= F.lit(start).cast("date")).cast("double")
    rows = hirings.join(occupations.where("n_groups > 0").select("cbo_2002", *MEASURES), "cbo_2002").select(
        *[date.alias("date") if c == "date" else F.col(c) for c in WORKER_AND_PLACE],
        code_prefix("cbo_2002", 2).alias("cluster"), F.log(wage).alias("log_wage"), *[(F.col(m) * after).alias(m) for m in MEASURES])
    return absorbed_regression(rows, WORKER_AND_PLACE, "log_wage", MEASURES, "cluster").withColumnRenamed("term", "measure")


# ---------------------------------------------------------------- jobs over a data folder

def occupation_exposure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage, augmentation and automation scores of every occupation of the directory."""
    return occupation_exposure(*load(spark, data_dir, "occupation_directory", "occupation_crosswalk"), groups_from_dir(spark, data_dir))


def scored_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The occupations' scores, stored for jobs that use them more than once."""
    work_dir(spark)
    return occupation_exposure_job(spark, data_dir).checkpoint()


def municipality_exposure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each town's exposure beside its net jobs before and after the start of the study."""
    (movements,) = load(spark, data_dir, "job_movements")
    return municipality_exposure(movements, occupation_exposure_job(spark, data_dir))


def exposure_wage_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of each exposure measure on the wages of new hirings."""
    (movements,) = load(spark, data_dir, "job_movements")
    return exposure_wage_effect(movements, scored_occupations(spark, data_dir))
