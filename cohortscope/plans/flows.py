"""Monthly net flows by occupation label, and their mapping to US minor groups and cohorts.

Labels are cleaned on the dimension side: the distinct raw labels of the directory pass
through the accent-removing UDF once, and the (raw -> clean) map is broadcast, so no fact
row ever enters a Python worker. Flows are pre-aggregated to (year, month, label) before
the crosswalk fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.dates import month_start, valid_month
from cohortscope.functions.text import clean_label, strip_accents
from cohortscope.operators.dimensions import dictionary_for, directory_label_sets
from cohortscope.operators.ranking import ordinal_rank
from cohortscope.plans.exposure import (TASK_TABLES, cohort_membership, cohorts_from_dir, group_exposure,
                                        task_exposure)
from cohortscope.plans.extract import CODED, movement_extract
from cohortscope.plans.inputs import load
from cohortscope.session import new_run_dir, work_dir
from cohortscope.sources import write_csv_file
from cohortscope.sources.published import publish

SP = "cbo_2002_descricao_subgrupo_principal"
GG = "cbo_2002_descricao_grande_grupo"


def label_cleaning_map(directory: DataFrame) -> DataFrame:
    """(raw, clean) for every distinct principal-subgroup and top-group label of the directory."""
    raw = (directory.select(F.col("descricao_subgrupo_principal").alias("raw"))
           .union(directory.select(F.col("descricao_grande_grupo").alias("raw")))
           .where(F.col("raw").isNotNull()).distinct())
    return raw.select("raw", clean_label("raw").alias("clean"))


def monthly_net_flows(extract: DataFrame, directory: DataFrame) -> DataFrame:
    """Net jobs by year, month and the two labels as stored, then labels trimmed and de-accented.

    There is no second aggregation, so raw labels that clean to the same text stay apart.
    """
    flows = (extract.where(F.col(SP).isNotNull())
             .groupBy("ano", "mes", SP, GG)
             .agg(F.coalesce(F.sum("saldo_movimentacao"), F.lit(0)).alias("net_jobs")))
    clean = label_cleaning_map(directory)
    sp = clean.select(F.col("raw").alias("__sp"), F.col("clean").alias("cbo_subgroup"))
    gg = clean.select(F.col("raw").alias("__gg"), F.col("clean").alias("cbo_group"))
    return (flows.join(sp, F.col(SP) == F.col("__sp"), "left")
            .join(gg, F.col(GG) == F.col("__gg"), "left")
            .select(F.col("ano").alias("year"), F.col("mes").alias("month"), "cbo_subgroup", "cbo_group",
                    F.col("net_jobs").cast("long").alias("net_jobs")))


def crosswalk_keys(crosswalk: DataFrame) -> DataFrame:
    """Crosswalk rows (repeats kept) keyed by the accent-free, untrimmed label."""
    return crosswalk.select(strip_accents("cbo_subgroup").alias("__label"), F.col("onet_code"))


def _monthly_label_flows(flows: DataFrame) -> DataFrame:
    """Flows with a valid month, pre-aggregated to (date, label)."""
    return (flows.where(valid_month("year", "month"))
            .groupBy(month_start("year", "month").alias("date"), "cbo_subgroup")
            .agg(F.sum("net_jobs").alias("net_jobs")))


def cohort_time_series(flows: DataFrame, crosswalk: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Net jobs per month and cohort; a flow counts once per crosswalk match and cohort."""
    bridge = (crosswalk_keys(crosswalk)
              .join(cohorts.select(F.col("minor_group").alias("onet_code"), "cat"), "onet_code")
              .select("__label", "cat"))
    return (_monthly_label_flows(flows)
            .join(bridge, F.col("cbo_subgroup") == F.col("__label"))
            .groupBy("date", "cat").agg(F.sum("net_jobs").cast("long").alias("net_jobs")))


def cohort_bridge(directory: DataFrame, crosswalk: DataFrame, cohorts: DataFrame) -> DataFrame:
    """(cbo_2002, cat, mult): how many times one movement of a code counts in a cohort.

    The count multiplies the code's directory label sets that reach the cohort through a
    crosswalk label, as the batch series does by joining aggregated flows.
    """
    sets = directory_label_sets(directory, prefix="").where(F.col("descricao_subgrupo_principal").isNotNull())
    clean = label_cleaning_map(directory)
    return (sets.join(clean, F.col("descricao_subgrupo_principal") == F.col("raw"))
            .join(crosswalk_keys(crosswalk), F.col("clean") == F.col("__label"))
            .join(cohorts.select(F.col("minor_group").alias("onet_code"), "cat"), "onet_code")
            .groupBy("cbo_2002", "cat").agg(F.count(F.lit(1)).alias("mult")))


def cohort_series_updates(movements: DataFrame, directory: DataFrame, dictionary: DataFrame,
                          crosswalk: DataFrame, cohorts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The cohort series as one aggregate of weighted movements, optionally split ``by`` more columns.

    Summation is linear, so weighting each movement by its label-set and dictionary fan-out
    gives the same sums as aggregating first and joining after. A stream can do only the former.
    """
    bridge = cohort_bridge(directory, crosswalk, cohorts)
    if movements.isStreaming:  # computed once, not for every micro-batch
        work_dir(movements.sparkSession)
        bridge = bridge.checkpoint()
    rows = movements.where(valid_month("ano", "mes")).join(bridge, "cbo_2002")
    weight = F.col("mult")
    for c in CODED:
        counts = dictionary_for(dictionary, c).groupBy("__code").agg(F.count(F.lit(1)).alias(f"__k_{c}"))
        rows = rows.join(counts, F.col(c) == F.col("__code"), "left").drop("__code")
        weight = weight * F.coalesce(F.col(f"__k_{c}"), F.lit(1))
    return (rows.groupBy(*by, month_start("ano", "mes").alias("date"), "cat")
            .agg(F.coalesce(F.sum(F.col("saldo_movimentacao") * weight), F.lit(0)).cast("long").alias("net_jobs")))


def minor_group_time_series(flows: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Net jobs per month for every minor group the crosswalk reaches."""
    return (_monthly_label_flows(flows)
            .join(crosswalk_keys(crosswalk), F.col("cbo_subgroup") == F.col("__label"))
            .groupBy("date", F.col("onet_code").alias("minor_group"))
            .agg(F.sum("net_jobs").cast("long").alias("net_jobs"),
                 F.count_distinct("cbo_subgroup").cast("long").alias("n_labels")))


def crosswalk_coverage(flows: DataFrame, crosswalk: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Per month: all net jobs, those no crosswalk label matches, and those matched but reaching no cohort."""
    reach = (crosswalk_keys(crosswalk)
             .join(cohorts.select(F.col("minor_group").alias("onet_code")).distinct()
                               .withColumn("__hit", F.lit(True)), "onet_code", "left")
             .groupBy("__label").agg(F.max(F.coalesce("__hit", F.lit(False))).alias("__reached")))
    rows = (flows.where(valid_month("year", "month"))
            .join(reach, F.col("cbo_subgroup") == F.col("__label"), "left"))
    unmatched = F.col("__label").isNull()
    no_cohort = F.col("__label").isNotNull() & ~F.col("__reached")
    zero = F.lit(0).cast("long")
    return rows.groupBy("year", "month").agg(
        F.coalesce(F.sum("net_jobs"), zero).cast("long").alias("total_net_jobs"),
        F.coalesce(F.sum(F.when(unmatched, F.col("net_jobs"))), zero).cast("long").alias("unmatched_net_jobs"),
        F.coalesce(F.sum(F.when(no_cohort, F.col("net_jobs"))), zero).cast("long").alias("no_cohort_net_jobs"),
        F.count_distinct(F.when(unmatched, F.col("cbo_subgroup"))).cast("long").alias("n_unmatched_labels"),
    )


# ---------------------------------------------------------------- jobs over a data folder

def flows_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    movements, directory, dictionary = load(spark, data_dir, "job_movements", "occupation_directory", "code_dictionary")
    return monthly_net_flows(movement_extract(movements, directory, dictionary), directory)


def series_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    (crosswalk,) = load(spark, data_dir, "occupation_crosswalk")
    return cohort_time_series(flows_from_dir(spark, data_dir), crosswalk, cohorts_from_dir(spark, data_dir))


def monthly_net_flows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net jobs per month and cleaned subgroup / top-group labels, published as ``monthly_net_flows``."""
    return publish(flows_from_dir(spark, data_dir), "monthly_net_flows")


def cohort_time_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship pipeline: publishes the groups, cohorts, flows and series, cohorts and series also as CSV.

    Returns the series as published, which also cuts lineage.
    """
    movements, directory, dictionary, crosswalk = load(
        spark, data_dir, "job_movements", "occupation_directory", "code_dictionary", "occupation_crosswalk")
    groups = publish(group_exposure(task_exposure(*load(spark, data_dir, *TASK_TABLES))), "group_exposure")
    cohorts = publish(cohort_membership(groups), "cohort_membership")
    write_csv_file(cohorts, new_run_dir(spark, "cohort_membership"))
    flows = publish(monthly_net_flows(movement_extract(movements, directory, dictionary), directory), "monthly_net_flows")
    series = publish(cohort_time_series(flows, crosswalk, cohorts), "cohort_time_series")
    write_csv_file(series.orderBy("date", "cat"), new_run_dir(spark, "cohort_time_series"))
    return series


def minor_group_time_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net jobs per month for every US minor group the crosswalk reaches."""
    (crosswalk,) = load(spark, data_dir, "occupation_crosswalk")
    return minor_group_time_series(flows_from_dir(spark, data_dir), crosswalk)


def crosswalk_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net jobs per month that the crosswalk or the cohorts do not reach."""
    (crosswalk,) = load(spark, data_dir, "occupation_crosswalk")
    return crosswalk_coverage(flows_from_dir(spark, data_dir), crosswalk, cohorts_from_dir(spark, data_dir))


SENSITIVITY_KS = (5, 10, 20)


def cohort_size_bridge(groups: DataFrame, ks=SENSITIVITY_KS) -> DataFrame:
    """(k, minor_group, cat) for every cohort size k, from one ranking of the group table."""
    ranked = groups.select(
        "minor_group",
        ordinal_rank("pct_total", "minor_group").alias("top_10"),
        ordinal_rank("pct_total", "minor_group", descending=False).alias("bottom_10"),
        ordinal_rank("aug", "minor_group").alias("top_10_aug"),
        ordinal_rank("aut", "minor_group").alias("top_10_aut"),
    )
    long = ranked.unpivot("minor_group", ["top_10", "bottom_10", "top_10_aug", "top_10_aut"], "cat", "rank")
    sizes = F.array(*[F.lit(k) for k in ks])
    return (long.select("minor_group", "cat", "rank", F.explode(sizes).alias("k"))
            .where(F.col("rank") <= F.col("k")).select(F.col("k").cast("int"), "minor_group", "cat"))


def cohort_exposure_sensitivity(flows: DataFrame, crosswalk: DataFrame, groups: DataFrame,
                                ks=SENSITIVITY_KS) -> DataFrame:
    """The cohort series for several cohort sizes k in one pass over the flows.

    Cohorts keep their names (top_10 means 'top k by usage share'); at k = 10 the rows equal
    the flagship series.
    """
    bridge = (crosswalk_keys(crosswalk)
              .join(cohort_size_bridge(groups, ks).withColumnRenamed("minor_group", "onet_code"),
                    "onet_code")
              .select("__label", "k", "cat"))
    return (_monthly_label_flows(flows)
            .join(bridge, F.col("cbo_subgroup") == F.col("__label"))
            .groupBy("k", "date", "cat").agg(F.sum("net_jobs").cast("long").alias("net_jobs")))


def cohort_exposure_sensitivity_job(spark: SparkSession, data_dir: str, ks=SENSITIVITY_KS) -> DataFrame:
    """The cohort series for several cohort sizes."""
    (crosswalk,) = load(spark, data_dir, "occupation_crosswalk")
    groups = group_exposure(task_exposure(*load(spark, data_dir, *TASK_TABLES)))
    return cohort_exposure_sensitivity(flows_from_dir(spark, data_dir), crosswalk, groups, ks)
