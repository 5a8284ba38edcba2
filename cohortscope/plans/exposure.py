"""Task-level AI usage exposure, its minor-group totals, rank flags and the four cohorts.

All inputs here are lookup tables (tens of thousands of rows at most), but the plans are
written as joins and aggregates so they stay distributed; global totals are single numbers
computed by an aggregate and used as literals.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.stats import steady_sum
from cohortscope.functions.text import code_prefix, normalize_key
from cohortscope.operators.ranking import ordinal_rank, top_k_flag
from cohortscope.plans.inputs import load
from cohortscope.schemas import COHORT_MEMBERSHIP
from cohortscope.session import new_run_dir
from cohortscope.sources import read_csv, write_csv_file
from cohortscope.sources.published import publish

_log = logging.getLogger(__name__)

TASK_TABLES = ("task_statements", "soc_structure", "task_usage", "task_modes")
# Mode shares that make up each score; each score is weighted differently (see task_exposure).
AUGMENTATION_MODES = ("learning", "validation")
AUTOMATION_MODES = ("feedback_loop", "directive", "task_iteration")
COHORTS = ("top_10", "bottom_10", "top_10_aug", "top_10_aut")
GROUP_COLUMNS = ["minor_group", "pct_total", "aug", "aut", "aug_aut_ratio",
                 "top_10", "bottom_10", "top_10_aut", "top_10_aug"]


def hierarchy_lookup(soc: DataFrame) -> DataFrame:
    """(minor_group, major_title): 4-character minor-group code and that node's title."""
    return (soc.where(F.col("minor_group").isNotNull())
            .select(code_prefix("minor_group", 4).alias("minor_group"), F.col("soc_title").alias("major_title")))


def _sum_terms(cols) -> F.Column:
    total = F.col(cols[0])
    for c in cols[1:]:
        total = total + F.col(c)
    return total


def task_exposure(statements: DataFrame, soc: DataFrame, usage: DataFrame, modes: DataFrame,
                  aug_modes=AUGMENTATION_MODES, aut_modes=AUTOMATION_MODES) -> DataFrame:
    """One row per joined task statement with its usage share and mode scores.

    The usage share of a task is split evenly over the distinct occupation titles that
    carry it (n_occ) and rescaled so all rows sum to 100. The augmentation score uses the
    split share; the automation score uses the unsplit share ``pct``.
    """
    tasks = statements.select(
        code_prefix("onet_soc_code", 2).alias("major_group"),
        code_prefix("onet_soc_code", 4).alias("minor_group"),
        "title",
        normalize_key("task").alias("task"),
    )
    joined = (tasks.join(hierarchy_lookup(soc), "minor_group", "left")
              .join(usage.select("task_name", "pct"), F.col("task") == F.col("task_name"), "inner")
              .drop("task_name")
              .join(modes.select("task_name", *aug_modes, *aut_modes),
                    F.col("task") == F.col("task_name"), "left")
              .drop("task_name"))
    owners = joined.groupBy("task").agg(F.count_distinct("title").alias("n_occ"))
    with_owners = joined.join(owners, "task", "left").withColumn(
        "w", F.try_divide(F.col("pct"), F.col("n_occ").cast("double")))
    total_w = with_owners.agg(steady_sum(F.col("w"))).first()[0]
    pct_total = (F.lit(100.0) * F.col("w") / F.lit(total_w)) if total_w else F.lit(None).cast("double")
    return with_owners.select(
        "major_group", "minor_group", "major_title", "title", "task",
        F.col("n_occ").cast("long").alias("n_occ"),
        pct_total.alias("pct_total"),
        (_sum_terms(aut_modes) * F.col("pct")).alias("aut"),
        (_sum_terms(aug_modes) * pct_total).alias("aug"),
    )


def task_exposure_checks(tasks: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """The task table's assertions as (check_name, observed, passed) rows, from one aggregate."""
    stats = tasks.agg(
        F.count_if(F.col("major_title").isNull()).cast("double").alias("major_title_present"),
        F.count_if(F.col("n_occ").isNull() | (F.col("n_occ") == 0)).cast("double").alias("n_occ_positive"),
        F.coalesce(F.sum("pct_total"), F.lit(0.0)).alias("pct_total_sums_to_100"),
    )
    rows = stats.unpivot([], ["major_title_present", "n_occ_positive", "pct_total_sums_to_100"],
                         "check_name", "observed")
    passed = (F.when(F.col("check_name") == "pct_total_sums_to_100",
                     F.abs(F.col("observed") - 100.0) <= rel_tol * 100.0)
              .otherwise(F.col("observed") == 0))
    return rows.select("check_name", F.col("observed").cast("double").alias("observed"), passed.alias("passed"))


def _distinct_with_null(c: str) -> F.Column:
    return (F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))).cast("long")


def task_exposure_counts(tasks: DataFrame) -> DataFrame:
    """Distinct tasks, minor groups and major groups; a NULL counts as one more value."""
    return tasks.agg(_distinct_with_null("task").alias("n_tasks"),
                     _distinct_with_null("minor_group").alias("n_minor_groups"),
                     _distinct_with_null("major_group").alias("n_major_groups"))


def group_totals(tasks: DataFrame) -> DataFrame:
    """Per minor group: summed shares and scores (0 when all are NULL) and aug / aut.

    The sums don't depend on the order of rows, so groups that tie in one run tie in every run.
    """
    g = tasks.groupBy("minor_group").agg(
        F.coalesce(steady_sum(F.col("pct_total")), F.lit(0.0)).alias("pct_total"),
        F.coalesce(steady_sum(F.col("aug")), F.lit(0.0)).alias("aug"),
        F.coalesce(steady_sum(F.col("aut")), F.lit(0.0)).alias("aut"),
    )
    ratio = (F.when(F.col("aut") != 0, F.col("aug") / F.col("aut"))
             .when(F.col("aug") > 0, F.lit(float("inf")))
             .when(F.col("aug") < 0, F.lit(float("-inf"))))
    return g.withColumn("aug_aut_ratio", ratio)


def group_exposure(tasks: DataFrame, k: int = 10) -> DataFrame:
    """Group totals with the four top / bottom k flags (ties to the smaller group code)."""
    return group_totals(tasks).withColumns({
        "top_10": top_k_flag("pct_total", "minor_group", k),
        "bottom_10": top_k_flag("pct_total", "minor_group", k, descending=False),
        "top_10_aut": top_k_flag("aut", "minor_group", k),
        "top_10_aug": top_k_flag("aug", "minor_group", k),
    }).select(*GROUP_COLUMNS)


def group_exposure_ranks(groups: DataFrame) -> DataFrame:
    """Ordinal ranks 1..n of every group on usage share (both ways), automation and augmentation."""
    return groups.select(
        "minor_group",
        ordinal_rank("pct_total", "minor_group").alias("rank_pct_desc"),
        ordinal_rank("pct_total", "minor_group", descending=False).alias("rank_pct_asc"),
        ordinal_rank("aut", "minor_group").alias("rank_aut_desc"),
        ordinal_rank("aug", "minor_group").alias("rank_aug_desc"),
    )


def cohort_membership(groups: DataFrame) -> DataFrame:
    """One row per group and cohort it belongs to, all group columns repeated (one pass, no union)."""
    labels = F.array_compact(F.array(*[F.when(F.col(c) == 1, F.lit(c)) for c in COHORTS]))
    return groups.select(*GROUP_COLUMNS, F.explode(labels).alias("cat"))


# ---------------------------------------------------------------- jobs over a data folder

def tasks_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return task_exposure(*load(spark, data_dir, *TASK_TABLES))


def groups_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_exposure(tasks_from_dir(spark, data_dir))


def cohorts_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_membership(groups_from_dir(spark, data_dir))


def hierarchy_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """4-character minor-group code and its title."""
    (soc,) = load(spark, data_dir, "soc_structure")
    return hierarchy_lookup(soc)


def task_exposure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The task table; its checks run on the same cached rows and failures are logged."""
    tasks = tasks_from_dir(spark, data_dir).persist()
    for check in task_exposure_checks(tasks).collect():
        level = logging.INFO if check.passed else logging.WARNING
        _log.log(level, "task check %s: observed %s, passed %s", check.check_name, check.observed, check.passed)
    return tasks


def task_exposure_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The task table's three assertions as pass / fail rows."""
    return task_exposure_checks(tasks_from_dir(spark, data_dir))


def task_exposure_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tasks, minor groups and major groups."""
    return task_exposure_counts(tasks_from_dir(spark, data_dir))


def group_exposure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group table, published as ``group_exposure`` in place of the one before."""
    return publish(groups_from_dir(spark, data_dir), "group_exposure")


def group_exposure_ranks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal ranks of every group on share (both ways), automation and augmentation."""
    return group_exposure_ranks(groups_from_dir(spark, data_dir))


def cohort_membership_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort rows written as one CSV file with a header; returns the rows."""
    cohorts = cohorts_from_dir(spark, data_dir).persist()
    write_csv_file(cohorts, new_run_dir(spark, "cohort_membership"))
    return cohorts


def cohort_csv_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cohorts to CSV and read them back with the declared schema."""
    path = write_csv_file(cohorts_from_dir(spark, data_dir), new_run_dir(spark, "cohort_csv"))
    return read_csv(spark, path, COHORT_MEMBERSHIP)
