"""Exposure cohorts of dated data releases, and what changed between two of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.plans.exposure import TASK_TABLES, cohort_membership, group_exposure, task_exposure
from cohortscope.schemas import COHORT_MEMBERSHIP
from cohortscope.sources import read_csv, write_csv_file
from cohortscope.sources.tables import read_release_table


def release_cohorts(spark: SparkSession, root: str, release: str) -> DataFrame:
    """The cohorts that the task tables of one release give."""
    return cohort_membership(group_exposure(task_exposure(*(read_release_table(spark, root, release, t) for t in TASK_TABLES))))


def save_cohorts(cohorts: DataFrame, path: str) -> str:
    """Save cohorts as one CSV file that spells infinity ``inf``; returns the file's path."""
    ratio = F.regexp_replace(F.col("aug_aut_ratio").cast("string"), "Infinity", "inf")
    return write_csv_file(cohorts.withColumn("aug_aut_ratio", ratio), path)


def cohort_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per group and cohort of either release: stayed, entered or left, with both releases' scores."""
    values = ["pct_total", "aug_aut_ratio"]
    rows = before.select("minor_group", "cat", *values, F.lit(False).alias("new")).unionByName(
        after.select("minor_group", "cat", *values, F.lit(True).alias("new")))
    found = rows.groupBy("minor_group", "cat").agg(
        F.bool_or("new").alias("in_new"), F.bool_and("new").alias("only_new"),
        *[F.max(F.when(F.col("new") == side, F.col(v))).alias(f"{v}_{name}") for v in values for name, side in (("before", False), ("after", True))])
    change = F.when(F.col("only_new"), "entered").when(F.col("in_new"), "stayed").otherwise("left")
    return found.select("minor_group", "cat", change.alias("change"), *[f"{v}_{name}" for v in values for name in ("before", "after")])


def release_cohort_changes(spark: SparkSession, root: str, release: str, saved: str) -> DataFrame:
    """Compare the cohorts of a release with those saved from the one before."""
    return cohort_changes(read_csv(spark, saved, COHORT_MEMBERSHIP), release_cohorts(spark, root, release))
