"""Publishing the result tables of the whole preparation, and reporting what readers find."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope.plans.exposure import task_exposure_job
from cohortscope.plans.flows import cohort_time_series_job
from cohortscope.sources.published import published_table

RESULT_TABLES = ("group_exposure", "cohort_membership", "monthly_net_flows", "cohort_time_series")


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column: rows of the table, NULLs, and the sum of finite values of a numeric column."""
    def profile(field: T.StructField) -> F.Column:
        value = F.col(field.name)
        number = value.cast("double") if isinstance(field.dataType, T.NumericType) else F.lit(None).cast("double")
        return F.struct(F.lit(field.name).alias("column_name"), F.count("*").alias("n_rows"),
                        F.count_if(value.isNull()).alias("n_nulls"),
                        F.sum(F.when(F.abs(number) < float("inf"), number)).alias("total"))

    columns = table.agg(F.array(*map(profile, table.schema)).alias("columns"))
    return columns.select(F.lit(name).alias("table_name"), F.inline("columns"))


def published_tables_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish groups, cohorts, flows and series, log the task checks, and profile the tables readers now find."""
    task_exposure_job(spark, data_dir).unpersist()
    cohort_time_series_job(spark, data_dir)
    return reduce(DataFrame.unionByName, [column_profile(published_table(spark, t), t) for t in RESULT_TABLES])
