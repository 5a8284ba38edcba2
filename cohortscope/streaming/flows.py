"""Running monthly flows and the cohort series over the movement declaration stream.

Declarations arrive as Parquet files. There is no watermark on purpose: a declaration
received months late still updates its month, and the state is one row per month and
occupation (or per month and cohort), bounded by the calendar and the classification.
Each micro-batch writes only the rows that it changed (see ``change_log``), and the
checkpoint makes restarts exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.plans.exposure import cohorts_from_dir
from cohortscope.plans.flows import cohort_series_updates
from cohortscope.plans.inputs import load
from cohortscope.session import new_run_dir
from cohortscope.sources import read_stream
from cohortscope.streaming.change_log import ChangeLog, keep_current


def monthly_occupation_flows(movements: DataFrame) -> DataFrame:
    """Net jobs, rows and late rows per (ano, mes, cbo_2002); works on a stream or a table."""
    return movements.groupBy("ano", "mes", "cbo_2002").agg(
        F.sum("saldo_movimentacao").alias("net_jobs"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("indicador_fora_prazo") == 1).cast("long").alias("late_rows"))


def streaming_monthly_net_flows_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running net jobs, rows and late rows per month and occupation over the declaration stream.

    ``state_dir`` keeps the checkpoint and the results; called again with it, the job takes only new files.
    """
    run = state_dir or new_run_dir(spark, "streaming_monthly_net_flows")
    log = ChangeLog(spark, run + "/result", ["ano", "mes", "cbo_2002"])
    keep_current(monthly_occupation_flows(read_stream(spark, data_dir, "job_movements")), log, run + "/checkpoint")
    return log.table()


def streaming_cohort_time_series_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The flagship series kept current over the declaration stream.

    ``state_dir`` keeps the checkpoint and the results; called again with it, the job takes only new files.
    """
    directory, dictionary, crosswalk = load(spark, data_dir, "occupation_directory", "code_dictionary",
                                            "occupation_crosswalk")
    cohorts = cohorts_from_dir(spark, data_dir)
    run = state_dir or new_run_dir(spark, "streaming_cohort_time_series")
    stream = read_stream(spark, data_dir, "job_movements")
    log = ChangeLog(spark, run + "/result", ["date", "cat"])
    keep_current(cohort_series_updates(stream, directory, dictionary, crosswalk, cohorts), log, run + "/checkpoint")
    return log.table()
