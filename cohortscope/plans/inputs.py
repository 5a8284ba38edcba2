"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortscope.sources import read_table


def load(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables of ``data_dir`` with their declared schemas."""
    return [read_table(spark, data_dir, n) for n in names]
