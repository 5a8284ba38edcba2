"""Tables that keep one name while their contents are replaced.

A published table is a folder of versions. Readers take the newest version that was written completely, so they
see the earlier one until the new one is whole, and still do after a failed run. Earlier versions stay on disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortscope.session import work_dir
from cohortscope.sources.folders import complete_subfolders
from cohortscope.sources.tables import write_parquet_table


def published_path(spark: SparkSession, name: str, folder: str | None = None) -> str:
    return f"{folder or work_dir(spark) + '/published'}/{name}"


def publish(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Replace the table ``name`` (in ``folder``, or the shared work folder) and return what was written."""
    spark = df.sparkSession
    path = published_path(spark, name, folder)
    earlier = complete_subfolders(spark, path)
    version = int(earlier[-1].split("-")[0]) + 1 if earlier else 1
    return spark.read.parquet(write_parquet_table(df, f"{path}/{version:010d}-{uuid.uuid4().hex[:8]}"))


def published_table(spark: SparkSession, name: str, folder: str | None = None) -> DataFrame:
    """The newest complete version of a published table."""
    path = published_path(spark, name, folder)
    versions = complete_subfolders(spark, path)
    if not versions:
        raise FileNotFoundError(f"nothing is published as {path}")
    return spark.read.parquet(f"{path}/{versions[-1]}")
