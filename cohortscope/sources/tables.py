"""Table IO.

Input tables live as ``{data_dir}/{name}.parquet`` and are always read with their declared
schema, so a drifted file fails loudly instead of changing types downstream. CSV is written
with a header and read back with a schema; infinities and NULLs survive the round trip.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope.schemas import INPUT_TABLES

_CSV_READ = {
    "header": "true",
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "mode": "FAILFAST",
}
_CSV_WRITE = {"header": "true", "escape": '"', "nullValue": "", "emptyValue": '""'}
_CSV_RELEASE = {"header": "true", "escape": '"', "nullValue": "\\N", "emptyValue": '""', "multiLine": "true",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = schema or INPUT_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Read an input table as a file stream with its declared schema.

    Every Parquet file that appears under the table's path becomes new input; the stream
    checkpoint remembers which files were consumed, so a restart neither loses nor repeats one.
    """
    from cohortscope.sources.folders import is_file

    path = table_path(data_dir, name)
    reader = spark.readStream.schema(INPUT_TABLES[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, base = posixpath.split(path)
        return reader.option("pathGlobFilter", base).parquet(folder)
    return reader.parquet(path)


def write_release_table(df: DataFrame, root: str, release: str, name: str) -> None:
    """Store one table of a dated release as CSV; no value changes, NULL and empty text stay apart."""
    df.write.mode("errorifexists").options(**_CSV_RELEASE).csv(f"{root}/{release}/{name}.csv")


def read_release_table(spark: SparkSession, root: str, release: str, name: str) -> DataFrame:
    """Read one table of a dated release by its declared schema."""
    return read_csv(spark, f"{root}/{release}/{name}.csv", INPUT_TABLES[name], _CSV_RELEASE | {"emptyValue": "", "mode": "FAILFAST"})


def write_parquet_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a table to a fresh folder and return its path.

    The folder must not exist yet: each run writes a new version, which then replaces the
    previous one for readers of the newest version.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv_file(df: DataFrame, path: str) -> str:
    """Write rows as one CSV file with a header and no index column; return the file's path.

    One file means one writing task, so this is for result tables that are small by
    construction (cohorts, cohort series), never for fact tables.
    """
    df.coalesce(1).write.mode("errorifexists").options(**_CSV_WRITE).csv(path)
    files = df.sparkSession.read.text(path).inputFiles()
    return files[0] if files else path


def read_csv(spark: SparkSession, path: str, schema: T.StructType, options: dict[str, str] = _CSV_READ) -> DataFrame:
    """Read CSV with a header by declared schema, keeping infinities, NULLs and accents.

    Numbers are cast from text, which accepts ``inf`` and ``Infinity`` alike; other text fails.
    """
    numbers = {f.name for f in schema if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    text = T.StructType([T.StructField(f.name, T.StringType()) if f.name in numbers else f for f in schema])
    rows = spark.read.schema(text).options(**options).csv(path)
    return rows.select(*(F.col(f.name).cast(f.dataType) if f.name in numbers else F.col(f.name) for f in schema))
