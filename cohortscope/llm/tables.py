"""Reading corpus tables, cutting lineage, and moving text between Spark and NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortscope.session import new_run_dir
from cohortscope.sources.tables import table_path


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the corpus folder, with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to the shared work folder and read back.

    Later steps start from the files, so a lost executor costs a reread and not a recomputation,
    and values that depend on how rows were dealt out stay fixed.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, within: list[str], spread: Column, order: list[str], rows: int, name: str, amount: Column | None = None) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows before, within each value of ``within``.

    Without an amount every row counts 1, which numbers the rows 0, 1, 2... without gaps. Rows are dealt
    into hash buckets of ``spread`` (about 200,000 rows each, whatever the table's size), added up inside
    their bucket in the order given, and shifted by the totals of the buckets before. No task ever sorts a
    whole group.
    """
    df = df.withColumn("__bucket", F.pmod(F.xxhash64(spread), F.lit(rows // 200_000 + 1))).withColumn("__amount", amount if amount is not None else F.lit(1))
    keys = [*within, "__bucket"]
    before = (Window.unboundedPreceding, -1)
    shift = df.groupBy(*keys).agg(F.sum("__amount").alias("__n")).withColumn(
        "__shift", F.coalesce(F.sum("__n").over(Window.partitionBy(*within).orderBy("__bucket").rowsBetween(*before)), F.lit(0))).drop("__n")
    inside = F.coalesce(F.sum("__amount").over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(*before)), F.lit(0))
    return df.withColumn("__inside", inside).join(shift, keys).withColumn(name, (F.col("__inside") + F.col("__shift")).cast("long")).drop("__bucket", "__amount", "__inside", "__shift")


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece has about ``most`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(column).cast(pa.large_binary())
        lengths = np.diff(np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1])
        part = np.cumsum(lengths) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column end to end, and where each row starts (one more entry: the end). NULL is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]
