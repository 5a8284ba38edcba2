"""A result table that a stream keeps current by writing only what changed.

Each micro-batch adds a folder with the rows whose values changed, and the newest row of a key counts. From time to
time all are gathered into one base, so readers never go through many folders. A folder counts only once it is
written completely: readers see the table as of some micro-batch, never half of one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.sources.folders import complete_subfolders

COMPACT_AFTER = 16  # folders of changes


class ChangeLog:
    """Rows by key in a folder; ``keys`` name a row, and NULL is a value of its own."""

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], compact_after: int = COMPACT_AFTER):
        self.spark, self.folder, self.keys, self.compact_after = spark, folder, keys, compact_after

    def _state(self) -> tuple[list[str], int]:
        """The folders that make up the table, and the last micro-batch in its base (-1 without one)."""
        bases = complete_subfolders(self.spark, f"{self.folder}/base")
        upto = int(bases[-1].split("-")[0]) if bases else -1
        changes = [c for c in complete_subfolders(self.spark, f"{self.folder}/changes") if int(c.split("-")[0]) > upto]
        return [f"{self.folder}/base/{b}" for b in bases[-1:]] + [f"{self.folder}/changes/{c}" for c in changes], upto

    def table(self) -> DataFrame | None:
        """The whole table as of the last complete micro-batch; None before the first."""
        folders, _ = self._state()
        if not folders:
            return None
        rows = self.spark.read.parquet(*folders)
        values = [c for c in rows.columns if c not in (*self.keys, "__batch")]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "__batch").alias("__newest"))
        return newest.select(*self.keys, "__newest.*").select(*(c for c in rows.columns if c != "__batch"))

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's changed rows. One that is repeated after a stop holds the same rows and does no harm."""
        name = f"{batch_id:010d}-{uuid.uuid4().hex[:8]}"
        changed.withColumn("__batch", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(f"{self.folder}/changes/{name}")
        folders, upto = self._state()
        if len(folders) > self.compact_after and batch_id > upto:
            self.table().withColumn("__batch", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(f"{self.folder}/base/{name}")


def keep_current(aggregate: DataFrame, log: ChangeLog, checkpoint_dir: str, available_now: bool = True, timeout_s: int | None = None):
    """Run a streaming aggregate into a change log; returns the query. The checkpoint makes restarts exact."""
    query = aggregate.writeStream.outputMode("update").foreachBatch(log.write).option("checkpointLocation", checkpoint_dir)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="10 seconds")
    handle = query.start()
    if available_now:
        handle.awaitTermination(timeout_s)
    return handle
