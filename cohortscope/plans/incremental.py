"""Keeping the movement extract current by merging batches of newly received declarations.

The store keeps the seven-key sums and the count of non-null values per group (so a group
with only NULL balances stays NULL), split by reference year. Merging a batch rewrites only
the years the batch touches, in one partitioned write (late declarations reach back into old
years, but a batch spans few of them); every other year is carried into the new version by
reference. A commit note names the batch and the folder of every year, and makes the version
current. Readers use the newest commit only, so a batch that fails before its note leaves the
store unchanged, and a batch offered again after a stop is recognised by its name and skipped:
nothing is lost or counted twice.

A ledger says which files were taken in. Before any of their rows are merged, new files are
entered together as one intake, so a stopped run is finished with the same files, whatever has
arrived since. When rows were received plays no part in that: a file may hold times that were
merged before, earlier ones, or none. Labels come from the directory and dictionary when the
extract is read, exactly as in the batch job.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.plans.extract import GROUP_KEYS, label_extract
from cohortscope.plans.inputs import load
from cohortscope.schemas import INPUT_TABLES
from cohortscope.session import new_run_dir
from cohortscope.sources import write_parquet_table
from cohortscope.sources.folders import complete_subfolders, notes, read_note, write_note
from cohortscope.sources.tables import table_path

STATE_SCHEMA = ("ano int, mes int, cbo_2002 string, categoria string, grau_instrucao string, "
                "tipo_estabelecimento string, tipo_movimentacao string, saldo_sum bigint, saldo_n bigint")

# Folder name Spark gives a NULL partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def aggregate_batch(batch: DataFrame, *apart: F.Column) -> DataFrame:
    """Sums and counts of non-null values by the seven keys, and by the columns to keep ``apart`` if any."""
    return batch.groupBy(*GROUP_KEYS, *apart).agg(F.sum("saldo_movimentacao").alias("saldo_sum"),
                                                  F.count("saldo_movimentacao").alias("saldo_n"))


def _year_token(year) -> str:
    return _NULL_PARTITION if year is None else str(year)


class ExtractStore:
    """A folder of per-year extract versions, one commit note per merged batch, and the ledger of files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _commits(self) -> list[str]:
        """Names of the commit notes, oldest first."""
        return notes(self.spark, f"{self.root}/commits")

    def committed_batches(self) -> set[str]:
        return {name.split("__")[1] for name in self._commits()}

    def _years(self, commit: str | None) -> dict[str, str]:
        """The folder of every reference year in a version."""
        return json.loads(read_note(self.spark, f"{self.root}/commits", commit)) if commit else {}

    def _read_year(self, path: str) -> DataFrame:
        """One year's folder of a version, with its ano column restored from the folder name."""
        base = path.rsplit("/", 1)[0]
        return self.spark.read.option("basePath", base).schema(STATE_SCHEMA).parquet(path)

    def current(self) -> DataFrame | None:
        commits = self._commits()
        if not commits:
            return None
        state = self.spark.createDataFrame([], STATE_SCHEMA)
        for path in sorted(self._years(commits[-1]).values()):
            state = state.unionByName(self._read_year(path))
        return state

    def merge(self, batch_id: str, batch: DataFrame) -> bool:
        """Upsert one batch, whatever its rows' times of receipt; False when a batch of that name was merged before.

        The batch holds declarations, or the sums that ``aggregate_batch`` made of them.
        """
        if "__" in batch_id or "/" in batch_id or ":" in batch_id:
            raise ValueError("batch ids may not contain '__', '/' or ':'")
        commits = self._commits()
        if batch_id in self.committed_batches():
            return False
        years = self._years(commits[-1] if commits else None)
        attempt = f"{len(commits) + 1:08d}__{batch_id}__{uuid.uuid4().hex[:8]}"
        summed = "saldo_sum" in batch.columns
        incoming = batch.drop("declared_at") if summed else aggregate_batch(batch).persist()
        touched = [r[0] for r in incoming.select("ano").distinct().collect()]
        merged = incoming
        for year in touched:
            if _year_token(year) in years:
                merged = merged.unionByName(self._read_year(years[_year_token(year)]))
        merged = (merged.groupBy(*GROUP_KEYS)
                  .agg(F.sum("saldo_sum").alias("saldo_sum"), F.sum("saldo_n").alias("saldo_n")))
        version_dir = write_parquet_table(merged, f"{self.root}/years/{attempt}", partition_by=["ano"])
        if not summed:
            incoming.unpersist()
        years |= {_year_token(y): f"{version_dir}/ano={_year_token(y)}" for y in touched}
        write_note(self.spark, f"{self.root}/commits", attempt, json.dumps(years))
        return True

    def take_in(self, path: str) -> None:
        """Enter the files under ``path`` that no intake holds yet into the ledger, as one new intake.

        Files are told apart by their path, size and time of change. A file that was entered and then rewritten
        holds rows that are counted already, so it is refused; files that are gone stay counted.
        """
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
                 .select("path", "length", F.col("modificationTime").alias("changed")))
        intakes = complete_subfolders(self.spark, f"{self.root}/intakes")
        if intakes:
            known = self.spark.read.parquet(*(f"{self.root}/intakes/{i}" for i in intakes))
            rewritten = files.join(known, "path").where((files.length != known.length) | (files.changed != known.changed)).select("path").first()
            if rewritten:
                raise ValueError(f"{rewritten.path} was rewritten after it was merged; fill a new store")
            files = files.join(known, "path", "left_anti")
        if not files.isEmpty():
            files.write.mode("errorifexists").parquet(f"{self.root}/intakes/{len(intakes) + 1:08d}-{uuid.uuid4().hex[:8]}")

    def open_intakes(self) -> list[str]:
        """Intakes of which not every batch is merged."""
        finished = set(notes(self.spark, f"{self.root}/finished"))
        return [i for i in complete_subfolders(self.spark, f"{self.root}/intakes") if i not in finished]

    def merge_intake(self, intake: str) -> None:
        """Merge an intake's rows, a year of receipt at a time, and offer the last batch twice."""
        paths = [r.path for r in self.spark.read.parquet(f"{self.root}/intakes/{intake}").select("path").toLocalIterator()]
        batches = received_batches(self._summed_by_receipt(self.spark.read.schema(INPUT_TABLES["job_movements"]).parquet(*paths)))
        for name, batch in batches + batches[-1:]:
            self.merge(f"{intake}-{name}", batch)
        write_note(self.spark, f"{self.root}/finished", intake, "")

    def _summed_by_receipt(self, movements: DataFrame) -> DataFrame:
        """The sums of each year of receipt, with that year's first day as ``declared_at``.

        Written in one pass over the declarations, with a folder for each year. Spark can't skip parts of a Parquet
        file by a time without zone, so batches cut from the declarations would each read all of them.
        """
        sums = aggregate_batch(movements, F.trunc("declared_at", "year").alias("declared_at"))
        path = write_parquet_table(sums, new_run_dir(self.spark, "received"), partition_by=["declared_at"])
        return self.spark.read.schema(sums.schema).parquet(path)

    def extract(self, directory: DataFrame, dictionary: DataFrame) -> DataFrame:
        """The stored extract with labels, as the batch extract job returns it."""
        state = self.current()
        if state is None:
            raise ValueError("the store holds no committed batch")
        groups = state.select(*GROUP_KEYS, F.when(F.col("saldo_n") > 0, F.col("saldo_sum"))
                              .cast("long").alias("saldo_movimentacao"))
        return label_extract(groups, directory, dictionary)


def received_batches(movements: DataFrame) -> list[tuple[str, DataFrame]]:
    """Split declarations into one named batch per calendar year of ``declared_at``, oldest first.

    Files follow the time of receipt, so each batch reads only its own part of them. Rows without a time of
    receipt go with the first batch.
    """
    received = F.col("declared_at")
    first, last = movements.agg(F.min(received), F.max(received)).first()
    if last is None:
        return [("undated", movements)]
    batches = []
    for year in range(first.year, last.year + 1):
        start, end = (F.lit(dt.datetime(y, 1, 1).isoformat(" ")).cast(movements.schema["declared_at"].dataType) for y in (year, year + 1))
        inside = (received >= start) & (received < end)
        batches.append((str(year), movements.where(inside | received.isNull() if year == first.year else inside)))
    return batches


def incremental_extract_merge_job(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the rows of all movement files that the store lacks and return the extract.

    ``store_dir`` names a lasting store: called again with it after a stop or with new files, the job goes on
    where the store ends. Without it the job fills a new store.
    """
    directory, dictionary = load(spark, data_dir, "occupation_directory", "code_dictionary")
    store = ExtractStore(spark, store_dir or new_run_dir(spark, "extract_store"))
    store.take_in(table_path(data_dir, "job_movements"))
    for intake in store.open_intakes():
        store.merge_intake(intake)
    return store.extract(directory, dictionary)
