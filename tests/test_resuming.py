"""Jobs that go on where they stopped, releases, and the event study over many units."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from comparison import rows_of
from pyspark.sql import functions as F

from cohortscope.plans import flows, incremental
from cohortscope.plans.comparison import did_event_study
from cohortscope.plans.extract import movement_extract_job
from cohortscope.plans.releases import cohort_changes, save_cohorts
from cohortscope.schemas import COHORT_MEMBERSHIP
from cohortscope.sources import read_csv
from cohortscope.sources.folders import complete_subfolders
from cohortscope.sources.tables import read_release_table, write_release_table
from cohortscope.streaming import flows as streaming
from cohortscope.streaming.change_log import ChangeLog, keep_current


@pytest.fixture
def growing(spark, data_root):
    """A data folder whose movements arrive in two parts; returns it and a function that adds the second.

    The parts share times of receipt, and the second also holds earlier rows than the first and rows without a time.
    """
    source, folder = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="growing-")
    for name in os.listdir(source):
        if name != "job_movements.parquet":
            os.symlink(f"{source}/{name}", f"{folder}/{name}")
    movements, cut = spark.read.parquet(f"{source}/job_movements.parquet"), F.col("record_id") % 3 > 0
    day = F.date_trunc("day", "declared_at").cast("timestamp_ntz")
    movements = movements.withColumn("declared_at", F.when(cut | (F.col("record_id") % 2 > 0), day))
    movements.where(cut).write.parquet(f"{folder}/job_movements.parquet")
    return folder, lambda: movements.where(~cut).write.mode("append").parquet(f"{folder}/job_movements.parquet")


def test_incremental_merge_goes_on_after_a_stop_and_with_new_rows(spark, growing, monkeypatch):
    folder, add_rest = growing
    store, merge, calls = tempfile.mkdtemp(prefix="store-"), incremental.ExtractStore.merge, []

    def stopping(self, batch_id, batch):
        calls.append(batch_id)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return merge(self, batch_id, batch)

    monkeypatch.setattr(incremental.ExtractStore, "merge", stopping)
    with pytest.raises(RuntimeError):
        incremental.incremental_extract_merge_job(spark, folder, store)
    monkeypatch.undo()
    for grow in (lambda: None, add_rest, lambda: None):
        grow()
        got = incremental.incremental_extract_merge_job(spark, folder, store)
        assert rows_of(got.collect()) == rows_of(movement_extract_job(spark, folder).select(got.columns).collect())


def test_a_rewritten_file_is_refused(spark, growing):
    folder, _ = growing
    store = incremental.ExtractStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.take_in(f"{folder}/job_movements.parquet")
    (intake,) = store.open_intakes()
    path = spark.read.parquet(f"{store.root}/intakes/{intake}").first().path.removeprefix("file:")
    os.utime(path, (1, 1))
    with pytest.raises(ValueError, match="rewritten"):
        store.take_in(f"{folder}/job_movements.parquet")


def test_batches_push_their_range_to_the_scan(spark, data_root):
    from cohortscope.plans.inputs import load

    (movements,) = load(spark, f"{data_root}/sf0.001", "job_movements")
    plan = incremental.received_batches(movements)[1][1]._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(declared_at" in plan and "LessThan(declared_at" in plan


def test_streams_go_on_with_new_files(spark, growing):
    folder, add_rest = growing
    state = [tempfile.mkdtemp(prefix="state-") for _ in range(2)]
    for grow in (lambda: None, add_rest):
        grow()
        got = streaming.streaming_monthly_net_flows_job(spark, folder, state[0])
        assert rows_of(got.collect()) == rows_of(streaming.monthly_occupation_flows(spark.read.parquet(f"{folder}/job_movements.parquet")).collect())
        got = streaming.streaming_cohort_time_series_job(spark, folder, state[1])
        assert rows_of(got.select("date", "cat", "net_jobs").collect()) == rows_of(flows.series_from_dir(spark, folder).select("date", "cat", "net_jobs").collect())


def test_change_log_writes_changes_only_and_survives_stops(spark):
    """Counts by a key over small files, one a micro-batch; two runs stop after their rows are written."""
    root, folder = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="log-")
    log, expected, written = ChangeLog(spark, f"{folder}/out", ["k"], compact_after=3), {}, []

    def run():
        stream = spark.readStream.schema("k string, v long").option("maxFilesPerTrigger", 1).parquet(root)
        keep_current(stream.groupBy("k").agg(F.sum("v").alias("v")), log, f"{folder}/checkpoint")

    def stopping(changed, batch_id):
        ChangeLog.write(log, changed, batch_id)
        written.append(batch_id)
        if len(written) in (2, 5):
            raise RuntimeError("stopped")

    log.write = stopping
    for i in range(8):
        rows = [(None, 1), (f"k{i}", i)]
        spark.createDataFrame(rows, "k string, v long").coalesce(1).write.mode("append").parquet(root)
        expected |= {None: i + 1, f"k{i}": i}
        try:
            run()
        except Exception:
            assert dict(map(tuple, log.table().collect())) == expected
            run()
        assert dict(map(tuple, log.table().collect())) == expected
    sizes = [spark.read.parquet(f"{folder}/out/changes/{c}").count() for c in complete_subfolders(spark, f"{folder}/out/changes")]
    assert sizes == [2] * 10 and complete_subfolders(spark, f"{folder}/out/base")


def test_event_study_finds_a_planted_effect_and_no_other(spark):
    """Made-up panels of 60 families; the treated ones gain 5 a month from the start on in the first panel."""
    rng, months = np.random.default_rng(4), [dt.date(2022 + m // 12, m % 12 + 1, 1) for m in range(14)]
    low = []
    for effect in (5.0, 0.0, 0.0, 0.0):
        rows = [(f"{u % 3 + 1}{u:03d}", d, float(u + i + rng.normal() + effect * (u % 3 == 1 and i >= 7)))
                for u in range(60) for i, d in enumerate(months)]
        found = did_event_study(spark.createDataFrame(rows, "familia string, date date, net_jobs double"), start="2022-08-01").collect()
        assert len(found) == 12 and found[0].n_units == 60
        low += [r.p_value < 0.05 for r in found if r.rel_month < 0]
        assert all(abs(r.effect - effect) < 1.5 for r in found if r.rel_month >= 0)
    assert sum(low) <= 4  # 20 leads without an effect, those of one panel not independent


def test_release_tables_keep_every_value(spark):
    root = tempfile.mkdtemp(prefix="releases-")
    rows = [(' "quoted", ç\r\nnext line\n ', 0.1), ("", float("inf")), (None, None), ("\\", 1e-300)]
    write_release_table(spark.createDataFrame(rows, "task_name string, pct double"), root, "2025-01-01", "task_usage")
    assert sorted(map(repr, map(tuple, read_release_table(spark, root, "2025-01-01", "task_usage").collect()))) == sorted(map(repr, rows))


def test_cohort_changes(spark):
    rows = [("11-1", 5.0, 1.0, 0.0, float("inf"), 1, 0, 0, 0, "top_10"), (None, 2.0, 1.0, 1.0, 1.0, 1, 0, 0, 0, "top_10"),
            ("13-1", 1.0, 0.0, 0.0, None, 0, 1, 0, 0, "bottom_10")]
    before = spark.createDataFrame(rows[:2], COHORT_MEMBERSHIP)
    path = save_cohorts(before, tempfile.mkdtemp(prefix="saved-") + "/cohorts")
    assert ",inf," in "".join(r.value + "\n" for r in spark.read.text(path).collect())
    got = cohort_changes(read_csv(spark, path, COHORT_MEMBERSHIP), spark.createDataFrame(rows[1:], COHORT_MEMBERSHIP))
    assert rows_of(got.collect()) == rows_of([
        ("11-1", "top_10", "left", 5.0, None, float("inf"), None), (None, "top_10", "stayed", 2.0, 2.0, 1.0, 1.0),
        ("13-1", "bottom_10", "entered", None, 1.0, None, None)])
