"""Hand-built inputs with odd rows for exposure, flows, validation, incremental merge and streaming.

All rows here are made up for the tests.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortscope import schemas
from cohortscope.plans.exposure import cohort_membership, group_exposure, task_exposure
from cohortscope.plans.extract import movement_extract
from cohortscope.plans.flows import cohort_time_series, monthly_net_flows
from cohortscope.plans.incremental import ExtractStore, incremental_extract_merge_job
from cohortscope.plans.quality import deduplicate_records, movement_validation
from cohortscope.streaming.change_log import ChangeLog, keep_current
from cohortscope.streaming.flows import cohort_series_updates, monthly_occupation_flows


def _df(spark, rows, schema):
    names = [f.name for f in schema.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture()
def task_tables(spark):
    statements = _df(spark, [
        {"onet_soc_code": "11-1011.00", "title": "Planner", "task": " Draft Plans ", "task_id": 1},
        {"onet_soc_code": "13-2011.00", "title": "Auditor", "task": "draft plans", "task_id": 2},
        {"onet_soc_code": "33-1011.00", "title": "Guard", "task": "patrol", "task_id": 3},
        {"onet_soc_code": "43-3031.00", "title": "Clerk", "task": "check books", "task_id": 4},
        {"onet_soc_code": "53-7011.00", "title": "Loader", "task": "lift", "task_id": 5},
    ], schemas.TASK_STATEMENTS)
    soc = _df(spark, [{"minor_group": m, "soc_title": f"T{m}"} for m in ("11-1000", "13-2000", "33-1000 ",
                                                                         "43-3000", "53-7000")]
              + [{"major_group": "11-0000", "soc_title": "top"}], schemas.SOC_STRUCTURE)
    usage = _df(spark, [{"task_name": "draft plans", "pct": 10.0}, {"task_name": "patrol", "pct": 10.0},
                        {"task_name": "check books", "pct": 20.0}], schemas.TASK_USAGE)
    modes = _df(spark, [
        {"task_name": "draft plans", "feedback_loop": 0.1, "directive": 0.3, "task_iteration": 0.2,
         "validation": 0.1, "learning": 0.3},
        {"task_name": "check books", "feedback_loop": 0.0, "directive": 0.0, "task_iteration": 0.0,
         "validation": 0.25, "learning": 0.25}], schemas.TASK_MODES)
    return statements, soc, usage, modes


def test_worked_exposure_example(task_tables):
    groups = {r.minor_group: r for r in group_exposure(task_exposure(*task_tables), k=1).collect()}
    assert set(groups) == {"11-1", "13-2", "33-1", "43-3"}
    g = groups["11-1"]
    assert (g.pct_total, g.aug, g.aut) == pytest.approx((12.5, 5.0, 6.0))
    assert g.aug_aut_ratio == pytest.approx(0.8333333333)
    assert (g.top_10, g.bottom_10, g.top_10_aut, g.top_10_aug) == (0, 1, 1, 0)
    assert groups["33-1"].aug_aut_ratio is None and groups["33-1"].aug == 0.0
    assert groups["43-3"].aug_aut_ratio == float("inf")
    assert (groups["43-3"].top_10, groups["43-3"].top_10_aug) == (1, 1)
    cats = sorted((r.minor_group, r.cat) for r in cohort_membership(group_exposure(task_exposure(*task_tables), k=1))
                  .collect())
    assert cats == [("11-1", "bottom_10"), ("11-1", "top_10_aut"), ("43-3", "top_10"), ("43-3", "top_10_aug")]


def _movement(i, ano, mes, cbo, saldo, declared, **extra):
    row = {"record_id": i, "ano": ano, "mes": mes, "cbo_2002": cbo, "saldo_movimentacao": saldo,
           "declared_at": declared, "id_uf": "11", "id_municipio": "1100001", "indicador_fora_prazo": 0,
           "categoria": "1", "grau_instrucao": "1", "tipo_estabelecimento": "1", "tipo_movimentacao": "1"}
    row.update(extra)
    return row


@pytest.fixture()
def movement_tables(spark):
    t0 = dt.datetime(2021, 1, 5)
    movements = _df(spark, [
        _movement(1, 2021, 1, "111111", 7, t0),
        _movement(2, 2021, 1, "222222", 5, t0),
        _movement(3, 2021, 13, "111111", 1, t0),
        _movement(4, 2021, 2, "111111", None, t0),
        _movement(5, 2021, 2, "999999", 1, t0),
        _movement(6, 2021, 2, None, -1, t0),
        _movement(7, 2021, 3, "111111", 1, t0, tipo_movimentacao="2"),
        _movement(7, 2021, 3, "111111", 1, t0, tipo_movimentacao="2"),
    ], schemas.JOB_MOVEMENTS)
    directory = _df(spark, [
        {"cbo_2002": "111111", "descricao_subgrupo_principal": " Técnicos ", "descricao_grande_grupo": "G1"},
        {"cbo_2002": "111111", "descricao_subgrupo_principal": " Técnicos ", "descricao_grande_grupo": "G1"},
        {"cbo_2002": "222222", "descricao_subgrupo_principal": "Tecnicos", "descricao_grande_grupo": "G1"},
    ], schemas.OCCUPATION_DIRECTORY)
    dictionary = _df(spark, [
        {"id_tabela": "microdados_movimentacao", "nome_coluna": "tipo_movimentacao", "chave": "2", "valor": "a"},
        {"id_tabela": "microdados_movimentacao", "nome_coluna": "tipo_movimentacao", "chave": "2", "valor": "b"},
        {"id_tabela": "other", "nome_coluna": "tipo_movimentacao", "chave": "1", "valor": "decoy"},
    ], schemas.CODE_DICTIONARY)
    crosswalk = _df(spark, [{"cbo_subgroup": "Técnicos", "onet_code": "11-1"},
                            {"cbo_subgroup": "Tecnicos", "onet_code": "13-2"},
                            {"cbo_subgroup": "TECNICOS", "onet_code": "11-1"}], schemas.OCCUPATION_CROSSWALK)
    return movements, directory, dictionary, crosswalk


def test_flows_keep_equal_clean_keys_and_fan_out(spark, movement_tables, task_tables):
    movements, directory, dictionary, crosswalk = movement_tables
    ex = movement_extract(movements, directory, dictionary)
    flow_rows = monthly_net_flows(ex, directory).collect()
    jan = sorted(r.net_jobs for r in flow_rows if r.month == 1)
    assert jan == [5, 7] and {r.cbo_subgroup for r in flow_rows if r.month == 1} == {"Tecnicos"}
    assert [r.net_jobs for r in flow_rows if r.month == 3] == [4]
    cohorts = spark.createDataFrame([("11-1", "top_10"), ("13-2", "top_10")], "minor_group string, cat string")
    series = {(r.date, r.cat): r.net_jobs
              for r in cohort_time_series(monthly_net_flows(ex, directory), crosswalk, cohorts).collect()}
    # Both January flows clean to 'Tecnicos', which two crosswalk rows map to cohort top_10: 2 x 12.
    assert series[(dt.date(2021, 1, 1), "top_10")] == 24
    assert dt.date(2021, 13 - 12, 1) not in {d for d, _ in series if d.month == 13}


def test_validation_reasons_and_clean_rows(spark, movement_tables):
    movements, directory, _, _ = movement_tables
    quarantine, clean = movement_validation(movements, directory)
    got = sorted((r.record_id, r.reason) for r in quarantine.collect())
    assert got == [(1, "bad_balance"), (2, "bad_balance"), (3, "bad_month"), (4, "bad_balance"),
                   (5, "unknown_occupation"), (6, "no_occupation"), (7, "repeat")]
    assert [(r.record_id, r.copies) for r in clean.collect()] == [(7, 2)]


def test_records_are_sorted_after_they_are_dealt_out(spark):
    """Copies may differ, and rows without an id are copies of each other. Record 9 has most of the second table's rows."""
    rows = [(1, "a", 1.0), (2, "b", None), (2, "c", 2.0), (2, "c", 2.0), (None, "d", 3.0), (None, None, 4.0), (0, "e", 5.0), (3, None, None)]
    many = [(i, "f", 0.5) for i in range(10, 3000)] + [(9, "g", 1.5)] * 4000
    for table, copies in ((rows, {1: 1, 2: 3, None: 2, 0: 1, 3: 1}), (many, {9: 4000} | dict.fromkeys(range(10, 3000), 1)), ([], {})):
        found = deduplicate_records(spark.createDataFrame(table, "record_id long, code string, pay double"))
        got = found.collect()
        assert found.columns == ["record_id", "code", "pay", "copies"] and len(got) == len(copies)
        assert {r.record_id: r.copies for r in got} == copies and {tuple(r)[:3] for r in got} <= set(table)
        before_exchange = found._jdf.queryExecution().executedPlan().toString().split("REPARTITION_BY_COL")[1].split("SortAggregate")[0]
        assert "Sort" not in before_exchange


def test_incremental_store_replay_and_failure(spark, movement_tables):
    movements, directory, dictionary, _ = movement_tables
    store = ExtractStore(spark, tempfile.mkdtemp(prefix="store-"))
    first, second = movements.where(F.col("record_id") <= 4), movements.where(F.col("record_id") > 4)
    assert store.merge("b1", first)
    before = sorted(map(str, store.current().collect()))
    with pytest.raises(Exception):
        store.merge("bad", first.withColumn("saldo_movimentacao", F.expr("assert_true(false)")))
    assert sorted(map(str, store.current().collect())) == before
    assert store.merge("b2", second) and not store.merge("b2", second)
    want = sorted(map(str, movement_extract(movements, directory, dictionary).collect()))
    assert sorted(map(str, store.extract(directory, dictionary).collect())) == want


def test_incremental_job_reads_declarations_once(spark, movement_tables, monkeypatch):
    """Rows received in three years and at unknown times, every row twice: each batch reads the folder of its own year."""
    movements, directory, dictionary, _ = movement_tables
    folder, plans, merge = tempfile.mkdtemp(prefix="declared-"), [], ExtractStore.merge
    received = F.when(F.col("record_id") % 4 > 0, F.make_timestamp_ntz(F.col("record_id") % 4 + 2020, *map(F.lit, (12, 31, 23, 59, 59))))
    movements = movements.withColumn("declared_at", received)
    movements = movements.union(movements)
    for name, table in (("job_movements", movements), ("occupation_directory", directory), ("code_dictionary", dictionary)):
        table.write.parquet(f"{folder}/{name}.parquet")

    def watched(self, batch_id, batch):
        plans.append(batch._jdf.queryExecution().executedPlan().toString())
        return merge(self, batch_id, batch)

    monkeypatch.setattr(ExtractStore, "merge", watched)
    got = sorted(map(str, incremental_extract_merge_job(spark, folder).collect()))
    assert got == sorted(map(str, movement_extract(movements, directory, dictionary).collect()))
    assert len(plans) == 4 and not any("job_movements" in p for p in plans)
    assert all("PartitionFilters: [" in p and "declared_at" in p.split("PartitionFilters: [")[1].split("]")[0] for p in plans)


def test_streaming_restart_matches_batch(spark, movement_tables, task_tables):
    movements, directory, dictionary, crosswalk = movement_tables
    folder = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(folder, "in")
    log, ckpt = ChangeLog(spark, os.path.join(folder, "out"), ["ano", "mes", "cbo_2002"]), os.path.join(folder, "ckpt")
    movements.where(F.col("record_id") <= 3).write.parquet(os.path.join(src, "part1"))
    stream = lambda: spark.readStream.schema(schemas.JOB_MOVEMENTS).option("recursiveFileLookup", "true").parquet(src)
    keep_current(monthly_occupation_flows(stream()), log, ckpt)
    movements.where(F.col("record_id") > 3).write.parquet(os.path.join(src, "part2"))
    keep_current(monthly_occupation_flows(stream()), log, ckpt)
    got = sorted(map(str, log.table().collect()))
    assert got == sorted(map(str, monthly_occupation_flows(movements).collect()))
    cohorts = spark.createDataFrame([("11-1", "top_10"), ("13-2", "bottom_10")], "minor_group string, cat string")
    log2, ckpt2 = ChangeLog(spark, os.path.join(folder, "out2"), ["date", "cat"]), os.path.join(folder, "ckpt2")
    keep_current(cohort_series_updates(stream(), directory, dictionary, crosswalk, cohorts), log2, ckpt2)
    batch = cohort_time_series(monthly_net_flows(movement_extract(movements, directory, dictionary), directory),
                               crosswalk, cohorts)
    assert sorted(map(str, log2.table().collect())) == sorted(map(str, batch.collect()))
