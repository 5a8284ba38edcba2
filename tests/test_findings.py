"""Published tables, wages and vintages behind the cohort series, and comparisons over all cohorts and groups."""

import datetime as dt
import math
import tempfile

import numpy as np
import pandas as pd
import pytest

from cohortscope.plans import comparison, exposure, flows, movements, refresh, series
from cohortscope.plans.inputs import load
from cohortscope.sources.published import publish, published_table


def test_readers_find_the_newest_complete_table(spark):
    folder = tempfile.mkdtemp(prefix="published-")
    publish(spark.range(3), "numbers", folder)
    publish(spark.range(5), "numbers", folder)
    assert published_table(spark, "numbers", folder).count() == 5
    with pytest.raises(Exception):
        publish(spark.range(9).selectExpr("if(id = 8, raise_error('made to fail'), id) as id"), "numbers", folder)
    assert published_table(spark, "numbers", folder).count() == 5


def test_refresh_reports_every_column(spark, data_root):
    rows = {(r.table_name, r.column_name): r for r in refresh.published_tables_refresh_job(spark, f"{data_root}/sf0.001").collect()}
    series = flows.series_from_dir(spark, f"{data_root}/sf0.001").toPandas()
    assert {t for t, _ in rows} == set(refresh.RESULT_TABLES)
    found = rows["cohort_time_series", "net_jobs"]
    assert (found.n_rows, found.n_nulls, found.total) == (len(series), 0, series.net_jobs.sum())
    assert rows["cohort_time_series", "cat"].total is None


def test_median_wages_by_hand(spark):
    rows = [("1", 1, 1, 5.0), ("1", 1, 1, 5.0), ("1", 1, 1, 9.0), ("1", 1, 1, 11.0), ("1", 1, -1, None), ("1", 1, -1, float("nan")),
            ("1", 1, 0, 1.0), ("1", 13, 1, 1.0), ("1", None, 1, 1.0), ("2", 1, 1, 1.0), (None, 1, 1, 1.0), ("1", 2, -1, 3.0), ("1", 2, None, 4.0)]
    facts = spark.createDataFrame([(2024, m, c, s, w) for c, m, s, w in rows], "ano int, mes int, cbo_2002 string, saldo_movimentacao long, salario_mensal double")
    codes = spark.createDataFrame([("1", "a"), ("1", "b")], "cbo_2002 string, cat string")
    found = {(r.date.month, r.cat): tuple(r)[2:] for r in movements.cohort_hiring_and_wages(facts, codes).collect()}
    assert found == {(m, c): v for c in "ab" for m, v in {1: (4, 2, 7.0, None), 2: (0, 1, None, 3.0)}.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_vintages_equal_series_of_rows_received_by_then(spark, data_root, scale):
    data = f"{data_root}/{scale}"
    found = movements.cohort_series_vintages_job(spark, data).toPandas()
    facts, directory, dictionary, crosswalk = load(spark, data, "job_movements", "occupation_directory", "code_dictionary", "occupation_crosswalk")
    cohorts = exposure.cohorts_from_dir(spark, data).checkpoint()
    vintages = sorted(found.vintage.unique())
    for vintage in (vintages[len(vintages) // 2], vintages[-1]):
        known = facts.where(f"declared_at < timestamp_ntz'{vintage}'")
        rows = flows.cohort_time_series(flows.monthly_net_flows(flows.movement_extract(known, directory, dictionary), directory), crosswalk, cohorts)
        assert {tuple(r) for r in rows.collect()} == set(found[found.vintage == vintage][["date", "cat", "net_jobs"]].itertuples(index=False, name=None))
    totals = found.sort_values("vintage").groupby(["date", "cat"]).agg(first=("net_jobs", "first"), last=("net_jobs", "last"), moved=("revision", "sum"))
    assert (totals["first"] + totals.moved == totals["last"]).all()


def test_comparison_by_cohort_size_holds_the_usual_one(spark, data_root):
    data = f"{data_root}/sf0.001"
    by_k = comparison.cohort_trend_comparison_by_k_job(spark, data, (5, 10)).toPandas()
    usual = comparison.cohort_trend_comparison_job(spark, data).toPandas().sort_values(["cat", "t"])
    ten = by_k[by_k.k == 10].drop(columns="k").sort_values(["cat", "t"])
    assert len(usual) and list(ten.cat) == list(usual.cat)
    np.testing.assert_allclose(ten.drop(columns="cat").to_numpy(float), usual.drop(columns="cat").to_numpy(float), rtol=1e-8)


def test_intensity_equals_dense_fit_with_clustered_errors(spark):
    random = np.random.default_rng(3)
    groups = pd.DataFrame({"minor_group": list("abcdef"), "pct_total": random.random(6), "aug": random.random(6), "aut": 0.0})
    dates = [dt.date(2022 + m // 12, m % 12 + 1, 1) for m in range(6, 18)]
    rows = [(g, d, int(random.integers(-50, 50))) for g in groups.minor_group for d in dates if random.random() < 0.8]
    table = pd.DataFrame(rows, columns=["minor_group", "date", "net_jobs"])
    found = comparison.did_exposure_intensity(spark.createDataFrame(table), spark.createDataFrame(groups)).toPandas().set_index("measure")
    effects = np.column_stack([pd.get_dummies(table.minor_group), pd.get_dummies(table.date)]).astype(float)
    dose = table.minor_group.map(groups.set_index("minor_group").aug) * (table.date >= dt.date(2023, 1, 1))
    clean = lambda v: v - effects @ np.linalg.lstsq(effects, v, rcond=None)[0]
    r, y = clean(dose.to_numpy(float)), clean(table.net_jobs.to_numpy(float))
    effect, n, k = r @ y / (r @ r), len(table), 6 + table.date.nunique()
    scores = pd.Series(r * (y - effect * r)).groupby(table.minor_group).sum()
    error = np.sqrt(6 / 5 * (n - 1) / (n - k) * (scores**2).sum()) / (r @ r)
    assert (found.loc["aug", "effect"], found.loc["aug", "std_err"]) == (pytest.approx(effect), pytest.approx(error))
    assert np.isnan(found.loc["aut", "effect"])


def test_totals_are_the_same_for_any_order_of_rows(spark):
    from cohortscope.plans.exposure import group_totals

    rng = np.random.default_rng(6)
    rows = [(f"g{i % 3}", float(p), float(p * 0.3), float(p / 7)) for i, p in enumerate(rng.exponential(0.1, 900))]
    rows += [("inf", float("inf"), 1.0, 0.0), ("inf", 1.0, None, 0.0), ("none", None, None, None)]
    found = set()
    for seed in range(4):
        order = np.random.default_rng(seed).permutation(len(rows))
        tasks = spark.createDataFrame([rows[i] for i in order], "minor_group string, pct_total double, aug double, aut double")
        found.add(tuple(sorted(map(str, group_totals(tasks.repartition(seed + 1)).collect()))))
    assert len(found) == 1
    totals = {r.minor_group: r.pct_total for r in group_totals(tasks).collect()}
    assert totals["inf"] == float("inf") and totals["none"] == 0.0
    assert abs(totals["g0"] - math.fsum(r[1] for r in rows if r[0] == "g0")) < 1e-14


def test_minor_groups_are_ranked_by_their_drift(spark, data_root):
    """Slopes against a plain fit of each group's adjusted series; rank 1 is the steepest rise."""
    folder = f"{data_root}/sf0.001"
    values = {}
    for r in series.minor_group_chain(spark, folder).panel.collect():
        if r.net_jobs_dS is not None and r.t is not None:
            values.setdefault(r.minor_group, []).append((r.t, r.net_jobs_dS))
    got = {r.minor_group: r for r in series.minor_group_trend_ranking_job(spark, folder).collect()}
    slopes = {g: np.polyfit(*zip(*v), 1)[0] for g, v in values.items() if len(v) > 2}
    assert len(slopes) > 5 and all(got[g].slope == pytest.approx(s, rel=1e-6, abs=1e-9) for g, s in slopes.items())
    ranked = sorted(slopes, key=lambda g: got[g].rank_slope_desc)
    assert all(slopes[a] >= slopes[b] - 1e-9 for a, b in zip(ranked, ranked[1:])) and got[ranked[0]].rank_slope_desc == 1
