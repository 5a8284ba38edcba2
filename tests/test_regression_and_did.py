"""Interaction regression with HC1 and two-way fixed-effects DiD against dense NumPy fits."""

import datetime as dt
import math

import numpy as np
import pytest

from pyspark.sql import functions as F

from cohortscope.operators import did
from cohortscope.operators.did import twfe_effects


def _hc1(x, y):
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    e = y - x @ beta
    bread = np.linalg.inv(x.T @ x)
    cov = bread @ (x.T * e ** 2) @ x @ bread * len(y) / (len(y) - x.shape[1])
    return beta, cov


def _dense_did(units, periods, y, d):
    ud = sorted(set(units))
    pdl = sorted(set(periods))[1:]
    x = np.column_stack([np.array([u == k for u in units], float) for k in ud]
                        + [np.array([p == k for p in periods], float) for k in pdl] + [d])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    e = y - x @ beta
    bread = np.linalg.pinv(x.T @ x)
    n, k = len(y), len(set(units)) + len(set(periods))
    cov = bread @ (x.T * e ** 2) @ x @ bread * n / (n - k)
    return beta[-1], math.sqrt(cov[-1, -1])


@pytest.mark.parametrize("drop", [0, 17])
def test_twfe_matches_dummy_regression(spark, drop):
    rng = np.random.default_rng(drop)
    cells = []
    for u in range(6):
        for p in range(20):
            if drop and rng.uniform() < drop / 100:
                continue
            treated = u < 2 and p >= 12
            y = 3 * u - 0.5 * p + 5.0 * treated + rng.normal()
            cells.append((f"u{u}", dt.date(2020, 1, 1) + dt.timedelta(days=31 * p), y, int(treated)))
    df = spark.createDataFrame(cells, "unit string, period date, y double, d int")
    got = twfe_effects(df, "unit", "period", "y", "d").first()
    effect, se = _dense_did([c[0] for c in cells], [c[1] for c in cells], np.array([c[2] for c in cells]),
                            np.array([c[3] for c in cells], float))
    assert got.effect == pytest.approx(effect, rel=1e-8) and got.std_err == pytest.approx(se, rel=1e-8)
    assert got.effect == pytest.approx(5.0, abs=0.8)
    assert got.n == len(cells) and got.n_units == 6


def test_twfe_collinear_treatment_gives_nulls(spark):
    cells = [(f"u{u}", p, float(u + p), int(p >= 3)) for u in range(3) for p in range(6)]
    df = spark.createDataFrame(cells, "unit string, period int, y double, d int")
    got = twfe_effects(df, "unit", "period", "y", "d").first()
    assert got.effect is None and got.std_err is None


def test_twfe_scenarios_share_one_system(spark):
    rng = np.random.default_rng(2)
    base = [(f"u{u}", p, u + 0.2 * p + rng.normal()) for u in range(4) for p in range(12)]
    rows = [(s, u, p, y, int(u == "u0" and p >= s)) for s in (4, 8) for u, p, y in base]
    df = spark.createDataFrame(rows, "s int, unit string, period int, y double, d int")
    got = {r.s: r.effect for r in twfe_effects(df, "unit", "period", "y", "d", ["s"]).collect()}
    for s in (4, 8):
        want, _ = _dense_did([r[0] for r in base], [r[1] for r in base], np.array([r[2] for r in base]),
                             np.array([r[4] for r in rows if r[0] == s], float))
        assert got[s] == pytest.approx(want, rel=1e-8)


def test_twfe_units_split_across_arrow_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        test_twfe_matches_dummy_regression(spark, 17)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_multi_regressor_twfe_matches_dense_regression(spark):
    from cohortscope.operators.did import twfe_multi_effects

    rng = np.random.default_rng(8)
    cells = []
    for u in range(5):
        for p in range(16):
            if rng.uniform() < 0.1:
                continue
            d1 = int(u == 0 and p >= 8)
            d2 = int(u == 0 and p == 7)
            y = u - 0.3 * p + 4.0 * d1 + 1.0 * d2 + rng.normal()
            cells.append((f"u{u}", p, y, d1, d2))
    df = spark.createDataFrame(cells, "unit string, period int, y double, d1 int, d2 int")
    got = twfe_multi_effects(df, "unit", "period", "y", ["d1", "d2"])
    units = sorted({c[0] for c in cells})
    periods = sorted({c[1] for c in cells})[1:]
    x = np.column_stack([np.array([c[0] == u for c in cells], float) for u in units]
                        + [np.array([c[1] == p for c in cells], float) for p in periods]
                        + [np.array([c[3] for c in cells], float), np.array([c[4] for c in cells], float)])
    yv = np.array([c[2] for c in cells])
    beta = np.linalg.lstsq(x, yv, rcond=None)[0]
    e = yv - x @ beta
    bread = np.linalg.inv(x.T @ x)
    cov = bread @ (x.T * e ** 2) @ x @ bread * len(yv) / (len(yv) - x.shape[1])
    for i, fit in enumerate(got):
        assert fit["effect"] == pytest.approx(beta[-2 + i], rel=1e-8)
        assert fit["std_err"] == pytest.approx(math.sqrt(cov[-2 + i, -2 + i]), rel=1e-8)


def test_effects_without_a_matrix_match_dense_regression(spark, monkeypatch):
    monkeypatch.setattr(did, "MATRIX_PERIODS", 1)
    test_twfe_matches_dummy_regression(spark, 17)
    test_twfe_scenarios_share_one_system(spark)
    test_multi_regressor_twfe_matches_dense_regression(spark)


def test_long_panel_finds_a_planted_effect(spark):
    """20,000 periods, units with gaps and with different spans; a dense matrix would take 3.2 GB."""
    periods = spark.range(20_000).select(F.col("id").cast("int").alias("period"))
    panel = periods.select("period", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("unit"))
    panel = panel.where("hash(unit, period) % 5 != 0 and (unit % 3 > 0 or period > 4000)")
    treated = (F.col("unit") < 4) & (F.col("period") >= 9000)
    noise = F.pmod(F.hash("period", "unit", F.lit(1)), F.lit(1000)) / 1000.0 - 0.5
    panel = panel.select("unit", "period", treated.cast("int").alias("d"), (2.5 * treated.cast("int") + F.col("unit") + F.sin("period") * 9 + noise).alias("y"))
    got = did.twfe_effects(panel, "unit", "period", "y", "d").first()
    assert got.n_periods == 20_000 and abs(got.effect - 2.5) < 4 * got.std_err < 0.04


def test_robustness_scenarios_and_family_treatment(spark):
    """Scenarios need six dates on either side; treated families are those whose code starts with 2."""
    from cohortscope.plans import comparison

    months = [dt.date(2022 + m // 12, m % 12 + 1, 1) for m in range(14)]
    series = spark.createDataFrame([(d, c, float(i * (c == "top_10") * (i > 7))) for i, d in enumerate(months) for c in ("top_10", "top_10_aug", "bottom_10")],
                                   "date date, cat string, net_jobs double")
    found = comparison.did_robustness(series).collect()
    assert {(r.treated_cat, r.start_date) for r in found} == {(c, d) for c in comparison.ROBUSTNESS_CATS for d in months[6:9]}
    for r in found:
        one = comparison.did_estimate(comparison.did_panel(series, (r.treated_cat,), str(r.start_date))).first()
        assert (r.effect is None) == (one.effect is None) and (one.effect is None or r.effect == pytest.approx(one.effect))
    start = dt.date.fromisoformat(comparison.DID_START)
    dates = [dt.date(start.year - 1, m, 1) for m in (1, 2, 3)] + [dt.date(start.year + 1, m, 1) for m in (1, 2, 3)]
    panel = [(f, d, float(n + i % 3 + (7 if f[0] == "2" and d >= start else 0))) for n, f in enumerate(("2101", "2202", "1201", "3202", "5112")) for i, d in enumerate(dates)]
    got = comparison.did_family_estimate(spark.createDataFrame(panel, "familia string, date date, net_jobs double")).first()
    assert got.effect == pytest.approx(7)


def test_event_study_of_an_empty_panel(spark):
    from cohortscope.plans.comparison import did_event_study

    rows = did_event_study(spark.createDataFrame([], "familia string, date date, net_jobs double")).collect()
    assert len(rows) == 12 and all(r.effect is None and r.n == 0 for r in rows)
