"""Wage effects, nowcasts, forecasts and synthetic controls against plain loops and dense algebra."""

import datetime as dt
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from cohortscope.operators import dynamics
from cohortscope.operators.simplex import mixing_weights
from cohortscope.plans import forecast, movements, occupations, series, synthetic_control

MOVEMENT = ("ano int, mes int, cbo_2002 string, id_municipio string, idade int, sexo string, grau_instrucao string, "
            "horas_contratuais double, saldo_movimentacao long, salario_mensal double")
SCORES = "cbo_2002 string, n_groups long, pct_total double, aug double, aut double"


def invented_hirings(n: int) -> list[tuple]:
    rng = np.random.default_rng(8)
    pick = lambda values: values[int(rng.integers(len(values)))]
    return [(int(rng.integers(2022, 2024)), int(rng.integers(1, 13)), pick(["1101", "1102", "1201", "2101", "2202", "3303"]), pick(["a", "b", "c", None]),
             pick([20, 30, 41, None]), pick(["1", "3"]), pick(["5", "7", None]), pick([40.0, 44.0, None]), 1, float(np.exp(rng.normal(7, 0.4))))
            for _ in range(n)]


def test_wage_effect_equals_dense_regression(spark):
    rows = invented_hirings(700)
    ignored = [(2023, 13, *rows[0][2:]), (*rows[0][:8], -1, 900.0), (*rows[0][:9], 9_999_999.0), (*rows[0][:9], None), (*rows[0][:9], float("nan")),
               (2023, 1, "none", *rows[0][3:]), (2023, 1, None, *rows[0][3:])]
    scores = [("1101", 2, 1.0, 0.3, 0.0), ("1102", 1, 2.5, 0.1, 0.0), ("1201", 1, 0.2, 0.9, 0.0), ("2101", 3, 1.7, 0.4, 0.0), ("2202", 1, 4.0, 0.2, 0.0),
              ("3303", 1, 3.0, 0.6, 0.0), ("none", 0, None, None, None)]
    found = occupations.exposure_wage_effect(spark.createDataFrame(rows + ignored, MOVEMENT), spark.createDataFrame(scores, SCORES)).toPandas().set_index("measure")
    table = pd.DataFrame(rows, columns=[c.split()[0] for c in MOVEMENT.split(", ")])
    table["date"] = table.ano * 100 + table.mes
    effects = np.column_stack([pd.get_dummies(table[c].astype(str)) for c in occupations.WORKER_AND_PLACE]).astype(float)
    clean = lambda v: v - effects @ np.linalg.lstsq(effects, v, rcond=None)[0]
    y, values = clean(np.log(table.salario_mensal)), {code: row for code, _, *row in scores}
    for i, measure in enumerate(("pct_total", "aug")):
        r = clean(table.cbo_2002.map(lambda c: values[c][i]) * (table.ano >= 2023))
        effect = r @ y / (r @ r)
        sums = (r * (y - effect * r)).groupby(table.cbo_2002.str[:2]).sum()
        error = np.sqrt(len(sums) / (len(sums) - 1) * (sums**2).sum()) / (r @ r)
        assert found.loc[measure, "effect"] == pytest.approx(effect, abs=1e-5 * error)
        assert found.loc[measure, "std_err"] == pytest.approx(error, rel=1e-5)
    assert set(found.n) == {700} and set(found.n_clusters) == {5} and np.isnan(found.loc["aut", "effect"])
    nothing = occupations.exposure_wage_effect(spark.createDataFrame([], MOVEMENT), spark.createDataFrame(scores, SCORES)).collect()
    assert [(r.measure, r.effect, r.n) for r in nothing] == [("pct_total", None, 0), ("aug", None, 0), ("aut", None, 0)]


def test_nowcast_equals_plain_loops_and_ignores_later_declarations(spark):
    rng = np.random.default_rng(4)
    rows = []
    for _ in range(900):
        month, delay = int(rng.integers(0, 10)), int(min(rng.geometric(0.5) - 1, 6)) - int(rng.random() < 0.05)
        at = 2023 * 12 + month + delay
        declared = None if rng.random() < 0.02 else dt.datetime(at // 12, at % 12 + 1, int(rng.integers(1, 28)), 5)
        rows.append((2023, month + 1, str(rng.choice(["1", "2", "3"])), int(rng.choice([-1, 1])), declared))
    codes = {"1": ["a"], "2": ["a", "b"]}
    pairs = spark.createDataFrame([(c, k) for c, kinds in codes.items() for k in kinds], "cbo_2002 string, cat string")
    schema, as_of = "ano int, mes int, cbo_2002 string, saldo_movimentacao long, declared_at timestamp_ntz", dt.date(2023, 9, 1)
    run = lambda data: {(r.cat, r.date.month): tuple(r)[2:] for r in movements.cohort_series_nowcast(spark.createDataFrame(data, schema), pairs, as_of).collect()}

    counts, latest = Counter(), Counter()
    for _, month, code, way, declared in rows:
        for cat in codes.get(code, []):
            latest[cat, month] += way
            if month < 9 and declared and declared < dt.datetime(2023, 9, 1):
                counts[cat, way, month, max(0, declared.year * 12 + declared.month - 2023 * 12 - month)] += 1
    upto = lambda cat, way, month, delay: sum(counts[cat, way, month, d] for d in range(delay + 1))
    want = {}
    for cat, month in {(c, m) for c, _, m, _ in counts}:
        values = []
        for way in (1, -1):
            expected = upto(cat, way, month, 8 - month)
            values.append(expected)
            for d in range(8 - month, 9):
                older = [m for m in range(1, 9) if 8 - m > d]
                below = sum(upto(cat, way, m, d) for m in older)
                expected *= sum(upto(cat, way, m, d + 1) for m in older) / below if below else 1
            values.append(expected)
        want[cat, month] = (values[0], values[2], values[1], values[3], values[1] - values[3], latest[cat, month])
    found = run(rows)
    assert found.keys() == want.keys() and len(want) == 16
    assert all(found[k] == pytest.approx(want[k]) for k in want)
    later = run(rows + [(2023, m, "1", 1, dt.datetime(2023, 9, 1)) for m in range(1, 9)])
    assert all(later[k][:5] == pytest.approx(found[k][:5]) for k in found) and later["a", 3][5] == found["a", 3][5] + 1


def test_forecast_equals_a_plain_recursion(spark, data_root):
    chain = series.cohort_chain(spark, f"{data_root}/sf0.001")
    found = forecast.cohort_forecast(chain, 15).toPandas().sort_values("date")
    rows = chain.panel.toPandas().sort_values("date")
    fits = dynamics.autoregression(chain.panel.checkpoint(), "cat", series.RESIDUAL).toPandas()
    lines, profile = chain.lines.toPandas().set_index("cat"), chain.profile.toPandas().set_index(["cat", "month"]).seasonal
    assert set(found.cat) == set(rows.cat) and len(found) == 15 * found.cat.nunique()
    for cat, got in found.groupby("cat"):
        own, fit = rows[rows.cat == cat], fits[fits.cat == cat].sort_values(["aic", "p"]).iloc[0]
        months = pd.date_range(own.date.min(), own.date.max(), freq="MS")
        y = list(own.set_index(pd.to_datetime(own.date))[series.RESIDUAL].astype(float).reindex(months).fillna(0))
        scale, last, q = own.net_jobs_dS_dT.std(), own.iloc[-1], [1.0]
        for h, r in enumerate(got.itertuples()):
            y.append(fit.const + sum(c * y[-i - 1] for i, c in enumerate(fit.coefs)))
            t = last.t + (r.date - last.date).days / 30
            value = profile[cat, r.date.month] + lines.intercept[cat] + lines.slope[cat] * t + scale * y[-1]
            half = 1.959964 * scale * np.sqrt(fit.sigma2 * sum(v * v for v in q))
            assert (r.forecast, r.lower, r.upper) == pytest.approx((value, value - half, value + half), rel=1e-7, abs=1e-7)
            q.append(sum(c * q[-i - 1] for i, c in enumerate(fit.coefs) if i < len(q)))


@pytest.mark.parametrize("seed", range(12))
def test_mixing_weights_are_optimal(seed):
    """No weight in use can be moved to any other part with a gain."""
    rng = np.random.default_rng(seed)
    n, parts = int(rng.integers(1, 40)), None
    parts = rng.normal(size=(int(rng.integers(2, 40)), n))
    if n > 3:
        parts[:, 1] = parts[:, 0]  # equal parts share their weight
    target = parts[:, : n // 2 + 1].mean(axis=1) + rng.normal(size=len(parts)) * 0.3
    weights = mixing_weights(target, parts, 0.1)
    slope = parts.T @ (parts @ weights - target) + 0.1 * weights
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert slope[weights > 0].max() <= slope.min() + 1e-8


def test_synthetic_control_finds_a_planted_effect(spark):
    """Unit 00 moves like donor 20, at half its size, until 2023 and loses 50 jobs a month from then on."""
    rng = np.random.default_rng(2)
    months = [(y, m) for y in (2021, 2022, 2023) for m in range(1, 13)]
    moved = {f"{u:02}": rng.integers(-40, 40, 36) * 2 for u in range(30)}
    moved["00"] = moved["20"] // 2 - 50 * (np.arange(36) >= 24)
    rows = [(y, m, unit + "01", int(v)) for unit, values in moved.items() for (y, m), v in zip(months, values) if v]
    rows += [(2022, m, "9901", 5) for m in range(1, 13)] + [(2022, 1, "7701", 0), (2022, 1, None, 3), (2022, 13, "0001", 9999)]
    facts = spark.createDataFrame(rows, "ano int, mes int, cbo_2002 string, saldo_movimentacao long")
    scores = spark.createDataFrame([(u + "01", 1, 0.0, 1.0 if int(u) < 11 else 0.5, 0.0) for u in moved] + [("7701", 1, 0.0, 2.0, 0.0)], SCORES)
    found = synthetic_control.synthetic_control_effects(facts, scores).toPandas().set_index("unit")
    assert set(found.index) == set(moved) and set(found.index[found.exposed == 1]) == {f"{u:02}" for u in range(10)}
    assert found.effect["00"] == pytest.approx(-50, abs=1) and found.p_value["00"] == pytest.approx(1 / 21)
    ratio = found.fit_after / found.fit_before
    for unit in ("03", "25"):
        against = ratio[(found.exposed == 0) | (found.index == unit)]
        assert found.p_value[unit] == pytest.approx((against >= ratio[unit]).mean())
    few = synthetic_control.synthetic_control_effects(facts.where("cbo_2002 < '05'"), scores).collect()
    assert len(few) == 5 and all(r.exposed == 1 and r.effect is None and r.p_value is None for r in few)
    assert synthetic_control.synthetic_control_effects(facts.limit(0), scores).count() == 0
