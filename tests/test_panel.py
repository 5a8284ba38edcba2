import datetime as dt

import pytest

from cohortscope.operators.panel import interpolate_linear, linear_trend, regularize_monthly, zscore


def d(m):
    return dt.date(2020 + (m - 1) // 12, (m - 1) % 12 + 1, 1)


def test_regularize_and_interpolate(spark):
    panel = spark.createDataFrame([("a", d(2), 10), ("a", d(5), 40), ("a", d(1), None), ("b", d(3), 7)],
                                  "k string, date date, v long")
    grid = regularize_monthly(panel, "k", "v")
    assert sorted((r.k, r.date) for r in grid.collect()) == [("a", d(m)) for m in range(1, 6)] + [("b", d(3))]
    extended = grid.unionByName(spark.createDataFrame([("a", d(6), None)], "k string, date date, v long"))
    filled = {(r.k, r.date): r.value for r in interpolate_linear(extended, "k", "v", "value").collect()}
    assert [filled[("a", d(m))] for m in range(1, 7)] == [None, 10.0, 20.0, 30.0, 40.0, 40.0]
    assert filled[("b", d(3))] == 7.0


def test_zscore_examples(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("c", 5.0), ("c", 5.0), ("s", 1.0),
                                ("n", None), ("n", 2.0), ("n", 4.0)], "k string, v double")
    got = {}
    for r in zscore(df, "k", "v", "z").collect():
        got.setdefault(r.k, []).append(r.z)
    assert sorted(got["a"]) == pytest.approx([-1.0, 0.0, 1.0])
    assert got["c"] == [None, None] and got["s"] == [None]
    assert sorted(z for z in got["n"] if z is not None) == pytest.approx([-0.7071067811865476, 0.7071067811865476])


def test_linear_trend_and_r2(spark):
    df = spark.createDataFrame([("a", 0.0, 1.0), ("a", 1.0, 3.0), ("a", 2.0, 5.0), ("b", 0.0, 1.0),
                                ("c", 0.0, 2.0), ("c", 1.0, 2.0), ("c", 2.0, 2.0)], "k string, t double, y double")
    lines = {r.k: r for r in linear_trend(df, "k", "y").collect()}
    assert lines["a"].intercept == pytest.approx(1.0) and lines["a"].slope == pytest.approx(2.0)
    assert lines["a"].r2 == pytest.approx(1.0)
    assert lines["b"].n == 1 and lines["b"].slope is None
    assert lines["c"].slope == pytest.approx(0.0) and lines["c"].r2 is None


def _interpolate_reference(values):
    """Straight-line fill by position; trailing gaps repeat the last value, leading stay empty."""
    known = [i for i, v in enumerate(values) if v is not None]
    out = []
    for i, v in enumerate(values):
        if v is not None:
            out.append(float(v))
            continue
        before = [j for j in known if j < i]
        after = [j for j in known if j > i]
        if not before:
            out.append(None)
        elif not after:
            out.append(float(values[before[-1]]))
        else:
            a, b = before[-1], after[0]
            out.append(values[a] + (values[b] - values[a]) * (i - a) / (b - a))
    return out


def test_interpolation_matches_reference_on_random_gaps(spark):
    import random

    rng = random.Random(5)
    rows, expected = [], {}
    for s in range(12):
        n = rng.randint(1, 30)
        values = [rng.choice([None, rng.randint(-50, 50)]) for _ in range(n)]
        for i, v in enumerate(values):
            rows.append((f"s{s}", d(i + 1), v))
        expected[f"s{s}"] = _interpolate_reference(values)
    got = {}
    for r in interpolate_linear(spark.createDataFrame(rows, "k string, date date, v long"), "k", "v", "value").collect():
        got.setdefault(r.k, {})[r.date] = r.value
    for k, want in expected.items():
        series = [got[k][d(i + 1)] for i in range(len(want))]
        assert [x is None for x in series] == [x is None for x in want]
        assert all(a == pytest.approx(b) for a, b in zip(series, want) if b is not None)


def test_zscore_invariant_to_shift_and_positive_scale(spark):
    rows = [("a", float(v)) for v in (3, 7, 1, 9, 4)]
    moved = [("a", 2.5 * v - 11.0) for _, v in rows]
    z1 = [r.z for r in zscore(spark.createDataFrame(rows, "k string, v double"), "k", "v", "z").collect()]
    z2 = [r.z for r in zscore(spark.createDataFrame(moved, "k string, v double"), "k", "v", "z").collect()]
    assert sorted(z1) == pytest.approx(sorted(z2))


def test_series_on_their_line_have_no_scores(spark):
    from cohortscope.operators.panel import detrend, linear_trend
    rows = []
    for i, (slope, scale) in enumerate([(0.1, 1.0), (-3.7, 1e6), (1 / 3, 1e-6), (0.0, 5.0)]):
        rows += [(f"line{i}", t, scale * (0.3 + slope * t)) for t in (1, 2, 3)] + [(f"two{i}", t, scale * (0.3 + slope * t)) for t in (4, 9)]
        rows += [(f"bent{i}", t, scale * (0.3 + slope * t + 1e-6 * (t == 2))) for t in (1, 2, 3)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    out = zscore(detrend(df, linear_trend(df, "k", "v"), "k", "v", "r"), "k", "r", "z", source="v").collect()
    assert all((r.z is None) != r.k.startswith("bent") for r in out)
