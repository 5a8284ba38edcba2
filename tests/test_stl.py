"""STL: the matrix operators against a direct loop implementation, and the decomposition laws."""

import numpy as np
import pytest

from cohortscope.operators.stl_kernel import stl


def _fit_at(y, span, xs, left, right):
    """Local linear tricube fit at xs from points left..right (1-based), written out directly."""
    n = len(y)
    h = max(xs - left, right - xs) + (max(span - n, 0) // 2)
    num = 0.0
    pts, wts = [], []
    for j in range(left, right + 1):
        r = abs(j - xs)
        if r > 0.999 * h:
            continue
        w = 1.0 if r <= 0.001 * h else (1 - (r / h) ** 3) ** 3
        pts.append(j)
        wts.append(w)
    wts = np.array(wts) / sum(wts)
    pts = np.array(pts, float)
    centre = (wts * pts).sum()
    spread = (wts * (pts - centre) ** 2).sum()
    if h > 0 and np.sqrt(spread) > 0.001 * (n - 1):
        wts = wts * (1 + (xs - centre) * (pts - centre) / spread)
    for w, j in zip(wts, pts):
        num += w * y[int(j) - 1]
    return num


def _smooth(y, span):
    n = len(y)
    if n < 2:
        return np.array(y, float)
    out = np.empty(n)
    for i in range(1, n + 1):
        if span >= n:
            left, right = 1, n
        else:
            left = min(max(1, i - (span + 1) // 2 + 1), n - span + 1)
            right = left + span - 1
        out[i - 1] = _fit_at(y, span, i, left, right)
    return out


def _direct_stl(y, period=12, ns=7, nt=23, nl=13, inner=5):
    n = len(y)
    trend = np.zeros(n)
    for _ in range(inner):
        detr = y - trend
        ext = np.zeros(n + 2 * period)
        for j in range(period):
            sub = detr[j::period]
            k = len(sub)
            sm = _smooth(sub, ns)
            before = _fit_at(sub, ns, 0.0, 1, min(ns, k))
            after = _fit_at(sub, ns, k + 1.0, max(1, k - ns + 1), k)
            vals = np.concatenate([[before], sm, [after]])
            ext[j + period * np.arange(k + 2)] = vals
        ma = np.convolve(ext, np.ones(period) / period, "valid")
        ma = np.convolve(ma, np.ones(period) / period, "valid")
        ma = np.convolve(ma, np.ones(3) / 3, "valid")
        low = _smooth(ma, nl)
        season = ext[period:period + n] - low
        trend = _smooth(y - season, nt)
    return season, trend


@pytest.mark.parametrize("n", [24, 31, 37, 50])
def test_operators_match_direct_loops(n):
    y = np.random.default_rng(n).normal(size=n).cumsum()
    s, t, r = stl(y)
    s2, t2 = _direct_stl(y)
    assert np.allclose(s, s2, atol=1e-10) and np.allclose(t, t2, atol=1e-10)
    assert np.allclose(s + t + r, y)


def test_line_plus_cycle_is_recovered():
    n = 37
    cycle = np.array([3, -1, 2, 0, -4, 1, 5, -2, -3, 1, 0, -2], float)
    y = 2 + 0.5 * np.arange(n) + np.tile(cycle, 4)[:n]
    s, t, r = stl(y)
    assert np.abs(r).max() < 1e-9
    assert np.allclose(t, 2 + 0.5 * np.arange(n)) and np.allclose(s, np.tile(cycle, 4)[:n])


def test_scaling_scales_every_part():
    y = np.random.default_rng(3).normal(size=40)
    s, t, r = stl(y)
    s3, t3, r3 = stl(3 * y)
    assert np.allclose(3 * s, s3) and np.allclose(3 * t, t3) and np.allclose(3 * r, r3)
