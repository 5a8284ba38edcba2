"""Seasonal-trend decomposition by LOESS (Cleveland, Cleveland, McRae and Terpenning, 1990).

Without robustness weights every STL pass is linear in the data, so for a series length n
the whole decomposition is two n x n matrices (seasonal and trend operators). They are
built once per length by running the algorithm on the identity matrix and cached, after
which decomposing a series is one matrix-vector product. Unit-spaced positions 1..n, LOESS
with tricube weights, each window widened by (span - n) // 2 when the span exceeds the
number of points, and the cycle-subseries smoothed values extrapolated one period at each end.
"""

from __future__ import annotations

import numpy as np

# Operators already built in this process, keyed by series length and STL settings.
_OPERATORS: dict[tuple, tuple[np.ndarray, np.ndarray]] = {}


def _loess_weights(n: int, span: int, degree: int, xs: float, left: int, right: int) -> np.ndarray | None:
    """Weights over points left..right (1-based) whose dot product with y is the fit at xs."""
    h = max(xs - left, right - xs)
    if span > n:
        h += (span - n) // 2
    j = np.arange(left, right + 1, dtype=float)
    r = np.abs(j - xs)
    w = np.zeros_like(r)
    near = r <= 0.999 * h
    with np.errstate(divide="ignore", invalid="ignore"):
        w[near] = np.where(r[near] <= 0.001 * h, 1.0, (1.0 - (r[near] / h) ** 3) ** 3)
    total = w.sum()
    if total <= 0:
        return None
    w = w / total
    if h > 0 and degree > 0:
        centre = (w * j).sum()
        spread = (w * (j - centre) ** 2).sum()
        if np.sqrt(spread) > 0.001 * (n - 1):
            slope = (xs - centre) / spread
            w = w * (slope * (j - centre) + 1.0)
    return w


def loess_matrix(n: int, span: int, degree: int) -> np.ndarray:
    """n x n smoother: row i gives the LOESS fit at position i (falls back to the point itself)."""
    out = np.zeros((n, n))
    if n < 2:
        return np.eye(n)
    if span >= n:
        left, right = 1, n
        for i in range(1, n + 1):
            w = _loess_weights(n, span, degree, float(i), left, right)
            if w is None:
                out[i - 1, i - 1] = 1.0
            else:
                out[i - 1, left - 1:right] = w
        return out
    half = (span + 1) // 2
    left, right = 1, span
    for i in range(1, n + 1):
        if i > half and right != n:
            left += 1
            right += 1
        w = _loess_weights(n, span, degree, float(i), left, right)
        if w is None:
            out[i - 1, i - 1] = 1.0
        else:
            out[i - 1, left - 1:right] = w
    return out


def _subseries_matrix(k: int, span: int, degree: int) -> np.ndarray:
    """(k + 2) x k: smoothed subseries plus one extrapolated value before and after it."""
    out = np.zeros((k + 2, k))
    out[1:k + 1] = loess_matrix(k, span, degree)
    w = _loess_weights(k, span, degree, 0.0, 1, min(span, k))
    out[0] = out[1] if w is None else np.pad(w, (0, k - len(w)))
    left = max(1, k - span + 1)
    w = _loess_weights(k, span, degree, float(k + 1), left, k)
    if w is None:
        out[k + 1] = out[k]
    else:
        out[k + 1, left - 1:k] = w
    return out


def _moving_average_matrix(n: int, length: int) -> np.ndarray:
    m = n - length + 1
    out = np.zeros((m, n))
    for i in range(m):
        out[i, i:i + length] = 1.0 / length
    return out


def stl_operators(n: int, period: int = 12, seasonal: int = 7, trend: int = 23, low_pass: int = 13,
                  seasonal_deg: int = 1, trend_deg: int = 1, low_pass_deg: int = 1,
                  inner: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(S, T) with seasonal = S @ y and trend = T @ y for a series of length n (built once per process)."""
    key = (n, period, seasonal, trend, low_pass, seasonal_deg, trend_deg, low_pass_deg, inner)
    if key not in _OPERATORS:
        _OPERATORS[key] = _build_operators(*key)
    return _OPERATORS[key]


def _build_operators(n: int, period: int, seasonal: int, trend: int, low_pass: int, seasonal_deg: int,
                     trend_deg: int, low_pass_deg: int, inner: int) -> tuple[np.ndarray, np.ndarray]:
    ext = n + 2 * period
    cycle = np.zeros((ext, n))
    for j in range(period):
        idx = np.arange(j, n, period)
        if len(idx) == 0:
            continue
        sub = _subseries_matrix(len(idx), seasonal, seasonal_deg)
        rows = j + period * np.arange(len(idx) + 2)
        for r, srow in zip(rows, sub):
            cycle[r, idx] = srow
    low = _moving_average_matrix(ext - 2 * period + 2, 3) @ _moving_average_matrix(ext - period + 1, period) \
        @ _moving_average_matrix(ext, period)
    low = loess_matrix(n, low_pass, low_pass_deg) @ low
    smooth_trend = loess_matrix(n, trend, trend_deg)
    ident = np.eye(n)
    t_op = np.zeros((n, n))
    s_op = np.zeros((n, n))
    for _ in range(inner):
        c = cycle @ (ident - t_op)
        s_op = c[period:period + n] - low @ c
        t_op = smooth_trend @ (ident - s_op)
    return s_op, t_op


def stl(y: np.ndarray, period: int = 12, **spans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(seasonal, trend, resid) of a gap-free series."""
    y = np.asarray(y, dtype=float)
    s_op, t_op = stl_operators(len(y), period, **spans)
    seasonal = s_op @ y
    trend = t_op @ y
    return seasonal, trend, y - seasonal - trend
