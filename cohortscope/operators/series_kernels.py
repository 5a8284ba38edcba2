"""Per-series model fits in NumPy, run inside grouped Pandas UDFs (one call per series key).

Each function takes one series as a float array (NaN = missing) and returns plain Python
values; a short, constant or degenerate series returns NULLs with a status, never raises.
"""

from __future__ import annotations

import math

import numpy as np

LN_2PI = math.log(2.0 * math.pi)


def _ols(y: np.ndarray, x: np.ndarray):
    """Coefficients, SSR and (X'X)^-1 of y on x; None if x is rank deficient."""
    xtx = x.T @ x
    if np.linalg.matrix_rank(x) < x.shape[1]:
        return None
    inv = np.linalg.inv(xtx)
    beta = inv @ (x.T @ y)
    resid = y - x @ beta
    return beta, float(resid @ resid), inv


def autoregressions(y: np.ndarray, max_order: int = 12) -> list[dict]:
    """AR(p) with a constant for p = 1..max_order, each fitted on its own complete rows."""
    out = []
    n = len(y)
    for p in range(1, max_order + 1):
        if n <= p:
            continue
        target = y[p:]
        lags = np.column_stack([y[p - i:n - i] for i in range(1, p + 1)])
        ok = ~np.isnan(target) & ~np.isnan(lags).any(axis=1)
        m = int(ok.sum())
        if m <= p + 1:
            continue
        x = np.column_stack([np.ones(m), lags[ok]])
        fit = _ols(target[ok], x)
        if fit is None:
            continue
        beta, ssr, _ = fit
        aic = m * (LN_2PI + math.log(ssr / m) + 1.0) + 2.0 * (p + 2) if ssr > 0 else None
        out.append({"p": p, "nobs": m, "const": float(beta[0]), "coefs": [float(b) for b in beta[1:]],
                    "sigma2": ssr / m, "aic": aic})
    return out


def select_order(fits: list[dict]) -> tuple[int | None, float | None]:
    """Lowest AIC among fits with an AIC; ties go to the smaller order."""
    best = None
    for f in fits:
        if f["aic"] is None:
            continue
        if best is None or f["aic"] < best["aic"]:
            best = f
    return (best["p"], best["aic"]) if best else (None, None)


def adf_p_value(stat: float) -> float:
    """Approximate p-value of the Dickey-Fuller t-ratio with a constant (MacKinnon, 1994)."""
    if stat < -18.83:
        return 0.0
    if stat > 2.74:
        return 1.0
    if stat <= -1.61:
        z = 2.1659 + 1.4412 * stat + 0.038269 * stat ** 2
    else:
        z = 1.7339 + 0.93202 * stat - 0.12745 * stat ** 2 - 0.010368 * stat ** 3
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def _adf_design(y: np.ndarray, k: int, start: int):
    """dy[t] on (1, y[t-1], dy[t-1..t-k]) for 0-based t >= start."""
    dy = np.diff(y)  # dy[i] = y[i+1] - y[i]
    rows = np.arange(start, len(y))
    target = dy[rows - 1]
    cols = [np.ones(len(rows)), y[rows - 1]] + [dy[rows - 1 - j] for j in range(1, k + 1)]
    return target, np.column_stack(cols)


def adf_test(y: np.ndarray) -> dict:
    """Augmented Dickey-Fuller test with a constant; lag by AIC on a common sample, then refit."""
    y = y[~np.isnan(y)]
    n = len(y)
    none = {"stat": None, "p_value": None, "used_lag": None, "nobs": None, "status": "too_short"}
    if n < 2:
        return none
    max_lag = min(math.ceil(12.0 * (n / 100.0) ** 0.25), n // 2 - 2)
    if max_lag < 0:
        return none
    best_k, best_aic = None, None
    for k in range(max_lag + 1):
        target, x = _adf_design(y, k, max_lag + 1)
        m = len(target)
        if m <= x.shape[1]:
            return none
        fit = _ols(target, x)
        if fit is None or fit[1] <= 0:
            return none
        aic = m * (math.log(2.0 * math.pi * fit[1] / m) + 1.0) + 2.0 * (k + 2)
        if best_aic is None or aic < best_aic:
            best_k, best_aic = k, aic
    target, x = _adf_design(y, best_k, best_k + 1)
    m = len(target)
    if m <= x.shape[1]:
        return none
    fit = _ols(target, x)
    if fit is None or fit[1] <= 0:
        return none
    beta, ssr, inv = fit
    se = math.sqrt(ssr / (m - x.shape[1]) * inv[1, 1])
    stat = float(beta[1] / se)
    return {"stat": stat, "p_value": adf_p_value(stat), "used_lag": best_k, "nobs": m, "status": "ok"}


def _arma11_profile(y: np.ndarray, phi: np.ndarray, theta: np.ndarray):
    """Exact Gaussian log-likelihood of ARMA(1,1) with mean and variance profiled out.

    Vectorised over parameter pairs; a Kalman filter on the state (x[t], theta * e[t]) skips
    missing observations. The innovations are linear in the mean, so the mean is the GLS
    estimate from filtering the data and a constant together.
    """
    g = len(phi)
    a_y = np.zeros(g)
    a_1 = np.zeros(g)
    b_y = np.zeros(g)
    b_1 = np.zeros(g)
    p11 = (1.0 + 2.0 * phi * theta + theta ** 2) / (1.0 - phi ** 2)
    p12 = theta.copy()
    p22 = theta ** 2
    s_yy = np.zeros(g)
    s_y1 = np.zeros(g)
    s_11 = np.zeros(g)
    log_f = np.zeros(g)
    n_obs = 0
    for obs in y:
        if not np.isnan(obs):
            f = p11
            v_y = obs - a_y
            v_1 = 1.0 - a_1
            s_yy += v_y * v_y / f
            s_y1 += v_y * v_1 / f
            s_11 += v_1 * v_1 / f
            log_f += np.log(f)
            n_obs += 1
            k1, k2 = p11 / f, p12 / f
            a_y, b_y = a_y + k1 * v_y, b_y + k2 * v_y
            a_1, b_1 = a_1 + k1 * v_1, b_1 + k2 * v_1
            p11, p12, p22 = p11 - k1 * p11, p12 - k1 * p12, p22 - k2 * p12
        # predict: x' = phi * x + b, b' = theta * e'
        a_y, b_y = phi * a_y + b_y, np.zeros(g)
        a_1, b_1 = phi * a_1 + b_1, np.zeros(g)
        p11_new = phi * phi * p11 + 2.0 * phi * p12 + p22 + 1.0
        p11, p12, p22 = p11_new, theta.copy(), theta ** 2
    mean = s_y1 / s_11
    ssq = s_yy - mean * s_y1
    sigma2 = ssq / n_obs
    with np.errstate(divide="ignore", invalid="ignore"):
        loglik = -0.5 * n_obs * (LN_2PI + np.log(sigma2) + 1.0) - 0.5 * log_f
    loglik = np.where(np.isfinite(loglik), loglik, -np.inf)
    return loglik, mean, sigma2


def arma11_fit(y: np.ndarray, zoom_steps: int = 7) -> dict:
    """Maximum-likelihood ARMA(1,1) with a mean; parameters searched on refining grids.

    (phi, theta) = tanh of unbounded coordinates keeps the fit stationary and invertible; a
    coarse grid finds the best basin and each refinement shrinks the grid around the best
    point tenfold, so the result is deterministic and needs no external optimiser.
    """
    y = np.asarray(y, dtype=float)
    n_obs = int((~np.isnan(y)).sum())
    if n_obs < 4 or np.nanstd(y) == 0:
        return {"mean": None, "phi": None, "theta": None, "sigma2": None, "loglik": None, "aic": None,
                "status": "too_short"}
    tail = np.array([4.5, 5.0, 5.5, 6.0, 7.0, 8.0, 9.0, 10.0])
    axis = np.concatenate([-tail[::-1], np.linspace(-4.0, 4.0, 81), tail])
    a, b = np.meshgrid(axis, axis, indexing="ij")
    a, b = a.ravel(), b.ravel()
    step = 0.5
    best = None
    for _ in range(zoom_steps + 1):
        ll, mean, sigma2 = _arma11_profile(y, np.tanh(a), np.tanh(b))
        i = int(np.argmax(ll))
        if best is None or ll[i] > best[0]:
            best = (float(ll[i]), float(a[i]), float(b[i]), float(mean[i]), float(sigma2[i]))
        local = np.linspace(-step, step, 21)
        a2, b2 = np.meshgrid(best[1] + local, best[2] + local, indexing="ij")
        a, b = np.clip(a2.ravel(), -12, 12), np.clip(b2.ravel(), -12, 12)
        step = step / 10.0
    loglik, ua, ub, mean, sigma2 = best
    return {"mean": mean, "phi": math.tanh(ua), "theta": math.tanh(ub), "sigma2": sigma2,
            "loglik": loglik, "aic": -2.0 * loglik + 8.0, "status": "ok"}
