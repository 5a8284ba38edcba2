"""AR, ADF and ARMA(1,1) kernels against brute-force computations, and as Spark jobs."""

import datetime as dt
import math

import numpy as np
import pytest

from cohortscope.operators import dynamics
from cohortscope.operators.series_kernels import adf_p_value, adf_test, arma11_fit, autoregressions


def _simulate_arma(n, phi, theta, mean, seed):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n + 200)
    x = np.zeros(n + 200)
    for t in range(1, n + 200):
        x[t] = phi * x[t - 1] + e[t] + theta * e[t - 1]
    return x[200:] + mean


def _dense_loglik(y, mean, phi, theta, sigma2):
    idx = np.where(~np.isnan(y))[0]
    g0 = sigma2 * (1 + 2 * phi * theta + theta ** 2) / (1 - phi ** 2)
    g1 = sigma2 * (1 + phi * theta) * (phi + theta) / (1 - phi ** 2)
    lag = np.abs(idx[:, None] - idx[None, :])
    cov = np.where(lag == 0, g0, g1 * phi ** np.maximum(lag - 1, 0))
    dev = y[idx] - mean
    _, logdet = np.linalg.slogdet(cov)
    return -0.5 * (len(idx) * math.log(2 * math.pi) + logdet + dev @ np.linalg.solve(cov, dev))


def test_ar_fits_match_least_squares_with_gaps():
    y = _simulate_arma(60, 0.5, 0.0, 0.0, 1)
    y[[10, 11, 30]] = np.nan
    fits = {f["p"]: f for f in autoregressions(y)}
    for p, f in fits.items():
        rows = [(y[t], [1.0] + [y[t - i] for i in range(1, p + 1)]) for t in range(p, len(y))]
        rows = [(a, b) for a, b in rows if not np.isnan(a) and not np.isnan(b).any()]
        target = np.array([a for a, _ in rows])
        x = np.array([b for _, b in rows])
        beta = np.linalg.lstsq(x, target, rcond=None)[0]
        ssr = ((target - x @ beta) ** 2).sum()
        m = len(rows)
        assert f["nobs"] == m and np.allclose([f["const"], *f["coefs"]], beta)
        assert f["aic"] == pytest.approx(m * (math.log(2 * math.pi) + math.log(ssr / m) + 1) + 2 * (p + 2))


def test_ar_planted_coefficients():
    rng = np.random.default_rng(7)
    y = np.zeros(3000)
    for t in range(2, 3000):
        y[t] = 0.5 * y[t - 1] - 0.3 * y[t - 2] + rng.normal()
    f = {r["p"]: r for r in autoregressions(y, 2)}[2]
    assert f["coefs"] == pytest.approx([0.5, -0.3], abs=0.05)


def test_adf_p_value_at_critical_values():
    assert adf_p_value(-3.43) == pytest.approx(0.010, abs=0.001)
    assert adf_p_value(-2.86) == pytest.approx(0.050, abs=0.001)
    assert adf_p_value(-2.57) == pytest.approx(0.099, abs=0.002)
    assert adf_p_value(-20) == 0.0 and adf_p_value(3.0) == 1.0


def test_adf_separates_noise_from_random_walk_and_short_series():
    rng = np.random.default_rng(11)
    noise = adf_test(rng.normal(size=200))
    walk = adf_test(rng.normal(size=200).cumsum())
    assert noise["status"] == "ok" and noise["p_value"] < 0.01
    assert walk["p_value"] > 0.05
    assert adf_test(np.array([1.0, 2.0, 3.0]))["status"] == "too_short"


def test_adf_lag_zero_is_dickey_fuller_regression():
    y = np.random.default_rng(5).normal(size=20).cumsum()
    r = adf_test(y)
    k = r["used_lag"]
    dy = np.diff(y)
    rows = np.arange(k + 1, len(y))
    x = np.column_stack([np.ones(len(rows)), y[rows - 1]] + [dy[rows - 1 - j] for j in range(1, k + 1)])
    beta, ssr = np.linalg.lstsq(x, dy[rows - 1], rcond=None)[:2]
    se = math.sqrt(ssr[0] / (len(rows) - x.shape[1]) * np.linalg.inv(x.T @ x)[1, 1])
    assert r["stat"] == pytest.approx(beta[1] / se) and r["nobs"] == len(rows)


def test_arma_likelihood_is_exact_and_maximal():
    y = _simulate_arma(45, 0.6, 0.3, 1.0, 3)
    y[[4, 20, 21]] = np.nan
    r = arma11_fit(y)
    assert r["loglik"] == pytest.approx(_dense_loglik(y, r["mean"], r["phi"], r["theta"], r["sigma2"]), rel=1e-9)
    rng = np.random.default_rng(0)
    for _ in range(300):
        phi, theta = rng.uniform(-0.99, 0.99, 2)
        mean = r["mean"] + rng.normal(scale=0.3)
        sigma2 = r["sigma2"] * rng.uniform(0.7, 1.3)
        assert _dense_loglik(y, mean, phi, theta, sigma2) <= r["loglik"] + 1e-7
    assert r["aic"] == pytest.approx(-2 * r["loglik"] + 8)


def test_arma_planted_parameters_and_short_series():
    r = arma11_fit(_simulate_arma(2000, 0.7, -0.4, 3.0, 9))
    assert r["phi"] == pytest.approx(0.7, abs=0.06) and r["theta"] == pytest.approx(-0.4, abs=0.08)
    assert r["mean"] == pytest.approx(3.0, abs=0.2)
    assert arma11_fit(np.array([1.0, np.nan, 2.0, 3.0]))["status"] == "too_short"


def test_dynamics_jobs_per_series(spark):
    start = dt.date(2020, 1, 1)
    rows = []
    for key, seed in (("a", 1), ("b", 2)):
        y = _simulate_arma(40, 0.5, 0.2, 0.0, seed)
        rows += [(key, dt.date(start.year + (start.month + i - 1) // 12, (start.month + i - 1) % 12 + 1, 1), float(v))
                 for i, v in enumerate(y) if i != 7]
    rows.append(("short", start, 1.0))
    df = spark.createDataFrame(rows, "k string, date date, y double")
    ar = dynamics.autoregression(df, "k", "y")
    assert {r.k for r in ar.collect()} == {"a", "b"}
    choice = {r.k: r.p for r in dynamics.select_ar_order(ar, "k").collect()}
    assert set(choice) == {"a", "b"}
    report = {r.k: r for r in dynamics.dynamics_report(df, "k", dynamics.select_ar_order(ar, "k"),
                                                       dynamics.adf(df, "k", "y"), dynamics.arma11(df, "k", "y"))
              .collect()}
    assert report["short"].ar_order is None and report["short"].arma_aic is None
    assert report["a"].adf_pvalue is not None and report["a"].arma_aic is not None
    fused = {r.k: r for r in dynamics.dynamics_report_one_pass(df, "k", "y").collect()}
    for k, r in report.items():
        for c in ("ar_order", "ar_aic", "adf_pvalue", "arma_aic"):
            a, b = getattr(r, c), getattr(fused[k], c)
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-12), (k, c)
