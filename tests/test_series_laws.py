"""Laws of the adjust, detrend and standardise chain on the family and cohort panels."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortscope.plans import series


@pytest.fixture(scope="module")
def family(spark, data_root):
    return series.family_chain(spark, f"{data_root}/sf0.01")


def test_detrended_residuals_sum_to_zero_and_are_orthogonal_to_t(family):
    sums = defaultdict(lambda: [0.0, 0.0, 0.0, 0])
    for r in family.panel.where(F.col("net_jobs_dS_dT").isNotNull()).collect():
        s = sums[r.familia]
        s[0] += r.net_jobs_dS_dT
        s[1] += r.net_jobs_dS_dT * r.t
        s[2] += abs(r.net_jobs_dS)
        s[3] += 1
    assert sums
    for total, cross, scale, n in sums.values():
        if n >= 2:
            assert abs(total) <= 1e-9 * max(scale, 1) * n
            assert abs(cross) <= 1e-8 * max(scale, 1) * n * 60


def test_adjustment_subtracts_the_monthly_mean_of_the_stl_seasonal_part(family):
    parts = defaultdict(list)
    for r in family.parts.collect():
        parts[(r.familia, r.date.month)].append(r.seasonal)
        assert r.observed == pytest.approx(r.seasonal + r.trend + r.resid)
    profile = {(r.familia, r.month): r.seasonal for r in family.profile.collect()}
    assert profile.keys() == parts.keys()
    for k, v in parts.items():
        assert profile[k] == pytest.approx(sum(v) / len(v))
    for r in family.panel.limit(500).collect():
        want = profile.get((r.familia, r.date.month))
        if want is None:
            assert r.seasonal is None and r.net_jobs_dS is None
        else:
            assert r.net_jobs_dS == pytest.approx(r.net_jobs - want)
            assert str(r.date) >= series.ADJUST_FROM


def test_t_counts_days_over_thirty_from_the_first_adjusted_month(family):
    rows = family.panel.where(F.col("net_jobs_dS").isNotNull()).agg(F.min("date"), F.min("t")).first()
    assert rows[1] == 0.0
    later = family.panel.where(F.col("date") == F.add_months(F.lit(rows[0]), 36)).select("t").first()
    if later is not None:
        assert later.t == pytest.approx(36.533333333, abs=0.05)


def test_cohort_residuals_are_standardised(spark, data_root):
    res = series.cohort_residuals_from_dir(spark, f"{data_root}/sf0.01")
    stats = res.groupBy("cat").agg(F.avg(series.RESIDUAL).alias("m"), F.stddev_samp(series.RESIDUAL).alias("s"))
    for r in stats.collect():
        assert r.m == pytest.approx(0.0, abs=1e-9) and r.s == pytest.approx(1.0)
    stages = series.cohort_stage_series(res)
    assert stages.count() == 4 * res.count()
