"""Robust trend comparison of two cohorts and difference-in-differences studies."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope.operators.did import RESULT_COLUMNS, twfe_effects
from cohortscope.operators.panel import zscore
from cohortscope.operators.regression import (all_levels_regression, coefficient_table, fit_interaction, regression_summary,
                                              trend_band)
from cohortscope.plans.exposure import groups_from_dir
from cohortscope.plans.flows import SENSITIVITY_KS, cohort_exposure_sensitivity_job, minor_group_time_series_job
from cohortscope.plans.series import (cohort_residuals_from_dir, cohort_series_csv, family_panel_from_dir, residual_chain,
                                       residual_series)
from cohortscope.session import work_dir

TREATED = "top_10_aug"
BASELINE = "bottom_10"
DID_START = "2023-01-01"
ROBUSTNESS_CATS = ("top_10", "top_10_aug", "top_10_aut")
MIN_SIDE_DATES = 6


def comparison_rows(residuals: DataFrame, base: str = BASELINE, other: str = TREATED) -> DataFrame:
    """Adjusted (not detrended) values of the two cohorts, standardised within each cohort."""
    rows = residuals.where(F.col("cat").isin(base, other) & F.col("net_jobs_dS").isNotNull())
    return zscore(rows, "cat", "net_jobs_dS", "net_jobs_dS_N")


def _fit(rows: DataFrame, base: str, other: str):
    return fit_interaction(rows, "cat", "net_jobs_dS_N", "t", base, other)


def cohort_trend_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted trends and 95% HC1 bands of the most augmented and least used cohorts."""
    return _trend_comparison(cohort_residuals_from_dir(spark, data_dir))


def _trend_comparison(residuals: DataFrame) -> DataFrame:
    rows = comparison_rows(residuals)
    return trend_band(rows, _fit(rows, BASELINE, TREATED), "cat", "net_jobs_dS_N", "t", BASELINE, TREATED,
                      "net_jobs_dS_N").select("cat", "t", "net_jobs_dS_N", "trend", "ci_lower", "ci_upper")


def interaction_coefficients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients, HC1 errors, z, p and intervals of the interaction regression."""
    rows = comparison_rows(cohort_residuals_from_dir(spark, data_dir))
    return coefficient_table(spark, _fit(rows, BASELINE, TREATED), TREATED)


def slope_difference(coefs: DataFrame, other: str = TREATED) -> DataFrame:
    """The interaction slope of a coefficient table and its p-value; without one, a row of NULLs that says so."""
    term = coefs.where(F.col("term") == f"t:cat[T.{other}]").select("coef", "p_value")
    found = term.select(F.col("coef").alias("slope_diff"), "p_value", F.lit(True).alias("found"))
    missing = coefs.sparkSession.createDataFrame([(None, None, False)], "slope_diff double, p_value double, found boolean")
    return found.unionByName(missing).orderBy(F.desc("found")).limit(1)


def slope_difference_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interaction slope and its robust p-value."""
    return slope_difference(interaction_coefficients_job(spark, data_dir))


def regression_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit statistics and residual diagnostics of the interaction regression."""
    rows = comparison_rows(cohort_residuals_from_dir(spark, data_dir))
    return regression_summary(rows, _fit(rows, BASELINE, TREATED), "cat", "net_jobs_dS_N", "t", BASELINE, TREATED,
                              ["date", "cat"])


def cohort_trend_comparison_by_k_job(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = SENSITIVITY_KS) -> DataFrame:
    """The robust trend comparison repeated for each cohort size, to show whether the finding depends on it.

    The series of all sizes come from one pass over the movements; each size is then fitted on its own.
    """
    work_dir(spark)
    series = cohort_exposure_sensitivity_job(spark, data_dir, ks).checkpoint()
    found = []
    for k in ks:
        chain = residual_chain(series.where(F.col("k") == k).drop("k"), "cat", t_origin_needs_value=False)
        band = _trend_comparison(residual_series(chain).checkpoint())
        found.append(band.select(F.lit(k).cast("int").alias("k"), "*"))
    return reduce(DataFrame.unionByName, found)


def all_cohort_trend_regression(residuals: DataFrame) -> DataFrame:
    """Whether the trends of all cohorts differ; cohorts of under three values or without spread are left out."""
    rows = zscore(residuals.where(F.col("net_jobs_dS").isNotNull()), "cat", "net_jobs_dS", "y")
    rows = rows.withColumn("__n", F.count("*").over(Window.partitionBy("cat"))).where("__n >= 3 and y is not null")
    return all_levels_regression(rows, "cat", "y", "t")


def all_cohort_trend_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interaction regression over every cohort, with its F and omnibus tests."""
    return all_cohort_trend_regression(cohort_residuals_from_dir(spark, data_dir))


# ---------------------------------------------------------------- difference-in-differences

def did_panel(series: DataFrame, treated_cats=(TREATED,), start: str = DID_START) -> DataFrame:
    """Cohort series with treated, post and treated_post indicators; rows without a date dropped."""
    treated = F.col("cat").isin(*treated_cats).cast("int")
    post = (F.col("date") >= F.lit(start).cast("date")).cast("int")
    return (series.where(F.col("date").isNotNull())
            .select("date", "cat", "net_jobs", treated.alias("treated"), post.alias("post"))
            .withColumn("treated_post", F.col("treated") * F.col("post")))


def did_pre_trends(panel: DataFrame) -> DataFrame:
    return (panel.where(F.col("post") == 0).groupBy("date", "treated")
            .agg(F.avg("net_jobs").alias("mean_net_jobs"), F.count(F.lit(1)).cast("long").alias("n_units")))


def did_estimate(panel: DataFrame) -> DataFrame:
    return twfe_effects(panel, "cat", "date", "net_jobs", "treated_post").select(*RESULT_COLUMNS)


def robustness_scenarios(series: DataFrame, cats=ROBUSTNESS_CATS, min_side: int = MIN_SIDE_DATES) -> list[tuple]:
    """(treated cat, start month) pairs with at least ``min_side`` series dates on each side."""
    dates = sorted(r[0] for r in series.where(F.col("date").isNotNull()).select("date").distinct().collect())
    if not dates:
        return []
    starts = []
    cur = dates[0].replace(day=1)
    while cur <= dates[-1]:
        before = sum(1 for d in dates if d < cur)
        if before >= min_side and len(dates) - before >= min_side:
            starts.append(cur)
        cur = dt.date(cur.year + cur.month // 12, cur.month % 12 + 1, 1)
    return [(c, s) for c in cats for s in starts]


def did_robustness(series: DataFrame, cats=ROBUSTNESS_CATS) -> DataFrame:
    """The DiD effect for every treated cohort and admissible start month, in one keyed job."""
    scenarios = robustness_scenarios(series, cats)
    spark = series.sparkSession
    schema = T.StructType([T.StructField("treated_cat", T.StringType()), T.StructField("start_date", T.DateType())]
                          + [T.StructField(c, T.LongType() if c.startswith("n") else T.DoubleType())
                             for c in RESULT_COLUMNS])
    if not scenarios:
        return spark.createDataFrame([], schema)
    lit = F.array(*[F.struct(F.lit(c).alias("treated_cat"), F.lit(s).alias("start_date")) for c, s in scenarios])
    rows = (series.where(F.col("date").isNotNull()).select("date", "cat", "net_jobs", F.explode(lit).alias("__s"))
            .select("date", "cat", "net_jobs", "__s.treated_cat", "__s.start_date")
            .withColumn("treated_post", ((F.col("cat") == F.col("treated_cat"))
                                         & (F.col("date") >= F.col("start_date"))).cast("int")))
    return twfe_effects(rows, "cat", "date", "net_jobs", "treated_post", ["treated_cat", "start_date"])


def family_did_panel(panel: DataFrame, digits=("2",), start: str = DID_START) -> DataFrame:
    treated = F.substring("familia", 1, 1).isin(*digits).cast("int")
    post = (F.col("date") >= F.lit(start).cast("date")).cast("int")
    return panel.select("familia", "date", "net_jobs", (treated * post).alias("treated_post"))


def did_family_estimate(panel: DataFrame, digits=("2",), start: str = DID_START) -> DataFrame:
    return twfe_effects(family_did_panel(panel, digits, start), "familia", "date", "net_jobs",
                        "treated_post").select(*RESULT_COLUMNS)


def did_series_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_series_csv(spark, data_dir)


def did_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort series with treated, post and treated_post indicators."""
    return did_panel(did_series_from_dir(spark, data_dir))


def did_pre_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean outcome of treated and control cohorts before treatment."""
    return did_pre_trends(did_panel_job(spark, data_dir))


def did_estimate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way fixed-effects DiD effect with HC1 error."""
    return did_estimate(did_panel(did_series_from_dir(spark, data_dir).checkpoint()))


def did_robustness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DiD effect over treated cohorts and admissible start months."""
    return did_robustness(did_series_from_dir(spark, data_dir).checkpoint())


def did_family_estimate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DiD effect on the unbalanced family panel."""
    return did_family_estimate(family_panel_from_dir(spark, data_dir))


def did_exposure_intensity(series: DataFrame, groups: DataFrame, start: str = DID_START) -> DataFrame:
    """Whether net jobs changed more after ``start`` in groups with more AI usage, augmentation or automation.

    One regression per measure over all groups, the group's value taking the place of a treated flag; errors
    are clustered by group.
    """
    measures = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("x")) for c in ("pct_total", "aug", "aut")]))
    values = groups.select("minor_group", measures.alias("m")).select("minor_group", "m.*")
    after = (F.col("date") >= F.lit(start).cast("date")).cast("int")
    panel = series.join(values, "minor_group").select("measure", "minor_group", "date", "net_jobs", (F.col("x") * after).alias("dose"))
    return twfe_effects(panel, "minor_group", "date", "net_jobs", "dose", ["measure"], clustered=True)


def did_exposure_intensity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The effect of each exposure measure over every US minor group."""
    work_dir(spark)
    return did_exposure_intensity(minor_group_time_series_job(spark, data_dir).checkpoint(), groups_from_dir(spark, data_dir).checkpoint())


EVENT_WINDOW = (-6, 6)


def did_event_study(panel: DataFrame, digits=("2",), start: str = DID_START,
                    window: tuple[int, int] = EVENT_WINDOW) -> DataFrame:
    """Effects by month relative to the treatment start, with month -1 as the reference.

    Treated are the occupation families whose code starts with one of ``digits``: many units, so that a
    month's effect has an error. Errors are clustered by family.

    Treated rows get one indicator per relative month in the window; months before the window
    fall into its first bin and months after it into its last. Leads (negative months) near
    zero support parallel pre-trends; lags trace how the effect builds up.
    """
    import math

    from cohortscope.functions.dates import months_between_starts
    from cohortscope.operators.did import twfe_multi_effects

    lo, hi = window
    rel = F.greatest(F.least(months_between_starts(F.col("date"), F.lit(start).cast("date")), F.lit(hi)), F.lit(lo))
    treated = F.substring("familia", 1, 1).isin(*digits)
    months = [m for m in range(lo, hi + 1) if m != -1]
    names = {m: f"rel_{'m' if m < 0 else 'p'}{abs(m)}" for m in months}
    panel = panel.where(F.col("date").isNotNull() & F.col("familia").isNotNull()).select(
        "date", "familia", "net_jobs", rel.alias("__rel"), treated.alias("__treated"))
    for m in months:
        panel = panel.withColumn(names[m], (F.col("__treated") & (F.col("__rel") == m)).cast("int"))
    fits = twfe_multi_effects(panel, "familia", "date", "net_jobs", [names[m] for m in months], clustered=True)
    rows = []
    for m, fit in zip(months, fits):
        effect, se = fit["effect"], fit["std_err"]
        z = effect / se if effect is not None and se else None
        p = math.erfc(abs(z) / math.sqrt(2.0)) if z is not None else None
        ci = (effect - 1.959964 * se, effect + 1.959964 * se) if z is not None else (None, None)
        rows.append((m, effect, se, z, p, ci[0], ci[1], fit["n"], fit["n_units"], fit["n_periods"]))
    schema = ("rel_month int, effect double, std_err double, z double, p_value double, ci_lower double, "
              "ci_upper double, n long, n_units long, n_periods long")
    return panel.sparkSession.createDataFrame(rows, schema)


def did_event_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effects per month relative to the treatment start (leads and lags)."""
    return did_event_study(family_panel_from_dir(spark, data_dir))
