"""The seasonal-adjustment, detrending and standardising chain, and the per-series model jobs.

One generic chain serves both panels: occupation families (hundreds of series, built from
raw movements) and exposure cohorts (the flagship series). The seasonal profile is learned
by STL inside a fit window and subtracted from every row from the adjustment start on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.dates import parse_date_lenient
from cohortscope.operators import dynamics
from cohortscope.operators.panel import (add_elapsed_months, detrend, interpolate_linear, linear_trend,
                                         monthly_panel, regularize_monthly, seasonal_adjust, seasonal_profile,
                                         zscore)
from cohortscope.operators.seasonal import fit_window_series, stl_decompose
from cohortscope.functions.text import code_prefix
from cohortscope.plans.flows import series_from_dir
from cohortscope.plans.inputs import load
from cohortscope.schemas import COHORT_SERIES_CSV
from cohortscope.session import new_run_dir, work_dir
from cohortscope.sources import read_csv, write_csv_file
from cohortscope.sources.published import publish

FIT_START = "2021-08-01"
FIT_END = "2024-08-31"
ADJUST_FROM = "2021-08-01"
RESIDUAL = "net_jobs_dS_dT_norm"


@dataclass
class Residuals:
    """Every stage of the chain for one panel."""

    parts: DataFrame      # STL parts inside the fit window
    profile: DataFrame    # (key, month, seasonal)
    lines: DataFrame      # (key, n, intercept, slope, r2)
    panel: DataFrame      # adjusted, detrended and standardised rows


def residual_chain(panel: DataFrame, key: str, value: str = "net_jobs", fit_start: str = FIT_START,
                   fit_end: str = FIT_END, adjust_from: str = ADJUST_FROM, t_origin_needs_value: bool = True,
                   period: int = 12) -> Residuals:
    """Learn a calendar-month profile by STL, subtract it, remove a line per series, standardise.

    The STL parts are stored, so that no later step fits them again. ``t`` counts days / 30 from the earliest adjusted row of the whole panel; with
    ``t_origin_needs_value`` only rows that have an adjusted value define that origin.
    """
    filled = fit_window_series(panel.select(key, "date", F.col(value).cast("double").alias(value)),
                               key, value, fit_start, fit_end)
    work_dir(panel.sparkSession)
    parts = stl_decompose(filled, key, value, period).checkpoint()
    profile = seasonal_profile(parts, key)
    adjusted = seasonal_adjust(panel.where(F.col("date") >= F.lit(adjust_from).cast("date")).select(key, "date", value),
                               profile, key, value, "net_jobs_dS")
    origin = F.col("net_jobs_dS").isNotNull() if t_origin_needs_value else None
    adjusted = add_elapsed_months(adjusted, where=origin)
    lines = linear_trend(adjusted, key, "net_jobs_dS")
    out = detrend(adjusted, lines, key, "net_jobs_dS", "net_jobs_dS_dT")
    out = zscore(out, key, "net_jobs_dS_dT", RESIDUAL, source="net_jobs_dS")
    return Residuals(parts, profile, lines, out)


# ---------------------------------------------------------------- occupation families

def family_monthly_panel(movements: DataFrame) -> DataFrame:
    """Net jobs and movement counts per 4-digit occupation family and month."""
    return monthly_panel(movements, code_prefix("cbo_2002", 4), "familia")


def family_panel_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The family panel, checkpointed: every family job reads it several times."""
    work_dir(spark)
    (movements,) = load(spark, data_dir, "job_movements")
    return family_monthly_panel(movements).checkpoint()


def family_chain(spark: SparkSession, data_dir: str) -> Residuals:
    return residual_chain(family_panel_from_dir(spark, data_dir), "familia")


def family_residual_series(res: Residuals) -> DataFrame:
    return res.panel.select("familia", "date", "net_jobs", "seasonal", "net_jobs_dS", "t", "net_jobs_dS_dT", RESIDUAL)


def family_residuals_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return family_residual_series(family_chain(spark, data_dir)).checkpoint()


def family_monthly_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net jobs and rows per 4-digit occupation family and month."""
    (movements,) = load(spark, data_dir, "job_movements")
    return family_monthly_panel(movements)


def regularize_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each family series on a complete monthly grid, gaps as NULL."""
    return regularize_monthly(family_monthly_panel_job(spark, data_dir), "familia", "net_jobs")


def interpolate_linear_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps filled on straight lines by month position."""
    return interpolate_linear(regularize_monthly_job(spark, data_dir), "familia", "net_jobs", "value").select(
        "familia", "date", "value")


def stl_decompose_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """STL parts of every family series inside the fit window."""
    panel = family_monthly_panel_job(spark, data_dir)
    filled = fit_window_series(panel.select("familia", "date", F.col("net_jobs").cast("double").alias("net_jobs")),
                               "familia", "net_jobs", FIT_START, FIT_END)
    return stl_decompose(filled, "familia", "net_jobs")


def family_seasonal_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-month seasonal factors per family."""
    return seasonal_profile(stl_decompose_job(spark, data_dir), "familia")


def family_seasonal_adjust_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family series minus their seasonal profile, from the adjustment start."""
    return family_chain(spark, data_dir).panel.select("familia", "date", "net_jobs", "seasonal", "net_jobs_dS")


def linear_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept, slope and R^2 of each adjusted family series."""
    return family_chain(spark, data_dir).lines


def detrend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residuals of each family series from its line."""
    return family_chain(spark, data_dir).panel.select("familia", "date", "t", "net_jobs_dS_dT")


def group_zscore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detrended family series standardised per family."""
    return family_chain(spark, data_dir).panel.select("familia", "date", F.col(RESIDUAL).alias("z"))


def family_residual_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The residual panel, published as ``family_residual_series`` in place of the one before."""
    return publish(family_residual_series(family_chain(spark, data_dir)), "family_residual_series")


def autoregression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """AR(1..12) fits per family residual series."""
    return dynamics.autoregression(family_residuals_from_dir(spark, data_dir), "familia", RESIDUAL)


def select_ar_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest-AIC AR order per family."""
    return dynamics.select_ar_order(autoregression_job(spark, data_dir), "familia")


def adf_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller statistic and p-value per family."""
    return dynamics.adf(family_residuals_from_dir(spark, data_dir), "familia", RESIDUAL)


def arma_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood ARMA(1,1) per family."""
    return dynamics.arma11(family_residuals_from_dir(spark, data_dir), "familia", RESIDUAL)


def family_dynamics_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """AR order and AIC, ADF p-value and ARMA AIC per family, in one grouped pass."""
    return dynamics.dynamics_report_one_pass(family_residuals_from_dir(spark, data_dir), "familia", RESIDUAL)


# ---------------------------------------------------------------- exposure cohorts

def cohort_series_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cohort series as CSV and read it back by declared schema, dates parsed leniently."""
    path = write_csv_file(series_from_dir(spark, data_dir).orderBy("date", "cat"), new_run_dir(spark, "cohort_series"))
    raw = read_csv(spark, path, COHORT_SERIES_CSV)
    return raw.select(parse_date_lenient("date").alias("date"), "cat", "net_jobs")


def cohort_chain(spark: SparkSession, data_dir: str) -> Residuals:
    work_dir(spark)
    series = cohort_series_csv(spark, data_dir).checkpoint()
    return residual_chain(series, "cat", t_origin_needs_value=False)


def residual_series(res: Residuals) -> DataFrame:
    return res.panel.select("date", "cat", "net_jobs", "seasonal", "net_jobs_dS", "t", "net_jobs_dS_dT", RESIDUAL)


def cohort_residuals_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return residual_series(cohort_chain(spark, data_dir)).checkpoint()


def residual_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted, detrended and standardised cohort series (read back from the series CSV)."""
    return cohort_residuals_from_dir(spark, data_dir)


def cohort_stl_decompose_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """STL parts of each cohort series inside the fit window."""
    return cohort_chain(spark, data_dir).parts


def cohort_seasonal_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-month seasonal factors per cohort."""
    return cohort_chain(spark, data_dir).profile


def cohort_linear_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drift line removed from each adjusted cohort series."""
    return cohort_chain(spark, data_dir).lines


def cohort_stage_series(residuals: DataFrame) -> DataFrame:
    """Long table (cat, date, stage, value) of the four processing stages."""
    wide = residuals.select("cat", "date", F.col("net_jobs").cast("double").alias("raw"),
                            F.col("net_jobs_dS").alias("deseasonalised"),
                            F.col("net_jobs_dS_dT").alias("detrended"), F.col(RESIDUAL).alias("standardised"))
    return wide.unpivot(["cat", "date"], ["raw", "deseasonalised", "detrended", "standardised"], "stage", "value")


def cohort_stage_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long table of each cohort series at every processing stage."""
    return cohort_stage_series(cohort_residuals_from_dir(spark, data_dir))


def cohort_autoregression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """AR(1..12) fits per cohort residual series."""
    return dynamics.autoregression(cohort_residuals_from_dir(spark, data_dir), "cat", RESIDUAL)


def cohort_adf_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ADF test per cohort residual series."""
    return dynamics.adf(cohort_residuals_from_dir(spark, data_dir), "cat", RESIDUAL)


def cohort_arma_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARMA(1,1) per cohort residual series."""
    return dynamics.arma11(cohort_residuals_from_dir(spark, data_dir), "cat", RESIDUAL)


def cohort_dynamics_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """AR order and AIC, ADF p-value and ARMA AIC per cohort."""
    return dynamics.dynamics_report_one_pass(cohort_residuals_from_dir(spark, data_dir), "cat", RESIDUAL)


# ---------------------------------------------------------------- every US minor group

def minor_group_chain(spark: SparkSession, data_dir: str) -> Residuals:
    """The adjust, detrend and standardise chain over every minor group the crosswalk reaches."""
    from cohortscope.plans.flows import flows_from_dir, minor_group_time_series

    work_dir(spark)
    (crosswalk,) = load(spark, data_dir, "occupation_crosswalk")
    panel = minor_group_time_series(flows_from_dir(spark, data_dir), crosswalk).checkpoint()
    return residual_chain(panel, "minor_group", t_origin_needs_value=False)


def minor_group_dynamics_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per US minor group: AR order and AIC, ADF p-value and ARMA(1,1) AIC of its standardised residuals.

    Ranks all groups, not only the four cohorts, by how persistent their adjusted employment
    flows are, using the same chain and models as the cohort report.
    """
    res = minor_group_chain(spark, data_dir).panel.checkpoint()
    return dynamics.dynamics_report_one_pass(res, "minor_group", RESIDUAL)


def minor_group_trend_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every US minor group's seasonally adjusted drift with an HC1 error, ranked by slope.

    Ranks all crosswalk-reached groups, not only two cohorts, by how fast their adjusted net
    flows grow or shrink; rank 1 is the steepest rise, ties by group code.
    """
    from cohortscope.operators.ranking import ordinal_rank
    from cohortscope.operators.regression import trend_with_hc1

    panel = minor_group_chain(spark, data_dir).panel
    trends = trend_with_hc1(panel, "minor_group", "net_jobs_dS", "t")
    return trends.withColumn("rank_slope_desc", ordinal_rank("slope", "minor_group").cast("int"))
