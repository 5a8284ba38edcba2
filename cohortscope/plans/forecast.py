"""Forecasts of the cohort series from their seasonal profile, trend and autoregression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.stats import Z_95
from cohortscope.operators import dynamics
from cohortscope.plans.series import RESIDUAL, Residuals, cohort_chain, residual_series

HORIZON = 12


def continued(start: Column, const: Column, coefs: Column, steps: int) -> Column:
    """The array ``start`` with ``steps`` more values, each ``const`` plus the weighted values before it.

    ``coefs[0]`` weighs the value just before. ``start`` needs at least as many values as there are weights.
    """
    def longer(values: Column, _: Column) -> Column:
        lags = F.reverse(F.slice(values, F.size(values) - F.size(coefs) + 1, F.size(coefs)))
        weighted = F.aggregate(F.zip_with(lags, coefs, lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)
        return F.concat(values, F.array(const + weighted))

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, longer)


def cohort_forecast(chain: Residuals, horizon: int = HORIZON) -> DataFrame:
    """Net jobs of the ``horizon`` months after each cohort's last, with a 95% band.

    The autoregression with the lowest AIC continues the standardised residuals (missing months count as 0); scale,
    trend line and seasonal factor are then put back. The band widens with the errors that earlier forecasts pass on.
    Cohorts without a fitted autoregression have no forecast; months without a seasonal factor get NULL.
    """
    rows = residual_series(chain).checkpoint()
    fits = dynamics.autoregression(rows, "cat", RESIDUAL)
    best = fits.where("aic IS NOT NULL").groupBy("cat").agg(F.min_by(F.struct("p", "const", "coefs", "sigma2"), F.struct("aic", "p")).alias("fit"))
    known = dynamics.gridded(rows, "cat", RESIDUAL).groupBy("cat").agg(
        F.array_sort(F.collect_list(F.struct("date", F.coalesce(RESIDUAL, F.lit(0.0)).alias("y")))).alias("known"))
    scale = rows.groupBy("cat").agg(F.stddev_samp("net_jobs_dS_dT").alias("scale"), F.max(F.struct("date", "t")).alias("last"))
    const, coefs = F.col("fit.const"), F.col("fit.coefs")
    passed_on = F.concat(F.array_repeat(F.lit(0.0), F.col("fit.p") - 1), F.array(F.lit(1.0)))
    series = (best.join(known, "cat").join(scale, "cat").join(chain.lines.select("cat", "intercept", "slope"), "cat")
              .withColumn("y", F.slice(continued(F.col("known.y"), const, coefs, horizon), -horizon, horizon))
              .withColumn("weights", F.slice(continued(passed_on, F.lit(0.0), coefs, horizon - 1), -horizon, horizon)))
    months = series.select("*", F.posexplode("y").alias("h", "ahead")).withColumn("date", F.add_months("last.date", F.col("h") + 1))
    t = F.col("last.t") + F.datediff("date", "last.date") / 30.0
    spread = F.aggregate(F.slice("weights", 1, F.col("h") + 1), F.lit(0.0), lambda total, w: total + w * w)
    forecast = F.col("seasonal") + F.col("intercept") + F.col("slope") * t + F.col("scale") * F.col("ahead")
    half = Z_95 * F.col("scale") * F.sqrt(F.col("fit.sigma2") * spread)
    return (months.withColumn("month", F.month("date")).join(chain.profile, ["cat", "month"], "left")
            .select("cat", "date", forecast.alias("forecast"), (forecast - half).alias("lower"), (forecast + half).alias("upper")))


def cohort_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort's net jobs for the year ahead."""
    return cohort_forecast(cohort_chain(spark, data_dir))
