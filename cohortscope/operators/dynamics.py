"""Autoregression, unit-root and ARMA(1,1) fits for many series at once.

Each operator shuffles the panel by series key and fits every series inside one grouped
Pandas UDF call; the numerical work per series is small and fixed (tens of points), so the
job scales in the number of series, with results returned as tables.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope.operators.panel import regularize_monthly, spread_series
from cohortscope.operators.series_kernels import adf_test, arma11_fit, autoregressions, select_order

_D, _L, _I, _S = T.DoubleType(), T.LongType(), T.IntegerType(), T.StringType()


def _schema(key: str, key_type, fields) -> T.StructType:
    return T.StructType([T.StructField(key, key_type)] + [T.StructField(n, t) for n, t in fields])


def _series(pdf: pd.DataFrame, value: str) -> np.ndarray:
    return pdf.sort_values("date")[value].to_numpy(dtype=float, na_value=np.nan)


def gridded(df: DataFrame, key: str, value: str) -> DataFrame:
    """Each series on its monthly grid from first to last date, missing months NULL."""
    return regularize_monthly(df.select(key, "date", value), key, value)


def autoregression(df: DataFrame, key: str, value: str, max_order: int = 12) -> DataFrame:
    """One row per series and AR order 1..max_order: nobs, const, coefs, sigma2, aic."""
    key_type = df.schema[key].dataType
    schema = _schema(key, key_type, [("p", _I), ("nobs", _L), ("const", _D), ("coefs", T.ArrayType(_D)),
                                     ("sigma2", _D), ("aic", _D)])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = autoregressions(_series(pdf, value), max_order)
        k = pdf[key].iloc[0]
        return pd.DataFrame([{key: k, **r} for r in rows], columns=schema.fieldNames())

    return spread_series(gridded(df, key, value), key).groupBy(key).applyInPandas(fit, schema)


def select_ar_order(fits: DataFrame, key: str) -> DataFrame:
    """The lowest-AIC order per series (ties to the smaller order); NULL AICs never win."""
    return (fits.where(F.col("aic").isNotNull()).groupBy(key)
            .agg(F.min_by(F.struct("p", "aic"), F.struct("aic", "p")).alias("__best"))
            .select(key, F.col("__best.p").alias("p"), F.col("__best.aic").alias("aic")))


def adf(df: DataFrame, key: str, value: str) -> DataFrame:
    """Augmented Dickey-Fuller test per series on its non-null values in date order."""
    key_type = df.schema[key].dataType
    schema = _schema(key, key_type, [("stat", _D), ("p_value", _D), ("used_lag", _I), ("nobs", _L), ("status", _S)])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        r = adf_test(_series(pdf, value))
        return pd.DataFrame([{key: pdf[key].iloc[0], **r}], columns=schema.fieldNames())

    return spread_series(df.select(key, "date", value), key).groupBy(key).applyInPandas(fit, schema)


def arma11(df: DataFrame, key: str, value: str) -> DataFrame:
    """Maximum-likelihood ARMA(1,1) with a mean per series, missing months as missing observations."""
    key_type = df.schema[key].dataType
    schema = _schema(key, key_type, [("mean", _D), ("phi", _D), ("theta", _D), ("sigma2", _D),
                                     ("loglik", _D), ("aic", _D), ("status", _S)])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        r = arma11_fit(_series(pdf, value))
        return pd.DataFrame([{key: pdf[key].iloc[0], **r}], columns=schema.fieldNames())

    return spread_series(gridded(df, key, value), key).groupBy(key).applyInPandas(fit, schema)


def dynamics_report(keys: DataFrame, key: str, ar_choice: DataFrame, adf_rows: DataFrame,
                    arma_rows: DataFrame) -> DataFrame:
    """One row per series key: chosen AR order and AIC, ADF p-value, ARMA(1,1) AIC."""
    return (keys.select(key).distinct()
            .join(ar_choice.select(key, F.col("p").alias("ar_order"), F.col("aic").alias("ar_aic")), key, "left")
            .join(adf_rows.select(key, F.col("p_value").alias("adf_pvalue")), key, "left")
            .join(arma_rows.select(key, F.col("aic").alias("arma_aic")), key, "left"))


def _monthly_grid(pdf: pd.DataFrame, value: str) -> np.ndarray:
    """The series on its monthly grid from first to last date, NaN where a month is missing."""
    dates = pd.to_datetime(pdf["date"])
    months = (dates.dt.year * 12 + dates.dt.month).to_numpy()
    values = pdf[value].to_numpy(dtype=float, na_value=np.nan)
    grid = np.full(months.max() - months.min() + 1, np.nan)
    grid[months - months.min()] = values
    return grid


def dynamics_report_one_pass(df: DataFrame, key: str, value: str, max_order: int = 12) -> DataFrame:
    """The dynamics report computed in a single grouped pass (one shuffle, one Python stage).

    Same values as joining select_ar_order, adf and arma11: per series the AR order with the
    lowest AIC, the ADF p-value of the non-null values, and the ARMA(1,1) AIC.
    """
    key_type = df.schema[key].dataType
    schema = _schema(key, key_type, [("ar_order", _I), ("ar_aic", _D), ("adf_pvalue", _D), ("arma_aic", _D)])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        k = pdf[key].iloc[0]
        observed = pdf[pdf["date"].notna()]
        if observed.empty:
            return pd.DataFrame([{key: k}], columns=schema.fieldNames())
        grid = _monthly_grid(observed, value)
        order, aic = select_order(autoregressions(grid, max_order))
        return pd.DataFrame([{key: k, "ar_order": order, "ar_aic": aic,
                              "adf_pvalue": adf_test(grid)["p_value"], "arma_aic": arma11_fit(grid)["aic"]}],
                            columns=schema.fieldNames())

    return spread_series(df.select(key, "date", value), key).groupBy(key).applyInPandas(fit, schema)
