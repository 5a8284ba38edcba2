"""STL decomposition of many series at once: one grouped Pandas UDF call per series key.

Rows are shuffled by key so each series lands whole in one task; a series is a handful of
monthly points, so the per-group memory is tiny however many series there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope.operators.panel import interpolate_linear, regularize_monthly, spread_series
from cohortscope.operators.stl_kernel import stl


def stl_schema(key: str, key_type: T.DataType = T.StringType()) -> T.StructType:
    return T.StructType([T.StructField(key, key_type), T.StructField("date", T.DateType())]
                        + [T.StructField(c, T.DoubleType()) for c in ("observed", "seasonal", "trend", "resid")])


def stl_decompose(filled: DataFrame, key: str, value: str, period: int = 12, min_length: int = 24) -> DataFrame:
    """Decompose each gap-free series (key, date, value); series shorter than min_length give no rows."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        y = pdf[value].to_numpy(dtype=float)
        if len(y) < min_length or np.isnan(y).any():
            return pd.DataFrame(columns=[key, "date", "observed", "seasonal", "trend", "resid"])
        seasonal, trend, resid = stl(y, period)
        return pd.DataFrame({key: pdf[key].to_numpy(), "date": pdf["date"].to_numpy(), "observed": y,
                             "seasonal": seasonal, "trend": trend, "resid": resid})

    key_type = filled.schema[key].dataType
    return spread_series(filled.select(key, "date", value), key).groupBy(key).applyInPandas(fit, stl_schema(key, key_type))


def fit_window_series(panel: DataFrame, key: str, value: str, start: str, end: str) -> DataFrame:
    """Panel rows inside [start, end] on each series' own monthly grid, gaps filled linearly."""
    window = panel.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    grid = regularize_monthly(window, key, value)
    return interpolate_linear(grid, key, value, "__filled").select(key, "date", F.col("__filled").alias(value))
