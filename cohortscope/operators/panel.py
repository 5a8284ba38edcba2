"""Keyed monthly panels: grids, gap filling, seasonal profiles, linear trends and z-scores.

A panel is a long table (key, date, value). Every operator here partitions by the series
key, so the work spreads over as many tasks as there are series; global values (the first
date of a table) are one-number aggregates, never unpartitioned windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.dates import month_start, months_between_starts, valid_month


def monthly_panel(movements: DataFrame, key: F.Column, key_name: str) -> DataFrame:
    """Net jobs and row counts per series key and month over valid movement rows."""
    rows = movements.where(valid_month("ano", "mes") & F.col("cbo_2002").isNotNull()
                           & F.col("saldo_movimentacao").isNotNull())
    return (rows.groupBy(key.alias(key_name), month_start("ano", "mes").alias("date"))
            .agg(F.sum("saldo_movimentacao").cast("long").alias("net_jobs"),
                 F.count(F.lit(1)).cast("long").alias("n_rows")))


def regularize_monthly(panel: DataFrame, key: str, value: str, date: str = "date") -> DataFrame:
    """Every month from each series' first to last date; months the panel lacks get NULL."""
    grid = (panel.groupBy(key).agg(F.min(date).alias("__lo"), F.max(date).alias("__hi"))
            .select(key, F.explode(F.sequence("__lo", "__hi", F.expr("INTERVAL 1 MONTH"))).alias(date)))
    return grid.join(panel.select(key, date, value), [key, date], "left")


def interpolate_linear(grid: DataFrame, key: str, value: str, out: str, date: str = "date") -> DataFrame:
    """Fill NULLs on the straight line between known neighbours, by month position.

    Trailing NULLs repeat the last known value; leading NULLs stay NULL.
    """
    pos = F.col("__pos")
    w = Window.partitionBy(key).orderBy(date)
    before = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    known = F.col(value).isNotNull()
    df = (grid.withColumn("__pos", months_between_starts(F.col(date), F.min(date).over(Window.partitionBy(key))))
          .withColumn("__v0", F.last(F.col(value).cast("double"), ignorenulls=True).over(before))
          .withColumn("__p0", F.last(F.when(known, pos), ignorenulls=True).over(before))
          .withColumn("__v1", F.first(F.col(value).cast("double"), ignorenulls=True).over(after))
          .withColumn("__p1", F.first(F.when(known, pos), ignorenulls=True).over(after)))
    filled = (F.when(known, F.col(value).cast("double"))
              .when(F.col("__v0").isNull(), F.lit(None).cast("double"))
              .when(F.col("__v1").isNull(), F.col("__v0"))
              .otherwise(F.col("__v0") + (F.col("__v1") - F.col("__v0"))
                         * (pos - F.col("__p0")) / (F.col("__p1") - F.col("__p0"))))
    return df.withColumn(out, filled).drop("__pos", "__v0", "__p0", "__v1", "__p1")


def seasonal_profile(parts: DataFrame, key: str, date: str = "date") -> DataFrame:
    """Mean seasonal part per series and calendar month."""
    return (parts.groupBy(key, F.month(date).alias("month"))
            .agg(F.avg("seasonal").alias("seasonal")))


def spread_series(df: DataFrame, key: str) -> DataFrame:
    """Shuffle series by key over as many tasks as any shuffle has, however few executors are up yet."""
    spark = df.sparkSession
    return df.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism), key)


def seasonal_adjust(panel: DataFrame, profile: DataFrame, key: str, value: str, out: str,
                    date: str = "date") -> DataFrame:
    """Look up each row's calendar-month factor and subtract it (NULL when the series has none)."""
    prof = profile.select(key, F.col("month").alias("__m"), "seasonal")
    return (panel.withColumn("__m", F.month(date)).join(prof, [key, "__m"], "left")
            .drop("__m").withColumn(out, F.col(value) - F.col("seasonal")))


def add_elapsed_months(df: DataFrame, date: str = "date", out: str = "t", where: F.Column | None = None) -> DataFrame:
    """t = days since the earliest date of the (filtered) table, over 30."""
    scope = df.where(where) if where is not None else df
    first = scope.agg(F.min(date)).first()[0]
    if first is None:
        return df.withColumn(out, F.lit(None).cast("double"))
    return df.withColumn(out, F.datediff(F.col(date), F.lit(first)).cast("double") / 30.0)


def linear_trend(df: DataFrame, key: str, y: str, x: str = "t") -> DataFrame:
    """Least-squares line y = intercept + slope * x per series, with n and R^2.

    Built from per-key moments in one aggregate (partial sums combine map-side).
    """
    rows = df.where(F.col(y).isNotNull() & F.col(x).isNotNull())
    g = rows.groupBy(key).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(x).alias("__mx"), F.avg(y).alias("__my"),
        F.covar_pop(x, y).alias("__cxy"), F.var_pop(x).alias("__vx"), F.var_pop(y).alias("__vy"),
    )
    ok = (F.col("n") >= 2) & (F.col("__vx") > 0)
    slope = F.when(ok, F.col("__cxy") / F.col("__vx"))
    intercept = F.when(ok, F.col("__my") - slope * F.col("__mx"))
    r2 = F.when(ok & (F.col("__vy") > 0), F.col("__cxy") * F.col("__cxy") / (F.col("__vx") * F.col("__vy")))
    return g.select(key, "n", intercept.alias("intercept"), slope.alias("slope"), r2.alias("r2"))


def detrend(df: DataFrame, lines: DataFrame, key: str, y: str, out: str, x: str = "t") -> DataFrame:
    """Residual of each row from its series' line; NULL when the value or the line is NULL."""
    l = lines.select(key, F.col("intercept").alias("__a"), F.col("slope").alias("__b"))
    return (df.join(l, key, "left")
            .withColumn(out, F.col(y) - (F.col("__a") + F.col("__b") * F.col(x))).drop("__a", "__b"))


def zscore(df: DataFrame, key: str, value: str, out: str, source: str | None = None) -> DataFrame:
    """(value - series mean) / series sample deviation; NULL for a constant or one-value series.

    ``source`` names the column that ``value`` was computed from: a deviation below 1e-12 of its largest
    size is rounding noise and counts as none.
    """
    w = Window.partitionBy(key)
    sd = F.stddev_samp(value).over(w)
    noise = F.max(F.abs(F.col(source or value))).over(w) * 1e-12
    return df.withColumn(out, F.when(sd > noise, (F.col(value) - F.avg(value).over(w)) / sd))
