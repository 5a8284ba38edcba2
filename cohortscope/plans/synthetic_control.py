"""Synthetic controls: exposed occupation groups against mixes of less exposed ones that moved alike."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortscope.functions.dates import month_start, valid_month
from cohortscope.functions.stats import steady_sum
from cohortscope.functions.text import code_prefix
from cohortscope.operators.simplex import mixing_weights
from cohortscope.plans.inputs import load
from cohortscope.plans.occupations import STUDY_START, scored_occupations

EXPOSED = 10
RIDGE = 0.1


def standard_series(movements: DataFrame, start: str) -> DataFrame:
    """(unit, deviation, before, after): monthly net jobs by two-character code, standardised by the months before ``start``.

    Months without a unit's movements count 0. Units whose series doesn't vary before ``start`` are left out.
    """
    unit = code_prefix("cbo_2002", 2).alias("unit")
    sums = (movements.where(valid_month("ano", "mes")).groupBy(unit, month_start("ano", "mes").alias("date"))
            .agg(F.coalesce(F.sum("saldo_movimentacao"), F.lit(0)).alias("v")).checkpoint())
    months = sorted(r.date for r in sums.select("date").distinct().collect())
    early = sum(m < dt.date.fromisoformat(start) for m in months)
    found = F.map_from_entries(F.collect_list(F.struct("date", F.col("v").cast("double").alias("v"))))
    grid = F.array(*map(F.lit, months)).cast("array<date>")
    series = sums.where("unit IS NOT NULL").groupBy("unit").agg(found.alias("found")).select(
        "unit", F.transform(grid, lambda m: F.coalesce(F.col("found")[m], F.lit(0.0))).alias("v"))
    moments = series.select("unit", F.explode(F.slice("v", 1, early)).alias("x")).groupBy("unit").agg(
        F.avg("x").alias("mean"), F.stddev_samp("x").alias("deviation")).where("deviation > 0")
    y = F.transform("v", lambda v: (v - F.col("mean")) / F.col("deviation"))
    return (series.join(moments, "unit").withColumn("y", y)
            .select("unit", "deviation", F.slice("y", 1, early).alias("before"), F.slice("y", early + 1, len(months)).alias("after")))


def synthetic_control_effects(movements: DataFrame, occupations: DataFrame, start: str = STUDY_START) -> DataFrame:
    """Mean gap between each occupation group's net jobs and those of its synthetic control, with a placebo test.

    The groups with the highest augmentation scores are exposed, the others are donors. Donors get a control from the
    other donors, which shows how large gaps are without exposure. Without a donor all results are NULL.
    """
    scores = (occupations.where("aug IS NOT NULL").groupBy(code_prefix("cbo_2002", 2).alias("unit"))
              .agg((steady_sum(F.col("aug")) / F.count("aug")).alias("score")))
    order = Window.orderBy(F.desc(F.round("score", 9)), "unit")  # one row for each two-character code
    units = (standard_series(movements, start).join(scores, "unit")
             .withColumn("exposed", (F.row_number().over(order) <= EXPOSED).cast("int")).drop("score").checkpoint())
    donors = units.where("exposed = 0").select("unit", "before", "after").orderBy("unit").toPandas()

    def gaps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for r in rows.itertuples():
                others = donors[donors["unit"] != r.unit]
                fit_before = fit_after = effect = None
                if len(others):
                    before, after = np.column_stack(others["before"]), np.column_stack(others["after"])
                    weights = mixing_weights(r.before, before, RIDGE)
                    fit_before, late = np.sqrt(np.mean((r.before - before @ weights) ** 2)), r.after - after @ weights
                    if len(late):
                        fit_after, effect = np.sqrt(np.mean(late**2)), r.deviation * late.mean()
                out.append((r.unit, r.exposed, fit_before, fit_after, effect))
            yield pd.DataFrame(out, columns=["unit", "exposed", "fit_before", "fit_after", "effect"])

    fits = units.repartition(units.sparkSession.sparkContext.defaultParallelism, "unit").mapInPandas(
        gaps, "unit string, exposed int, fit_before double, fit_after double, effect double").checkpoint()
    ratio = F.try_divide("fit_after", "fit_before")
    placebos = [r[0] for r in fits.where("exposed = 0").select(ratio).collect() if r[0] is not None]
    known = F.array(*map(F.lit, placebos)).cast("array<double>")
    own = F.when(F.col("exposed") == 1, 1).otherwise(0)  # a donor is among the placebos already
    as_large = F.size(F.filter(known, lambda v: v >= ratio)) + own
    return fits.withColumn("p_value", F.when(ratio.isNotNull(), as_large / (F.lit(len(placebos)) + own)))


def synthetic_control_effects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effects on the most exposed occupation groups, and the placebo effects on all others."""
    (movements,) = load(spark, data_dir, "job_movements")
    return synthetic_control_effects(movements, scored_occupations(spark, data_dir))
