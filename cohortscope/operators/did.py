"""Two-way fixed-effects difference-in-differences on balanced or unbalanced panels.

y = a[unit] + g[period] + effect * d + e. By Frisch-Waugh-Lovell the effect is the slope of
y on d after both sets of effects are partialled out. Unit effects are removed exactly by
demeaning within unit (a partitioned window). Period effects then solve the P x P system
M g = r with M = diag(n_p) - sum_u c_u c_u' / n_u, c_u being unit u's period indicators.
For the months of a calendar M is small: it is added up once from partial sums and serves many
scenarios (treatment definitions). For long panels, such as daily ones, M is never built:
conjugate gradients need only products with it, each one pass over the units, so memory grows
with the periods and not with their square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope.functions.stats import Z_95, two_sided_p
from cohortscope.session import new_run_dir
from cohortscope.sources import write_parquet_table

RESULT_COLUMNS = ["effect", "std_err", "z", "p_value", "ci_lower", "ci_upper", "n", "n_units", "n_periods"]
MATRIX_PERIODS = 1000  # up to here M takes 8 MB at most and is built
PRECISION = 1e-12


def _period_index(panel: DataFrame, period: str) -> tuple[DataFrame, int]:
    periods = sorted(r[0] for r in panel.select(period).distinct().collect())
    spark = panel.sparkSession
    schema = T.StructType([T.StructField(period, panel.schema[period].dataType),
                           T.StructField("__p", T.IntegerType())])
    return spark.createDataFrame([(p, i) for i, p in enumerate(periods)], schema), len(periods)


def _period_matrix(cells: DataFrame, unit: str, n_periods: int) -> np.ndarray:
    """M = diag(n_p) - sum_u c_u c_u' / n_u from (unit, __p) cells, without emitting pairs."""
    size = n_periods

    def add_unit(acc: np.ndarray, idx: np.ndarray) -> None:
        counts = np.bincount(idx, minlength=size).astype(float)
        acc -= np.outer(counts, counts) / counts.sum()
        acc[np.diag_indices(size)] += counts

    def partial(batches):
        # Rows arrive sorted by unit; a unit may straddle two Arrow batches, so the last unit
        # of each batch is held back until the next batch shows whether it continues.
        acc = np.zeros((size, size))
        held_unit, held_idx = None, np.zeros(0, dtype=np.int64)
        for pdf in batches:
            for u, grp in pdf.groupby(unit, sort=False):
                idx = grp["__p"].to_numpy()
                if held_unit is not None and u == held_unit:
                    held_idx = np.concatenate([held_idx, idx])
                    continue
                if held_unit is not None:
                    add_unit(acc, held_idx)
                held_unit, held_idx = u, idx
        if held_unit is not None:
            add_unit(acc, held_idx)
        nz = np.nonzero(acc)
        yield pd.DataFrame({"i": nz[0].astype("int32"), "j": nz[1].astype("int32"), "v": acc[nz]})

    schema = "i int, j int, v double"
    parts = (cells.repartition(unit).sortWithinPartitions(unit).mapInPandas(partial, schema)
             .groupBy("i", "j").agg(F.sum("v").alias("v"))
             .groupBy("i").agg(F.collect_list("j").alias("j"), F.collect_list("v").alias("v")))
    m = np.zeros((size, size))
    for r in parts.toLocalIterator():  # one row a period
        m[r.i, r.j] = r.v
    return m


def _remove_unit_means(units: DataFrame, values: np.ndarray) -> np.ndarray:
    """M times ``values`` (a row a period): per period, the sum over its units of the value less the unit's mean."""
    sent = units.sparkSession.sparkContext.broadcast(values)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = sent.value, np.zeros(values.shape)
        for batch in batches:
            if batch.num_rows:
                column = batch.column("periods")
                periods, sizes = column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())
                own = known[periods]
                means = np.add.reduceat(own, np.cumsum(sizes) - sizes, axis=0) / sizes[:, None]
                own -= np.repeat(means, sizes, axis=0)
                for k in range(own.shape[1]):
                    total[:, k] += np.bincount(periods, own[:, k], len(total))
        row, col = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(row, pa.int32()), pa.array(col, pa.int32()), pa.array(total[row, col])], ["i", "k", "v"])

    sums = units.mapInArrow(partial, "i int, k int, v double").groupBy("i", "k").agg(F.sum("v").alias("v")).toPandas()
    sent.unpersist()
    out = np.zeros(values.shape)
    out[sums["i"], sums["k"]] = sums["v"]
    return out


def conjugate_gradients(times_matrix: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray,
                        precision: float = PRECISION) -> np.ndarray:
    """Solve M g = r for every column of ``rhs`` at once, given only products with M.

    Residuals are scaled by M's diagonal, which makes a balanced panel take one step.
    """
    found, residual = np.zeros(rhs.shape), rhs.copy()
    scaled = residual / diagonal[:, None]
    step, size = scaled.copy(), (residual * scaled).sum(axis=0)
    enough = precision**2 * size
    for _ in range(len(rhs)):
        going = size > enough
        if not going.any():
            break
        product = times_matrix(step)
        length = np.where(going, size / np.where(going, (step * product).sum(axis=0), 1), 0)
        found += length * step
        residual -= length * product
        scaled = residual / diagonal[:, None]
        earlier, size = size, np.where(going, (residual * scaled).sum(axis=0), size)
        step = scaled + np.where(going, size / np.where(going, earlier, 1), 0) * step
    return found


def _long_period_effects(cells: DataFrame, unit: str, rhs: np.ndarray) -> np.ndarray:
    """The period effects without building M."""
    units = cells.groupBy(unit).agg(F.collect_list("__p").alias("periods")).select("periods")
    units = cells.sparkSession.read.parquet(write_parquet_table(units, new_run_dir(cells.sparkSession, "panel-units")))
    rows = np.zeros(len(rhs))
    for p, n in cells.groupBy("__p").count().collect():  # one row a period
        rows[p] = n
    return conjugate_gradients(lambda v: _remove_unit_means(units, v), rows, rhs)


def period_effects(cells: DataFrame, unit: str, rhs: np.ndarray) -> np.ndarray:
    """The period effects g with M g = r, one column for each of ``rhs``; cells are distinct (unit, __p) rows."""
    if len(rhs) > MATRIX_PERIODS:
        return _long_period_effects(cells, unit, rhs)
    return np.linalg.pinv(_period_matrix(cells, unit, len(rhs))) @ rhs


def twfe_effects(panel: DataFrame, unit: str, period: str, y: str, treatment: str,
                 scenario_cols: list[str] | None = None, clustered: bool = False) -> DataFrame:
    """Effect of ``treatment`` per scenario with HC1 error (scale n / (n - units - periods)).

    ``clustered`` lets errors correlate within a unit: scores are summed by unit before they are squared, the
    scale is units / (units - 1) * (n - 1) / (n - units - periods), and without degrees of freedom the effect
    is NULL.

    ``panel`` holds one row per scenario, unit and period; the unit-period cells must be the
    same in every scenario (scenarios differ only in the treatment column).
    """
    keys = list(scenario_cols or [])
    single = not keys
    if single:
        panel, keys = panel.withColumn("__scenario", F.lit(0)), ["__scenario"]
    spark = panel.sparkSession
    base = panel.select(unit, period).distinct()
    index, n_periods = _period_index(base, period)
    rows = panel.join(F.broadcast(index), period).select(*keys, unit, "__p", F.col(y).cast("double").alias("__y"),
                                                         F.col(treatment).cast("double").alias("__x"))
    wu = Window.partitionBy(*keys, unit)
    rows = rows.withColumn("__xu", F.col("__x") - F.avg("__x").over(wu)) \
               .withColumn("__yu", F.col("__y") - F.avg("__y").over(wu))
    rhs = rows.groupBy(*keys, "__p").agg(F.sum("__xu").alias("rx"), F.sum("__yu").alias("ry")).collect()

    by_scenario: dict[tuple, tuple[np.ndarray, np.ndarray]] = {}
    for r in rhs:
        k = tuple(r[c] for c in keys)
        rx, ry = by_scenario.setdefault(k, (np.zeros(n_periods), np.zeros(n_periods)))
        rx[r["__p"]] = r["rx"]
        ry[r["__p"]] = r["ry"]
    sums = np.array([s for pair in by_scenario.values() for s in pair]).reshape(-1, n_periods).T
    gamma = period_effects(base.join(F.broadcast(index), period), unit, sums)
    gamma_rows = [(*k, p, float(gamma[p, 2 * i]), float(gamma[p, 2 * i + 1])) for i, k in enumerate(by_scenario) for p in range(n_periods)]
    key_fields = [T.StructField(c, panel.schema[c].dataType) for c in keys]
    gschema = T.StructType(key_fields + [T.StructField("__p", T.IntegerType()),
                                         T.StructField("__gx", T.DoubleType()), T.StructField("__gy", T.DoubleType())])
    gammas = spark.createDataFrame(gamma_rows, gschema)

    resid = (rows.join(F.broadcast(gammas), keys + ["__p"])
             .withColumn("__xt", F.col("__xu") - (F.col("__gx") - F.avg("__gx").over(wu)))
             .withColumn("__yt", F.col("__yu") - (F.col("__gy") - F.avg("__gy").over(wu))))
    first = resid.groupBy(*keys).agg(
        F.sum(F.col("__xt") * F.col("__xt")).alias("__sxx"), F.sum(F.col("__xt") * F.col("__yt")).alias("__sxy"),
        F.sum(F.col("__xu") * F.col("__xu")).alias("__sx0"),
        F.count(F.lit(1)).alias("n"), F.count_distinct(unit).alias("n_units"),
        F.count_distinct("__p").alias("n_periods"))
    identified = F.col("__sxx") > F.lit(1e-9) * F.greatest(F.col("__sx0"), F.lit(1e-12))
    first = first.withColumn("effect", F.when(identified, F.col("__sxy") / F.col("__sxx")))
    joined = resid.join(F.broadcast(first.select(*keys, "effect")), keys)
    score = F.col("__xt") * (F.col("__yt") - F.col("effect") * F.col("__xt"))
    scores = joined.groupBy(*keys, unit).agg(F.sum(score).alias("__s")) if clustered else joined.withColumn("__s", score)
    meat = scores.groupBy(*keys).agg(F.sum(F.col("__s") ** 2).alias("__meat"))
    out = first.join(meat, keys)
    dof = F.col("n") - F.col("n_units") - F.col("n_periods")
    scale = F.col("n") / dof
    if clustered:
        out = out.withColumn("effect", F.when(dof > 0, F.col("effect")))
        scale = F.col("n_units") / (F.col("n_units") - 1) * (F.col("n") - 1) / dof
    se = F.when(F.col("effect").isNotNull() & (dof > 0), F.sqrt(scale * F.col("__meat")) / F.col("__sxx"))
    z = F.when(se > 0, F.col("effect") / se)
    keep = [] if single else keys
    return out.select(*keep, "effect", se.alias("std_err"), z.alias("z"), two_sided_p(z).alias("p_value"),
                      (F.col("effect") - Z_95 * se).alias("ci_lower"), (F.col("effect") + Z_95 * se).alias("ci_upper"),
                      F.col("n").cast("long"), F.col("n_units").cast("long"), F.col("n_periods").cast("long"))


def twfe_multi_effects(panel: DataFrame, unit: str, period: str, y: str, regressors: list[str], clustered: bool = False) -> list[dict]:
    """Least-squares coefficients of several regressors with unit and period effects, HC1 errors.

    ``clustered`` lets errors correlate within a unit, as in ``twfe_effects``.

    Each regressor is partialled out of both sets of effects exactly as in ``twfe_effects``;
    the K x K normal equations and the HC1 meat then come from one aggregate each, so only
    K x K sums and P-vectors reach the driver. HC1 scale: n / (n - units - periods + 1 - K).
    A regressor that is collinear with the effects or the others gets NULL values.
    """
    k = len(regressors)
    base = panel.select(unit, period).distinct()
    index, n_periods = _period_index(base, period)
    wu = Window.partitionBy(unit)
    cols = regressors + [y]
    rows = panel.join(F.broadcast(index), period).select(unit, "__p", *[F.col(c).cast("double").alias(c) for c in cols])
    for c in cols:
        rows = rows.withColumn(f"__u_{c}", F.col(c) - F.avg(c).over(wu))
    sums = {r["__p"]: r for r in rows.groupBy("__p").agg(*[F.sum(f"__u_{c}").alias(c) for c in cols]).collect()}
    rhs = np.array([[sums[p][c] if p in sums else 0.0 for c in cols] for p in range(n_periods)]).reshape(n_periods, k + 1)
    gamma = period_effects(base.join(F.broadcast(index), period), unit, rhs)
    spark = panel.sparkSession
    gschema = T.StructType([T.StructField("__p", T.IntegerType())]
                           + [T.StructField(f"__g_{c}", T.DoubleType()) for c in cols])
    gammas = spark.createDataFrame([(p, *map(float, gamma[p])) for p in range(n_periods)], gschema)
    rows = rows.join(F.broadcast(gammas), "__p")
    for c in cols:
        rows = rows.withColumn(f"__t_{c}", F.col(f"__u_{c}") - (F.col(f"__g_{c}") - F.avg(f"__g_{c}").over(wu)))
    xt = [F.col(f"__t_{c}") for c in regressors]
    yt = F.col(f"__t_{y}")
    moments = rows.agg(*[F.sum(xt[i] * xt[j]).alias(f"g{i}_{j}") for i in range(k) for j in range(i, k)],
                       *[F.sum(xt[i] * yt).alias(f"b{i}") for i in range(k)],
                       *[F.sum(F.col(f"__u_{c}") ** 2).alias(f"s{i}") for i, c in enumerate(regressors)],
                       F.count(F.lit(1)).alias("n"), F.count_distinct(unit).alias("units")).first()
    gram = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            gram[i, j] = gram[j, i] = moments[f"g{i}_{j}"] or 0.0  # sums over no rows are NULL
    b = np.array([moments[f"b{i}"] or 0.0 for i in range(k)])
    identified = np.array([gram[i, i] > 1e-9 * max(moments[f"s{i}"] or 0.0, 1e-12) for i in range(k)])
    keep = np.where(identified)[0]
    beta = np.full(k, np.nan)
    if len(keep) and np.linalg.matrix_rank(gram[np.ix_(keep, keep)]) == len(keep):
        beta[keep] = np.linalg.solve(gram[np.ix_(keep, keep)], b[keep])
    else:
        keep = np.array([], dtype=int)
    n, units = moments["n"], moments["units"]
    cov = np.full((k, k), np.nan)
    dof = n - units - n_periods + 1 - len(keep)
    if len(keep) and dof > 0:
        fitted = sum(F.lit(float(beta[i])) * xt[i] for i in keep)
        e = yt - fitted
        scores = rows.select(unit, *[(e * xt[i]).alias(f"s{i}") for i in keep])
        scale = n / dof
        if clustered:
            scores = scores.groupBy(unit).agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in keep])
            scale = units / max(units - 1, 1) * (n - 1) / dof
        meat_row = scores.agg(*[F.sum(F.col(f"s{i}") * F.col(f"s{j}")).alias(f"m{i}_{j}") for i in keep for j in keep]).first()
        meat = np.array([[meat_row[f"m{i}_{j}"] for j in keep] for i in keep])
        bread = np.linalg.inv(gram[np.ix_(keep, keep)])
        cov[np.ix_(keep, keep)] = bread @ meat @ bread * scale
    out = []
    for i, name in enumerate(regressors):
        effect = None if np.isnan(beta[i]) else float(beta[i])
        se = None if np.isnan(cov[i, i]) or cov[i, i] <= 0 else float(np.sqrt(cov[i, i]))
        out.append({"term": name, "effect": effect, "std_err": se, "n": int(n), "n_units": int(units),
                    "n_periods": n_periods})
    return out
