"""Least squares over single rows with several sets of fixed effects, such as occupation, town and month.

By Frisch-Waugh-Lovell a regressor's effect is the slope between what the fixed effects leave of the outcome and of
the regressor. Their normal equations need only the number of rows for each pair of levels, so the rows are read
once for these counts. Conjugate gradients then work on the counts, whose size follows from the levels and not from
the rows. One more pass sums the products of what is left by cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.stats import Z_95
from cohortscope.operators.did import conjugate_gradients
from cohortscope.session import new_run_dir
from cohortscope.sources import write_parquet_table

COUNT_TASKS = 16  # the counts of level pairs are read in every step, by this many tasks at most
PRECISION = 1e-9
SCHEMA = ("term string, effect double, std_err double, z double, p_value double, ci_lower double, ci_upper double, "
          "n long, n_clusters long")


def _stored(df: DataFrame, name: str) -> DataFrame:
    return df.sparkSession.read.parquet(write_parquet_table(df, new_run_dir(df.sparkSession, name)))


def _numbered(rows: DataFrame, effects: Sequence[str], values: Sequence[str], cluster: str) -> tuple[DataFrame, int]:
    """(levels, values, cluster) rows, a level being the number of one value of one effect; NULL is a value too."""
    each = F.explode(F.array(*[F.struct(F.lit(e).alias("effect"), F.col(e).cast("string").alias("value")) for e in effects]))
    levels = rows.select(each.alias("each")).select("each.*").distinct()
    levels = _stored(levels.withColumn("level", F.row_number().over(Window.orderBy("effect", "value")) - 1), "levels")
    for e in effects:
        own = levels.where(F.col("effect") == e).select(F.col("value").alias("__value"), F.col("level").alias(f"__{e}"))
        rows = rows.join(own, F.col(e).cast("string").eqNullSafe(F.col("__value"))).drop("__value")
    rows = rows.select(F.array(*[f"__{e}" for e in effects]).alias("levels"),
                       F.array(*[F.col(v).cast("double") for v in values]).alias("values"), F.col(cluster).alias("cluster"))
    return _stored(rows, "numbered-rows"), levels.count()


def _times_counts(pairs: DataFrame, diagonal: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The normal equations' matrix times ``vectors`` (a row a level)."""
    sent = pairs.sparkSession.sparkContext.broadcast(vectors)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        total = np.zeros(known.shape)
        for batch in batches:
            i, j, n = (column.to_numpy() for column in batch.columns)
            for k in range(known.shape[1]):
                total[:, k] += np.bincount(i, n * known[j, k], len(known)) + np.bincount(j, n * known[i, k], len(known))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    out = diagonal[:, None] * vectors
    for row in pairs.mapInArrow(partial, "total binary").collect():
        out += np.frombuffer(row.total).reshape(vectors.shape)
    sent.unpersist()
    return out


def _level_effects(rows: DataFrame, n_levels: int, n_effects: int, n_values: int) -> np.ndarray:
    """The fixed effects of each value column, a row a level."""
    sums = rows.select(F.explode("levels").alias("level"), "values").groupBy("level").agg(
        F.count("*").alias("n"), *[F.sum(F.col("values")[k]).alias(f"v{k}") for k in range(n_values)]).toPandas().sort_values("level")
    diagonal, rhs = sums["n"].to_numpy(float), sums[[f"v{k}" for k in range(n_values)]].to_numpy(float)
    levels = F.col("levels")
    codes = F.explode(F.array(*[levels[a].cast("long") * n_levels + levels[b] for a, b in combinations(range(n_effects), 2)]))
    counts = rows.select(codes.alias("code")).groupBy("code").count()
    pairs = _stored(counts.select(F.expr(f"code div {n_levels}").alias("i"), (F.col("code") % n_levels).alias("j"), "count"), "level-pairs")
    return conjugate_gradients(lambda v: _times_counts(pairs.coalesce(COUNT_TASKS), diagonal, v), diagonal, rhs, PRECISION)


def absorbed_regression(rows: DataFrame, effects: Sequence[str], y: str, regressors: Sequence[str], cluster: str) -> DataFrame:
    """One regression of ``y`` per regressor, with one effect for each value (NULL included) of each of ``effects``.

    Errors are clustered, with scale clusters / (clusters - 1). Estimates are NULL if the effects leave nothing of a
    regressor, or with fewer than two clusters; so they are for an empty table.
    """
    spark, k = rows.sparkSession, len(regressors)
    rows, n_levels = _numbered(rows, effects, [*regressors, y], cluster)
    found = _level_effects(rows, n_levels, len(effects), k + 1) if n_levels else np.zeros((0, k + 1))
    sent = spark.sparkContext.broadcast(found)

    def left_over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                levels = batch.column("levels").flatten().to_numpy().reshape(batch.num_rows, -1)
                values = batch.column("values").flatten().to_numpy().reshape(batch.num_rows, -1)
                left = values - sum(sent.value[levels[:, e]] for e in range(levels.shape[1]))
                yield pa.RecordBatch.from_arrays([batch.column("cluster"), *map(pa.array, (values[:, :k] ** 2).T), *map(pa.array, left.T.copy())], names)

    names = ["cluster", *[f"size{i}" for i in range(k)], *[f"r{i}" for i in range(k + 1)]]
    left = rows.mapInArrow(left_over, ", ".join(f"{c} {'double' if c != 'cluster' else 'string'}" for c in names))
    sums = left.groupBy("cluster").agg(F.count("*").alias("n"), *[total for i in range(k) for total in (
        F.sum(f"size{i}").alias(f"size{i}"), F.sum(F.col(f"r{i}") ** 2).alias(f"xx{i}"),
        F.sum(F.col(f"r{i}") * F.col(f"r{k}")).alias(f"xy{i}"))]).toPandas()
    n, n_clusters, out = int(sums["n"].sum()), len(sums), []
    for i, term in enumerate(regressors):
        xx, xy = sums[f"xx{i}"].to_numpy(float), sums[f"xy{i}"].to_numpy(float)
        if n_clusters < 2 or xx.sum() <= 1e-12 * sums[f"size{i}"].sum():
            out.append((term, *[None] * 6, n, n_clusters))
            continue
        effect = float(xy.sum() / xx.sum())
        error = math.sqrt(n_clusters / (n_clusters - 1) * ((xy - effect * xx) ** 2).sum()) / float(xx.sum())
        z = effect / error if error else None
        out.append((term, effect, error, z, None if z is None else math.erfc(abs(z) / math.sqrt(2)),
                    effect - Z_95 * error, effect + Z_95 * error, n, n_clusters))
    return spark.createDataFrame(out, SCHEMA)
