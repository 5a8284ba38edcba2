"""Hard negatives for contrastive training, by a vertical scan of the vectors.

A hard negative of an anchor and one of its positives is a vector of another label that scores nearly as high as
the positive. Vectors lie in blocks of columns, one for each dimension. An anchor reads the columns in descending
order of its own components. What the unread ones can still add lies between sums of their smallest and largest
contributions, so most vectors drop out of the candidates after a few columns; the rest get exact scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortscope.llm.tables import corpus_table, written

SCALE = 256
POSITIVES, NEGATIVES, PERCENT = 5, 5, 80
COLUMNS = 8  # read between two looks at the candidates
ANCHOR_BYTES = 16 << 20  # vectors of anchors that are sent to the executors at once


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """One row for each dimension; components that a vector lacks are 0."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), dimensions))
    out[np.arange(dimensions) < lengths[:, None]] = column.flatten().to_numpy()
    return np.ascontiguousarray(out.T)


def vertical_scan(columns: np.ndarray, spans: np.ndarray, anchor: np.ndarray, rows: np.ndarray, least: float, most: float, top: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``rows`` whose inner product with the anchor lies between ``least`` and ``most``, and the products.

    ``spans`` holds each column's smallest and largest value. With ``top``, rows that at least so many others are
    sure to beat may be left out.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    added = np.sort(anchor[order, None] * spans[order], axis=1)
    unread = np.append(np.cumsum(added[::-1], axis=0)[::-1], [[0.0, 0.0]], axis=0)
    scores = np.zeros(len(rows))
    for at in range(0, len(order), COLUMNS):
        read = order[at : at + COLUMNS]
        scores += anchor[read] @ columns[read[:, None], rows]
        low, high = unread[at + len(read)]
        if 0 < top <= len(rows):
            least = max(least, np.partition(scores, -top)[-top] + low)
        candidate = (scores + high >= least) & (scores + low <= most)
        rows, scores = rows[candidate], scores[candidate]
    return rows, scores


class PositiveSearch:
    """The highest scoring other vectors of an anchor's label."""

    def __init__(self, anchor_id: int, label, vector: np.ndarray, count: int):
        self.anchor_id, self.label, self.vector, self.count = anchor_id, label, vector, count
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0)

    def read(self, columns: np.ndarray, spans: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        least = self.scores[-1] if len(self.scores) == self.count else -np.inf
        rows, scores = vertical_scan(columns, spans, self.vector, np.flatnonzero((labels == self.label) & (ids != self.anchor_id)), least, np.inf, self.count)
        ids, scores = np.append(self.ids, ids[rows]), np.append(self.scores, scores)
        best = np.lexsort((ids, -scores))[: self.count]
        self.ids, self.scores = ids[best], scores[best]

    def found(self) -> Iterator[tuple]:
        for vec_id, score in zip(self.ids.tolist(), self.scores.tolist()):
            yield self.anchor_id, vec_id, int(score)


class NegativeSearch:
    """For each positive of an anchor, the highest scoring vectors of other labels within the positive's window."""

    def __init__(self, anchor_id: int, label, vector: np.ndarray, positives: list[tuple[int, int]], count: int, percent: float):
        self.anchor_id, self.label, self.vector, self.count = anchor_id, label, vector, count
        self.windows = [(vec_id, score, score * percent / 100) for vec_id, score in positives if score >= 0]
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0)

    def inside(self) -> list[np.ndarray]:
        """Places of each window's best among what was found, which is in order of rank."""
        first = [int(np.searchsorted(-self.scores, -score)) for _, score, _ in self.windows]
        best = [np.arange(a, min(a + self.count, len(self.scores))) for a in first]
        return [b[self.scores[b] >= low] for b, (_, _, low) in zip(best, self.windows)]

    def read(self, columns: np.ndarray, spans: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        if not self.windows:
            return
        least = min(self.scores[b[-1]] if len(b) == self.count else low for b, (_, _, low) in zip(self.inside(), self.windows))
        most = max(score for _, score, _ in self.windows)
        rows, scores = vertical_scan(columns, spans, self.vector, np.flatnonzero(labels != self.label), least, most)
        ids, scores = np.append(self.ids, ids[rows]), np.append(self.scores, scores)
        order = np.lexsort((ids, -scores))
        self.ids, self.scores = ids[order], scores[order]
        kept = np.unique(np.concatenate(self.inside()))
        self.ids, self.scores = self.ids[kept], self.scores[kept]

    def found(self) -> Iterator[tuple]:
        for (positive, score, _), places in zip(self.windows, self.inside()):
            for vec_id, negative_score in zip(self.ids[places].tolist(), self.scores[places].tolist()):
                yield self.anchor_id, positive, vec_id, score, int(negative_score)


def search(vectors: DataFrame, dimensions: int, searches: list[tuple], start: Callable, names: list[str]) -> DataFrame:
    """Run one search for each of the argument lists over all vectors; every task gives what it found in its own."""
    sent = vectors.sparkSession.sparkContext.broadcast(searches)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [start(*arguments) for arguments in sent.value]
        for batch in batches:
            if batch.num_rows:
                columns = matrix(batch.column("vector"), dimensions)
                spans = np.stack([columns.min(axis=1), columns.max(axis=1)], axis=1)
                ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
                for one in own:
                    one.read(columns, spans, ids, labels)
        if rows := [row for one in own for row in one.found()]:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return vectors.select("vec_id", "label", "vector").mapInArrow(run, ", ".join(f"{n} long" for n in names))


def best(found: DataFrame, within: list[str], score: str, vec_id: str, count: int) -> DataFrame:
    """The first ``count`` rows of each group by score, numbered from 1 as ``rank``."""
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(F.desc(score), vec_id))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, percent: float = PERCENT,
                   scale: int = SCALE, anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """One row per anchor, positive and hard negative, with their scores and the negative's rank.

    Reads ``vec_id``, ``embedding`` and ``label``. A component x counts as the whole number floor(scale * x); a score is
    the inner product with the anchor, exact up to 2^53. Higher scores come first, ties by smaller vec_id. An anchor's
    ``positives`` are its first other vectors of the same label. Their negatives are the first vectors of other labels
    that score at least ``percent`` of the positive and no more than it; a positive with a negative score has none.
    Vectors without an id or a label, and those that are NULL or hold a NULL or a value that isn't finite, take no part.
    Missing components of shorter vectors count as 0. Of rows with the same vec_id the one with the smallest label and
    vector counts. The anchors may be any number: they pass over the vectors in groups of ``anchor_bytes``.
    """
    spark = vectors.sparkSession
    whole = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole).select(F.col("vec_id").cast("long"), F.struct("label", numbers.alias("vector")).alias("row"), is_anchor.alias("anchor"))
    rows = rows.groupBy("vec_id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor")).select("vec_id", "row.*", "anchor")
    rows = written(rows, "vectors")
    dimensions = rows.agg(F.max(F.size("vector"))).first()[0] or 0

    def mined(anchors: list[tuple]) -> DataFrame:
        found = search(rows, dimensions, [(*a, positives) for a in anchors], PositiveSearch, ["anchor_id", "positive_id", "positive_score"])
        own: dict[int, list] = {a[0]: [] for a in anchors}
        for r in best(found, ["anchor_id"], "positive_score", "positive_id", positives).collect():  # a few rows an anchor
            own[r.anchor_id].append((r.positive_id, r.positive_score))
        found = search(rows, dimensions, [(*a, own[a[0]], negatives, percent) for a in anchors], NegativeSearch,
                       ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])
        found = best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
        return written(found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), "hard-negatives")

    results, group, most = [], [], max(1, anchor_bytes // (8 * max(dimensions, 1)))
    for r in rows.where("anchor").select("vec_id", "label", "vector").toLocalIterator():
        group.append((r.vec_id, r.label, np.pad(np.array(r.vector, np.float64), (0, dimensions - len(r.vector)))))
        if len(group) == most:
            results.append(mined(group))
            group = []
    if group or not results:
        results.append(mined(group))
    return reduce(DataFrame.unionByName, results)


def hard_negatives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector.

    A seventh of the vectors get the next label first, so that labels and vectors don't agree fully.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(corpus_table(spark, data_dir, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)
