import math
import random

import pytest
from pyspark.sql import functions as F

from cohortscope.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, anchor string, rank int"


def make(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA)


def reference(rows, step):
    """Every anchor against every row, by the definition."""
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
              if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (label, anchor) in usable.items():
        if a % step:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(anchor, v)), i) for i, (_, v) in usable.items() if i != a)
        for p, positive in [(s, i) for s, i in ranked if usable[i][0] == label][:5]:
            inside = [(s, i) for s, i in ranked if usable[i][0] != label and 80 * -p <= 100 * -s <= 100 * -p]
            out += [(a, positive, rank + 1, i, -p, -s) for rank, (s, i) in enumerate(inside[:5])]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    """Clusters with ties, many copies of one vector, and rows that take no part."""
    draw = random.Random(3)
    centres = [[draw.gauss(0, 0.3) for _ in range(20)] for _ in range(4)]
    rows = [(i, [float(round((c + draw.gauss(0, 0.2)) * 8) / 8) for c in centres[i % 4]], draw.randrange(4)) for i in range(600)]
    rows += [(i, [0.25] * 20, i % 3) for i in range(600, 900)]
    rows += [(900, None, 1), (910, [0.5] * 20, None), (920, [math.nan] * 20, 1), (930, [None] * 20, 1), (940, [math.inf] * 20, 2), (950, [], 1), (960, [0.5] * 7, 2), (970, [-0.5] * 20, 3)]
    return rows


def test_equals_comparing_all(spark, vectors):
    got = hard_negatives(make(spark, vectors).repartition(5), F.col("vec_id") % 10 == 0)
    want = reference(vectors, 10)
    assert len(want) > 1000 and sorted(map(tuple, got.collect())) == want


def test_groups_of_anchors_and_repeated_rows(spark, vectors):
    rows = vectors[:80] + vectors[600:620]
    got = hard_negatives(make(spark, rows + rows[:30]), F.col("vec_id") % 20 == 0, anchor_bytes=400)
    assert sorted(map(tuple, got.collect())) == reference(rows, 20)


def test_small_tables(spark):
    assert hard_negatives(make(spark, []), F.lit(True)).count() == 0
    assert hard_negatives(make(spark, [(0, [1.0], 1)]), F.lit(True)).count() == 0
