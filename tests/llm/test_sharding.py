import itertools
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortscope.llm.sharding import balanced_shards, shard_documents


def check(rows, placed, shards):
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in placed) == sorted((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows)
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    counts = [len(slots[s]) for s in range(shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def split(rows, placed):
    """Groups of equal texts that lie in more than one shard, with their sizes."""
    where, text = defaultdict(set), dict(rows)
    for r in placed:
        where[text[r.doc_id]].add(r.shard)
    return {t: len(s) for t, s in where.items() if len(s) > 1}


def test_equal_texts_stay_together(docs):
    rows = [(i, f"copy {i % 90}" if i < 400 else f"single {i}") for i in range(1000)] + [(5000 + i, "hot") for i in range(300)]
    placed = shard_documents(docs(rows), 10).collect()
    check(rows, placed, 10)
    assert set(split(rows, placed)) == {"hot"} and split(rows, placed)["hot"] <= 6


@pytest.mark.parametrize("rows", [
    [], [(1, None)], [(1, None), (2, ""), (2, "")], [(i, "same") for i in range(101)], [(i, f"pair {i // 2}") for i in range(200)],
], ids=["none", "one", "empty texts", "all equal", "all paired"])
def test_odd_tables(docs, rows):
    placed = shard_documents(docs(rows), 7).collect()
    check(rows, placed, 7)
    if len(rows) == 200:
        assert len(split(rows, placed)) <= 7


def cut(pairs, shard):
    return sum(shard[a] != shard[b] for a, b in pairs)


def test_few_links_of_a_small_graph_are_cut(spark):
    rng = random.Random(4)
    ratios = []
    for _ in range(3):
        order = rng.sample(range(10), 10)
        inside = [p for half in (order[:5], order[5:]) for p in itertools.combinations(half, 2) if rng.random() < 0.8]
        pairs = inside + [(order[0], order[5]), (order[1], order[6])]
        docs = spark.createDataFrame([(i,) for i in range(10)], "doc_id long")
        links = spark.createDataFrame([(i, n) for n, pair in enumerate(pairs) for i in pair], "doc_id long, link long")
        shard = {r.doc_id: r.shard for r in balanced_shards(docs, F.lit(None).cast("string"), links, shards=2).collect()}
        assert sorted(shard.values()) == [0] * 5 + [1] * 5
        best = min(cut(pairs, [i in half for i in range(10)]) for half in itertools.combinations(range(10), 5))
        ratios.append((cut(pairs, shard), best))
    assert all(got <= best + 2 for got, best in ratios), ratios


def test_linked_communities_share_shards(spark):
    rng = random.Random(7)
    home = [i % 24 for i in range(480)]
    pairs = [(a, b) for a, b in itertools.combinations(range(480), 2) if rng.random() < (0.4 if home[a] == home[b] else 0.002)]
    docs = spark.createDataFrame([(i, None) for i in range(480)] + [(i, f"equal {i % 9}") for i in range(480, 600)], "doc_id long, text string")
    links = spark.createDataFrame([(i, n) for n, pair in enumerate(pairs) for i in pair], "doc_id long, link long")
    placed = balanced_shards(docs, F.col("text"), links, shards=6).collect()
    shard = {r.doc_id: r.shard for r in placed}
    assert set(Counter(shard.values()).values()) == {100}
    assert len({(r.text, r.shard) for r in placed if r.text}) == 9
    planted = sum(home[a] != home[b] for a, b in pairs)
    assert cut(pairs, shard) <= 1.3 * planted, (cut(pairs, shard), planted, len(pairs))
