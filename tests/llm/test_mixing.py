import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortscope.llm.mixing import lay_out, mix, mix_documents

SCHEMA = "doc_id long, text string, source string, size string, target int, slot int"


def make(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def corpus():
    """One source with a third of all documents, a tiny one, one without words, and NULL."""
    draw = random.Random(5)
    names = ["big"] * 150 + [f"s{i % 9}" for i in range(250)] + ["tiny", "void", None, None, ""]
    texts = [" ".join(["w"] * draw.choice([1, 3, 40, 90, 2500])) for _ in names]
    texts[-5], texts[-4] = "one\x0btwo x\n", " \t"
    return [(i, t, s) for i, (t, s) in enumerate(zip(texts, names))] + [(900, None, "s1"), (901, "", "s2")]


def reference(rows, weights=(3, 1, 2)):
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, capped = {s: weights[i % 3] for i, s in enumerate(names)}, set()
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)
        total = sum(weight[s] for s in names if s not in capped)
        found = {s: 2.0 * sizes[s] if s in capped else rest * weight[s] / total for s in names}
        over = {s for s in names if s not in capped and found[s] > 2 * sizes[s]}
        if not over:
            return sizes, found
        capped |= over


def test_sources_meet_their_targets(spark, corpus):
    sizes, targets = reference(corpus)
    taken = defaultdict(int)
    got = {r.doc_id: r for r in mix_documents(make(spark, corpus)).collect()}
    assert len(got) == len(corpus)
    for doc_id, text, source in corpus:
        r = got[doc_id]
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) and r.source_size == sizes[source]
        assert r.target == pytest.approx(targets[source])
        assert 0 <= r.taken <= 2 * r["size"]
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in sizes)
    again = mix_documents(make(spark, corpus[::-1]).repartition(5)).collect()
    assert {r.doc_id: r for r in again} == got


def test_every_stretch_holds_the_shares(spark, corpus):
    rows = lay_out(make(spark, corpus), F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")), F.col("source_id") + 1, 1.5, 2.0)
    pieces = sorted(mix(rows, block=50).collect())
    slots = defaultdict(list)
    for p in pieces:
        slots[p.slot].append(p)
    total, size = sum(p.length for p in pieces), {r.row: r["size"] for r in rows.collect()}
    target = {r.source_id: r.target for r in rows.collect()}
    for found in slots.values():  # no gaps, and one source a slot
        for source in {p.source_id for p in found}:
            own = [p for p in found if p.source_id == source]
            assert [p.place for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
    assert len([s for s, found in slots.items() if len({p.source_id for p in found}) > 1]) <= 1
    read = defaultdict(list)
    for p in pieces:
        read[p.row, p.turn].append((p.start, p.length))
    for (row, turn), parts in read.items():  # each turn reads a document without gaps or overlaps
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and parts[0][0] == 0
        assert sum(n for _, n in parts) == size[row] or turn == max(t for r, t in read if r == row)
    # Any stretch of 200 slots has each source's share, but for a few slots.
    order = [slots[s][0].source_id for s in sorted(slots)]
    for start in range(0, len(order) - 200, 67):
        for source, wanted in target.items():
            assert abs(order[start : start + 200].count(source) - 200 * wanted / total) < 4


def test_small_tables(spark):
    assert mix_documents(make(spark, [])).count() == 0
    assert [tuple(r) for r in mix_documents(make(spark, [(1, None, None), (1, None, None)])).collect()] == [(1, 0, 0, 0.0, 0)] * 2
    rows = mix_documents(make(spark, [(1, "a b c d", "x"), (1, "a b c d", "x")])).collect()
    assert sorted(r.taken for r in rows) == [4, 8]
