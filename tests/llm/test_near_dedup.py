import random
import re
from collections import defaultdict

import pytest
from cohortscope.llm import near_dedup
from cohortscope.llm.components import connected_components
from cohortscope.llm.near_dedup import near_duplicates


def grams(text):
    w = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected(rows):
    sets = [grams(t) for _, t in rows]
    links = [[j for j in range(len(rows)) if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(len(rows))]
    out = []
    for i, (d, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        out.append((d, max(rows[j][0] for j in seen), len(links[i]), len(seen)))
    return sorted(out)


def result(df):
    return sorted((r.doc_id, r.class_id, r.links, r.class_size) for r in df.collect())


@pytest.mark.parametrize("block", [256, 6])
def test_same_as_all_pairs(docs, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", block)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)] + ["été", "ça"]
    rows = [(1000, None), (1001, ""), (1002, "?!"), (1003, "one two"), (1004, "One, two"), (1005, "one two three"), (1006, "x " * 40_000)]
    for g in range(12):
        base = rng.choices(words, k=rng.randrange(30, 200))
        for c in range(rng.choice([1, 2, 5, 25])):
            text = list(base)
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((g * 30 + c, " ".join(text) + rng.choice(["", "."])))
    want = expected(rows)
    assert sum(r[2] > 0 for r in want) > 30
    assert result(near_duplicates(docs(rows))) == want


def test_pages_of_one_template_are_hardly_compared(docs, monkeypatch):
    """900 pages share half their shingles; a few are copies with one changed word."""
    rng = random.Random(11)
    frame = [f"t{i}" for i in range(80)]
    rows = [(i, " ".join(frame + [f"u{i}x{j}" for j in range(40)])) for i in range(900)]
    rows += [(1000 + i, rows[i % 20][1].replace(f"u{i % 20}x{rng.randrange(40)}", "new")) for i in range(60)]
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 100)
    compared, split = [], near_dedup.split_by_rare_shingles

    def counting(sets, similarity):
        found = split(sets, similarity)
        compared.extend(r["count"] for r in found.groupBy("component").count().collect())
        return found

    monkeypatch.setattr(near_dedup, "split_by_rare_shingles", counting)
    assert result(near_duplicates(docs(rows))) == expected(rows)
    assert compared and sum(n * n for n in compared) < len(rows) ** 2 / 500


def test_no_rows(docs):
    assert near_duplicates(docs([])).count() == 0
    assert result(near_duplicates(docs([(1, None)]))) == [(1, 1, 0, 1)]


def test_components(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}
