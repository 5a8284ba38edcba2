import random

import pytest

from cohortscope.llm.decontamination import align, leaked_items


def edits_within(item: bytes, text: bytes) -> int:
    """Fewest edits between the item and any part of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def spoil(rng, text, edits):
    text = list(text)
    for _ in range(edits):
        i = rng.randrange(len(text))
        text[i : i + 1] = rng.choice([[], ["z"], [text[i], "q"]])
    return "".join(text)


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_same_as_full_alignment(spark, docs, block_bytes):
    rng = random.Random(5)
    words = ["the", "thing", "éclair", "under", "over", "and", "stone", "river", "of", "kept"]
    sentence = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, sentence(rng.randrange(8, 40))) for i in range(12)] + [(50, None), (51, "short"), (52, "Mixed CASE item text")]
    rows = [(1, None), (2, ""), (3, "mixed case item text"), (3, "mixed case item text")]
    for i in range(60):
        item = rng.choice(items[:12])[1]
        rows.append((10 + i, sentence(rng.randrange(30)) + " " + spoil(rng, item, rng.randrange(0, 14)) + sentence(rng.randrange(30))))
    want = []
    for d, text in rows:
        for i, item in items:
            if text and item and len(item) >= 8:
                m = len(item.lower().encode())
                if (e := edits_within(item.lower().encode(), text.lower().encode())) <= min(int(m * 0.08), (m - 8) // 8):
                    want.append((d, i, e))
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.edits) for r in leaked_items(docs(rows), bench, block_bytes=block_bytes).collect())
    assert got == sorted(want) and 20 < len(got)
    assert leaked_items(docs([]), bench).count() == 0 and leaked_items(docs(rows), bench.limit(0)).count() == 0


@pytest.mark.parametrize("gap", [8, 9, 11])
def test_evenly_spaced_edits_in_long_items(spark, docs, gap):
    """Edits spread over an item leave few q-grams in any one place; one text is very long."""
    rng = random.Random(gap)
    letters = "abcdefghijklmnopqrstuvw "
    items = [(i, "".join(rng.choices(letters, k=200))) for i in range(30)]
    rows = []
    for i, item in items:
        text = list(item)
        for e in range(16 + i % 2):  # one more than allowed in every second text
            text[(e + 1) * gap - 1 + i % 4] = "Z"
        rows.append((i, "".join(rng.choices(letters, k=300_000 if i == 4 else 50)) + "".join(text) + "".join(rng.choices(letters, k=50))))
    found = leaked_items(docs(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    want = [(i, i, edits_within(item.encode(), rows[i][1].lower().encode()[-400:])) for i, item in items]
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [w for w in want if w[2] <= 16]
    assert len(found) >= 15


def test_alignment_at_the_edges():
    for item, text in [(b"abcdefgh", b"bcdefgh"), (b"abcdefgh", b"abcdefg"), (b"abcdefgh", b"xxabcdxefghyy"), (b"abcdefgh", b"abcdfgh")]:
        assert align(item, text, 2)[0] == edits_within(item, text) == 1
    assert align(b"abcdefgh", b"zzzzzzzz", 2) is None and align(b"abcdefgh", b"abc", 2) is None
