import hashlib
from collections import defaultdict

from cohortscope.llm.exact_dedup import exact_duplicates


def expected(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    return sorted((i, max(groups[t or ""]), len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)


def result(df):
    return sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in df.collect())


ROWS = [(1, "a b"), (2, "a b"), (3, None), (4, ""), (5, "é" * 5000), (6, "é" * 5000), (7, "é" * 4999 + "e"), (8, "ab" * 3000), (9, "ba"), (10, "ab"), (11, "a b")]


def test_groups_and_chunks(docs):
    for chunk in (1 << 20, 1000):
        assert result(exact_duplicates(docs(ROWS), chunk_bytes=chunk)) == expected(ROWS)


def test_colliding_fingerprints_are_told_apart(docs):
    rows = [(i, f"{i % 12:02d}") for i in range(60)]
    assert result(exact_duplicates(docs(rows), prime=3, bases=(1, 1))) == expected(rows)


def test_repeated_rows_and_empty_table(docs):
    kept = exact_duplicates(docs([(1, "x"), (1, "x"), (1, "y")])).where("kept").collect()
    assert sorted(r.group_size for r in kept) == [1, 2]
    assert exact_duplicates(docs([])).count() == 0


def test_large_group_is_compared_in_shares(docs):
    rows = [(i, "copy") for i in range(300)] + [(2000 + i, f"{i:04d}") for i in range(12)]
    assert result(exact_duplicates(docs(rows), prime=3, bases=(1, 1), chunk_bytes=3)) == expected(rows)
