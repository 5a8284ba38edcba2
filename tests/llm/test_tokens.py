import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortscope.llm.packing import pack_documents, with_checksum
from cohortscope.llm.section_tokens import section_tokens
from cohortscope.llm.tokens import SHORT, Encoder, vocabulary_path

TEXTS = ["the cat sat", "", None, "  two  spaces ", "it's\n\n 12 o'clock \t\nnow", "a b c  d", "é" * 700 + " ñandú 日本語 🙂🙂", "word " * 3000, "x\n" * 50, "\n", "<|endoftext|> a", "a <|endoftext|><|endoftext|>b  <|endoftext|>", "a \nb", " lead"] + [f"short text {i} " + "tail " * (i * 7 % 90) for i in range(150)]


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    t.encode_special_tokens = True
    return t


def test_pieces_rebuild_every_document(docs):
    special = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(docs(list(enumerate(TEXTS)))).collect()
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        parts[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length, r.context, r.step))
    for i, text in enumerate(TEXTS):
        want = special.encode(text or "", add_special_tokens=False).ids + [0]
        assert sum((ids for _, ids, _ in sorted(parts[i])), []) == want
        assert {n for _, _, n in parts[i]} == {len(want)}
        assert [s for s, _, _ in sorted(parts[i])] == list(np.cumsum([0] + [len(ids) for _, ids, _ in sorted(parts[i])])[:-1])
    filled = []
    for pieces in sequences.values():
        pieces.sort()
        assert [p[0] for p in pieces] == list(np.cumsum([0] + [p[1] for p in pieces])[:-1])
        assert len({p[2:] for p in pieces}) == 1
        filled.append(sum(p[1] for p in pieces) == pieces[0][2])
    assert filled.count(False) <= 8  # one a partition


def test_words_and_long_texts_get_the_same_ids(tokenizer, monkeypatch):
    """Only texts over the limit build NumPy arrays, which cost more than the ids of a word."""
    encoder, arrays = Encoder(vocabulary_path()), []
    build = encoder.tokenizer.encode_to_numpy
    monkeypatch.setattr(encoder.tokenizer, "encode_to_numpy", lambda text: arrays.append(text) or build(text))
    long = ["é" * SHORT, "b" * SHORT]  # a space before the second makes it longer
    for text in ["", "the cat sat", "it's\n\n 12 o'clock", " lead", "日本語 🙂🙂 <|endoftext|>", "é" * (SHORT - 1), f"a {long[1]} {long[0]}", "x" * (SHORT + 1)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert arrays == [" " + long[1], " " + long[0], "x" * (SHORT + 1)]


def test_checksums_and_empty_table(docs):
    packed = pack_documents(docs([(1, "a b"), (1, "a b")]).coalesce(1))
    ids = [r.ids for r in packed.collect()]
    assert [r.ids_crc32 for r in with_checksum(packed).collect()] == [zlib.crc32(i) for i in ids] and len(ids) == 2
    assert pack_documents(docs([])).count() == 0


@pytest.mark.parametrize("rule", ["first", "middle", "last"])
def test_sections_match_offsets(docs, tokenizer, rule):
    got = defaultdict(dict)
    for r in section_tokens(docs(list(enumerate(TEXTS))), rule=rule).collect():
        got[r.doc_id][r.section] = (r.start, r.end, r.tokens, r.doc_tokens)
    for i, text in enumerate(t or "" for t in TEXTS):
        lines = re.findall(r"[^\n]*\n|[^\n]+", text) or [""]
        raw, want, at, ids = text.encode(), [], 0, tokenizer.encode(text, add_special_tokens=False).ids
        lengths = [len(tokenizer.id_to_token(t)) for t in ids]  # one character stands for one byte there
        ends = np.cumsum(lengths)
        where = {"first": ends - lengths, "middle": ends - lengths + (np.array(lengths) - 1) // 2, "last": ends - 1}[rule] if ids else np.zeros(0)
        for line in lines:
            a = len(text[:at].encode())
            b = a + len(line.encode())
            want.append((at, at + len(line), int(((where >= a) & (where < b)).sum()), len(ids)))
            at += len(line)
        assert b == len(raw)
        assert [got[i][k] for k in sorted(got[i])] == want, text


def test_fields_are_named(spark):
    df = spark.createDataFrame([(1, "a\nb", None, "c d"), (2, None, None, None)], "doc_id long, title string, note string, text string")
    rows = section_tokens(df, ("title", "note", "text")).where("doc_id = 1").orderBy("section").collect()
    assert [(r.field, r.tokens) for r in rows] == [("title", 2), ("title", 2), ("note", 1), ("text", 2)]
    assert section_tokens(df.limit(0)).count() == 0
