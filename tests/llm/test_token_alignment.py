import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortscope.llm import token_alignment
from cohortscope.llm.token_alignment import align_documents, align_tokens, rate_links

TEXTS = ["the cat sat", "", None, "  two  spaces ", "it's\n\n 12 o'clock \t\nnow", "a▁b", "▁", "é" * 700 + " ñandú 日本語 🙂🙂", "unbelievable " * 900,
         "x" * 3000, "\n", " ", "<|endoftext|> <s> <0x41> </s>", "a \nb", " lead", "trail ", "\x1cgap\x85  x", "antidisestablishmentarianism", "the cat sat"]


def byte_values():
    """Byte-level vocabularies write bytes that print as themselves and the others as characters from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@pytest.fixture(scope="module")
def expected():
    """Every text's tokens and cuts by a plain walk over the ends of both token lists."""
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    a.encode_special_tokens = True
    value = byte_values()

    def tokens(text):
        ids_a = a.encode(" " + text, add_special_tokens=False).ids
        spelled_a = [bytes(value[c] for c in a.id_to_token(i)) for i in ids_a]
        ids_b = b.encode(text)
        spelled_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        return (ids_a, spelled_a), (ids_b, spelled_b)

    def walk(text):
        if not text:
            return [], 0, 0
        sides = tokens(text)
        if any(b"".join(s) != b" " + text.encode() for _, s in sides):
            return [], 0, 0
        ends = []
        for ids, spelled in sides:
            at, found = 0, {}
            for i, s in zip(ids, spelled):
                at += len(s)
                found[at] = i
            ends.append(found)
        cuts = sorted(ends[0].keys() & ends[1].keys())
        groups = [tuple([i for at, i in e.items() if low < at <= high] for e in ends) for low, high in zip([0, *cuts], cuts)]
        return groups, len(sides[0][0]), len(sides[1][0])

    return [walk(t) for t in TEXTS]


def test_documents_match_a_plain_walk(docs, expected):
    counts = Counter((a[-1], b[-1]) for groups, _, _ in expected for a, b in groups)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    got = {r.doc_id: r for r in align_documents(docs(list(enumerate(TEXTS)))).collect()}
    for i, (groups, n_a, n_b) in enumerate(expected):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        links = [counts[a[-1], b[-1]] for a, b in groups]
        best = sum(n == highest[b[-1]] for n, (_, b) in zip(links, groups))
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        assert got[i] == (i, n_a, n_b, len(groups), len(groups), best, sum(links), digest), TEXTS[i]
    assert sum(n_a > 0 for _, n_a, _ in expected) == len(TEXTS) - 4


def test_ids_and_stretches(docs, expected, monkeypatch):
    """A text gives the same groups however many places of the state vector it takes."""
    monkeypatch.setattr(token_alignment, "STRETCH", 7)
    path = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    from pyarrow import RecordBatch
    batch = RecordBatch.from_pydict({"doc_id": list(range(len(TEXTS))), "text": TEXTS})
    (out,) = token_alignment.align_batches(iter([batch]), *path)
    want = [";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups) for groups, _, _ in expected]
    assert out.column("groups").to_pylist() == want


def test_empty_table_and_repeated_rows(docs):
    assert align_documents(docs([])).count() == 0
    assert rate_links(align_tokens(docs([(1, None)]))).first()["count_sum"] == 0
    a, b = align_documents(docs([(7, "one word"), (7, "one word")])).collect()
    assert a == b and a.count_sum == 2 * a.n_links
