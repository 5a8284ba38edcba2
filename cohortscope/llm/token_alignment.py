"""Alignment of two tokenizers over the same texts: where their tokens end together, and which ids meet there.

Both token streams of a text spell the same bytes, so they are merged by the places where tokens end. All
texts of a batch are merged at once: a state vector holds one pointer into each stream for every text (and for
every stretch of a long one), and each step advances the stream that is behind. Where both end together, the
step links the two tokens and cuts the text. Finished texts leave the vector.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.tables import corpus_table, pieces, written
from cohortscope.llm.tokens import MAX_WORDS, Encoder, vocabulary_path

PIECES = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in pieces
STRETCH = 1024  # bytes of a text that one place of the state vector covers
BATCH_BYTES = 512 << 10  # texts merged at once
WORDS = 100_000  # words remembered between batches


def pieces_path(path: str | None = None) -> str:
    """The given piece model, or the 32,000-piece one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES)


class PieceEncoder(dict):
    """Encodes texts to little-endian 32-bit piece ids, or None where the pieces don't spell a space and the text.

    No piece holds a space after another character, so words between single spaces are encoded one by one and
    remembered, ``MAX_WORDS`` at most. A model with such pieces encodes every text as a whole.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.spelled = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
        self.token_bytes = np.array([len(s) for s in self.spelled])
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in names)

    def __missing__(self, word: str) -> bytes | None:
        if len(self) >= MAX_WORDS:
            self.clear()
        ids = self[word] = self.direct(word) if word and word[0] != SPACE else None
        return ids

    def direct(self, text: str) -> bytes | None:
        ids = self.model.encode(text)
        spelled = b"".join(map(self.spelled.__getitem__, ids))
        return struct.pack(f"<{len(ids)}I", *ids) if spelled == b" " + text.encode() else None

    def encode(self, text: str) -> bytes | None:
        if self.by_word:
            try:
                return b"".join(map(self.__getitem__, text.split(" ")))
            except TypeError:  # doubled or outer spaces, or a word that pieces don't spell
                pass
        return self.direct(text)


def encode_after_space(encoder: Encoder, text: str) -> bytes:
    """The ids of a space and the text."""
    try:
        return b"".join(map(encoder.__getitem__, text.split(" ")))
    except TypeError:
        return encoder.direct(" " + text)


def merge(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of both streams that end together, as two lists of positions.

    ``starts`` holds where each text starts and, last, where all end; the ends are counted over all texts.
    """
    sizes = np.diff(starts)
    parts = -(-sizes // STRETCH)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begins = np.repeat(starts[:-1], parts) + part * STRETCH
    stops = np.minimum(begins + STRETCH, np.repeat(starts[1:], parts))
    # Rows: pointer and end of the first stream, then of the second.
    state = np.stack([np.searchsorted(ends, at, "right") for ends in (ends_a, ends_b) for at in (begins, stops)])
    state = state[:, (state[0] < state[1]) & (state[2] < state[3])]
    links = [np.zeros((2, 0), np.int64)]
    while state.shape[1]:
        a, b = ends_a[state[0]], ends_b[state[2]]
        links.append(state[::2, a == b])
        state[0] += a <= b
        state[2] += b <= a
        going = (state[0] < state[1]) & (state[2] < state[3])
        if not going.all():
            state = state[:, going]
    found = np.concatenate(links, axis=1)
    return tuple(found[:, np.argsort(found[0], kind="stable")])


def digits(ids: int) -> np.ndarray:
    """The decimal digits of the numbers below ``ids``, one row each, without leading zeros (0 bytes instead)."""
    width = len(str(ids))
    return np.array([str(i).encode() for i in range(ids)], f"S{width}").view(np.uint8).reshape(ids, width)


def spell_groups(ids: tuple[np.ndarray, np.ndarray], last: tuple[np.ndarray, np.ndarray], first: np.ndarray, names: tuple[np.ndarray, np.ndarray]) -> list[bytes]:
    """``a1,a2|b1;a3|b2,b3`` for every text: the ids between two cuts, groups in order.

    ``last`` holds each group's last token in either stream and ``first`` each text's first group (and the end).
    """
    before_a, before_b = (np.append(0, x + 1) for x in last)  # tokens before each group
    width = max(n.shape[1] for n in names) + 1
    out = np.zeros((len(ids[0]) + len(ids[1]), width), np.uint8)
    group_a, group_b = (np.repeat(np.arange(len(x)), np.diff(np.append(-1, x))) for x in last)
    place_a = np.arange(len(ids[0])) + before_b[group_a]
    place_b = np.arange(len(ids[1])) + before_a[group_b + 1]
    for place, own, name, ends, mark in zip((place_a, place_b), ids, names, last, b"|;"):
        out[place, : name.shape[1]] = name[own]
        out[place, -1] = ord(",")
        out[place[ends], -1] = mark
    cuts = (before_a + before_b)[first]
    used = out != 0
    at = np.append(0, np.cumsum(used.sum(axis=1)))[cuts]
    flat = out[used].tobytes()
    return [flat[a : max(b - 1, a)] for a, b in zip(at.tolist(), at[1:].tolist())]


def align_batches(batches: Iterator[pa.RecordBatch], vocabulary: str, model: str) -> Iterator[pa.RecordBatch]:
    encoders = Encoder(vocabulary), PieceEncoder(model)
    names = tuple(digits(len(e.token_bytes)) for e in encoders)
    for batch in pieces(batches, most=BATCH_BYTES):
        for encoder in encoders:
            if len(encoder) > WORDS:
                encoder.clear()
        streams: tuple[list[bytes], list[bytes]] = [], []
        for text in batch.column("text").to_pylist():
            b = encoders[1].encode(text) if text else None
            streams[0].append(encode_after_space(encoders[0], text) if b else b"")
            streams[1].append(b or b"")
        ids = tuple(np.frombuffer(b"".join(s), "<u4") for s in streams)
        counts = [np.fromiter(map(len, s), np.int64, len(s)) // 4 for s in streams]
        ends = [np.cumsum(e.token_bytes[i]) for e, i in zip(encoders, ids)]
        starts = np.append(0, ends[0])[np.append(0, np.cumsum(counts[0]))]
        last = merge(*ends, starts)
        first = np.searchsorted(ends[0][last[0]], starts, "right")
        links = np.stack([i[at] for i, at in zip(ids, last)], axis=1).astype("<u4").tobytes()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c) for c in counts), pa.array(np.diff(first)), pa.array([g.decode() for g in spell_groups(ids, last, first, names)], pa.string()),
             pa.array([links[8 * a : 8 * b] for a, b in zip(first, first[1:])], pa.binary())], ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])


def align_tokens(docs: DataFrame, vocabulary: str | None = None, model: str | None = None) -> DataFrame:
    """One row per document: its tokens by a byte-pair vocabulary (A) and by a piece model (B), aligned.

    Both encode a space and the text; strings of special tokens are ordinary text. ``n_a`` and ``n_b`` count the
    tokens. The text is cut wherever tokens of both end together, into ``n_groups`` groups; ``groups`` lists their
    ids as ``a1,a2|b1;a3|b2,b3``. ``links`` holds the pairs of ids that end together, one at each cut, as
    little-endian 32-bit numbers, A before B. Texts that are NULL, empty, or that pieces can't spell (they hold the
    sign that stands for a space) have no tokens. Repeated rows are aligned once each. Only ``doc_id`` and ``text``
    are read, and nothing is shuffled.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    run = partial(align_batches, vocabulary=vocabulary_path(vocabulary), model=pieces_path(model))
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_a long, n_b long, n_groups long, groups string, links binary")


def pair_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each link as one number, and where each row's links start (one more entry: the end)."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), "<u8"), np.append(0, np.cumsum(np.fromiter(map(len, rows), np.int64, len(rows)) // 8))


def count_links(aligned: DataFrame) -> DataFrame:
    """(link, times): how often each pair of ids is linked in all documents. ``link`` holds B's id above A's 32 bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, times = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in pieces(batches, "links"):
            new, number = np.unique(pair_keys(batch.column("links"))[0], return_counts=True)
            keys, at = np.unique(np.concatenate([keys, new]), return_inverse=True)
            times = np.bincount(at, np.concatenate([times, number]), len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(times)], ["link", "times"])

    return aligned.select("links").mapInArrow(count, "link long, times long").groupBy("link").agg(F.sum("times").alias("times"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to aligned documents and drop their links.

    A link's count is how often its two ids are linked in all documents. ``count_sum`` adds up the counts of a
    document's links, and ``n_best`` is the number of links whose count is the highest of their B id.
    ``aligned`` is read twice, so it should be a stored table.

    The counts go to every task. Of two tokens that end together one is the end of the other, so there are no more
    different links than the tokens of both vocabularies have bytes: some 600,000, however many documents there are.
    """
    table = count_links(aligned).orderBy("link").toPandas()
    counts = aligned.sparkSession.sparkContext.broadcast((table["link"].to_numpy(np.uint64), table["times"].to_numpy(np.int64)))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, times = counts.value
        own = (keys >> np.uint64(32)).astype(np.int64)
        highest = np.zeros(own.max(initial=0) + 1, np.int64)
        np.maximum.at(highest, own, times)
        best = times == highest[own]
        for batch in pieces(batches, "links"):
            links, first = pair_keys(batch.column("links"))
            at = np.searchsorted(keys, links)
            rated = [pa.array(np.diff(np.append(0, np.cumsum(x[at], dtype=np.int64))[first])) for x in (best, times)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *rated], [*names, "n_best", "count_sum"])

    names = [c for c in aligned.columns if c != "links"]
    schema = aligned.select(*names).schema.add("n_best", "long").add("count_sum", "long")
    return aligned.select(*names, "links").mapInArrow(rate, schema)


def align_documents(docs: DataFrame) -> DataFrame:
    """Each document's tokens, groups and links by both tokenizers, with a SHA-256 of its groups ('' without tokens)."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = written(align_tokens(docs).select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), digest, "links"), "aligned-tokens")
    return rate_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def align_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual its pairs of ids are."""
    return align_documents(corpus_table(spark, data_dir, "documents"))
