"""Packing documents into training sequences of several context sizes.

Each document is encoded once and closed by an end token. Whole windows of the longest context are cut
from it first; what remains goes to the shortest context size that holds it. The gaps of the longest
windows are then filled with remainders from the shorter sizes, the best fitting first, and the rest is
packed into sequences of the shorter sizes. Where nothing fits a gap exactly, a remainder is cut. So
all sequences are full but for one a partition. Sequences of one size are gathered into training steps
with the same number of tokens.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.tables import corpus_table, pieces
from cohortscope.llm.tokens import Encoder, vocabulary_path

SIZES = (256, 512, 1024)
END_TOKEN = 0
SPECIAL_TEXT, SPECIAL_TOKEN = "<|endoftext|>", 50_256  # the vocabulary's one special token
STEP_TOKENS = 65_536
WAITING = 4096  # remainders held back at once, to choose among


class Packer:
    """Packs the pieces of one partition; ``rows`` holds what is packed: (piece, sequence, offset, context, step)."""

    def __init__(self, partition: int, sizes: tuple[int, ...], step_tokens: int):
        self.sizes, self.step_tokens, self.first = sizes, step_tokens, partition << 32
        self.rows: list[tuple] = []
        self.waiting: list[tuple] = []  # (length, number, piece), by length
        self.count = self.sequences = self.steps = 0
        self.open_steps: dict[int, tuple[int, int]] = {}

    def close(self, sequence: list[tuple], context: int) -> None:
        """Give a sequence its number and its step."""
        step, room = self.open_steps.get(context, (0, 0))
        if room < context:
            step, room = self.first + self.steps, self.step_tokens
            self.steps += 1
        self.open_steps[context] = step, room - context
        offset = 0
        for piece in sequence:
            self.rows.append((*piece, self.first + self.sequences, offset, context, step))
            offset += piece[2]
        self.sequences += 1

    def wait(self, piece: tuple) -> None:
        insort(self.waiting, (piece[2], self.count, piece))
        self.count += 1

    def add(self, doc_id, ids: bytes) -> None:
        """Take one document: cut its whole windows, hold back the remainder."""
        longest, total = self.sizes[-1], len(ids) // 4
        whole = total - total % longest
        for start in range(0, whole, longest):
            self.close([(doc_id, start, longest, ids[start * 4 : (start + longest) * 4], total)], longest)
        if whole < total:
            self.wait((doc_id, whole, total - whole, ids[whole * 4 :], total))
        if len(self.waiting) > WAITING:
            self.pack(WAITING // 2)

    def pack(self, leave: int) -> None:
        """Pack remainders, the longest first, until ``leave`` of them or less than a full sequence is left."""
        tokens = sum(x[0] for x in self.waiting)
        while len(self.waiting) > leave and tokens >= self.sizes[0]:
            longest = self.waiting[-1][0]
            context = next(s for s in self.sizes if s >= longest)
            while context > tokens:
                context = self.sizes[self.sizes.index(context) - 1]
            sequence, gap = [], context
            while gap:
                at = bisect_right(self.waiting, (gap, self.count))
                length, _, piece = self.waiting.pop(at - 1 if at else 0)
                if length > gap:  # none fits: cut the shortest
                    doc_id, start, _, ids, total = piece
                    self.wait((doc_id, start + gap, length - gap, ids[gap * 4 :], total))
                    piece, length = (doc_id, start, gap, ids[: gap * 4], total), gap
                sequence.append(piece)
                gap -= length
            tokens -= context
            self.close(sequence, context)

    def finish(self) -> None:
        self.pack(0)
        if self.waiting:
            self.close([piece for _, _, piece in self.waiting], self.sizes[-1])
            self.waiting = []


def encode_with_special(encoder: Encoder, text: str) -> bytes:
    """The text's ids, with the special token's own id wherever the text spells it."""
    return np.array([SPECIAL_TOKEN], "<u4").tobytes().join(map(encoder.encode, text.split(SPECIAL_TEXT))) if SPECIAL_TEXT in text else encoder.encode(text)


def pack_partition(batches: Iterator[pa.RecordBatch], path: str, sizes: tuple[int, ...], step_tokens: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    encoder, packer = Encoder(path), Packer(TaskContext.get().partitionId(), sizes, step_tokens)
    end = np.array([END_TOKEN], "<u4").tobytes()

    def out() -> pa.RecordBatch:
        columns, packer.rows = list(zip(*packer.rows)), []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    for batch in pieces(batches):
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            packer.add(doc_id, encode_with_special(encoder, text or "") + end)
        if packer.rows:
            yield out()
    packer.finish()
    if packer.rows:
        yield out()


def pack_documents(docs: DataFrame, vocabulary: str | None = None, sizes: tuple[int, ...] = SIZES, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """One row per piece of a document, with its token ids and its place in a training sequence.

    ``start`` counts the document's tokens before the piece and ``offset`` the sequence's; ``ids`` holds
    the piece's ids as little-endian 32-bit numbers; ``context`` is the sequence's size and ``step`` the
    training step it belongs to. Every token is in exactly one piece. Where a text spells the special token
    it gets that token's id. NULL and empty texts give the end token alone. Repeated rows are packed once
    each. Every partition packs its own documents in one pass over the table, so nothing is shuffled, and a
    lost task is redone by itself. Only ``doc_id`` and ``text`` are read.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import LongType, StructType

    schema = StructType().add("doc_id", docs.schema["doc_id"].dataType).add("start", "long").add("length", "long").add("ids", "binary").add("doc_tokens", "long")
    for name in ("sequence_id", "offset", "context", "step"):
        schema = schema.add(name, LongType())
    run = partial(pack_partition, path=vocabulary_path(vocabulary), sizes=tuple(sorted(sizes)), step_tokens=step_tokens, schema=to_arrow_schema(schema))
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def with_checksum(packed: DataFrame) -> DataFrame:
    """The pieces with the CRC-32 of their ids in place of the ids."""
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step")


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return with_checksum(pack_documents(corpus_table(spark, data_dir, "documents")))
