"""Token counts of the fields and lines of documents, from one encoding of the whole document.

Encoding each section by itself would miscount, as tokens can reach across a line's end. So the fields
are joined and encoded once, and the tokens' character spans are joined to the sections' intervals. A
token that crosses a boundary goes to one section by a stated rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.tables import corpus_table, pieces, utf8
from cohortscope.llm.tokens import Encoder, vocabulary_path

RULES = ("first", "middle", "last")
NEWLINE = 10


def count_sections(batches: Iterator[pa.RecordBatch], path: str, rule: str) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(path)
    for batch in pieces(batches):
        data, starts = utf8(batch.column("text"))
        encoded = [np.frombuffer(encoder.encode(text), "<u4") for text in batch.column("text").to_pylist()]
        totals = np.fromiter(map(len, encoded), np.int64, len(encoded))
        sizes = encoder.token_bytes[np.concatenate(encoded)] if totals.sum() else np.zeros(0, np.int64)
        ends = np.cumsum(sizes)
        place = {"first": ends - sizes, "middle": ends - sizes + (sizes - 1) // 2, "last": ends - 1}[rule]

        # A section starts with its document or after a line's end, and keeps its own line's end.
        # A line's end that closes a document opens no further section.
        after = np.flatnonzero(data == NEWLINE) + 1
        after = after[~np.isin(after, starts)]
        begins = np.concatenate([starts[:-1], after])
        doc = np.concatenate([np.arange(len(encoded)), np.searchsorted(starts, after, "right") - 1])
        order = np.lexsort((begins, doc))
        begins, doc = begins[order], doc[order]
        first = np.searchsorted(doc, np.arange(len(encoded)))
        upto = np.append(begins[1:], len(data))
        tokens = np.searchsorted(place, upto) - np.searchsorted(place, begins)
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        base = chars[starts[:-1]][doc]
        columns = [np.arange(len(doc)) - first[doc], chars[begins] - base, chars[upto] - base, tokens, totals[doc]]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(doc)), batch.column("field_ends").take(pa.array(doc)), *(pa.array(c, pa.int64()) for c in columns)],
            ["doc_id", "field_ends", "section", "start", "end", "tokens", "doc_tokens"])


def section_tokens(docs: DataFrame, fields: tuple[str, ...] = ("text",), rule: str = "first", vocabulary: str | None = None) -> DataFrame:
    """One row per document and line: field, section number, character span, and tokens.

    The ``fields`` are joined by line ends and encoded as one text. A token belongs to the section that
    holds its ``first``, ``middle`` or ``last`` byte, so a document's sections add up to its tokens.
    Spans are half-open, count the joined text's characters, and cover it without gaps. NULL fields are
    empty; an empty document has one empty section. Repeated rows each give their sections. Other columns
    are not read.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    texts = [F.coalesce(F.col(f), F.lit("")) for f in fields]
    lengths = [F.char_length(t) + 1 for t in texts]
    ends = F.array(*(sum(lengths[1 : i + 1], lengths[0]).cast("long") for i in range(len(fields))))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", ends.alias("field_ends"), F.concat_ws("\n", *texts).alias("text")).mapInArrow(
        partial(count_sections, path=vocabulary_path(vocabulary), rule=rule),
        f"doc_id {id_type}, field_ends array<long>, section long, start long, end long, tokens long, doc_tokens long")
    field = F.element_at(F.array(*map(F.lit, fields)), F.size(F.filter("field_ends", lambda e: e <= F.col("start"))) + 1)
    return counted.select("doc_id", F.coalesce(field, F.lit(fields[-1])).alias("field"), "section", "start", "end", "tokens", "doc_tokens")


def section_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of all documents."""
    return section_tokens(corpus_table(spark, data_dir, "documents"))
