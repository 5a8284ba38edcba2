"""Exact duplicate documents by polynomial fingerprints that combine chunk by chunk.

A text of bytes b1..bn has the fingerprint b1*B^(n-1) + ... + bn modulo a prime. The fingerprint of
two joined parts is the first part's value, shifted by the length of the second, plus the second's:
so chunks of a huge text are hashed in parallel and simply summed. Texts with equal length and
fingerprints are then compared with the one that stays, chunk against chunk, so the result does not
rest on the hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.tables import corpus_table, pieces, utf8, written

PRIME = 2**31 - 1
BASES = (911_382_323, 972_663_749)
CHUNK_BYTES = 1 << 20
SHARE = 64  # copies of one text that are compared in one task


def chunks(text: Column, size: int) -> Column:
    """Array of (number, bytes after this chunk, bytes) for a text's UTF-8 bytes; one empty chunk for an empty text."""
    raw = F.coalesce(text, F.lit("")).cast("binary")
    n = F.octet_length(raw)
    cut = lambda i: F.struct(i.alias("chunk"), F.greatest(n - (i + 1) * size, F.lit(0)).cast("long").alias("after"),
                             F.substring(raw, i * size + 1, F.lit(size)).alias("raw"))
    return F.transform(F.sequence(F.lit(0), F.greatest(F.ceil(n / size).cast("int") - 1, F.lit(0))), cut)


def hash_chunks(batches: Iterator[pa.RecordBatch], prime: int, bases: tuple[int, int], size: int) -> Iterator[pa.RecordBatch]:
    """Replace the bytes of each chunk by two hashes, shifted by the bytes that follow it in its text."""
    powers = np.ones((2, size), np.int64)
    for row, base in zip(powers, bases):
        done = 1
        while done < size:  # doubling: the next powers are the known ones times base^done
            more = min(done, size - done)
            row[done : done + more] = row[:more] * pow(base, done, prime) % prime
            done += more
    powers = powers[:, ::-1].copy()
    for batch in pieces(batches, "raw"):
        data, starts = utf8(batch.column("raw"))
        data, hashes = data.astype(np.int64), np.zeros((2, batch.num_rows), np.int64)
        after = batch.column("after").to_pylist()
        for i, (a, b) in enumerate(zip(starts, starts[1:])):
            for k in (0, 1):
                value = int(data[a:b] @ powers[k, size - (b - a) :]) % prime
                hashes[k, i] = value * pow(bases[k], after[i], prime) % prime if after[i] else value
        kept = ["row", "doc_id", "text_sha256", "n_bytes"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *map(pa.array, hashes)], [*kept, "h1", "h2"])


def differing(texts: DataFrame, groups: DataFrame, key: list[str], chunk_bytes: int) -> DataFrame:
    """(doc_id, text_sha256) of the texts that differ from the text that stays of their group.

    Chunks meet chunks of the same number, so only one of each is held at a time. The copies of a large
    group are dealt out in shares of about ``SHARE``, and each share meets its own copy of the text that stays.
    """
    shares = F.ceil(F.col("size") / SHARE).cast("int")
    parts = texts.join(groups, texts.doc_id.eqNullSafe(groups.doc_id) & (texts.text_sha256 == groups.text_sha256), "inner")
    parts = written(parts.select(*key, groups.doc_id, groups.text_sha256, "first", "row", "size", F.explode(chunks(F.col("text"), chunk_bytes)).alias("c"))
                    .select(*key, "doc_id", "text_sha256", "first", "row", "size", "c.chunk", "c.raw"), "copied-texts")
    first = parts.where("first").dropDuplicates([*key, "chunk"]).select(
        *key, "chunk", F.col("raw").alias("first_raw"), F.explode(F.sequence(F.lit(0), shares - 1)).alias("share"))
    copies = parts.where("not first").withColumn("share", F.pmod(F.xxhash64("row"), shares).cast("int"))
    return copies.join(first, [*key, "chunk", "share"]).where("raw != first_raw").select("doc_id", "text_sha256").distinct()


def exact_duplicates(docs: DataFrame, text: str = "text", normalise=lambda c: c, prime: int = PRIME,
                     bases: tuple[int, int] = BASES, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per document: the document that stays of its group of equal texts, and the group's size.

    ``normalise`` maps the text column before texts are compared (default: no change). Of equal texts
    the largest doc_id stays; NULL counts as empty; among repeated rows of one doc_id exactly one
    stays. Only ``doc_id`` and the text are read, so other columns may have any name. A table without
    rows gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce(normalise(F.col(text)), F.lit("")).alias("text"))
    texts = texts.withColumn("text_sha256", F.sha2(F.col("text").cast("binary"), 256))
    parts = texts.withColumn("row", F.monotonically_increasing_id()).select(
        "row", "doc_id", "text_sha256", F.octet_length("text").cast("long").alias("n_bytes"),
        F.explode(chunks(F.col("text"), chunk_bytes)).alias("c"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    hashed = parts.select("row", "doc_id", "text_sha256", "n_bytes", "c.after", "c.raw").mapInArrow(
        partial(hash_chunks, prime=prime, bases=bases, size=chunk_bytes),
        f"row long, doc_id {id_type}, text_sha256 string, n_bytes long, h1 long, h2 long")
    prints = written(hashed.groupBy("row").agg(
        *(F.any_value(c).alias(c) for c in ("doc_id", "text_sha256", "n_bytes")),
        *((F.sum(h) % prime).alias(h) for h in ("h1", "h2")), F.lit(0).alias("round")), "fingerprints")

    # Texts that share a fingerprint but differ go to the next round, where they are grouped among themselves.
    key, current = ["n_bytes", "h1", "h2", "round"], 0
    while True:
        groups = written(prints.groupBy(*key).agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("size"))
                         .where("size > 1"), "groups")
        members = prints.where(F.col("round") == current).join(groups, key).select(
            *key, "doc_id", "text_sha256", "row", "size", (F.col("row") == F.col("keep.row")).alias("first"))
        wrong = written(differing(texts, members, key, chunk_bytes), "different-texts")
        if wrong.isEmpty():
            break
        current += 1
        wrong = wrong.select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__sha"))
        again = F.when(F.col("__sha").isNotNull(), current).otherwise(F.col("round"))
        prints = written(prints.join(wrong, prints.doc_id.eqNullSafe(F.col("__id")) & (prints.text_sha256 == F.col("__sha")), "left")
                         .withColumn("round", again).drop("__id", "__sha"), "fingerprints")
    return prints.join(groups, key, "left").select(
        "doc_id", F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep.row"), F.lit(True)).alias("kept"), "text_sha256", "n_bytes")


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents, compared as they are."""
    return exact_duplicates(corpus_table(spark, data_dir, "documents"))
