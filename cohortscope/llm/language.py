"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed three-byte sequences, weighted by rarity and scaled to length one. Each
language is described by a few cluster centres, since one average blurs its registers. The nearest centre
by cosine names the language; texts far from every centre are rejected. Long texts of any language come nearer
to all centres than short ones, so how far is too far is learned for each length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.tables import corpus_table, pieces, utf8

DIMENSIONS = 4096
CENTRES = 3
STEPS = 10  # times that every text goes to its nearest centre and the centres move
UNIT = 1 << 20  # vectors are added up in whole parts of this, so their order doesn't matter
FAR = 0.2  # a text is far if its score is under this share of the usual one
LEAST_BYTES = 64  # shorter texts say too little to be far from anything
UNDETERMINED = "und"


@dataclass
class Languages:
    """Fitted centres: one row of ``centres`` for each of ``names``; ``rarity`` weighs the dimensions.

    ``lowest`` is the least score that isn't rejected, for each power of two of a text's bytes.
    """

    names: list[str]
    centres: np.ndarray
    rarity: np.ndarray
    lowest: np.ndarray


def vectors(column: pa.Array) -> np.ndarray:
    """Counts of hashed three-byte sequences, one row per text; other bytes than letters count as spaces."""
    data, starts = utf8(column)
    letter = (data >= 128) | ((data | 32) >= 97) & ((data | 32) <= 122)
    data = np.where(letter, np.where(data < 128, data | 32, data), 32).astype(np.uint32)
    out = np.zeros((len(starts) - 1, DIMENSIONS), np.float32)
    if len(data) < 3:
        return out
    hashed = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2_654_435_761)) >> np.uint32(32 - 12)
    for i, (a, b) in enumerate(zip(starts, starts[1:])):
        if b - a > 2:
            out[i] = np.bincount(hashed[a : b - 2], minlength=DIMENSIONS)
    return out


def small_pieces(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Pieces whose vectors take 16 MB at most, however short the texts."""
    for batch in pieces(batches, most=1 << 20):
        yield from (batch.slice(low, rows) for low in range(0, batch.num_rows, rows))


def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    out = np.log1p(counts) * rarity
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)


def moved_centres(labelled: DataFrame, names: list[str], rarity: np.ndarray, k: int, centres: np.ndarray | None = None) -> np.ndarray:
    """One step of spherical k-means over all labelled texts: the mean direction of those nearest to each centre.

    There are ``k`` centres for each of ``names``, in order; one without texts is zero. Without ``centres`` the texts
    are dealt out by their hash.
    """
    model = labelled.sparkSession.sparkContext.broadcast((pa.array(names, pa.string()), rarity, centres))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rarity, centres = model.value
        sums = np.zeros((len(known) * k, DIMENSIONS))
        for batch in small_pieces(batches):
            x = weighted(vectors(batch.column("text")), rarity)
            language = pc.index_in(batch.column("lang"), known).to_numpy()
            if centres is None:
                nearest = batch.column("start").to_numpy()
            else:
                nearest = (x @ centres.T).reshape(len(x), -1, k)[np.arange(len(x)), language].argmax(axis=1)
            own = language * k + nearest
            for i in np.unique(own):
                sums[i] += np.rint(x[own == i] * UNIT).sum(axis=0, dtype=np.float64)
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.flat[place])], ["place", "total"])

    texts = labelled.select("text", "lang", F.pmod(F.xxhash64("text"), F.lit(k)).alias("start"))
    found = texts.mapInArrow(add_up, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros((len(names) * k, DIMENSIONS))
    sums.flat[found["place"].to_numpy()] = found["total"].to_numpy()
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def fit_languages(labelled: DataFrame, centres: int = CENTRES) -> Languages:
    """Learn from the ``text`` and ``lang`` of labelled rows; rows without either are left out.

    Rarity, centres and usual scores all come from every row.
    """
    labelled = labelled.select("text", "lang").where("lang is not null and text is not null")

    def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(DIMENSIONS, np.int64), 0
        for batch in small_pieces(batches):
            seen += (vectors(batch.column("text")) > 0).sum(axis=0)
            rows += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(range(DIMENSIONS + 1), pa.int32()), pa.array([*seen, rows], pa.int64())], ["dimension", "rows"])

    found = dict(labelled.select("text").mapInArrow(document_counts, "dimension int, rows long").groupBy("dimension").agg(F.sum("rows")).collect())
    seen = np.array([found.get(i, 0) for i in range(DIMENSIONS + 1)], np.float64)
    rarity = (np.log((1 + seen[-1]) / (1 + seen[:-1])) + 0.1).astype(np.float32)

    names = sorted(r.lang for r in labelled.select("lang").distinct().collect())
    table = np.zeros((0, DIMENSIONS), np.float32)
    if names:
        table = moved_centres(labelled, names, rarity, centres)
        for _ in range(STEPS):
            before, table = table, moved_centres(labelled, names, rarity, centres, table)
            if np.array_equal(before, table):
                break
    used = table.any(axis=1)
    known = Languages([n for n, u in zip(np.repeat(names, centres).tolist(), used) if u], table[used], rarity, np.zeros(64))
    known.lowest = lowest_scores(labelled, known)
    return known


def length_band(octets: Column) -> Column:
    return F.floor(F.log2(F.greatest(octets, F.lit(1)))).cast("int")


def lowest_scores(labelled: DataFrame, languages: Languages) -> np.ndarray:
    """``FAR`` of the median score of labelled texts of each length; lengths with few texts lie between their neighbours."""
    scored = identify(labelled.select(F.octet_length("text").alias("doc_id"), "text"), languages).where("score > 0")
    usual = scored.groupBy(length_band(F.col("doc_id")).alias("band")).agg(F.percentile_approx("score", 0.5, 10_000).alias("median"), F.count("*").alias("rows")).where("rows >= 10").orderBy("band").collect()
    out = np.zeros(64)
    if usual:
        first = LEAST_BYTES.bit_length() - 1
        out[first:] = FAR * np.interp(np.arange(first, 64), [r["band"] for r in usual], [r["median"] for r in usual])
    return out


def identify(docs: DataFrame, languages: Languages) -> DataFrame:
    """One row per document: ``lang_pred``, its cosine as ``score``, and whether the text is ``rejected``.

    Texts that are NULL or hold no letter are ``und``, score 0 and are rejected; so is every text when no
    language was learned. Texts whose best cosine is far under the usual one for their length keep their nearest
    language but are rejected. Between equally near centres the first language in order is taken. Only ``doc_id``
    and ``text`` are read.
    """
    model = docs.sparkSession.sparkContext.broadcast(languages)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        for batch in small_pieces(batches):
            scores = np.zeros((batch.num_rows, 1)) if not known.names else weighted(vectors(batch.column("text")), known.rarity) @ known.centres.T
            letters = batch.column("letters").to_numpy(zero_copy_only=False) & bool(known.names)
            best = scores.argmax(axis=1)
            score = np.where(letters, np.clip(scores.max(axis=1), 0, 1), 0).astype(np.float64)
            names = [known.names[b] if ok else UNDETERMINED for b, ok in zip(best, letters)]
            far = score < known.lowest[batch.column("band").to_numpy(zero_copy_only=False).astype(int)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names), pa.array(score), pa.array(~letters | far)], ["doc_id", "lang_pred", "score", "rejected"])

    letters = F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False)).alias("letters")
    band = F.coalesce(length_band(F.octet_length("text")), F.lit(0)).alias("band")
    return docs.select("doc_id", "text", letters, band).mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double, rejected boolean")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by their id, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def identify_documents(docs: DataFrame) -> DataFrame:
    """Learn languages from two thirds of the labelled documents and identify all of them."""
    found = identify(docs, fit_languages(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")


def identify_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_documents(corpus_table(spark, data_dir, "documents"))
