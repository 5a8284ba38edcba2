"""Near duplicate documents: word five-grams with a Jaccard similarity of 0.8 or more.

Each distinct text gets a MinHash signature, cut into the keys of a forest of prefix tries. Sorted by tree
and key, texts with a long common prefix are neighbours, which links each trie node's texts to its first
instead of in pairs. The prefix that must match is shortened from its full length until the forest finds a
similar pair with the wanted probability. Linked texts are then compared exactly, in blocks.

Texts that share half their words, like pages from one template, also meet in the forest and can chain up to one
large component. Such a component is split before anything is compared: similar texts share one of their rarest
shingles, so texts that don't, even by way of others, are kept apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.components import connected_components
from cohortscope.llm.tables import corpus_table, pieces, utf8, written

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
TREES, DEPTH, DIGIT_BITS = 24, 6, 10
BLOCK_TEXTS, BLOCK_SHINGLES = 256, 1 << 20
COUNTED_TEXTS = 20_000  # texts of large components by which shingles are told rare from common
FILTER_WORDS = 1 << 22  # at most, of eight bytes

_random = np.random.default_rng(20_240_501)
LETTERS = _random.integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
PLACES = _random.integers(0, 2**63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
SIGNS = _random.integers(0, 2**31, (2, TREES * DEPTH), np.uint32) * np.uint32(2) + np.uint32(1)
BASE = np.uint64(0x9E37_79B9_7F4A_7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))

# Lower-cased text in, word bytes out: letters, digits and all bytes of other characters than ASCII.
IS_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58_476D_1CE4_E5B9)
    return x ^ (x >> np.uint64(29))


def powers(base: np.uint64, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), base)]), dtype=np.uint64)[:n]


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words and where each text's start, then the same for its shingles.

    A text of fewer than five words has one shingle of all its words; one without words has none.
    """
    data, starts = utf8(column)
    word = np.concatenate([[False], IS_WORD[data], [False]])
    edge = np.zeros(len(data) + 1, bool)  # words end with their text
    edge[starts] = True
    begins = np.flatnonzero(word[1:] & (~word[:-1] | edge))
    begins = begins[begins < len(data)]
    ends = np.flatnonzero(word[:-1] & (~word[1:] | edge))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(LETTERS[data] * powers(BASE, len(data)), dtype=np.uint64)])
    words = mixed((sums[ends] - sums[begins]) * powers(INVERSE, len(data) + 1)[begins] + (ends - begins).astype(np.uint64))

    first = np.searchsorted(begins, starts)
    count = np.diff(first)
    number = np.where(count == 0, 0, np.maximum(count - WORDS + 1, 1))
    offset = np.concatenate([[0], np.cumsum(number)])
    at = np.repeat(first[:-1] - offset[:-1], number) + np.arange(offset[-1])
    last = np.repeat(first[1:], number)
    total = np.zeros(len(at), np.uint64)
    padded = np.append(words, np.zeros(WORDS, np.uint64))
    for i, factor in enumerate(PLACES):
        total += np.where(at + i < last, padded[at + i], np.uint64(i)) * factor
    return words, first, mixed(total), offset


def sums_of(values: np.ndarray, offset: np.ndarray) -> np.ndarray:
    total = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])
    return total[offset[1:]] - total[offset[:-1]]


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, a 128-bit hash of the text's words in order, its number of shingles and its key in every tree."""
    for batch in pieces(batches, most=1 << 20):
        words, first, grams, offset = shingles(batch.column("text"))
        place = (np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))).astype(np.uint64)
        same = np.stack([sums_of(mixed(words * factor + place * BASE), first) for factor in PLACES[:2]], axis=1)
        some = np.flatnonzero(np.diff(offset))
        small = (grams >> np.uint64(32)).astype(np.uint32)
        keys = np.zeros((batch.num_rows, TREES), np.int64)
        for i in range(TREES * DEPTH if len(some) else 0):
            least = np.minimum.reduceat((small ^ SIGNS[0, i]) * SIGNS[1, i], offset[some])
            digit = (least * np.uint32(2_654_435_769)) >> np.uint32(32 - DIGIT_BITS)
            keys[some, i // DEPTH] = keys[some, i // DEPTH] << DIGIT_BITS | digit
        kept = pa.array(some)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(kept), pa.array([x.tobytes() for x in same[some]], pa.binary()), pa.array(np.diff(offset)[some]),
             pa.array(list(keys[some]), pa.list_(pa.int64()))], ["doc_id", "words", "shingles", "keys"])


def matched_digits(similarity: float, recall: float) -> int:
    """The longest prefix at which a pair of that similarity shares a trie node in some tree often enough."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - similarity**depth) ** TREES < recall:
        depth -= 1
    return depth


def chain(batches: Iterator[pa.RecordBatch], digits: int) -> Iterator[pa.RecordBatch]:
    """Link rows in sorted order to the first one with their prefix; also tell one node of the partition's first and last prefix."""
    last, part, names = None, TaskContext.get().partitionId(), ["a", "b", "part", "tree", "key"]
    none = lambda n: pa.nulls(n, pa.int64())

    def border(row: tuple) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in (row[2], None, part, row[0], row[1])], names)

    for batch in batches:
        if not batch.num_rows:
            continue
        tree, key, node = (batch.column(c).to_numpy() for c in ("tree", "key", "node"))
        key = key >> DIGIT_BITS * (DEPTH - digits)
        if last is None:
            yield border((tree[0], key[0], node[0]))
        else:
            tree, key, node = (np.append(x, y) for x, y in zip(last, (tree, key, node)))
        fresh = np.append(True, (tree[1:] != tree[:-1]) | (key[1:] != key[:-1]))
        first = node[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
        yield pa.RecordBatch.from_arrays([pa.array(first[~fresh]), pa.array(node[~fresh]), *(none((~fresh).sum()) for _ in range(3))], names)
        last = tree[-1], key[-1], first[-1]
    if last is not None:
        yield border(last)


def candidate_links(leaves: DataFrame, digits: int = DEPTH) -> DataFrame:
    """(a, b) for nodes under the same trie node, given as (tree, key, node); all nodes under one are connected."""
    spark = leaves.sparkSession
    # Ties are ordered by text, so even a node with a large share of all texts is spread over partitions.
    ordered = leaves.repartitionByRange("tree", "key", "node").sortWithinPartitions("tree", "key", "node")
    found = written(ordered.mapInArrow(partial(chain, digits=digits), "a long, b long, part long, tree long, key long"), "chains")
    ends = sorted(found.where("part is not null").select("part", "tree", "key", "a").collect())  # two rows a partition
    across = [(x.a, y.a) for x, y in zip(ends, ends[1:]) if x.part != y.part and (x.tree, x.key) == (y.tree, y.key)]
    links = found.where("part is null").select("a", "b")
    return links.unionByName(spark.createDataFrame(across, "a long, b long")) if across else links


def filter_of(ids: DataFrame, rows: int) -> np.ndarray:
    """A Bloom filter of the hashes in ``h``: three bits of one word each, some 16 bits a row up to ``FILTER_WORDS``."""
    words = min(1 << max(rows // 4, 1).bit_length(), FILTER_WORDS)
    bits = " | ".join(f"shiftleft(1L, cast(shiftrightunsigned(h, {n}) & 63 as int))" for n in (58, 52, 46))
    found = ids.select(F.expr(f"h & {words - 1}").alias("word"), F.expr(bits).alias("bits")).groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    out = np.zeros(words, np.uint64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy().astype(np.uint64)
    return out


def in_filter(h: np.ndarray, words: np.ndarray) -> np.ndarray:
    h = h.astype(np.uint64)
    a, b, c = (np.uint64(1) << (h >> np.uint64(n) & np.uint64(63)) for n in (58, 52, 46))
    bits = a | b | c
    return words[h & np.uint64(len(words) - 1)] & bits == bits


def shingle_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingles of the wanted documents (``__id``), with the other columns of ``wanted``.

    A filter of the wanted ids passes the texts first, so only the shingles of few others are made and exchanged.
    """
    words = texts.sparkSession.sparkContext.broadcast(filter_of(wanted.select(F.xxhash64("__id").alias("h")), wanted.count()))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces([batch.filter(pa.array(in_filter(batch.column("h").to_numpy(), words.value)))]):
                _, _, grams, offset = shingles(part.column("text"))
                sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(offset, offset[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "grams"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    made = texts.select("doc_id", "text", F.xxhash64("doc_id").alias("h")).mapInArrow(make, f"doc_id {id_type}, grams binary")
    return made.join(wanted, F.col("doc_id").eqNullSafe(F.col("__id"))).drop("doc_id", "__id")


def split_by_rare_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """(node, component): texts connected by rare shingles; texts similar to no other may be absent.

    If shingles are put in any one order, two texts that share enough of them share one of their first few. Here
    those that are common among ``COUNTED_TEXTS`` of the texts come last, so that texts of one template, which share
    only its words, don't meet.
    """
    share = min(1.0, COUNTED_TEXTS / max(sets.count(), 1))

    def all_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(b"".join(batch.column("grams").to_pylist()), np.int64))], ["gram"])

    counted = sets.where(F.pmod(F.xxhash64("node"), F.lit(1 << 20)) < share * (1 << 20)).select("grams").mapInArrow(all_of, "gram long")
    common = counted.groupBy("gram").count().where("count > 2").orderBy("gram").toPandas()
    sent = sets.sparkSession.sparkContext.broadcast((common["gram"].to_numpy(np.int64), common["count"].to_numpy(np.int64)))

    def first_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, times = (np.append(x, 0) for x in sent.value)
        for batch in pieces(batches, "grams"):
            firsts = []
            for own in batch.column("grams").to_pylist():
                own = np.frombuffer(own, np.int64)
                at = np.searchsorted(grams[:-1], own)
                order = np.lexsort((own, np.where(grams[at] == own, times[at], 0)))
                firsts.append(own[order[: len(own) - int(np.ceil(similarity * len(own) - 1e-3)) + 1]])
            nodes = np.repeat(batch.column("node").to_numpy(), [len(f) for f in firsts])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(firsts)), pa.array(nodes)], ["key", "node"])

    firsts = sets.select("node", "grams").mapInArrow(first_of, "key long, node long")
    return connected_components(candidate_links(firsts.select(F.lit(0).cast("long").alias("tree"), "key", "node")))


def compare_block(nodes: np.ndarray, members: np.ndarray, sides: np.ndarray, sets: list[np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """For each text of a block: the documents of the others similar to it, and one text that it is connected to."""
    n, sizes = len(nodes), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, gram, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[gram] > 1
    owner, (_, gram) = owner[shared], np.unique(gram[shared], return_inverse=True)
    common, order = np.zeros((n, n), np.float32), np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    for low in range(0, gram[-1] + 1 if len(gram) else 0, 8192):
        a, b = np.searchsorted(gram, [low, low + 8192])
        table = np.zeros((n, 8192), np.float32)
        table[owner[a:b], gram[a:b] - low] = 1
        common += table @ table.T
    alike = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(alike, False)
    if sides.any():  # two blocks: pairs within either are compared elsewhere
        alike &= sides[:, None] != sides[None, :]
    root = np.arange(n)
    while True:
        least = np.minimum(root, np.where(alike, root[None, :], n).min(axis=1))
        if (least == root).all():
            return alike @ members, nodes[root]
        root = least


def compare(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each block; rows of a block follow each other."""
    block, rows = None, []

    def out() -> pa.RecordBatch:
        nodes, members, sides = (np.array(x, np.int64) for x in list(zip(*rows))[:3])
        links, other = compare_block(nodes, members, sides, [np.frombuffer(r[3], np.uint64) for r in rows], similarity)
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(other), pa.array(links.astype(np.int64))], ["a", "b", "links"])

    for batch in batches:
        for *key, node, members, side, grams in zip(*(batch.column(c).to_pylist() for c in ("component", "low", "high", "node", "members", "side", "grams"))):
            if key != block:
                if len(rows) > 1:
                    yield out()
                block, rows = key, []
            if not rows or rows[-1][0] != node:  # a repeated document gives its text twice
                rows.append((node, members, side, grams))
    if len(rows) > 1:
        yield out()


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document: the class of near duplicates it is in, and its links.

    Two documents are linked if their sets of word five-grams have at least the given Jaccard similarity;
    letter case and punctuation don't count. ``links`` is the number of other documents linked to this one.
    A class holds documents connected by links; ``class_id`` is its largest doc_id, and ``kept`` is true for
    that document alone. Texts that are NULL or have no words are linked to nothing. Repeated rows are
    copies of each other, of which one is kept. Only ``doc_id`` and ``text`` are read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    lowered = docs.select("doc_id", F.lower(F.coalesce("text", F.lit(""))).alias("text"))
    signed = written(lowered.mapInArrow(sign, f"doc_id {id_type}, words binary, shingles long, keys array<long>"), "signatures")
    texts = signed.groupBy("words").agg(F.max("doc_id").alias("doc_id"), F.count("*").alias("members"), F.any_value("keys").alias("keys"), F.any_value("shingles").alias("shingles"))
    texts = written(texts.withColumn("node", F.monotonically_increasing_id()), "texts")
    leaves = texts.select("node", F.posexplode("keys").alias("tree", "key")).select(F.col("tree").cast("long"), "key", "node")
    near = connected_components(candidate_links(leaves, matched_digits(similarity, recall)))

    # Bring the linked texts back and compare them, each block of a large component with each other one.
    near = written(near.join(texts.select("node", "members", F.col("doc_id").alias("__id")), "node"), "candidates")
    sets = written(shingle_sets(lowered, near), "shingle-sets")

    def blocks_of(sets: DataFrame) -> DataFrame:
        blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum(F.octet_length("grams") / 8) / BLOCK_SHINGLES))
        return written(sets.groupBy("component").agg(blocks.cast("int").alias("blocks")), "blocks")

    sizes = blocks_of(sets)
    large = sizes.where("blocks > 1")
    if not large.isEmpty():
        split = written(sets.join(large, "component", "left_semi"), "large-components")
        split = split.drop("component").join(split_by_rare_shingles(split, similarity), "node").select(sets.columns)
        # Components are named by a node of theirs, so the new names clash with no others.
        sets = written(sets.join(large, "component", "left_anti").unionByName(split), "split-sets")
        sizes = blocks_of(sets)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    spread = sets.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).select("*", other)
    pairs = spread.select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "members",
                          (F.col("own") > F.col("other")).cast("int").alias("side"), "grams")
    key = ["component", "low", "high"]
    compared = written(pairs.repartition(*key).sortWithinPartitions(*key, "node").mapInArrow(partial(compare, similarity=similarity), "a long, b long, links long"), "compared")

    classes = connected_components(compared.select("a", "b"))
    links = compared.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    texts = texts.select("words", "node", "doc_id", "members").join(classes, "node", "left").join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    texts = written(texts, "classes")
    largest = written(texts.groupBy("component").agg(F.max("doc_id").alias("class_id"), F.sum("members").alias("class_size")), "largest")
    named = written(texts.join(largest, "component").select("words", "class_id", "class_size", (F.coalesce("links", F.lit(0)) + F.col("members") - 1).alias("links")), "named-texts")
    grouped = signed.select(F.col("doc_id").alias("__id"), "words").distinct().join(named, "words").drop("words")
    rows = docs.select("doc_id").join(grouped, F.col("doc_id").eqNullSafe(F.col("__id")), "left")
    return rows.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("class_size", F.lit(1)).alias("class_size"),
                       F.coalesce(F.col("class_id") == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near duplicates among all documents."""
    return near_duplicates(corpus_table(spark, data_dir, "documents"))
