"""Allow and block lists for page addresses, with a Bloom filter ahead of the exact join.

A rule is a host and the start of a path. One pass over the addresses, before any exchange, tests each
address's parent hosts and then, for listed hosts alone, its path starts against a blocked Bloom filter of
the rules. The hashes of all starts of a path come from one running sum. Only what passes goes on to an
exact join with the rules, which removes the false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.tables import corpus_table, pieces, utf8, written

WORDS = 8  # a block is eight 64-bit words: one cache line, and one bit is set in each
MAX_FILTER_BYTES = 16 << 20
BASE, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
SITE_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
              ("com", "/fr/", "allow"), ("com", "/de/", "block")]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path of an address; both empty for NULL or without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def running_sums(data: np.ndarray, starts: np.ndarray, from_end: bool = False) -> np.ndarray:
    """Sums of byte times BASE^place over all bytes before each position, modulo 2^64.

    Places count from each text's start, or from its end, so the difference of two sums within a text is
    the hash of the start, or the end, that lies between them.
    """
    sizes = np.diff(starts)
    place = np.arange(len(data)) - np.repeat(starts[:-1], sizes)
    if from_end:
        place = np.repeat(sizes, sizes) - 1 - place
    powers = np.cumprod(np.full(sizes.max(initial=0) + 1, BASE))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[place])])


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes with their high bits spread over all places."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


def rule_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filter's keys of each rule: one for its host and one for host and path."""
    for batch in batches:
        hosts, paths = (utf8(batch.column(c)) for c in ("host", "path"))
        host, path = running_sums(*hosts, from_end=True), running_sums(*paths)
        host = mixed(host[hosts[1][1:]] - host[hosts[1][:-1]])
        both = mixed(host + path[paths[1][1:]] - path[paths[1][:-1]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([host, both]).view(np.int64))], ["hash"])


def bloom_filter(hashes: DataFrame, rows: int, max_bytes: int = MAX_FILTER_BYTES) -> np.ndarray:
    """A blocked Bloom filter of the column ``hash``: 16 bits a row, up to ``max_bytes`` in all.

    Beyond that size more keys pass, which costs time in the exact join but never changes its result.
    """
    blocks = int(min(max(1, rows * 16 // (WORDS * 64) + 1), max_bytes // (WORDS * 8)))
    words = hashes.groupBy(F.pmod("hash", F.lit(blocks)).alias("block")).agg(
        *(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {6 * i + 10}) & 63 as int))")).alias(f"w{i}") for i in range(WORDS)))
    table = np.zeros((blocks, WORDS), np.int64)
    for row in words.toLocalIterator():
        table[row["block"]] = row[1:]
    return table.view(np.uint64)


def may_contain(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True where every bit of a key is set in its block: always for listed keys, rarely for others."""
    found = np.ones(len(hashes), bool)
    block = hashes.view(np.int64) % len(table)
    for i in range(WORDS):
        bit = (hashes >> np.uint64(6 * i + 10)) & np.uint64(63)
        found &= (table[block, i] >> bit) & np.uint64(1) == 1
    return found


def possible_rules(hosts: pa.Array, paths: pa.Array, table: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Address, first byte of the parent host, and bytes of the path start, for all that the filter lets pass."""
    (host, host_at), (path, path_at) = utf8(hosts), utf8(paths)
    first = np.zeros(len(host), bool)
    first[host_at[:-1][np.diff(host_at) > 0]] = True
    first[1:] |= host[:-1] == ord(".")
    begin = np.flatnonzero(first)
    row = np.searchsorted(host_at, begin, "right") - 1
    sums = running_sums(host, host_at, from_end=True)
    keys = mixed(sums[host_at[row + 1]] - sums[begin])
    listed = may_contain(table, keys)
    begin, row, keys = begin[listed], row[listed], keys[listed]

    fitting = np.searchsorted(lengths, np.diff(path_at)[row], "right")  # rule paths no longer than this one
    which = np.repeat(np.arange(len(row)), fitting)
    size = lengths[np.arange(len(which)) - np.repeat(np.cumsum(fitting) - fitting, fitting)]
    sums, start = running_sums(path, path_at), path_at[row[which]]
    hit = may_contain(table, mixed(keys[which] + sums[start + size] - sums[start]))
    which, size = which[hit], size[hit]
    return row[which], begin[which] - host_at[row[which]], size


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", url: str = "url") -> DataFrame:
    """One row per page: host, path, the longest rule that fits, and its verdict.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains when the page's path
    starts with the rule's. The rule with the most characters in host and path wins, the longer host
    among equals; of rules listed twice, the verdict ``block`` wins. Pages that no rule fits get
    ``otherwise`` and a NULL rule. Pages without an address have an empty host and path. Addresses of any
    length are tested whole; a table without pages gives no rows. Only ``page_id`` and the address are read
    from ``pages``.
    """
    spark = pages.sparkSession
    rules = written(rules.where("host != '' and path is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict")), "rules")
    lengths, count = rules.agg(F.sort_array(F.collect_set(F.octet_length("path"))), F.count("*")).first()  # a path has at most a few thousand lengths
    host, path = host_and_path(F.col(url))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not count:
        return pages.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))

    shared = spark.sparkContext.broadcast((bloom_filter(rules.select("host", "path").mapInArrow(rule_keys, "hash long"), 2 * count), np.array(lengths)))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "path", 1 << 20):
            row, begin, size = possible_rules(batch.column("host"), batch.column("path"), *shared.value)
            order = np.argsort(row, kind="stable")
            ends = np.searchsorted(row[order], np.arange(batch.num_rows + 1)).astype(np.int32)
            found = pa.StructArray.from_arrays([pa.array(begin[order].astype(np.int32)), pa.array(size[order].astype(np.int32))], ["begin", "size"])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), found)], [*batch.schema.names, "found"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    tested = pages.mapInArrow(test, f"page_id {id_type}, host string, path string, found array<struct<begin: int, size: int>>")
    tested = written(tested.withColumn("row", F.monotonically_increasing_id()), "tested-pages")

    part = lambda column, begin, size: F.substring(F.col(column).cast("binary"), begin, size)
    hits = tested.where("size(found) > 0").select("row", "host", "path", F.explode("found").alias("f")).select(
        "row", part("host", F.col("f.begin") + 1, F.octet_length("host")).alias("rule_host"), part("path", F.lit(1), F.col("f.size")).alias("rule_path"))
    listed = rules.select(F.col("host").cast("binary").alias("rule_host"), F.col("path").cast("binary").alias("rule_path"), "host", "path", "verdict")
    size = F.length("host") + F.length("path")
    best = hits.join(listed, ["rule_host", "rule_path"]).groupBy("row").agg(
        F.max(F.struct(size.alias("size"), F.length("host").alias("host_size"), F.concat("host", "path").alias("rule"), "verdict")).alias("best"))
    judged = tested.where("size(found) > 0").join(best, "row", "left").select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
    return judged.unionByName(tested.where("size(found) = 0").select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict")))


def judge_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages under the site rules; pages that no rule names are allowed."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(corpus_table(spark, data_dir, "pages"), rules)
