"""Benchmark items that leaked into documents, with small edits allowed.

An edit destroys at most eight of a text's eight-byte sequences (q-grams). So where an item of m bytes occurs
with at most k edits, the document shares at least m - 7 - 8k of them with it, all on neighbouring diagonals
(position in the document less position in the item). Counting shared q-grams in overlapping bands of
diagonals leaves few places, which an alignment within the band then confirms.

Most text shares a few q-grams with some item. So that they needn't all be counted, counting starts from windows
that hold many: if the places of an occurrence's shared q-grams are cut into windows, one of them holds at least
the average number. All q-grams within an item's length of such a window are then counted, so no match is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.tables import corpus_table, pieces, utf8, written

GRAM = 8  # bytes: one machine word
EDIT_RATE = 0.08
WINDOW = 64
BLOCK_BYTES = 1 << 20  # benchmark text that is sent to the executors at once
MIX = np.uint64(0x9E37_79B9_7F4A_7C15)


@dataclass
class Items:
    """A block of benchmark items with an index of their q-grams."""

    ids: list
    texts: list[bytes]
    edits: np.ndarray  # budget of each item
    shared: np.ndarray  # q-grams an occurrence must share with it
    grams: np.ndarray  # distinct q-grams, sorted
    starts: np.ndarray  # where each q-gram's occurrences start in the next two
    item: np.ndarray
    place: np.ndarray
    listed: np.ndarray  # whether a q-gram's hash may be in the index
    dense: int  # shared q-grams that some window of every occurrence holds
    reach: int  # bytes of the longest possible occurrence


def grams_of(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    data, out = np.ascontiguousarray(data), np.zeros(max(len(data) - GRAM + 1, 0), np.uint64)
    for i in range(min(GRAM, len(out))):
        out[i::GRAM] = np.frombuffer(data, "<u8", (len(data) - i) // GRAM, i)
    return out


def slot(grams: np.ndarray, slots: int) -> np.ndarray:
    return (grams * MIX) >> np.uint64(64 - slots.bit_length() + 1)


def index_items(rows: list[tuple], edit_rate: float) -> Items:
    ids, texts = zip(*rows)
    sizes = np.array([len(t) for t in texts])
    edits = np.minimum((sizes * edit_rate).astype(int), (sizes - GRAM) // GRAM)
    shared = sizes - GRAM + 1 - GRAM * edits
    grams = np.concatenate([grams_of(np.frombuffer(t, np.uint8)) for t in texts])
    item = np.repeat(np.arange(len(texts)), sizes - GRAM + 1)
    place = np.concatenate([np.arange(n - GRAM + 1) for n in sizes])
    order = np.argsort(grams, kind="stable")
    distinct, starts = np.unique(grams[order], return_index=True)
    listed = np.zeros(1 << max(16, (16 * len(distinct)).bit_length()), bool)
    listed[slot(distinct, len(listed))] = True
    windows = -(-(sizes + edits) // WINDOW)
    return Items(list(ids), list(texts), edits, shared, distinct, np.append(starts, len(order)), item[order], place[order], listed, int((-(-shared // windows)).min()), int((sizes + edits).max()))


def align(item: bytes, region: bytes, most: int) -> tuple[int, int] | None:
    """Fewest edits that turn a part of ``region`` into ``item``, and where that part ends; None if over ``most``."""
    if (at := region.find(item)) >= 0:
        return 0, at + len(item)
    if len(region) < len(item) - most:
        return None
    width = len(region) - len(item) + most + 1
    a, b = np.frombuffer(item, np.uint8), np.frombuffer(region + bytes(len(item) + width), np.uint8).astype(np.int16)
    b = np.concatenate([np.full(most, -1, np.int16), b])  # column d of row i stands for region position i + d - most
    b[most + len(region) :] = -1
    steps = np.arange(width + most)
    cost = np.maximum(most - steps, 0)
    for i, byte in enumerate(a):
        down = np.append(cost[1:], most + 1) + 1
        cost = np.minimum(cost + (b[i : i + len(cost)] != byte), down)
        cost = np.minimum.accumulate(cost - steps) + steps
        if cost.min() > most:
            return None
    inside = cost[: len(region) - len(item) + most + 1]
    return int(inside.min()), int(inside.argmin()) + len(item) - most


def find_items(data: np.ndarray, starts: np.ndarray, items: Items) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, item, start, end, edits) for the texts laid end to end in ``data``; starts and ends count bytes."""
    grams = grams_of(data)
    at = np.flatnonzero(items.listed[slot(grams, len(items.listed))])
    if len(at) < items.dense:
        return
    # Keep the hits around windows that hold enough of them.
    close = np.flatnonzero(at[items.dense - 1 :] - at[: len(at) - items.dense + 1] < WINDOW)
    change = np.zeros(len(at) + 1, np.int64)
    first, last = at[close], at[close + items.dense - 1]
    np.add.at(change, np.searchsorted(at, np.minimum(first, last - items.reach)), 1)
    np.add.at(change, np.searchsorted(at, np.maximum(last, first + items.reach), "right"), -1)
    at = at[np.cumsum(change[:-1]) > 0]
    doc = np.searchsorted(starts, at, "right") - 1
    within = at + GRAM <= starts[doc + 1]
    at, doc = at[within], doc[within]
    found = np.minimum(np.searchsorted(items.grams, grams[at]), len(items.grams) - 1)
    true = items.grams[found] == grams[at]
    at, doc, found = at[true], doc[true], found[true]

    times = items.starts[found + 1] - items.starts[found]
    entry = np.repeat(items.starts[found] - np.cumsum(times) + times, times) + np.arange(times.sum())
    item, diagonal, doc = items.item[entry], np.repeat(at, times) - items.place[entry], np.repeat(doc, times)
    span = 2 * items.edits[item] + 1
    band = diagonal // span
    # Each diagonal lies in two bands, so that any 2k + 1 neighbours share one.
    keys = np.stack([np.tile(doc, 2), np.tile(item, 2), np.concatenate([band, band - 1])], axis=1)
    order = np.lexsort(keys.T[::-1])
    keys = keys[order]
    if not len(keys):
        return
    first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
    counts = np.diff(np.append(first, len(keys)))
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for d, i, b in keys[first[counts >= items.shared[keys[first, 1]]]]:
        if best.get((d, i), (1,))[0] == 0:
            continue
        k, text = int(items.edits[i]), items.texts[i]
        low = max(int(b) * (2 * k + 1) - k, int(starts[d]))
        high = min((int(b) + 2) * (2 * k + 1) + len(text) + k, int(starts[d + 1]))
        if (hit := align(text, data[low:high].tobytes(), k)) and hit[0] <= k:
            end = low + hit[1] - int(starts[d])
            best[d, i] = min(best.get((d, i), (k + 1,)), (hit[0], max(end - len(text), 0), end))
    for (d, i), (edits, start, end) in best.items():
        yield int(d), int(i), start, end, edits


def leaked_items(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document and benchmark item it holds: doc_id, item_id, start, end, edits.

    An item is held if a part of the document turns into it by at most ``edit_rate`` edits per byte (and at
    most one for each eight bytes). Letter case is ignored. Start and end count bytes of the lower-cased UTF-8
    text, the start to within the number of edits. Items that are NULL or shorter than eight bytes say
    nothing and are left out; NULL texts hold nothing, and long ones are searched whole. Repeated rows each give their matches. The benchmark
    may have any size: it passes the corpus in blocks of ``block_bytes``.
    """
    spark = docs.sparkSession
    lowered = docs.select("doc_id", F.lower("text").alias("text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, start long, end long, edits long"
    from pyspark.sql.pandas.types import to_arrow_type

    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)

    def matches(rows: list[tuple]) -> DataFrame:
        items = spark.sparkContext.broadcast(index_items(rows, edit_rate))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, most=2 << 20):
                if hits := list(find_items(*utf8(batch.column("text")), items.value)):
                    doc, item, start, end, edits = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(doc)), pa.array([items.value.ids[i] for i in item], item_type), *(pa.array(c, pa.int64()) for c in (start, end, edits))],
                        ["doc_id", "item_id", "start", "end", "edits"])

        return lowered.mapInArrow(search, schema)

    blocks, rows, size = [], [], 0
    texts = benchmark.select("item_id", F.lower("text").alias("text")).where(F.octet_length("text") >= GRAM).distinct()
    for item_id, text in texts.toLocalIterator():
        if rows and size + len(text) > block_bytes:
            blocks.append(written(matches(rows), "leaks"))
            rows, size = [], 0
        rows.append((item_id, text.encode()))
        size += len(text)
    if rows:
        blocks.append(matches(rows))
    return reduce(DataFrame.unionByName, blocks) if blocks else spark.createDataFrame([], schema)


def leaked_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return leaked_items(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
