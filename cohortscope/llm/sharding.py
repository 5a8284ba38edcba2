"""Equal shards that keep linked documents together, by balanced label propagation.

Documents are linked if they share a value: a passage, a site, or the number of a pair. Equal documents are
the strongest kind of link and travel as one. Every linked document starts as a shard of its own. Then, round
by round, a join counts where its neighbours are now, and it moves to the shard of most of them if that has
room. The shards that grow this way never exceed a final one, are laid into the final ones whole, and
documents without links fill the gaps, so all shards end up with the same number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortscope.llm.tables import corpus_table, running_total, written

ROUNDS = 8
PASSAGE = 40  # characters from which a passage counts as shared text


def propagate(members: DataFrame, sizes: DataFrame, most: int, rounds: int, total: int) -> DataFrame:
    """(unit, label): units that are linked get the same label, while a label's sizes sum to ``most`` or less; ``total`` is about the number of rows.

    ``members`` has one row (unit, link) for every link of a unit, ``sizes`` has (unit, size). A link tells its
    members only its most common labels, full ones and others apart, so a link with very many members costs no
    more for each of them than a small one. Labels go down in even rounds and up in odd ones, or two
    neighbours could swap labels for ever.
    """
    labels = written(sizes.join(members.select("unit").distinct(), "unit").withColumn("label", F.col("unit")), "labels")
    still = 0
    for turn in range(rounds):
        taken = labels.groupBy("label").agg(F.sum("size").alias("taken"))
        counts = members.join(labels, "unit").groupBy("link", "label").agg(F.count("*").alias("n")).join(taken, "label")
        common = Window.partitionBy("link", F.col("taken") < most).orderBy(F.desc("n"), "label")
        counts = written(counts.withColumn("place", F.row_number().over(common)).where("place <= 2").drop("place"), "common-labels")
        seen = members.join(labels.select("unit", "size", F.col("label").alias("own")), "unit").join(counts, "link")
        votes = seen.groupBy("unit", "size", "own", "label", "taken").agg(F.sum(F.col("n") - (F.col("own") == F.col("label")).cast("int")).alias("votes"))
        votes = votes.where((F.col("label") == F.col("own")) | (F.col("taken") + F.col("size") <= most))
        best = votes.groupBy("unit", "size", "own").agg(F.min(F.struct(-F.col("votes"), F.col("label") != F.col("own"), "label", "taken")).alias("best"))
        wanted = best.select("unit", "size", "own", "best.label", "best.taken").where("label > own" if turn % 2 else "label < own")
        queue = running_total(wanted, ["label"], F.col("unit"), ["unit"], total, "before", F.col("size"))
        moved = written(queue.where(F.col("before") + F.col("size") + F.col("taken") <= most).select("unit", F.col("label").alias("next")), "moved")
        still = still + 1 if moved.isEmpty() else 0
        if still == 2:
            break
        if not still:
            labels = written(labels.join(moved, "unit", "left").select("unit", "size", F.coalesce("next", "label").alias("label")), "labels")
    return labels.select("unit", "label")


def fit(blocks: list, room: list[int]) -> list[tuple[int, int]]:
    """(label, shard) for each block (label, size) that finds room, largest first, each where least room is left."""
    found = []
    for label, size in sorted(blocks, key=lambda b: (-b[1], b[0])):
        fits = [(free, shard) for shard, free in enumerate(room) if free >= size]
        if fits:
            shard = min(fits)[1]
            room[shard] -= size
            found.append((label, shard))
    return found


def place_blocks(blocks: DataFrame, room: list[int], total: int) -> DataFrame:
    """(label, shard) for blocks (label, size) laid whole into shards; takes what they need from ``room``.

    Blocks over an eighth of a shard are few, at most eight a shard, and are fitted first. The others are laid end
    to end into the room left; the one that crosses the end of each shard is fitted afterwards.
    """
    large = F.col("size") * 8 > room[-1]
    found = fit(blocks.where(large).collect(), room)  # at most eight a shard
    ends = F.array(*(F.lit(sum(room[: i + 1])).cast("long") for i in range(len(room))))
    small = running_total(blocks.where(~large), [], F.col("label"), ["label"], total, "before", F.col("size"))
    small = small.withColumn("shard", F.size(F.filter(ends, lambda end: end <= F.col("before"))))
    small = written(small.withColumn("whole", F.col("before") + F.col("size") <= F.get(ends, F.col("shard"))), "small-blocks")
    for shard, size in small.where("whole").groupBy("shard").agg(F.sum("size")).collect():  # one row a shard
        room[shard] -= size
    found += fit(small.where("not coalesce(whole, false)").select("label", "size").collect(), room)  # at most one a shard
    listed = F.array(*(F.struct(F.lit(label).cast("long").alias("label"), F.lit(shard).alias("shard")) for label, shard in found))
    placed = small.where("whole").select("label", "shard")
    return placed.unionByName(blocks.sparkSession.range(1).select(F.inline(listed))) if found else placed


def balanced_shards(docs: DataFrame, same: Column, links: DataFrame | None = None, key: str = "doc_id", shards: int = 40, rounds: int = ROUNDS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within a shard) to every row.

    Rows with equal ``same`` stay together; NULL equals nothing. ``links`` has the columns ``key`` and ``link``: rows
    whose keys share a link are neighbours, and as few as possible are parted; for a graph, give each edge a
    link of its own. The shards' row counts differ by one at most. Equal rows share a shard unless there are more
    of them than a shard holds: then they are split into parts of about half a shard. Only if too few other
    rows are left to fill the gaps can a smaller group be cut. Repeated rows are placed one by one, an empty
    table gives no rows, and columns keep their names.
    """
    columns = docs.columns
    rows = written(docs.withColumn("__same", same).withColumn("__row", F.monotonically_increasing_id()), "rows")
    total = rows.count()
    room = [total // shards + (i < total % shards) for i in range(shards)]
    most = max(1, room[-1])

    copies = written(rows.where("__same is not null").groupBy("__same").agg(F.count("*").alias("__n")).where("__n > 1"), "copies")
    parts = F.when(F.col("__n") > most, F.ceil(F.col("__n") / max(1, most // 2))).otherwise(1)
    part = F.xxhash64("__same", F.pmod(F.xxhash64("__row", F.lit(1)), parts))  # groups whose hashes meet travel together
    rows = written(rows.join(copies, "__same", "left").withColumn("__unit", F.when(F.col("__n").isNull(), F.xxhash64("__row", F.lit("row"))).otherwise(part)), "units")
    label = F.when(F.col("__n").isNotNull(), F.col("__unit"))
    if links is not None:
        members = links.select(F.col(key).alias("__key"), "link").join(rows.select(F.col(key).alias("__key"), F.col("__unit").alias("unit")), "__key").select("unit", "link").distinct()
        members = written(members, "members")
        members = written(members.join(members.groupBy("link").agg(F.count("*").alias("n")).where("n > 1").select("link"), "link"), "linked-units")
        labels = propagate(members, rows.groupBy(F.col("__unit").alias("unit")).agg(F.count("*").alias("size")), most, rounds, total)
        rows = rows.join(labels.withColumnsRenamed({"unit": "__unit", "label": "__label"}), "__unit", "left")
        label = F.coalesce("__label", label)
    rows = written(rows.select(*columns, "__row", label.alias("__label")), "labelled-rows")

    blocks = written(rows.where("__label is not null").groupBy(F.col("__label").alias("label")).agg(F.count("*").alias("size")), "blocks")
    placed = written(place_blocks(blocks, room, total), "placed-blocks").withColumnsRenamed({"label": "__label", "shard": "__shard"})
    rows = written(rows.join(placed, "__label", "left"), "placed-rows")
    # Blocks left over lie next to each other in this order, so most of their rows still share a shard.
    rest = running_total(rows.where("__shard is null"), [], F.coalesce("__label", "__row"), ["__label", "__row"], total, "__place")
    ends = F.array(*(F.lit(sum(room[: i + 1])).cast("long") for i in range(shards)))
    rest = rest.withColumn("__shard", F.size(F.filter(ends, lambda end: end <= F.col("__place"))))
    done = rows.where("__shard is not null").select(*columns, "__row", F.col("__shard").alias("shard")).unionByName(rest.select(*columns, "__row", F.col("__shard").alias("shard")))
    return running_total(done, ["shard"], F.col("__row"), ["__row"], total // shards, "slot").select(*columns, "shard", "slot")


def passage_links(docs: DataFrame) -> DataFrame:
    """(doc_id, link): each document's passages with the smallest of two hashes, so that near copies mostly share one.

    Passages end at line ends and sentence marks; those under ``PASSAGE`` characters don't count.
    """
    passages = F.filter(F.split("text", r"[.!?\n]+"), lambda p: F.length(p) >= PASSAGE)
    least = [F.array_min(F.transform("passages", lambda p, seed=seed: F.xxhash64(p, F.lit(seed)))) for seed in (0, 1)]
    return docs.select("doc_id", passages.alias("passages")).select("doc_id", F.explode(F.array(*least)).alias("link")).where("link is not null")


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Every document's size, checksum, shard and slot; equal texts stay together, shared passages link documents.

    The size is the text's UTF-8 bytes and 16 for the id and frame. A NULL text counts as empty.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.sha2(text, 256).alias("text_sha256"))
    placed = balanced_shards(rows, F.unhex("text_sha256"), passage_links(docs), shards=shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards with equal numbers of rows."""
    return shard_documents(corpus_table(spark, data_dir, "documents"))
