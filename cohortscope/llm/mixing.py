"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots. Slot i stands at the fractional part of i times the golden ratio; laid through the
sources' cumulative shares, these points give every source its share in any stretch of the mix, not only in the
whole. A source's slots are ranked, its documents are shuffled and laid end to end, and what the mix takes of them
is cut into as many equal blocks as the source has slots: the k-th block goes to the k-th slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortscope.llm.tables import corpus_table, written

BLOCK = 1024  # words a slot
CELLS = 1024  # parts of the range of points in which slots meet sources
PART = 20_000  # rows summed up in one piece
POINTS, GOLDEN = 2**31, 1_327_217_885  # the golden ratio's fractional part times 2^31
WORD = r"[^\x20\x09-\x0D]+"


def sum_before(df: DataFrame, part: Column, order: list[str], amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the earlier rows of the same source, ordered by part and then as given.

    Parts are summed up apart and shifted by the parts before them, so no task sorts a whole source.
    """
    df = df.withColumn("__part", part).withColumn("__amount", amount)
    before = (Window.unboundedPreceding, -1)
    parts = df.groupBy("source_id", "__part").agg(F.sum("__amount").alias("__shift"))
    shift = F.sum("__shift").over(Window.partitionBy("source_id").orderBy("__part").rowsBetween(*before))
    inside = F.sum("__amount").over(Window.partitionBy("source_id", "__part").orderBy(*order).rowsBetween(*before))
    joined = df.withColumn("__inside", inside).join(parts.withColumn("__shift", shift), ["source_id", "__part"])
    return joined.withColumn(name, F.coalesce("__inside", F.lit(0)) + F.coalesce("__shift", F.lit(0))).drop("__part", "__amount", "__inside", "__shift")


def with_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to a stored table of sources with ``source_size`` and ``weight``.

    The targets are ``share`` of all sizes, dealt out by weight. None is above ``most`` times its source's size:
    what is over goes to the other sources by weight, until none is above.
    """
    cap, weight, capped, rate = most * F.col("source_size"), F.col("weight"), F.lit(False), 0.0
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    while True:  # each turn caps at least one more source
        full, weights = sources.agg(F.sum(F.when(capped, cap)), F.sum(F.when(~capped, weight))).first()
        earlier, rate = rate, (wanted - (full or 0)) / weights if weights else 0.0
        if rate <= earlier:
            return sources.withColumn("target", F.when(capped, cap).otherwise(weight * max(rate, 0.0)).cast("double"))
        capped = weight * rate >= cap


def lay_out(docs: DataFrame, size: Column, weight: Column, share: float, most: float, seed: int = 0) -> DataFrame:
    """One row per document with its place in the shuffled row of its source, as a stored table for ``mix``.

    ``size`` counts a document's words, or whatever the mix is measured in. ``weight`` is worked out from ``source``
    and ``source_id``, the source's number in order of code points from 0; NULL is a source of its own and comes
    last. ``target`` is how much the mix takes of the source: see ``with_targets``. ``start`` is the size of the
    source's documents before this one. The order follows from ``doc_id``, text and seed, so a rerun gives the same
    mix. Repeated rows are separate documents, told apart by ``row``.
    """
    order = F.xxhash64("doc_id", "text", F.lit(seed)).alias("order")
    rows = docs.select("doc_id", "source", size.cast("long").alias("size"), order).withColumn("row", F.monotonically_increasing_id())
    rows = written(rows, "sized-documents")
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1  # one row a source
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_id", number)
    sources = with_targets(written(sources.withColumn("weight", weight.cast("double")), "sources"), share, most)
    sources = sources.withColumnRenamed("source", "__source")
    rows = rows.join(sources, F.col("source").eqNullSafe(F.col("__source"))).drop("__source", "weight")
    part = F.pmod("order", F.lit(rows.count() // PART + 1))
    return written(sum_before(rows, part, ["order", "doc_id", "row"], F.col("size"), "start").drop("order"), "laid-out-documents")


def schedule(sources: DataFrame, slots: int) -> DataFrame:
    """(source_id, slot, rank, slots): whose turn each slot is, its rank among its source's slots and their number.

    A source that no point hits, being much smaller than a slot, gets one slot after all others.
    """
    upto = F.sum("target").over(Window.orderBy("source_id"))  # one row a source
    whole = F.sum("target").over(Window.partitionBy())
    shares = sources.where("target > 0").select("source_id", ((upto - F.col("target")) / whole).alias("low"), (upto / whole).alias("high"))
    cells = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    points = sources.sparkSession.range(slots).select(F.col("id").alias("slot"), (F.col("id") % POINTS * GOLDEN % POINTS / POINTS).alias("point"))
    hits = points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(cells, "cell").where("point >= low and point < high")
    hits = written(hits.select("source_id", "slot"), "slots")
    missed = shares.join(hits, "source_id", "left_anti").select("source_id", F.lit(slots).cast("long").alias("slot"))
    hits = hits.unionByName(missed)
    ranked = sum_before(hits, F.floor(F.col("slot") / PART), ["slot"], F.lit(1), "rank")
    return ranked.join(hits.groupBy("source_id").agg(F.count("*").alias("slots")), "source_id")


def mix(rows: DataFrame, block: int = BLOCK) -> DataFrame:
    """The mix of documents laid out by ``lay_out``: one row for each piece of a document in a slot.

    Read by ``slot`` and then ``place``, the pieces are the mix. A piece is the part of a document from its
    ``start``-th word on, ``length`` words long; ``turn`` is 0 when a source is read for the first time and goes up
    with each further reading. A source gives its target to the word, in equal blocks of about ``block`` words.
    Documents without words are in no slot.
    """
    sources = written(rows.groupBy("source_id").agg(F.any_value("source_size").alias("source_size"), F.any_value("target").alias("target")), "targets")
    total = sources.agg(F.sum("target")).first()[0] or 0
    slots = schedule(sources, int(total / block) + 1)
    cuts = slots.select("source_id", "slots").distinct().withColumnRenamed("source_id", "__id")
    taken = F.round("target").cast("long")

    read = rows.where("size > 0").withColumn("__taken", taken).where("__taken > 0").join(cuts, F.col("source_id") == F.col("__id"))
    read = read.withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("__taken") - 1) / F.col("source_size")))))
    read = read.withColumn("__from", F.col("turn") * F.col("source_size") + F.col("start")).withColumn("__to", F.least(F.col("__from") + F.col("size"), "__taken"))
    # The first ``long`` blocks have one word more than the others.
    read = read.where("__from < __to").withColumns({"__words": F.expr("__taken div slots"), "__long": F.expr("__taken % slots")})

    def block_of(at: str) -> Column:
        return F.expr(f"if({at} < __long * (__words + 1), {at} div (__words + 1), __long + ({at} - __long * (__words + 1)) div greatest(__words, 1))")

    pieces = read.withColumn("rank", F.explode(F.sequence(block_of("__from"), block_of("(__to - 1)"))))
    begins = F.expr("rank * __words + least(rank, __long)")
    ends = F.expr("(rank + 1) * __words + least(rank + 1, __long)")
    low = F.greatest("__from", begins)
    pieces = pieces.select("doc_id", "row", "source_id", "rank", "turn", (low - F.col("__from")).alias("start"), (low - begins).alias("place"), (F.least("__to", ends) - low).alias("length"))
    return pieces.join(slots.drop("slots"), ["source_id", "rank"]).select("slot", "place", "doc_id", "row", "source_id", "turn", "start", "length")


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh ``weights`` in turn.

    A word is a run of other characters than spaces, tabs and line ends; a NULL text has none.
    """
    weight = F.array(*(F.lit(float(w)) for w in weights))[F.col("source_id") % len(weights)]
    rows = lay_out(docs, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)), weight, share, most)
    taken = mix(rows).groupBy("row").agg(F.sum("length").alias("taken"))
    return rows.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mix_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in a mix half as long again as the corpus, with its sources at set weights."""
    return mix_documents(corpus_table(spark, data_dir, "documents"))
