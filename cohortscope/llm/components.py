"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Every round points each node's larger neighbours, and then its smaller ones, at the smallest of them,
    until every node points straight at one that points nowhere: a few rounds even for long chains. Nodes
    with very many neighbours are counted before rows are exchanged. ``links`` is read twice, so it should
    be a stored table.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = written(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("points")).unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("points")))
        if ends.groupBy("node").agg(F.sum("points").alias("out"), F.count("*").alias("all")).where("out > 1 or out = 1 and all > 1").isEmpty():
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
