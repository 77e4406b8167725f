"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.text import stage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node of each linked node's component.

    links has columns a and b, in any direction. Each round hangs all neighbours
    of a node on its smallest neighbour, first the larger ones, then the smaller
    ones, until only stars are left; the number of rounds grows with the
    logarithm of the longest chain. Every round is staged, so a lost executor
    costs one round at most. A hub's links are rows, never one list.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stage(links.where("a != b").select(larger, smaller).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        up = stage(up.where("a != b").distinct(), "links")
        root = up.groupBy("a").agg(F.min("b").alias("root"))
        down = up.join(root, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = stage(down.union(root.select("a", F.col("root").alias("b"))).distinct(), "links")
