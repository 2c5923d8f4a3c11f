"""Connected components of a graph of document links, by rounds of joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordcast.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of links with columns ``a`` and ``b``.

    Every round points the larger neighbours of each node to the smallest one, then the smaller
    neighbours likewise, until nothing changes. The number of rounds grows with the logarithm of
    the graph's size. Minima are combined before the shuffle, and a node with very many links is
    split by Spark's skew join. Links of a node with itself name it and change nothing.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    edges = edges.where("a <> b")
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.where("a <> b").distinct(), "links")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        small = small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            lowest.select("a", F.col("low").alias("b"))
        )
        small = stored(small.distinct(), "links")
        settled = small.exceptAll(edges).isEmpty() and edges.exceptAll(small).isEmpty()
        edges = small
        if settled:
            return nodes.join(edges.withColumnRenamed("a", "node"), "node", "left").select(
                "node", F.coalesce("b", "node").alias("component")
            )
