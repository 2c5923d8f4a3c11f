"""Graph jobs over the route-stop bridge: connected route networks and ride counts from hubs."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordcast.session import materialize, reuse

CUT_EVERY = 2


def _keep(df: DataFrame, round_no: int) -> DataFrame:
    """Cache a round's state; every few rounds store it, so the lineage stays short."""
    return materialize(df) if round_no % CUT_EVERY == 0 else reuse(df)


def route_components(route_stop: DataFrame) -> DataFrame:
    """Per routekey, the smallest routekey of its connected component and the component size.

    Routes are linked when they share a bkey. Labels start as the route's own key; each
    round passes the least label through shared stops and then jumps every label to its
    own label's label, which shortens the remaining distance quickly. Rounds stop when no
    label changes. Edges are the distinct bridge pairs, so no stop is expanded twice.
    """
    edges = reuse(route_stop.select("bkey", "routekey").distinct())
    labels = edges.select("routekey").distinct().withColumn("label", F.col("routekey"))
    for n in count(1):
        via_stop = edges.join(labels, "routekey").groupBy("bkey").agg(F.min("label").alias("sl"))
        spread = edges.join(via_stop, "bkey").groupBy("routekey").agg(F.min("sl").alias("label"))
        hop = spread.select(F.col("routekey").alias("label"), F.col("label").alias("label2"))
        jumped = _keep(
            spread.join(hop, "label", "left").select(
                "routekey", F.least("label", F.coalesce("label2", "label")).alias("label")
            ),
            n,
        )
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "routekey").where(
            F.col("label") != F.col("old")
        ).count()
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("routekey", F.col("label").cast("int").alias("component"), "component_size")


def rides_from(route_stop: DataFrame, origins: DataFrame) -> DataFrame:
    """Fewest rides from any origin bkey to each reachable bkey (breadth-first, one level per round).

    One ride goes from any bkey of a routekey to any other bkey of it. Routes already ridden
    are not expanded again, so each bridge pair is used once over the whole search. The
    frontier, visited stops and ridden routes are stored every round, so each round's plan
    refers only to stored tables and stays the same size.
    """
    edges = reuse(route_stop.select("bkey", "routekey").distinct())
    frontier = reuse(origins.select("bkey").where(F.col("bkey").isNotNull()).distinct())
    visited = materialize(frontier.withColumn("rides", F.lit(0)))
    ridden = materialize(edges.select("routekey").limit(0))
    for r in count(1):
        routes = reuse(
            edges.join(frontier, "bkey", "left_semi").select("routekey").distinct().join(ridden, "routekey", "left_anti")
        )
        reached = materialize(
            edges.join(routes, "routekey", "left_semi").select("bkey").distinct().join(
                visited.select("bkey"), "bkey", "left_anti"
            )
        )
        if reached.count() == 0:
            break
        visited = materialize(visited.unionByName(reached.withColumn("rides", F.lit(r))))
        ridden = materialize(ridden.unionByName(routes))
        frontier = reached
    return visited.select("bkey", F.col("rides").cast("int").alias("rides"))
