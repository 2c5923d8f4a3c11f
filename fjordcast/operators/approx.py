"""Approximate aggregates with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordcast.operators.transit import route_names_of_stops

MEDIAN_ACCURACY = 10000


def approx_route_temperature_median(facts: DataFrame, route_stop: DataFrame, route_dim: DataFrame,
                                    accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Per route name, the exact fact count and a median whose rank is within count/accuracy.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges summaries
    across partitions, so a hot route never gathers its values in one place.
    """
    on_route = route_names_of_stops(route_stop, route_dim)
    return (
        facts.select("bkey", "temperatur")
        .join(on_route, "bkey")
        .groupBy("route_long_name")
        .agg(
            F.count(F.lit(1)).alias("fact_count"),
            F.percentile_approx("temperatur", 0.5, accuracy).alias("median_temperature"),
        )
    )


def approx_distinct_stops(pairs: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Per routekey, an estimate of its distinct bkeys from one theta sketch.

    A sketch holds up to 2^``log2_entries`` hashes. It is exact while all of them fit and has a
    relative standard error of about 2^(-log2_entries / 2) beyond. Sketches merge across partitions.
    """
    sketch = F.theta_sketch_agg("bkey", log2_entries)
    return pairs.groupBy("routekey").agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("approx_stops"))
