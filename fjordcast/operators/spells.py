"""Unbroken spells of freezing hours at weather stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordcast.functions.keys import day_end_epoch
from fjordcast.operators.stretches import DAY, joined

HOUR = 3600


def freezing_spells(readings: DataFrame, stop_station: DataFrame, route_stop: DataFrame, limit: float = 0.0) -> DataFrame:
    """Longest runs of consecutive hours below ``limit`` per station, with the stops and routes they affect.

    A spell runs on across midnight; an hour without a reading ends it. Spells at stations that no stop is
    paired with have zero stops and routes.
    """
    start = day_end_epoch("datek") - DAY + F.col("timek") * HOUR
    cold = readings.where(F.col("value") < limit).select("sourceid", start.alias("start"), (start + HOUR).alias("end"), F.col("value").alias("min_value"))
    spells = joined(cold, "sourceid", min_value=F.min("min_value"))
    affected = stop_station.join(route_stop, "bkey", "left").groupBy("sourceid").agg(
        F.count_distinct("bkey").alias("stops"), F.count_distinct("routekey").alias("routes")
    )
    return spells.join(affected, "sourceid", "left").select(
        "sourceid", F.timestamp_seconds("start").alias("start_time"), ((F.col("end") - F.col("start")) / HOUR).cast("bigint").alias("hours"),
        "min_value", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("stops", "routes")],
    )
