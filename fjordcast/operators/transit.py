"""Transit feed dimensions and the route-stop bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordcast.functions.keys import integer_key, stop_bkey, stripped_id

STOP_COLUMNS = ["bkey", "buss_stopp_id", "buss_stopp_name", "latitude", "longitude"]
ROUTE_COLUMNS = ["routekey", "route_long_name", "route_short_name", "type"]
ROUTE_STOP_COLUMNS = ["bkey", "routekey"]


def stop_dimension(stops: DataFrame) -> DataFrame:
    """One row per feed stop with its business key and numeric id; names are kept unchanged."""
    sid = stripped_id("stop_id")
    return stops.select(
        stop_bkey("stop_name", "stop_id").alias("bkey"),
        integer_key(sid).alias("buss_stopp_id"),
        F.col("stop_name").alias("buss_stopp_name"),
        F.col("stop_lat").alias("latitude"),
        F.col("stop_lon").alias("longitude"),
    )


def route_dimension(routes: DataFrame) -> DataFrame:
    """One row per feed route with an integer key (null when the id has none) and its type as text."""
    return routes.select(
        integer_key(stripped_id("route_id")).alias("routekey"),
        "route_long_name",
        "route_short_name",
        F.col("route_type").cast("string").alias("type"),
    )


def route_stop_calls(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """(route_id, stop_id, trip_id) of every stop time whose trip exists, exact match on trip_id."""
    return stop_times.select("trip_id", "stop_id").join(trips.select("trip_id", "route_id"), "trip_id")


def route_stop_bridge(stop_times: DataFrame, trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Distinct (bkey, routekey) for every stop any trip of the route calls at.

    Calls are reduced to distinct (route_id, stop_id) right after the trip join, before
    the stop join and the key expressions, so the widest input shrinks first.
    """
    route_stops = route_stop_calls(stop_times, trips).select("route_id", "stop_id").distinct()
    keyed = route_stops.join(stops.select("stop_id", stop_bkey("stop_name", "stop_id").alias("bkey")), "stop_id")
    return (
        keyed.select("bkey", integer_key(stripped_id("route_id")).alias("routekey"))
        .where(F.col("bkey").isNotNull() & F.col("routekey").isNotNull())
        .distinct()
    )


def route_call_counts(stop_times: DataFrame, trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Per bridge pair, the stop-time rows (repeats counted) and distinct trips behind it."""
    per_trip_stop = stop_times.groupBy("trip_id", "stop_id").agg(F.count(F.lit(1)).alias("n"))
    keyed = (
        per_trip_stop.join(trips.select("trip_id", "route_id"), "trip_id")
        .join(stops.select("stop_id", stop_bkey("stop_name", "stop_id").alias("bkey")), "stop_id")
        .select(integer_key(stripped_id("route_id")).alias("routekey"), "bkey", "trip_id", "n")
        .where(F.col("bkey").isNotNull() & F.col("routekey").isNotNull())
    )
    per_trip = keyed.groupBy("routekey", "bkey", "trip_id").agg(F.sum("n").alias("n"))
    return per_trip.groupBy("routekey", "bkey").agg(
        F.sum("n").cast("bigint").alias("calls"), F.count(F.lit(1)).alias("trips")
    )


def route_names_of_stops(route_stop: DataFrame, route_dim: DataFrame) -> DataFrame:
    """Distinct (bkey, route_long_name) for non-null names: which stops lie on each route name."""
    names = route_dim.where(F.col("route_long_name").isNotNull() & F.col("routekey").isNotNull()).select(
        "routekey", "route_long_name"
    )
    return route_stop.join(names, "routekey").select("bkey", "route_long_name").distinct()
