"""Jobs over the station list and the transit feed: dimensions, bridges, spatial and graph reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordcast.functions.keys import integer_key, stop_bkey, stripped_id
from fjordcast.operators import approx, graph, quality, spatial
from fjordcast.operators.calendars import date_dimension, time_dimension
from fjordcast.operators.observations import enabled_station_ids
from fjordcast.operators.stations import station_dimension as build_station_dimension
from fjordcast.operators.transit import route_call_counts as build_route_call_counts
from fjordcast.operators.transit import route_stop_calls
from fjordcast.plans.derived import Derived
from fjordcast.plans.warehouse_jobs import new_warehouse
from fjordcast.sources.landed import Landed

HUB_STOP_IDS = ["NET:Quay:11", "NET:Quay:12", "NET:Quay:13"]
DEFAULT_COUNTY = "Storby"


def station_dimension(spark: SparkSession, root: str, county: str | None = None) -> DataFrame:
    """Store one row per weather station with name and coordinates, optionally one county only."""
    rows = build_station_dimension(Landed(spark, root).weather_stations, county)
    return new_warehouse(spark, "stations").replace_table("dim_station", rows)


def station_county_filter(spark: SparkSession, root: str, county: str = DEFAULT_COUNTY) -> DataFrame:
    """Stations of one county, matched without regard to case."""
    return build_station_dimension(Landed(spark, root).weather_stations, county)


def stop_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Store one row per feed stop with business key, numeric id, name and coordinates."""
    return new_warehouse(spark, "stops").replace_table("dim_stop", Derived(spark, root).stop_dim)


def route_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Store one row per feed route with its integer key, names and type."""
    return new_warehouse(spark, "routes").replace_table("dim_route", Derived(spark, root).route_dim)


def route_stop_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Store the distinct (bkey, routekey) pairs for every stop a trip of the route calls at."""
    d = Derived(spark, root)
    wh = new_warehouse(spark, "route-stops")
    wh.replace_table("dim_stop", d.stop_dim)
    wh.replace_table("dim_route", d.route_dim)
    return wh.replace_table("bridge_route_stop", d.route_stop)


def nearest_station(spark: SparkSession, root: str) -> DataFrame:
    """Per stop, the nearest station in squared degrees and that distance."""
    return Derived(spark, root).nearest


def stop_station_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Store each stop's business key paired with its nearest station."""
    return new_warehouse(spark, "stop-stations").replace_table("bridge_stop_station", Derived(spark, root).stop_station)


def k_nearest_stations(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per located stop, the k nearest stations, ranked."""
    d = Derived(spark, root)
    return spatial.k_nearest_stations(d.landed.feed_stops, d.station_dim, k)


def nearest_station_geodesic(spark: SparkSession, root: str) -> DataFrame:
    """Nearest station by great-circle distance beside the planar choice."""
    d = Derived(spark, root)
    return spatial.nearest_station_geodesic(d.landed.feed_stops, d.station_dim)


def approx_nearest_station(spark: SparkSession, root: str, tolerance: float = 0.1) -> DataFrame:
    """A station at most (1 + tolerance) times farther than the nearest, found with fewer grid levels."""
    d = Derived(spark, root)
    return spatial.approx_nearest_station(d.landed.feed_stops, d.station_dim, tolerance)


def nearest_reporting_station(spark: SparkSession, root: str) -> DataFrame:
    """Nearest station among enabled allow-listed stations only."""
    d = Derived(spark, root)
    ids = enabled_station_ids(d.landed.report_stations)
    listed = d.station_dim.join(ids, d.station_dim["weatherskey"] == ids["station_id"], "left_semi")
    return spatial.nearest_station(d.landed.feed_stops, listed)


def stop_station_distance_bands(spark: SparkSession, root: str) -> DataFrame:
    """How far each stop's nearest reporting station is, in kilometres and distance bands.

    Shows where a stop's temperatures are borrowed from a station far away.
    """
    d = Derived(spark, root)
    nearest = nearest_reporting_station(spark, root)
    return spatial.station_distance_bands(nearest, d.landed.feed_stops, d.station_dim)


def route_call_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per bridge pair, the scheduled calls and distinct trips behind it."""
    ld = Landed(spark, root)
    return build_route_call_counts(ld.feed_stop_times, ld.feed_trips, ld.feed_stops)


def stop_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Stop business keys shared by more than one stop."""
    return quality.stop_key_collisions(Landed(spark, root).feed_stops)


def route_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Integer route keys shared by more than one route."""
    return quality.route_key_collisions(Landed(spark, root).feed_routes)


def route_namesakes(spark: SparkSession, root: str) -> DataFrame:
    """Route long names shared by several routes."""
    return quality.route_namesakes(Landed(spark, root).feed_routes)


def feed_key_not_integer(spark: SparkSession, root: str) -> DataFrame:
    """Feed stops and routes whose stripped id cannot become an integer key."""
    ld = Landed(spark, root)
    return quality.feed_key_not_integer(ld.feed_stops, ld.feed_routes)


def feed_orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Feed references that resolve to nothing."""
    ld = Landed(spark, root)
    return quality.feed_orphan_references(ld.feed_stop_times, ld.feed_trips, ld.feed_stops, ld.feed_routes)


def feed_repeated_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows landed more than once, per raw table."""
    ld = Landed(spark, root)
    names = ["feed_stop_times", "obs_items", "feed_stops", "feed_routes", "feed_trips", "obs_responses"]
    parts = [quality.repeated_rows(ld.table(n), n) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def route_network_components(spark: SparkSession, root: str) -> DataFrame:
    """Routes grouped into networks connected through shared stops."""
    return graph.route_components(Derived(spark, root).route_stop)


def stop_reachability_from_hub(spark: SparkSession, root: str, hubs: list[str] | None = None) -> DataFrame:
    """Fewest rides from the hub stops to every reachable stop key."""
    d = Derived(spark, root)
    hubs = HUB_STOP_IDS if hubs is None else hubs
    origins = d.landed.feed_stops.where(F.col("stop_id").isin(hubs)).select(stop_bkey("stop_name", "stop_id").alias("bkey"))
    return graph.rides_from(d.route_stop, origins)


def approx_distinct_stops_per_route(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct stop keys per route key."""

    ld = Landed(spark, root)
    calls = route_stop_calls(ld.feed_stop_times, ld.feed_trips).join(
        ld.feed_stops.select("stop_id", stop_bkey("stop_name", "stop_id").alias("bkey")), "stop_id"
    )
    pairs = calls.select(integer_key(stripped_id("route_id")).alias("routekey"), "bkey").where(
        F.col("routekey").isNotNull() & F.col("bkey").isNotNull()
    )
    return approx.approx_distinct_stops(pairs)


def time_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """The generated time dimension (the inputs are not read)."""
    return time_dimension(spark)


def date_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """The generated date dimension (the inputs are not read)."""
    return date_dimension(spark)
