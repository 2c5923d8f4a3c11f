"""Temperatures for every stop and hour, from the nearest station that reported in that hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordcast.functions.geo import squared_degrees
from fjordcast.functions.keys import is_present
from fjordcast.operators.spatial import grid_knn, nearest_station, planar_knn
from fjordcast.operators.stations import located_stations
from fjordcast.session import materialize


def hourly_nearest(stops: DataFrame, station_dim: DataFrame, readings: DataFrame, near: int = 6) -> DataFrame:
    """One row per located stop and hour of a day; ``readings`` holds that day's usable readings.

    Each stop's ``near`` nearest stations of the day are found once and serve every hour in which one of
    them reported. Only the hours that all of them missed are searched on their own, among the stations
    of that hour. So silent stations cost no search over all stops, stations and hours. In an hour without
    any reading the row has no station. ``fallback`` tells that a nearer station was silent or not listed.
    """
    located = stops.where(is_present("stop_lat") & is_present("stop_lon"))
    hours = readings.groupBy("sourceid").agg(F.array(*[F.max(F.when(F.col("timek") == h, F.col("value"))) for h in range(24)]).alias("by_hour"))
    reporting = materialize(located_stations(station_dim).join(hours, F.col("weatherskey") == F.col("sourceid")).drop("sourceid"))
    ranked = planar_knn(located, reporting, near).join(reporting.select(F.col("weatherskey").alias("cid"), "by_hour"), "cid")
    around = ranked.groupBy(F.col("pid").alias("stop_id")).agg(F.array_sort(F.collect_list(F.struct("rank", "cid", "dist", "by_hour"))).alias("around"))
    every = located.select("stop_id", "stop_lat", "stop_lon", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("ktime"))
    first = F.get(F.filter("around", lambda s: F.get(s["by_hour"], F.col("ktime")).isNotNull()), F.lit(0))
    found = every.join(around, "stop_id", "left").withColumn("_s", first).select(
        "stop_id", "stop_lat", "stop_lon", "ktime", F.col("_s.cid").alias("sourceid"), F.col("_s.dist").alias("distance"),
        F.get("_s.by_hour", F.col("ktime")).alias("temperatur"),
    )
    found = materialize(found)
    by_hour = reporting.select("weatherskey", "latitude", "longitude", F.posexplode("by_hour").alias("ktime", "value")).where("value is not null")
    missed = found.where("sourceid is null").join(by_hour.select("ktime").distinct(), "ktime", "left_semi")
    rest = grid_knn(
        missed.select(F.concat_ws(" ", "ktime", "stop_id").alias("pid"), F.col("stop_lat").alias("p0"), F.col("stop_lon").alias("p1"), "ktime"),
        by_hour.select(F.col("weatherskey").alias("cid"), F.col("latitude").alias("q0"), F.col("longitude").alias("q1"), "ktime"),
        1, 2, lambda: squared_degrees(F.col("p0"), F.col("p1"), F.col("q0"), F.col("q1")), lambda m: m * m, within=["ktime"],
    ).select(
        F.substring_index("pid", " ", 1).cast("int").alias("ktime"), F.expr("substr(pid, instr(pid, ' ') + 1)").alias("stop_id"),
        F.col("cid").alias("_cid"), F.col("dist").alias("_dist"),
    )
    rest = rest.join(by_hour.select(F.col("weatherskey").alias("_cid"), "ktime", "value"), ["_cid", "ktime"])
    usual = nearest_station(located, station_dim).select("stop_id", F.col("sourceid").alias("_usual"))
    return found.join(rest, ["stop_id", "ktime"], "left").select(
        "stop_id", "ktime", F.coalesce("sourceid", "_cid").alias("sourceid"), F.coalesce("distance", "_dist").alias("distance"),
        F.coalesce("temperatur", "value").alias("temperatur"),
    ).join(usual, "stop_id").select(
        "stop_id", "ktime", "sourceid", "distance", "temperatur", (F.col("sourceid") != F.col("_usual")).alias("fallback")
    )
