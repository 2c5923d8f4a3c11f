"""Data-quality reports over the raw feed and observation inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fjordcast.functions.keys import (
    day_end_epoch,
    hour_start_epoch,
    integer_key,
    is_present,
    station_of_source,
    stop_bkey,
    stripped_id,
)
from fjordcast.operators import observations as obs
from fjordcast.operators.checks import rows_alike


def _shared_keys(rows: DataFrame, key: str, member: str, count_name: str, list_name: str) -> DataFrame:
    return (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name), F.array_sort(F.collect_list(member)).alias(list_name))
        .where(F.col(count_name) >= 2)
    )


def stop_key_collisions(stops: DataFrame) -> DataFrame:
    """Stop business keys held by two or more feed stops, with their sorted stop ids."""
    rows = stops.select("stop_id", stop_bkey("stop_name", "stop_id").alias("bkey"))
    return _shared_keys(rows, "bkey", "stop_id", "row_count", "stop_ids")


def route_key_collisions(routes: DataFrame) -> DataFrame:
    """Integer route keys held by two or more feed routes, with their sorted route ids."""
    rows = routes.select("route_id", integer_key(stripped_id("route_id")).alias("routekey"))
    return _shared_keys(rows, "routekey", "route_id", "row_count", "route_ids")


def route_namesakes(routes: DataFrame) -> DataFrame:
    """Route long names shared by several routes, compared exactly, with their sorted ids."""
    rows = routes.select("route_id", "route_long_name")
    return _shared_keys(rows, "route_long_name", "route_id", "route_count", "route_ids")


def feed_key_not_integer(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """Feed stops and routes whose stripped id cannot become the declared integer key."""

    def bad(df: DataFrame, table: str, id_col: str) -> DataFrame:
        s = stripped_id(id_col)
        return df.select(
            F.lit(table).alias("source_table"), F.col(id_col).alias("id"), s.alias("stripped_id")
        ).where(integer_key(F.col("stripped_id")).isNull())

    return bad(stops, "feed_stops", "stop_id").unionByName(bad(routes, "feed_routes", "route_id"))


def _orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str, name: str) -> DataFrame:
    values = child.select(F.col(column).alias("value")).where(F.col("value").isNotNull())
    keys = parent.select(F.col(parent_column).alias("value"))
    return (
        values.join(keys, "value", "left_anti")
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("reference"), "value", "row_count")
    )


def feed_orphan_references(stop_times: DataFrame, trips: DataFrame, stops: DataFrame, routes: DataFrame) -> DataFrame:
    """Feed references that resolve to nothing, with how many child rows hold each value."""
    parts = [
        _orphans(stop_times, "trip_id", trips, "trip_id", "feed_stop_times.trip_id"),
        _orphans(stop_times, "stop_id", stops, "stop_id", "feed_stop_times.stop_id"),
        _orphans(trips, "route_id", routes, "route_id", "feed_trips.route_id"),
        _orphans(stops, "parent_station", stops, "stop_id", "feed_stops.parent_station"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_rows(df: DataFrame, table_name: str, broadcast_rows: int = 5_000_000) -> DataFrame:
    """Row count, distinct-row count and their difference for one table.

    Distinct compares whole rows by value, arrays and structs included; Spark groups nulls
    together and normalises NaN, so both count as equal to themselves. Equal rows have equal hashes, so
    only rows whose hash occurs again are dealt out and compared, unless there are more than
    ``broadcast_rows`` such hashes.
    """
    per_row = rows_alike(df, df.columns, broadcast_rows).groupBy(*df.columns).agg((F.count(F.lit(1)) - 1).alias("_more"))
    extra = per_row.agg(F.coalesce(F.sum("_more"), F.lit(0)).cast("bigint").alias("extra_rows"))
    return df.agg(F.count(F.lit(1)).alias("rows")).crossJoin(extra).select(
        F.lit(table_name).alias("table_name"), "rows", (F.col("rows") - F.col("extra_rows")).alias("distinct_rows"), "extra_rows",
    )


def distinct_items(items: DataFrame) -> DataFrame:
    """Items with landed copies removed; copies agree on (response_id, item_pos)."""
    return items.dropDuplicates(["response_id", "item_pos"])


def station_quality_summary(items: DataFrame) -> DataFrame:
    """Per station and element: observations that are good, flagged, of unknown quality or valueless."""
    flat = obs.flatten_observations(distinct_items(items), ["elementId", "value", "qualityCode"])
    qc = F.col("qualityCode")
    return (
        flat.select(station_of_source("sourceId").alias("sourceid"), "elementId", "value", "qualityCode")
        .groupBy("sourceid", "elementId")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count(F.when(qc == 0, 1)).alias("good"),
            F.count(F.when(qc != 0, 1)).alias("flagged"),
            F.count(F.when(qc.isNull(), 1)).alias("unknown"),
            F.count(F.when(~is_present("value"), 1)).alias("no_value"),
        )
    )


def sensor_disagreement(items: DataFrame) -> DataFrame:
    """Station-hours where several sensors have a good value: their spread and the kept sensor."""
    good = obs.good_observations(items)
    order = F.struct(*obs.PAYLOAD_ORDER)
    per_sensor = good.groupBy(*obs.READING_KEY, "sensor_id").agg(
        F.min_by(F.struct("value", *obs.PAYLOAD_ORDER), order).alias("f")
    )
    first = F.struct(*[F.col(f"f.{c}") for c in obs.PAYLOAD_ORDER])
    return (
        per_sensor.groupBy(*obs.READING_KEY)
        .agg(
            F.count(F.lit(1)).alias("sensors"),
            F.min("f.value").alias("min_value"),
            F.max("f.value").alias("max_value"),
            F.min_by("sensor_id", first).alias("kept_sensor"),
        )
        .where(F.col("sensors") >= 2)
    )


def refetch_conflicts(items: DataFrame) -> DataFrame:
    """Measurements seen in several responses with differing values, first and last value shown.

    Rows are dealt by measurement once. The row that leads its response is marked there, so that responses are
    counted by a sum: two distinct counts side by side would copy every row and shuffle the copies.
    """
    measure = ["sourceId", "referenceTime", "elementId", "level_value"]
    flat = obs.flatten_observations(items, ["elementId", "value", "level_value"]).where(is_present("value")).repartition(*measure)
    per_response = flat.groupBy(*measure, "response_id", "value").agg(
        F.min(F.struct("item_pos", "obs_pos")).alias("pos")
    )
    in_response = Window.partitionBy(*measure, "response_id").orderBy("pos")
    leads = (F.row_number().over(in_response) == 1).cast("bigint")
    first_key = F.struct("response_id", F.col("pos.item_pos"), F.col("pos.obs_pos"))
    last_key = F.struct((-F.col("response_id")).alias("r"), F.col("pos.item_pos"), F.col("pos.obs_pos"))
    return (
        per_response.withColumn("_leads", leads)
        .groupBy(*measure)
        .agg(
            F.sum("_leads").alias("response_count"),
            F.count_distinct("value").alias("value_count"),
            F.min_by("value", first_key).alias("first_value"),
            F.min_by("value", last_key).alias("last_value"),
        )
        .where((F.col("response_count") >= 2) & (F.col("value_count") >= 2))
    )


def late_reading_corrections(items: DataFrame, responses: DataFrame, lag_hours: float = 30.0) -> DataFrame:
    """Readings a load at the cut-off would have missed or got wrong because their response was late.

    One aggregation computes both the on-time and the full first reading per key, the
    on-time one through an aggregate filter, so the items are scanned and shuffled once.
    """
    good = obs.good_observations(items).join(responses.select("response_id", "fetched_at"), "response_id")
    on_time = F.unix_micros("fetched_at") < (day_end_epoch("datek") * F.lit(1_000_000) + F.lit(int(lag_hours * 3600e6)))
    picked = good.withColumn("_on_time", on_time).groupBy(*obs.READING_KEY).agg(
        F.min_by("value", F.struct(*obs.PAYLOAD_ORDER)).alias("new_value"),
        F.expr("min_by(value, struct(response_id, item_pos, obs_pos)) FILTER (WHERE _on_time)").alias("old_value"),
        F.expr("count(1) FILTER (WHERE _on_time)").alias("_n_on_time"),
    )
    return picked.where(
        (F.col("_n_on_time") == 0) | (F.col("old_value") != F.col("new_value"))
    ).select("sourceid", "datek", "timek", F.when(F.col("_n_on_time") > 0, F.col("old_value")).alias("old_value"),
             "new_value")


def station_hour_coverage(readings: DataFrame, report_stations: DataFrame, days: list[int]) -> DataFrame:
    """For each enabled allow-list station and day, the hours 0..23 without a reading."""
    stations = obs.enabled_station_ids(report_stations)
    grid = stations.select("station_id", F.explode(F.array(*[F.lit(d) for d in days])).alias("datek"))
    have = readings.groupBy(F.col("sourceid").alias("station_id"), "datek").agg(
        F.collect_set("timek").alias("hours")
    )
    missing = F.array_sort(F.array_except(F.sequence(F.lit(0), F.lit(23)), F.coalesce("hours", F.array().cast("array<int>"))))
    return grid.join(have, ["station_id", "datek"], "left").select(
        "station_id", "datek", F.size(missing).alias("missing_hours"), missing.alias("missing")
    )


def station_daily_temperature_summary(readings: DataFrame) -> DataFrame:
    """Per station and day: hours with a reading, lowest, highest and mean value, first hour at the max."""
    return readings.groupBy("sourceid", "datek").agg(
        F.count(F.lit(1)).alias("hours"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        (-F.max(F.struct("value", (-F.col("timek")).alias("h"))).getField("h")).alias("max_hour"),
    )


def station_latest_reading(readings: DataFrame, items: DataFrame, responses: DataFrame) -> DataFrame:
    """Per station with readings: its latest reading and when data for it last landed."""
    latest = readings.groupBy("sourceid").agg(F.max(F.struct("datek", "timek", "value")).alias("m"))
    ok = responses.where(F.col("status_code") == 200).select("response_id", "fetched_at")
    landed = (
        items.select("response_id", station_of_source("sourceId").alias("sourceid"))
        .distinct()
        .join(ok, "response_id")
        .groupBy("sourceid")
        .agg(F.max("fetched_at").alias("last_fetched_at"))
    )
    return latest.join(landed, "sourceid", "left").select(
        "sourceid",
        F.col("m.datek").alias("last_datek"),
        F.col("m.timek").alias("last_timek"),
        F.col("m.value").alias("last_value"),
        "last_fetched_at",
    )


def late_observation_flags(good: DataFrame, responses: DataFrame, limit_hours: float) -> DataFrame:
    """Good observations with ``_late``: landed more than ``limit_hours`` after their hour ended."""
    joined = good.join(responses.select("response_id", "fetched_at"), "response_id")
    hour_end_micros = (hour_start_epoch("referenceTime") + F.lit(3600)) * F.lit(1_000_000)
    return joined.withColumn("_late", F.unix_micros("fetched_at") > hour_end_micros + F.lit(int(limit_hours * 3600e6)))
