"""Temperatures that scheduled trips meet at their calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def call_hour() -> Column:
    """The hour of a call on the schedule's clock, from its departure or else its arrival."""
    return F.substring_index(F.coalesce("departure_time", "arrival_time"), ":", 1).try_cast("int")


def latest_hour(stop_times: DataFrame) -> int:
    """The last hour of the schedule's clock, which runs on past 24 for calls after midnight."""
    return stop_times.agg(F.max(call_hour())).first()[0] or 0


def trip_temperatures(trips: DataFrame, stop_times: DataFrame, nearest: DataFrame, readings: DataFrame, day: int) -> DataFrame:
    """Per trip, its calls on ``day`` and the temperatures at the station nearest to each stop.

    A call's hour comes from its departure, or else its arrival; hour 25 is hour 1 of the next day. Repeated
    rows are one call. Calls without a time, known stop, station or reading count as not measured. The
    coldest stop is the earliest call at the lowest temperature, then the smallest stop id.
    """
    date = F.date_add(F.to_date(F.lit(str(day)), "yyyyMMdd"), F.floor(F.col("_hour") / 24).cast("int"))
    calls = stop_times.distinct().select("trip_id", "stop_id", "stop_sequence", call_hour().alias("_hour")).select(
        "trip_id", "stop_id", "stop_sequence", F.date_format(date, "yyyyMMdd").cast("int").alias("datek"), (F.col("_hour") % 24).alias("timek")
    )
    measured = calls.join(nearest.select("stop_id", "sourceid"), "stop_id", "left").join(
        readings.select("sourceid", "datek", "timek", "value"), ["sourceid", "datek", "timek"], "left"
    )
    coldest = F.min(F.when(F.col("value").isNotNull(), F.struct("value", "stop_sequence", "stop_id")))
    per_trip = measured.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("calls"), F.count("value").alias("measured_calls"), F.count_if(F.col("value") < 0.0).alias("freezing_calls"),
        F.max("value").alias("max_temperature"), coldest.alias("coldest"),
    )
    return trips.select("trip_id").join(per_trip, "trip_id", "left").select(
        "trip_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("calls", "measured_calls", "freezing_calls")],
        F.col("coldest.value").alias("min_temperature"), "max_temperature", F.col("coldest.stop_id").alias("coldest_stop_id"),
    )
