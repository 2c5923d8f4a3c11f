"""Observation requests that still have to be sent, from the responses that landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordcast.operators.observations import enabled_station_ids
from fjordcast.operators.stretches import gaps, overlapping


def requested_stretches(responses: DataFrame) -> DataFrame:
    """One row per response and station it was asked for, with the requested time in seconds.

    A request whose time can't be read covers nothing and is left out.
    """
    parts = F.split("referencetime", "/")
    seconds = [F.unix_seconds(F.get(parts, i).try_cast("timestamp")) for i in (0, 1)]
    return responses.select(
        F.explode(F.array_distinct(F.split("requested_sources", ","))).alias("station_id"), seconds[0].alias("start"), seconds[1].alias("end"),
        ((F.col("status_code") == 200) & F.col("error").isNull()).alias("succeeded"), "response_id", "status_code", F.col("error.reason").alias("reason"),
    ).where("start < end")


def refetch_plan(responses: DataFrame, report_stations: DataFrame, first: int, last: int) -> DataFrame:
    """Per enabled allow-listed station, each stretch of the period that no successful response covers.

    ``first`` and ``last`` are seconds since 1970. Failed attempts at a stretch are counted, and the one with
    the highest response id tells why. A response without any items still covers its time.
    """
    asked = requested_stretches(responses)
    missing = gaps(asked.where("succeeded").select("station_id", "start", "end"), enabled_station_ids(report_stations), "station_id", first, last)
    failures = overlapping(missing, asked.where("not succeeded"), "station_id").groupBy("l.station_id", "l.start").agg(
        F.count_distinct("r.response_id").alias("failed_attempts"), F.max(F.struct("r.response_id", "r.status_code", "r.reason")).alias("last")
    )
    return missing.join(failures, ["station_id", "start"], "left").select(
        "station_id", F.timestamp_seconds("start").alias("request_start"), F.timestamp_seconds("end").alias("request_end"),
        F.coalesce("failed_attempts", F.lit(0)).cast("bigint").alias("failed_attempts"),
        F.col("last.status_code").alias("last_status_code"), F.col("last.reason").alias("last_reason"),
    )
