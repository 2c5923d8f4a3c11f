"""Landed raw inputs stored as one Parquet dataset per table under a common folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

STATION_TABLES = ("weather_stations", "report_stations")
OBSERVATION_TABLES = ("obs_responses", "obs_items")
FEED_TABLES = ("feed_stops", "feed_routes", "feed_trips", "feed_stop_times")
LANDED_TABLES = STATION_TABLES + OBSERVATION_TABLES + FEED_TABLES


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Landed:
    """Lazy handles on every landed input below one folder; each scan is planned once per use."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.root, name)

    @property
    def weather_stations(self) -> DataFrame:
        return self.table("weather_stations")

    @property
    def report_stations(self) -> DataFrame:
        return self.table("report_stations")

    @property
    def obs_responses(self) -> DataFrame:
        return self.table("obs_responses")

    @property
    def obs_items(self) -> DataFrame:
        return self.table("obs_items")

    @property
    def feed_stops(self) -> DataFrame:
        return self.table("feed_stops")

    @property
    def feed_routes(self) -> DataFrame:
        return self.table("feed_routes")

    @property
    def feed_trips(self) -> DataFrame:
        return self.table("feed_trips")

    @property
    def feed_stop_times(self) -> DataFrame:
        return self.table("feed_stop_times")
