"""The intermediate tables every job builds on, computed once per job from one read of the inputs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fjordcast.operators import observations as obs
from fjordcast.operators.facts import fact_measures, fact_rows, hottest_hours, ranked_pairs
from fjordcast.operators.spatial import nearest_station, stop_station_bridge
from fjordcast.operators.stations import station_dimension
from fjordcast.operators.transit import route_dimension, route_stop_bridge, stop_dimension
from fjordcast.sources.landed import Landed

PERIOD_START = 20250301
PERIOD_END = 20250331
LAST_LOAD_DAY = 20250330
REPORT_DAY = 20250315


class Derived:
    """Dimensions, bridges, readings and facts derived from the landed inputs below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.landed = Landed(spark, root)

    @cached_property
    def station_dim(self) -> DataFrame:
        return station_dimension(self.landed.weather_stations)

    @cached_property
    def stop_dim(self) -> DataFrame:
        return stop_dimension(self.landed.feed_stops)

    @cached_property
    def route_dim(self) -> DataFrame:
        return route_dimension(self.landed.feed_routes)

    @cached_property
    def route_stop(self) -> DataFrame:
        ld = self.landed
        return route_stop_bridge(ld.feed_stop_times, ld.feed_trips, ld.feed_stops)

    @cached_property
    def nearest(self) -> DataFrame:
        return nearest_station(self.landed.feed_stops, self.station_dim)

    @cached_property
    def stop_station(self) -> DataFrame:
        return stop_station_bridge(self.nearest)

    @cached_property
    def pairs(self) -> DataFrame:
        return ranked_pairs(self.stop_station)

    @cached_property
    def accepted_items(self) -> DataFrame:
        return obs.accepted_items(self.landed.obs_items, self.landed.obs_responses)

    def readings(self, start: int = PERIOD_START, end: int = PERIOD_END, accepted: bool = False) -> DataFrame:
        items = self.accepted_items if accepted else self.landed.obs_items
        return obs.hourly_readings(items, start, end)

    def staged_readings(self, start: int, end: int) -> DataFrame:
        """What the daily load stages: accepted readings of allow-listed stations."""
        return obs.allow_listed(self.readings(start, end, accepted=True), self.landed.report_stations)

    def facts(self, first_day: int = PERIOD_START, last_day: int = LAST_LOAD_DAY) -> DataFrame:
        """The fact rows a load of every day from ``first_day`` to ``last_day`` writes."""
        return fact_rows(self.staged_readings(first_day, last_day + 1), self.pairs)

    def fact_values(self, first_day: int = PERIOD_START, last_day: int = LAST_LOAD_DAY) -> DataFrame:
        """The same fact rows without ``skey``: what the reports read."""
        return fact_measures(self.staged_readings(first_day, last_day + 1), self.stop_station)

    def hottest_facts(self, first_day: int = PERIOD_START, last_day: int = LAST_LOAD_DAY) -> DataFrame:
        """Of ``fact_values``, those of each station's hottest hour of a day: enough for daily maxima."""
        return fact_measures(hottest_hours(self.staged_readings(first_day, last_day + 1)), self.stop_station)

    def temperatures_met(self, first_day: int = PERIOD_START, last_day: int = LAST_LOAD_DAY) -> DataFrame:
        """Of ``fact_values``, one for each temperature that a station ever had: enough to tell where it was measured."""
        readings = self.staged_readings(first_day, last_day + 1).dropDuplicates(["sourceid", "value"])
        return fact_measures(readings, self.stop_station)
