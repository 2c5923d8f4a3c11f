"""Jobs over the observation responses: flattening, readings, rejects and quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fjordcast.functions.keys import day_start_seconds
from fjordcast.operators import observations as obs
from fjordcast.operators import quality
from fjordcast.operators.fallback import hourly_nearest
from fjordcast.operators.requests import refetch_plan
from fjordcast.operators.spells import freezing_spells
from fjordcast.plans.derived import PERIOD_END, PERIOD_START, REPORT_DAY, Derived
from fjordcast.plans.warehouse import day_keys, next_day
from fjordcast.plans.warehouse_jobs import new_warehouse
from fjordcast.sources.landed import Landed


def observation_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per measurement of every item, with item and array positions."""
    return obs.flatten_observations(Landed(spark, root).obs_items).select(*obs.FLATTEN_COLUMNS)


def hourly_station_readings(spark: SparkSession, root: str, start: int = PERIOD_START, end: int = PERIOD_END,
                            element: str = obs.DEFAULT_ELEMENT) -> DataFrame:
    """The first good observation of the element per station, date and hour."""
    return obs.hourly_readings(Landed(spark, root).obs_items, start, end, element)


def allow_listed_readings(spark: SparkSession, root: str, start: int = PERIOD_START,
                          end: int = PERIOD_END) -> DataFrame:
    """Hourly readings of enabled allow-listed stations only."""
    ld = Landed(spark, root)
    return obs.allow_listed(obs.hourly_readings(ld.obs_items, start, end), ld.report_stations)


def rejected_responses(spark: SparkSession, root: str) -> DataFrame:
    """Store the failed responses with their error message and reason in a quarantine table."""
    wh = new_warehouse(spark, "rejects")
    wh.create(["rejected_response"])
    return wh.quarantine(Landed(spark, root).obs_responses)


def station_daily_temperature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day: hour count and lowest, highest and mean temperature."""
    return quality.station_daily_temperature_summary(Derived(spark, root).readings())


def station_hour_coverage(spark: SparkSession, root: str, first_day: int = PERIOD_START,
                          last_day: int = 20250330) -> DataFrame:
    """Per enabled allow-listed station and day, the hours without a usable reading."""
    d = Derived(spark, root)
    return quality.station_hour_coverage(d.readings(), d.landed.report_stations, day_keys(first_day, last_day))


def station_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per station and element, counts of good, flagged, unknown and valueless observations."""
    return quality.station_quality_summary(Landed(spark, root).obs_items)


def sensor_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Station-hours where several sensors reported a good value."""
    return quality.sensor_disagreement(Landed(spark, root).obs_items)


def refetch_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Measurements fetched in several responses with differing values."""
    return quality.refetch_conflicts(Landed(spark, root).obs_items)


def late_reading_corrections(spark: SparkSession, root: str, lag_hours: float = 30.0) -> DataFrame:
    """Readings a load at the cut-off would have missed or got wrong."""
    ld = Landed(spark, root)
    return quality.late_reading_corrections(ld.obs_items, ld.obs_responses, lag_hours)


def station_latest_reading(spark: SparkSession, root: str) -> DataFrame:
    """Per station, its latest reading and when its data last landed."""
    d = Derived(spark, root)
    return quality.station_latest_reading(d.readings(), d.landed.obs_items, d.landed.obs_responses)


def temperature_gap_model(spark: SparkSession, root: str, first_day: int = PERIOD_START,
                          last_day: int = 20250330) -> DataFrame:
    """Model temperatures for the station-hours of the period that have no good reading."""
    from fjordcast.operators.gap_model import fill_gaps

    d = Derived(spark, root)
    return fill_gaps(d.readings(), d.station_dim, day_keys(first_day, last_day))


def observation_refetch_plan(spark: SparkSession, root: str, start: int = PERIOD_START, end: int = PERIOD_END) -> DataFrame:
    """The requests still to be sent per reporting station, and why earlier ones failed."""
    ld = Landed(spark, root)
    return refetch_plan(ld.obs_responses, ld.report_stations, day_start_seconds(start), day_start_seconds(end))


def freezing_spell_report(spark: SparkSession, root: str) -> DataFrame:
    """Every unbroken spell of freezing hours at a reporting station, with the stops and routes it affects."""
    return freezing_spells(allow_listed_readings(spark, root), Derived(spark, root).stop_station, Derived(spark, root).route_stop)


def stop_temperature_fallback(spark: SparkSession, root: str, day: int = REPORT_DAY) -> DataFrame:
    """A temperature for every located stop and hour of a day, from the nearest station that reported then."""
    d = Derived(spark, root)
    return hourly_nearest(d.landed.feed_stops, d.station_dim, allow_listed_readings(spark, root, day, next_day(day)))
