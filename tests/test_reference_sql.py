"""Every job with a plain SQL statement returns the same rows as DuckDB at sf0.01."""

from __future__ import annotations

import pytest

from conftest import normalize, sf_path
from fjordcast.plans import feed_jobs, report_jobs, warehouse_jobs, weather_jobs
from fjordcast.plans import reference_sql as sql

CASES = [
    ("hourly_station_readings", weather_jobs.hourly_station_readings, sql.HOURLY_STATION_READINGS_SQL),
    ("allow_listed_readings", weather_jobs.allow_listed_readings, sql.ALLOW_LISTED_READINGS_SQL),
    ("rejected_responses", weather_jobs.rejected_responses, sql.REJECTED_RESPONSES_SQL),
    ("observation_flatten", weather_jobs.observation_flatten, sql.OBSERVATION_FLATTEN_SQL),
    ("station_daily_temperature_summary", weather_jobs.station_daily_temperature_summary,
     sql.STATION_DAILY_TEMPERATURE_SUMMARY_SQL),
    ("station_quality_summary", weather_jobs.station_quality_summary, sql.STATION_QUALITY_SUMMARY_SQL),
    ("sensor_disagreement", weather_jobs.sensor_disagreement, sql.SENSOR_DISAGREEMENT_SQL),
    ("refetch_conflicts", weather_jobs.refetch_conflicts, sql.REFETCH_CONFLICTS_SQL),
    ("late_reading_corrections", weather_jobs.late_reading_corrections, sql.LATE_READING_CORRECTIONS_SQL),
    ("station_latest_reading", weather_jobs.station_latest_reading, sql.STATION_LATEST_READING_SQL),
    ("station_hour_coverage", weather_jobs.station_hour_coverage, sql.STATION_HOUR_COVERAGE_SQL),
    ("station_dimension", feed_jobs.station_dimension, sql.STATION_DIMENSION_SQL),
    ("station_county_filter", feed_jobs.station_county_filter, sql.STATION_COUNTY_FILTER_SQL),
    ("stop_dimension", feed_jobs.stop_dimension, sql.STOP_DIMENSION_SQL),
    ("route_dimension", feed_jobs.route_dimension, sql.ROUTE_DIMENSION_SQL),
    ("route_stop_bridge", feed_jobs.route_stop_bridge, sql.ROUTE_STOP_BRIDGE_SQL),
    ("route_call_counts", feed_jobs.route_call_counts, sql.ROUTE_CALL_COUNTS_SQL),
    ("stop_key_collisions", feed_jobs.stop_key_collisions, sql.STOP_KEY_COLLISIONS_SQL),
    ("route_key_collisions", feed_jobs.route_key_collisions, sql.ROUTE_KEY_COLLISIONS_SQL),
    ("route_namesakes", feed_jobs.route_namesakes, sql.ROUTE_NAMESAKES_SQL),
    ("feed_key_not_integer", feed_jobs.feed_key_not_integer, sql.FEED_KEY_NOT_INTEGER_SQL),
    ("feed_orphan_references", feed_jobs.feed_orphan_references, sql.FEED_ORPHAN_REFERENCES_SQL),
    ("nearest_station", feed_jobs.nearest_station, sql.NEAREST_STATION_SQL),
    ("stop_station_bridge", feed_jobs.stop_station_bridge, sql.STOP_STATION_BRIDGE_SQL),
    ("k_nearest_stations", feed_jobs.k_nearest_stations, sql.K_NEAREST_STATIONS_SQL),
    ("nearest_reporting_station", feed_jobs.nearest_reporting_station, sql.NEAREST_REPORTING_STATION_SQL),
    ("stop_station_distance_bands", feed_jobs.stop_station_distance_bands, sql.STOP_STATION_DISTANCE_BANDS_SQL),
    ("nearest_station_geodesic", feed_jobs.nearest_station_geodesic, sql.NEAREST_STATION_GEODESIC_SQL),
    ("route_max_temperature", report_jobs.route_max_temperature, sql.ROUTE_MAX_TEMPERATURE_SQL),
    ("route_max_temperature_day_scope", report_jobs.route_max_temperature_day_scope,
     sql.ROUTE_MAX_TEMPERATURE_DAY_SCOPE_SQL),
    ("route_max_temperature_all_days", report_jobs.route_max_temperature_all_days,
     sql.ROUTE_MAX_TEMPERATURE_ALL_DAYS_SQL),
    ("route_daily_max", report_jobs.route_daily_max, sql.ROUTE_DAILY_MAX_SQL),
    ("route_temperature_spread", report_jobs.route_temperature_spread, sql.ROUTE_TEMPERATURE_SPREAD_SQL),
    ("stop_daily_max_temperature", report_jobs.stop_daily_max_temperature, sql.STOP_DAILY_MAX_TEMPERATURE_SQL),
    ("route_stop_temperatures", report_jobs.route_stop_temperatures, sql.ROUTE_STOP_TEMPERATURES_SQL),
    ("stops_without_readings", report_jobs.stops_without_readings, sql.STOPS_WITHOUT_READINGS_SQL),
    ("daily_load_summary", report_jobs.daily_load_summary, sql.DAILY_LOAD_SUMMARY_SQL),
    ("fact_calendar_enrichment", report_jobs.fact_calendar_enrichment, sql.FACT_CALENDAR_ENRICHMENT_SQL),
    ("observation_refetch_plan", weather_jobs.observation_refetch_plan, sql.OBSERVATION_REFETCH_PLAN_SQL),
    ("freezing_spell_report", weather_jobs.freezing_spell_report, sql.FREEZING_SPELL_REPORT_SQL),
    ("stop_temperature_fallback", weather_jobs.stop_temperature_fallback, sql.STOP_TEMPERATURE_FALLBACK_SQL),
    ("trip_temperature_profile", report_jobs.trip_temperature_profile, sql.TRIP_TEMPERATURE_PROFILE_SQL),
    ("daily_fact_load", warehouse_jobs.daily_fact_load, sql.DAILY_FACT_LOAD_SQL),
    ("fact_history_backfill", warehouse_jobs.fact_history_backfill, sql.FACT_ROWS_SQL),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, duck_sf001, name, job, statement):
    got = job(spark, sf_path(data_dir, "sf0.01"))
    expected = duck_sf001.execute(statement)
    assert got.columns == [d[0] for d in expected.description]
    assert normalize(got.collect()) == normalize(expected.fetchall())
