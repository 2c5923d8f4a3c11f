"""Jobs over the small copy with nulls, repeated rows and repeated keys keep their keys unique."""

from __future__ import annotations

import os

import pytest

from fjordcast.plans import feed_jobs, report_jobs, weather_jobs

KEYED = [
    (weather_jobs.hourly_station_readings, ["sourceid", "datek", "timek"]),
    (feed_jobs.nearest_station, ["stop_id"]),
    (feed_jobs.stop_station_distance_bands, ["stop_id"]),
    (feed_jobs.route_stop_bridge, ["bkey", "routekey"]),
    (feed_jobs.stop_station_bridge, ["bkey", "sourceid"]),
    (report_jobs.route_max_temperature, ["route_long_name"]),
    (report_jobs.route_daily_max, ["route_long_name", "kdate"]),
    (report_jobs.route_temperature_spread, ["route_long_name", "kdate"]),
    (weather_jobs.sensor_disagreement, ["sourceid", "datek", "timek"]),
    (weather_jobs.late_reading_corrections, ["sourceid", "datek", "timek"]),
    (feed_jobs.route_network_components, ["routekey"]),
    (feed_jobs.feed_repeated_rows, ["table_name"]),
]


@pytest.mark.parametrize("job,key", KEYED, ids=[j.__name__ for j, _ in KEYED])
def test_keys_stay_unique_on_odd_rows(spark, data_dir, job, key):
    odd = os.path.join(data_dir, "odd")
    df = job(spark, odd)
    total = df.count()
    assert df.select(*key).distinct().count() == total


def test_repeated_rows_are_counted(spark, data_dir):
    rows = {r.table_name: r for r in feed_jobs.feed_repeated_rows(spark, os.path.join(data_dir, "odd")).collect()}
    assert all(r.rows - r.distinct_rows == r.extra_rows >= 0 for r in rows.values())
