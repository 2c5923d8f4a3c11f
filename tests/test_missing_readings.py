"""Requests to send again, freezing spells, fallback stations and trips, on small rows made up for the tests."""

from __future__ import annotations

import random

from fjordcast.functions.keys import day_start_seconds
from fjordcast.operators.fallback import hourly_nearest
from fjordcast.operators.requests import refetch_plan
from fjordcast.operators.spells import freezing_spells
from fjordcast.operators.trips import trip_temperatures

READINGS = "sourceid string, datek int, timek int, value double"
STATIONS = "weatherskey string, name string, latitude double, longitude double"
STOPS = "stop_id string, stop_name string, stop_lat double, stop_lon double"


def test_requests_touching_nested_and_for_two_stations(spark):
    def response(number, sources, start, end, status=200, reason=None):
        return number, sources, f"2025-01-{start}:00:00Z/2025-01-{end}:00:00Z", status, None if status == 200 else ("made up", reason)

    responses = spark.createDataFrame([
        response(1, "A,B,", "01T00", "01T12"), response(2, "A,", "01T12", "02T00"), response(3, "A,", "01T03", "01T05"),
        response(4, "A,", "02T06", "02T07"), response(5, "A,", "01T22", "02T03", 500, "late"), response(6, "A,B,", "02T01", "02T02", 404, "none"),
        response(7, "A,", "02T06", "02T07", 429, "busy"), response(8, "B,", "01T12", "01T12"), (9, "B,", "no time", 200, None),
    ], "response_id bigint, requested_sources string, referencetime string, status_code int, error struct<message:string,reason:string>")
    listed = spark.createDataFrame([("A", True), ("A", True), ("B", True), ("C", True), ("D", False)], "station_id string, enabled boolean")
    plan = refetch_plan(responses, listed, day_start_seconds(20250101), day_start_seconds(20250103))
    got = sorted((r[0], r[1].strftime("%dT%H"), r[2].strftime("%dT%H"), *r[3:]) for r in plan.collect())
    assert got == [
        ("A", "02T00", "02T06", 2, 404, "none"), ("A", "02T07", "03T00", 0, None, None),
        ("B", "01T12", "03T00", 1, 404, "none"), ("C", "01T00", "03T00", 0, None, None),
    ]


def test_spells_run_over_midnight_and_end_at_gaps(spark):
    cold = [("A", 20250131, 22, -1.0), ("A", 20250131, 23, -3.0), ("A", 20250201, 0, -2.0), ("A", 20250201, 1, 0.0), ("A", 20250201, 2, -1.0),
            ("A", 20250201, 4, -1.0), ("B", 20250201, 4, -9.0)]
    # A spell of sixty days, longer than any span in which hours are joined first.
    cold += [("C", 20250100 + d, h, -1.0) for d in range(1, 32) for h in range(24)] + [("C", 20250200 + d, h, -1.5) for d in range(1, 29) for h in range(24)]
    pairs = spark.createDataFrame([("x1", "A"), ("x2", "A"), ("x3", "C")], "bkey string, sourceid string")
    routes = spark.createDataFrame([("x1", 7), ("x2", 7), ("x2", 8)], "bkey string, routekey int")
    spells = freezing_spells(spark.createDataFrame(cold, READINGS), pairs, routes)
    assert sorted((r[0], r[1].strftime("%m%dT%H"), *r[2:]) for r in spells.collect()) == [
        ("A", "0131T22", 3, -3.0, 2, 2), ("A", "0201T02", 1, -1.0, 2, 2), ("A", "0201T04", 1, -1.0, 2, 2), ("B", "0201T04", 1, -9.0, 0, 0),
        ("C", "0101T00", 59 * 24, -1.5, 1, 0),
    ]


def test_fallback_equals_a_search_of_all_stations(spark):
    draw = random.Random(4)
    stations = [(f"S{i:02}", "x", draw.randint(0, 9) / 1.0, draw.randint(0, 9) / 1.0) for i in range(40)]
    # Hour 5 has one far station, hour 6 none at all; elsewhere most stations are silent.
    values = {(s[0], h): float(draw.randint(-9, 9)) for s in stations for h in range(24) if h not in (5, 6) and draw.random() < 0.15}
    values["S39", 5] = 1.5
    stops = [(f"N:Quay:{i}", "stop", draw.random() * 9, draw.random() * 9) for i in range(60)] + [("N:Quay:99", "far", 80.0, -120.0), ("N:Quay:98", "no place", None, 1.0)]
    readings = spark.createDataFrame([(s, 20250101, h, v) for (s, h), v in values.items()], READINGS)
    got = hourly_nearest(spark.createDataFrame(stops, STOPS), spark.createDataFrame(stations, STATIONS), readings, near=2).collect()
    want = {}
    for stop, _, lat, lon in stops[:-1]:
        ranked = sorted(((lat - a) * (lat - a) + (lon - o) * (lon - o), s) for s, _, a, o in stations)
        for h in range(24):
            d, s = next(((d, s) for d, s in ranked if (s, h) in values), (None, None))
            want[stop, h] = (s, d, values.get((s, h)), None if s is None else s != ranked[0][1])
    assert {(r[0], r[1]): tuple(r)[2:] for r in got} == want and len(got) == len(want)


def test_trips_past_midnight_and_calls_without_a_reading(spark):
    calls = spark.createDataFrame([
        ("t1", "a", 1, "23:50:00", None), ("t1", "b", 2, None, "25:10:00"), ("t1", "b", 2, None, "25:10:00"), ("t1", "a", 3, "25:59:00", None),
        ("t1", "c", 4, None, None), ("t1", "unknown", 5, "23:00:00", None), ("t2", "a", 1, "05:00:00", None),
    ], "trip_id string, stop_id string, stop_sequence int, departure_time string, arrival_time string")
    trips = spark.createDataFrame([("t1",), ("t2",), ("t3",)], "trip_id string")
    nearest = spark.createDataFrame([("a", "A"), ("b", "A"), ("c", "A")], "stop_id string, sourceid string")
    readings = spark.createDataFrame([("A", 20250131, 23, 2.0), ("A", 20250201, 1, -1.0)], READINGS)
    got = trip_temperatures(trips, calls, nearest, readings, 20250131)
    assert sorted(map(tuple, got.collect())) == [("t1", 5, 3, 2, -1.0, 2.0, "b"), ("t2", 1, 0, 0, None, None, None), ("t3", 0, 0, 0, None, None, None)]
