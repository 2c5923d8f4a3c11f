"""Small hand-built inputs whose expected outputs follow from the rules each job states."""

from __future__ import annotations

from pyspark.sql import functions as F

from fjordcast.operators import checks, observations, quality, reports, spatial, transit
from fjordcast.operators.calendars import date_dimension, time_dimension
from fjordcast.operators.stations import station_dimension

ITEM_SCHEMA = (
    "response_id bigint, item_pos int, sourceId string, referenceTime string, "
    "observations array<struct<elementId: string, value: double, unit: string, "
    "level: struct<levelType: string, unit: string, value: int>, timeResolution: string, qualityCode: int>>"
)


def _obs(element, value, quality_code):
    return (element, value, "degC", None, "PT1H", quality_code)


def test_first_good_reading_per_station_hour(spark):
    rows = [
        (1, 0, "SN1:0", "2024-01-15T08:00:00.000Z", [_obs("air_temperature", 9.0, 2)]),
        (1, 1, "SN1:0", "2024-01-15T08:20:00.000Z", [_obs("wind_speed", 7.0, 0), _obs("air_temperature", 1.5, 0)]),
        (1, 2, "SN1:1", "2024-01-15T08:10:00.000Z", [_obs("air_temperature", 2.5, 0)]),
        (1, 3, "SN1:0", "2024-01-15T09:00:00.000Z", [_obs("air_temperature", 3.0, None)]),
        (1, 4, "SN2:0", "2024-01-15T00:00:00Z", [_obs("air_temperature", -4.0, 0)]),
        (1, 4, "SN2:0", "2024-01-15T00:00:00Z", [_obs("air_temperature", -4.0, 0)]),
        (2, 0, "SN2:0", "2024-01-15T00:30:00.000Z", [_obs("air_temperature", -9.0, 0)]),
        (2, 1, "SN3:0", "2024-01-15T05:00:00.000Z", [_obs("air_temperature", float("nan"), 0)]),
        (2, 2, "SN3:0", "2024-01-31T05:00:00.000Z", [_obs("air_temperature", 1.0, 0)]),
        (2, 3, "SN4:0", "2024-01-15T05:00:00.000Z", None),
    ]
    items = spark.createDataFrame(rows, ITEM_SCHEMA)
    got = observations.hourly_readings(items, 20240101, 20240131).collect()
    assert sorted(tuple(r) for r in got) == [("SN1", 8, 20240115, 1.5, "degC"), ("SN2", 0, 20240115, -4.0, "degC")]


def test_flatten_keeps_positions_and_nulls(spark):
    rows = [(5, 0, "SN1:0", "t", [_obs("a", None, None), _obs("b", float("nan"), 3)]), (5, 1, "SN1:0", "t", [])]
    got = observations.flatten_observations(spark.createDataFrame(rows, ITEM_SCHEMA)).collect()
    assert [(r.obs_pos, r.elementId, r.qualityCode) for r in got] == [(0, "a", None), (1, "b", 3)]


def test_rejects_are_quarantined(spark):
    responses = spark.createDataFrame(
        [(1, "SN1,", 200, None), (2, "SN2,", 404, ("Not found", "No data")), (3, "SN3,", 200, None)],
        "response_id bigint, requested_sources string, status_code int, error struct<message: string, reason: string>",
    )
    got = observations.rejected_responses(responses).collect()
    assert [tuple(r) for r in got] == [(2, "SN2,", 404, "Not found", "No data")]


STATION_SCHEMA = "station_id string, name string, county string, geometry struct<coordinates: array<double>>"


def test_station_coordinates_and_county(spark):
    stations = spark.createDataFrame(
        [
            ("SN1", "A", "Storby", ([10.5, 59.9],)),
            ("SN2", "B", "storby ", ([-0.25, 51.0, 12.0],)),
            ("SN3", "C", None, None),
            ("SN4", "D", "STORBY", ([5.0],)),
        ],
        STATION_SCHEMA,
    )
    dim = {r.weatherskey: (r.latitude, r.longitude) for r in station_dimension(stations).collect()}
    assert dim == {"SN1": (59.9, 10.5), "SN2": (51.0, -0.25), "SN3": (None, None), "SN4": (None, 5.0)}
    assert sorted(r.weatherskey for r in station_dimension(stations, "Storby").collect()) == ["SN1", "SN4"]


def _stations(spark, rows):
    return spark.createDataFrame(
        [(sid, sid, "x", ([lon, lat],)) for sid, lat, lon in rows], STATION_SCHEMA
    ).transform(station_dimension)


STOP_SCHEMA = "stop_id string, stop_name string, stop_lat double, stop_lon double"


def test_nearest_station_ties_and_missing_coordinates(spark):
    stations = _stations(spark, [("SN2", 60.0, 11.0), ("SN1", 60.0, 10.0), ("SN3", 60.75, 12.0)])
    stops = spark.createDataFrame(
        [("Q:1", "A", 60.0, 10.0), ("Q:2", "B", 60.0, 10.5), ("Q:3", "C", 60.0, 12.0), ("Q:4", "D", None, 10.0),
         ("Q:5", None, 0.0, 0.0)],
        STOP_SCHEMA,
    )
    got = {r.stop_id: (r.bkey, r.sourceid, r.distance) for r in spatial.nearest_station(stops, stations).collect()}
    assert got["Q:1"] == ("A1", "SN1", 0.0)
    assert got["Q:2"] == ("B2", "SN1", 0.25)
    assert got["Q:3"] == ("C3", "SN3", 0.5625)
    assert got["Q:4"] == ("D4", None, None)
    assert got["Q:5"][0] is None and got["Q:5"][1] == "SN1"


def test_route_stop_bridge_from_calls(spark):
    stops = spark.createDataFrame([("N:Quay:1", "Alfa", 1.0, 1.0), ("N:Quay:2", "Bravo", 1.0, 1.0)], STOP_SCHEMA)
    trips = spark.createDataFrame([("t1", "N:Line:31"), ("t2", "N:Line:31")], "trip_id string, route_id string")
    stop_times = spark.createDataFrame(
        [("t1", "N:Quay:1"), ("t1", "N:Quay:2"), ("t2", "N:Quay:1"), ("t2", "N:Quay:9"), ("t9", "N:Quay:2"),
         ("t1", "N:Quay:1")],
        "trip_id string, stop_id string",
    )
    got = sorted(tuple(r) for r in transit.route_stop_bridge(stop_times, trips, stops).collect())
    assert got == [("Alfa1", 31), ("Bravo2", 31)]
    counts = sorted(tuple(r) for r in transit.route_call_counts(stop_times, trips, stops).collect())
    assert counts == [(31, "Alfa1", 3, 2), (31, "Bravo2", 1, 1)]


def test_key_collisions_and_non_integer_ids(spark):
    stops = spark.createDataFrame(
        [("N:Quay:23", "Gate 1", 1.0, 1.0), ("N:Quay:123", "Gate ", 1.0, 1.0), ("N:Quay:7b", "X", 1.0, 1.0),
         ("N:Quay:99999999999", "Y", 1.0, 1.0)],
        STOP_SCHEMA,
    )
    routes = spark.createDataFrame(
        [("N:Line:31E", "a"), ("CTY:Line:12", "b"), ("RGN:Line:12", "c"), ("N:Line:", "d")],
        "route_id string, route_long_name string",
    )
    coll = [tuple(r) for r in quality.stop_key_collisions(stops).collect()]
    assert coll == [("Gate 123", 2, ["N:Quay:123", "N:Quay:23"])]
    assert [tuple(r) for r in quality.route_key_collisions(routes).collect()] == [(12, 2, ["CTY:Line:12", "RGN:Line:12"])]
    bad = sorted(tuple(r) for r in quality.feed_key_not_integer(stops, routes).collect())
    assert bad == [
        ("feed_routes", "N:Line:", None), ("feed_routes", "N:Line:31E", "31E"),
        ("feed_stops", "N:Quay:7b", "7b"), ("feed_stops", "N:Quay:99999999999", "99999999999"),
    ]


def test_route_report_scopes(spark):
    facts = spark.createDataFrame(
        [("Alfa1", 20240115, 5.0), ("Bravo2", 20240115, 5.0), ("Zulu3", 20240115, 1.0), ("Zulu3", 20240110, 5.0),
         ("Alfa1", 20240110, 9.0)],
        "bkey string, kdate int, temperatur double",
    )
    stop_dim = spark.createDataFrame([("Alfa1", "Alfa"), ("Bravo2", "Bravo"), ("Zulu3", "Zulu")],
                                     "bkey string, buss_stopp_name string")
    bridge = spark.createDataFrame([("Alfa1", 7), ("Bravo2", 7), ("Zulu3", 7)], "bkey string, routekey int")
    routes = spark.createDataFrame([(7, "Ring")], "routekey int, route_long_name string")
    hist = reports.route_max_temperature(facts, stop_dim, bridge, routes, 20240115, "history").collect()
    day = reports.route_max_temperature(facts, stop_dim, bridge, routes, 20240115, "day").collect()
    assert [tuple(r) for r in hist] == [("Ring", "Zulu", 5.0)]
    assert [tuple(r) for r in day] == [("Ring", "Bravo", 5.0)]


def test_calendar_rows(spark):
    dates = {r.datek: r for r in date_dimension(spark).where(
        F.col("datek").isin(20000101, 20240229, 20241230, 20791231)).collect()}
    expect = {
        20000101: (946684800, "1st", "1999-W52-6", 1999, 1, 1),
        20240229: (1709164800, "29th", "2024-W09-4", 2024, 60, 5),
        20241230: (1735516800, "30th", "2025-W01-1", 2025, 91, 5),
        20791231: (3471206400, "31st", "2079-W52-7", 2079, 92, 5),
    }
    for k, v in expect.items():
        r = dates[k]
        assert (r.epoch, r.day_suffix, r.week_of_year_iso, r.year_actual, r.day_of_quarter, r.week_of_month) == v
    assert dates[20000101].day_name == "Saturday " and dates[20000101].month_name == "January  "
    assert dates[20000101].mmddyyyy == "01012000  " and dates[20000101].weekend_indr
    assert date_dimension(spark).count() == 29220
    times = {r.timek: r for r in time_dimension(spark).collect()}
    assert len(times) == 25
    got = {k: (times[k].hour, times[k].am_pm, times[k].quarter_hour, times[k].day_night_abbrev,
               times[k].time_period_abbrev) for k in (-1, 0, 12, 20)}
    assert got == {
        -1: (0, "Unknown", "Unknown", "Unk", "Unk"),
        0: (12, "AM", "00:00 – 00:14", "Night", "Late Night"),
        12: (12, "PM", "12:00 – 12:14", "Day", "Afternoon"),
        20: (8, "PM", "20:00 – 20:14", "Night", "Night"),
    }


def test_planted_key_and_reference_violations(spark):
    child = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), (None, 2), ("z", 3)], "k string, r int")
    parent = spark.createDataFrame([(1,), (2,)], "r int")
    dup = [tuple(r) for r in checks.check_unique(child, "t", ["k", "r"]).collect()]
    assert dup == [("t", "k,r", "a|1", 2)]
    dangling = [tuple(r) for r in checks.check_references(child, "t", "r", parent, "r").collect()]
    assert dangling == [("t", "r", "3", 1)]


def test_distance_bands_at_edges(spark):
    df = spark.createDataFrame([(0.0,), (4.999,), (5.0,), (99.9,), (100.0,), (1500.0,), (None,)], "km double")
    got = [r.band for r in df.select(spatial.distance_band(F.col("km")).alias("band")).collect()]
    assert got == ["0-5", "0-5", "5-10", "50-100", "100+", "100+", "none"]


def test_conflicts_deal_rows_once(spark):
    rows = [(1, 0, [(2.0, 1)]), (2, 0, [(2.0, 1)]), (3, 0, [(3.5, 1), (2.0, 1)]), (4, 1, [(1.0, 2)])]
    items = spark.createDataFrame(
        [(r, p, "SN1:0", "2025-03-01T00:00:00.000Z", [("air_temperature", v, (lev,)) for v, lev in o]) for r, p, o in rows],
        "response_id bigint, item_pos int, sourceId string, referenceTime string, "
        "observations array<struct<elementId: string, value: double, level: struct<value: int>>>",
    )
    found = quality.refetch_conflicts(items)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Expand" not in plan
    assert [tuple(r)[3:] for r in found.collect()] == [(1, 3, 2, 2.0, 3.5)]


def test_equal_rows_are_counted_with_their_lists(spark):
    # Made up for the test: hashes pass over nulls, so the first two rows have the same one but differ.
    rows = [(1, [(None, "a")]), (1, [("a", None)]), (2, None), (2, None), (2, None), (3, [("b", "c")]), (3, [("b", "c")]), (4, [])]
    table = spark.createDataFrame(rows, "id int, parts array<struct<x string, y string>>")
    for at_most in (5, 0):
        assert tuple(quality.repeated_rows(table, "t", at_most).first()) == ("t", 8, 5, 3)
    assert tuple(quality.repeated_rows(table.limit(0), "t").first()) == ("t", 0, 0, 0)


def test_only_rows_with_repeated_keys_are_alike(spark):
    rows = spark.createDataFrame([("a", 1, 0), ("a", 1, 5), ("a", 2, 0), ("b", 1, 0), (None, 3, 0)], "x string, n int, more int")
    assert sorted(map(tuple, checks.rows_alike(rows, ["x", "n"]).collect())) == [("a", 1, 0), ("a", 1, 5)]
    assert checks.rows_alike(rows, ["x", "n"], 0).count() == 5
    assert tuple(checks.check_unique(checks.rows_alike(rows, ["x", "n"]), "t", ["x", "n"]).first()) == ("t", "x,n", "a|1", 2)
