"""Grid nearest-neighbour search, graph rounds and approximate aggregates against brute force."""

from __future__ import annotations

import math
import random
from collections import deque

import pytest
from pyspark.sql import functions as F

from conftest import sf_path
from fjordcast.functions.geo import EARTH_RADIUS_KM
from fjordcast.operators import approx, graph, spatial
from fjordcast.plans.derived import Derived

STATION_SCHEMA = "station_id string, name string, county string, geometry struct<coordinates: array<double>>"


def _random_inputs(spark, seed, n_stops=300, n_stations=40):
    rng = random.Random(seed)
    # Coordinates on a coarse lattice so that many distances tie exactly.
    stations = [(f"SN{rng.randrange(10**6)}-{i}", rng.randrange(0, 40) / 4, rng.randrange(0, 40) / 4)
                for i in range(n_stations)]
    stations += [("SNfar", -30.0, 120.0), ("SNdup", stations[0][1], stations[0][2])]
    stops = [(f"Q:{i}", f"S{i}", rng.randrange(-8, 48) / 4, rng.randrange(-8, 48) / 4) for i in range(n_stops)]
    stops += [("Q:zero", "Z", 0.0, 0.0), ("Q:null", "N", None, 1.0)]
    sdf = spark.createDataFrame([(s, s, "x", ([lon, lat],)) for s, lat, lon in stations], STATION_SCHEMA)
    from fjordcast.operators.stations import station_dimension

    pdf = spark.createDataFrame(stops, "stop_id string, stop_name string, stop_lat double, stop_lon double")
    return stops, stations, pdf, station_dimension(sdf)


def _brute(stops, stations, k, dist):
    out = {}
    for sid, _, lat, lon in stops:
        if lat is None or lon is None:
            continue
        ranked = sorted((dist(lat, lon, qlat, qlon), cid) for cid, qlat, qlon in stations)
        out[sid] = ranked[:k]
    return out


def test_far_off_stops_meet_few_stations(spark, monkeypatch):
    """Stops far from a dense cluster of stations find the nearest without meeting most of them."""
    rng = random.Random(5)
    stations = [(f"SN{i}", rng.uniform(0, 10), rng.uniform(0, 10)) for i in range(1500)]
    stops = [(f"Q:{i}", f"S{i}", rng.uniform(50, 70), rng.uniform(-80, 90)) for i in range(2000)]
    stops += [(f"Q:near{i}", "S", rng.uniform(0, 10), rng.uniform(0, 10)) for i in range(200)]
    formed, search = [], spatial.near_pairs

    def counted(*args, **kwargs):
        formed.append(search(*args, **kwargs))
        return formed[-1]

    monkeypatch.setattr(spatial, "near_pairs", counted)
    pdf = spark.createDataFrame(stops, "stop_id string, stop_name string, stop_lat double, stop_lon double")
    sdim = spark.createDataFrame(stations, "weatherskey string, latitude double, longitude double")
    found = {r["pid"]: r["cid"] for r in spatial.planar_knn(pdf, sdim, 1).collect()}
    assert found == {stop: best[0][1] for stop, best in _brute(stops, stations, 1, _sq).items()}
    assert 2000 <= sum(pairs.count() for pairs in formed) < 2000 * 1500 / 20


def _sq(lat, lon, qlat, qlon):
    return (lat - qlat) * (lat - qlat) + (lon - qlon) * (lon - qlon)


def _hav(lat, lon, qlat, qlon):
    p1, p2 = math.radians(lat), math.radians(qlat)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(qlon) - math.radians(lon)) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(a)))


# Without pairs left for an early last level, the search climbs through all levels of the grid.
@pytest.mark.parametrize(("seed", "finish"), [(1, spatial.FINISH_PAIRS), (2, spatial.FINISH_PAIRS), (2, 0)])
def test_k_nearest_equals_brute_force(spark, monkeypatch, seed, finish):
    monkeypatch.setattr(spatial, "FINISH_PAIRS", finish)
    stops, stations, pdf, sdim = _random_inputs(spark, seed)
    want = _brute(stops, stations, 3, _sq)
    got = {}
    for r in spatial.k_nearest_stations(pdf, sdim, 3).collect():
        got.setdefault(r.stop_id, []).append((r.rank, r.distance, r.sourceid))
    assert set(got) == set(want)
    for sid, ranked in want.items():
        assert [(d, c) for _, d, c in sorted(got[sid])] == ranked


def test_nearest_with_few_candidates_and_tolerance(spark):
    stops, stations, pdf, sdim = _random_inputs(spark, 3)
    want = _brute(stops, stations, 1, _sq)
    approx_rows = spatial.approx_nearest_station(pdf, sdim, 0.1).collect()
    by_id = dict((c, (lat, lon)) for c, lat, lon in stations)
    stop_xy = {s: (lat, lon) for s, _, lat, lon in stops}
    for r in approx_rows:
        if r.stop_id == "Q:null":
            assert r.sourceid is None
            continue
        best = want[r.stop_id][0][0]
        assert r.distance <= 1.1 * best + 1e-12
        lat, lon = stop_xy[r.stop_id]
        assert r.distance == _sq(lat, lon, *by_id[r.sourceid])
    few = sdim.where(F.col("weatherskey").isin("SNfar", "SNdup"))
    got = spatial.k_nearest_stations(pdf, few, 3).groupBy("stop_id").count().collect()
    assert {r["count"] for r in got} == {2}


def test_geodesic_equals_brute_force(spark):
    stops, stations, pdf, sdim = _random_inputs(spark, 4, n_stops=120)
    want = _brute(stops, stations, 1, _hav)
    planar = _brute(stops, stations, 1, _sq)
    for r in spatial.nearest_station_geodesic(pdf, sdim).collect():
        d, c = want[r.stop_id][0]
        assert math.isclose(r.distance_km, d, rel_tol=1e-9, abs_tol=1e-9)
        assert r.sourceid == c
        assert r.planar_sourceid == planar[r.stop_id][0][1]


def _edges(spark, seed):
    rng = random.Random(seed)
    pairs = {(f"s{rng.randrange(60)}", rng.randrange(40)) for _ in range(90)}
    pairs |= {("lonely", 99)}
    return sorted(pairs), spark.createDataFrame(sorted(pairs), "bkey string, routekey int")


def test_route_components_equal_union_find(spark):
    pairs, df = _edges(spark, 5)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_stop = {}
    for b, r in pairs:
        by_stop.setdefault(b, []).append(r)
    for routes in by_stop.values():
        for r in routes[1:]:
            a, b = find(routes[0]), find(r)
            parent[max(a, b)] = min(a, b)
    routes = {r for _, r in pairs}
    comp = {r: min(x for x in routes if find(x) == find(r)) for r in routes}
    size = {r: sum(1 for x in routes if find(x) == find(r)) for r in routes}
    got = {r.routekey: (r.component, r.component_size) for r in graph.route_components(df).collect()}
    assert got == {r: (comp[r], size[r]) for r in routes}


def test_rides_equal_breadth_first_search(spark):
    pairs, df = _edges(spark, 6)
    stops_of = {}
    routes_of = {}
    for b, r in pairs:
        stops_of.setdefault(r, set()).add(b)
        routes_of.setdefault(b, set()).add(r)
    origins = ["s1", "s2"]
    dist = {o: 0 for o in origins if o in routes_of}
    queue = deque(dist)
    while queue:
        b = queue.popleft()
        for r in routes_of[b]:
            for nb in stops_of[r]:
                if nb not in dist:
                    dist[nb] = dist[b] + 1
                    queue.append(nb)
    origin_df = spark.createDataFrame([(o,) for o in origins + ["s-missing"]], "bkey string")
    got = {r.bkey: r.rides for r in graph.rides_from(df, origin_df).collect()}
    assert got == {**dist, "s-missing": 0}


def test_approximate_aggregates_within_bounds(spark, data_dir):
    d = Derived(spark, sf_path(data_dir, "sf0.01"))
    med = approx.approx_route_temperature_median(d.facts(), d.route_stop, d.route_dim)
    from fjordcast.operators.transit import route_names_of_stops

    values = d.facts().select("bkey", "temperatur").join(route_names_of_stops(d.route_stop, d.route_dim), "bkey")
    exact = {}
    for r in values.groupBy("route_long_name").agg(F.sort_array(F.collect_list("temperatur")).alias("v")).collect():
        exact[r.route_long_name] = r.v
    for r in med.collect():
        v = exact[r.route_long_name]
        assert r.fact_count == len(v)
        target = math.ceil(len(v) / 2)
        ranks = [i + 1 for i, x in enumerate(v) if x == r.median_temperature]
        assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * len(v) + 1
    pairs = d.route_stop
    est = {r.routekey: r.approx_stops for r in approx.approx_distinct_stops(pairs).collect()}
    true = {r.routekey: r["count"] for r in pairs.groupBy("routekey").count().collect()}
    assert set(est) == set(true)
    for k, n in true.items():
        assert est[k] == n if n < 100 else abs(est[k] - n) <= 0.1 * n


def test_long_chains_of_routes_are_followed_to_their_end(spark):
    chain = spark.createDataFrame([(r, r + s) for r in range(30) for s in (0, 1)], "routekey int, bkey int")
    components = graph.route_components(chain).collect()
    assert {(r["component"], r["component_size"]) for r in components} == {(0, 30)}
    rides = {r["bkey"]: r["rides"] for r in graph.rides_from(chain, spark.createDataFrame([(0,)], "bkey int")).collect()}
    assert rides == {b: b for b in range(31)}


def test_pairs_of_a_stop_are_ranked_where_they_are_made(spark):
    stops = spark.range(50).selectExpr("cast(id as string) stop_id", "60 + id / 100 stop_lat", "5 + id / 70 stop_lon")
    stations = spark.range(20).selectExpr("cast(id as string) weatherskey", "60 + id / 40 latitude", "5 + id / 30 longitude")
    found = spatial.planar_knn(stops, stations, 1)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Plans are printed from the last step to the first.
    assert 0 <= plan.index("BroadcastHashJoin") < plan.index("Exchange hashpartitioning(pid")
    assert found.count() == 50
