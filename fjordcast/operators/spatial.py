"""Nearest-neighbour search between stops and weather stations on a multi-level grid.

Every level hashes candidates into square cells and joins each unresolved point with the
3^d cells around its own, an equi-join rather than a cross join. A point is settled once
its k-th best candidate is closer than any point outside that block can be; the rest move
to a level with cells ``growth`` times wider. Dense areas settle on fine levels with few
candidates. Points far from every candidate would need cells that hold most of them; these
points instead descend from wide boxes of candidates to narrow ones and leave out the boxes
that can't hold their nearest, so the search always ends with the exact answer.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fjordcast.functions.geo import chord_to_km, haversine_km, squared_degrees, unit_vector
from fjordcast.operators.stations import located_stations
from fjordcast.session import materialize, reuse

NEAREST_COLUMNS = ["stop_id", "bkey", "sourceid", "distance"]
K_NEAREST_COLUMNS = ["stop_id", "rank", "sourceid", "distance"]
_SAFETY = 1e-9
#: An exact search ends in one last level once no more pairs than this are left to compare.
FINISH_PAIRS = 2_000_000
#: Levels of the grid before the points left descend through boxes instead, unless few are left.
GRID_LEVELS = 2
#: Parts that a box is split into along each axis, and the most levels of boxes.
SPLIT, DEEPEST = 4, 10


def near_pairs(
    points: DataFrame,
    candidates: DataFrame,
    k: int,
    distance: Callable[[], Column],
    bound: Callable[[Column], Column],
    lo: Sequence[float],
    span: float,
    depth: int,
    broadcast: bool,
    within: Sequence[str] = (),
) -> DataFrame:
    """Pairs (pid, cid, dist) that include the ``k`` nearest candidates of every point.

    The square box of side ``span`` from ``lo`` on is split ``depth`` times. On each level one candidate
    stands for each occupied box; a point leaves out the boxes that lie farther off than the k-th nearest of
    these, and looks only into the parts of the others. The columns are those of :func:`grid_knn`.
    """
    dims = len(lo)
    point_cols = points.columns
    cells = [f"n{j}" for j in range(dims)]
    side = F.lit(span * 1.001 / SPLIT**depth)
    placed = candidates.withColumns({f"_d{j}": F.floor((F.col(f"q{j}") - F.lit(lo[j])) / side) for j in range(dims)})

    def box(level: int) -> list[Column]:
        return [F.floor(F.col(f"_d{j}") / F.lit(SPLIT ** (depth - level))) for j in range(dims)]

    def sized(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if broadcast else df

    corners = itertools.product(range(SPLIT), repeat=dims)
    top = F.array(*[F.struct(*[F.lit(x).cast("long").alias(c) for c, x in zip(cells, corner)]) for corner in corners])
    near = points.select("*", F.explode(top).alias("_b")).select(*point_cols, "_b.*")
    rest = [c for c in candidates.columns if c not in within]
    seen = Window.partitionBy("pid").orderBy("_seen").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    for level in range(1, depth + 1):
        parents = [c.alias(n) for c, n in zip(box(max(1, level - 1)), cells)]
        own = [c.alias(f"_o{j}") for j, c in enumerate(box(level))]
        boxes = placed.select(*within, *rest, *parents, *own).groupBy(*within, *cells, *[f"_o{j}" for j in range(dims)]).agg(
            F.min(F.struct(*rest)).alias("_one"),
            *[F.min(f"q{j}").alias(f"_min{j}") for j in range(dims)],
            *[F.max(f"q{j}").alias(f"_max{j}") for j in range(dims)],
        ).select("*", "_one.*")
        gaps = [F.greatest(F.col(f"_min{j}") - F.col(f"p{j}"), F.col(f"p{j}") - F.col(f"_max{j}"), F.lit(0.0)) for j in range(dims)]
        least = bound(F.sqrt(sum((g * g for g in gaps[1:]), gaps[0] * gaps[0]))) * F.lit(1.0 - _SAFETY)
        near = (
            near.join(sized(boxes), [*cells, *within])
            .select(*point_cols, *[F.col(f"_o{j}").alias(c) for j, c in enumerate(cells)], least.alias("_least"), distance().alias("_seen"))
            .withColumn("_limit", F.nth_value("_seen", k).over(seen))
            .where(F.col("_limit").isNull() | (F.col("_least") <= F.col("_limit")))
            .select(*point_cols, *cells)
        )
    last = placed.select(*candidates.columns, *[F.col(f"_d{j}").alias(c) for j, c in enumerate(cells)])
    return near.join(sized(last), [*cells, *within]).select("pid", "cid", distance().alias("dist"))


def grid_knn(
    points: DataFrame,
    candidates: DataFrame,
    k: int,
    dims: int,
    distance: Callable[[], Column],
    bound: Callable[[Column], Column],
    tolerance: float = 0.0,
    growth: float = 4.0,
    broadcast_rows: int = 200_000,
    within: Sequence[str] = (),
) -> DataFrame:
    """The ``k`` nearest candidates of every point: (pid, rank, cid, dist).

    ``points`` holds ``pid`` and grid coordinates ``p0..``; ``candidates`` holds ``cid`` and
    ``q0..``; both may carry more columns that ``distance()`` reads after the join.
    ``bound(margin)`` turns a grid distance into the least ranking distance of any
    candidate outside the searched block. With ``tolerance`` t > 0 a point settles once its
    best candidate is within (1 + t) of that bound, so the choice is at most (1 + t) times
    the true minimum. Ties rank by ``cid``. Points without any candidate give no rows. Only
    candidates that equal the point in the columns ``within`` count.

    The first cell holds about one candidate where candidates are as dense as their middle
    90% (a few far-off points do not widen it). Without a tolerance, the points left are settled in
    one exact last step once they make at most ``FINISH_PAIRS`` pairs with the candidates, or after
    ``GRID_LEVELS`` levels; this saves levels and changes no result. With one, every point settles by the
    same rule. More pairs than that are never formed there: :func:`near_pairs` finds those that matter.

    When the counted candidates are at most ``broadcast_rows`` they are broadcast, so the
    probes are never shuffled and a wide cell (on the last level a single one) cannot gather
    its points into one task. Larger candidate sets take a shuffle join, where adaptive
    execution splits a skewed cell.
    """
    pcols = [f"p{j}" for j in range(dims)]
    qcols = [f"q{j}" for j in range(dims)]
    both = points.select(*[F.col(p).alias(f"x{j}") for j, p in enumerate(pcols)], F.lit(0).alias("_c")).unionByName(
        candidates.select(*[F.col(q).alias(f"x{j}") for j, q in enumerate(qcols)], F.lit(1).alias("_c"))
    )
    stats = both.agg(
        *[F.min(f"x{j}").alias(f"lo{j}") for j in range(dims)],
        *[F.max(f"x{j}").alias(f"hi{j}") for j in range(dims)],
        *[F.percentile_approx(F.when(F.col("_c") == 1, F.col(f"x{j}")), [0.05, 0.95]).alias(f"q{j}")
          for j in range(dims)],
        F.sum("_c").alias("n_cand"),
        F.count(F.lit(1)).alias("n_all"),
    ).first()
    n_cand = int(stats["n_cand"] or 0)
    empty = points.sparkSession.createDataFrame([], "pid string, rank int, cid string, dist double")
    if n_cand == 0 or stats["lo0"] is None:
        return empty
    lo = [float(stats[f"lo{j}"]) for j in range(dims)]
    span = max(float(stats[f"hi{j}"]) - lo[j] for j in range(dims)) or 1.0
    n_pending = int(stats["n_all"]) - n_cand
    core = [max(float(stats[f"q{j}"][1]) - float(stats[f"q{j}"][0]), span * 1e-6) for j in range(dims)]
    volume = 1.0
    for extent in core:
        volume *= extent
    cell = min(span, (volume / max(1.0, 0.9 * n_cand)) ** (1.0 / dims))
    offsets = F.array(
        *[
            F.struct(*[F.lit(o).alias(f"o{j}") for j, o in enumerate(off)])
            for off in itertools.product((-1, 0, 1), repeat=dims)
        ]
    )
    depth = min(DEEPEST, max(1, math.ceil(math.log(span / cell, SPLIT))))
    point_cols = points.columns
    pending = points
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    settled: list[DataFrame] = []
    while True:
        few = n_pending * n_cand <= FINISH_PAIRS
        final = cell >= span or (tolerance == 0 and (few or len(settled) >= GRID_LEVELS))
        if final:
            cell = span * 1.001
        if n_cand <= broadcast_rows:
            # All pairs of a point are then made in the task that ranks them, so only points are shuffled.
            pending = pending.repartition(tasks, "pid")
        c = F.lit(cell)
        located = pending.withColumns({f"g{j}": F.floor((F.col(p) - F.lit(lo[j])) / c) for j, p in enumerate(pcols)})
        frac = [(F.col(p) - F.lit(lo[j])) - F.col(f"g{j}") * c for j, p in enumerate(pcols)]
        margin = c + F.least(*[F.least(f, c - f) for f in frac]) if dims > 1 else c + F.least(frac[0], c - frac[0])
        probes = located.withColumn("_bound", bound(margin)).select(
            *point_cols, "_bound", *[f"g{j}" for j in range(dims)], F.explode(offsets).alias("_o")
        ).select(*point_cols, "_bound", *[(F.col(f"g{j}") + F.col(f"_o.o{j}")).alias(f"n{j}") for j in range(dims)])
        keyed = candidates.withColumns({f"n{j}": F.floor((F.col(q) - F.lit(lo[j])) / c) for j, q in enumerate(qcols)})
        if n_cand <= broadcast_rows:
            keyed = F.broadcast(keyed)
        pairs = probes.join(keyed, [*(f"n{j}" for j in range(dims)), *within]).select(
            "pid", "cid", "_bound", distance().alias("dist")
        )
        if final and not few:
            pairs = near_pairs(pending, candidates, k, distance, bound, lo, span, depth, n_cand <= broadcast_rows, within)
        by_point = Window.partitionBy("pid").orderBy("dist", "cid")
        per_point = Window.partitionBy("pid")
        top = (
            pairs.withColumn("rank", F.row_number().over(by_point))
            .where(F.col("rank") <= k)
            .withColumns({"_found": F.count(F.lit(1)).over(per_point), "_worst": F.max("dist").over(per_point)})
        )
        if final:
            settled.append(top.select("pid", "rank", "cid", "dist"))
            break
        if tolerance > 0:
            closer = F.col("_worst") <= F.col("_bound") * F.lit(1.0 + tolerance)
        else:
            closer = F.col("_worst") < F.col("_bound") * F.lit(1.0 - _SAFETY)
        ok = (F.col("_found") == F.lit(n_cand)) | ((F.col("_found") == F.lit(k)) & closer)
        level = reuse(top.withColumn("_ok", ok).select("pid", "rank", "cid", "dist", "_ok"))
        settled.append(level.where("_ok").select("pid", "rank", "cid", "dist"))
        done = level.where("_ok").select("pid").distinct()
        pending = materialize(pending.join(done, "pid", "left_anti"))
        n_pending = pending.count()
        if n_pending == 0:
            break
        cell *= growth
    out = settled[0]
    for extra in settled[1:]:
        out = out.unionByName(extra)
    return out


def _planar_inputs(stops: DataFrame, station_dim: DataFrame) -> tuple[DataFrame, DataFrame]:
    present = (
        F.col("stop_lat").isNotNull() & ~F.isnan("stop_lat") & F.col("stop_lon").isNotNull() & ~F.isnan("stop_lon")
    )
    points = stops.where(present).select(
        F.col("stop_id").alias("pid"), F.col("stop_lat").alias("p0"), F.col("stop_lon").alias("p1")
    )
    cands = located_stations(station_dim).select(
        F.col("weatherskey").alias("cid"), F.col("latitude").alias("q0"), F.col("longitude").alias("q1")
    )
    return points, cands


def planar_knn(stops: DataFrame, station_dim: DataFrame, k: int, tolerance: float = 0.0) -> DataFrame:
    """(pid, rank, cid, dist) by squared degrees for stops with both coordinates."""
    points, cands = _planar_inputs(stops, station_dim)
    return grid_knn(
        points,
        cands,
        k,
        2,
        lambda: squared_degrees(F.col("p0"), F.col("p1"), F.col("q0"), F.col("q1")),
        lambda m: m * m,
        tolerance=tolerance,
    )


def nearest_station(
    stops: DataFrame, station_dim: DataFrame, tolerance: float = 0.0
) -> DataFrame:
    """Per feed stop, the station nearest in squared degrees and that distance.

    Ties go to the smallest station id. Stops with a missing coordinate, or with no
    located station at all, get null ``sourceid`` and ``distance``.
    """
    from fjordcast.functions.keys import stop_bkey

    best = planar_knn(stops, station_dim, 1, tolerance).where("rank = 1").select(
        F.col("pid").alias("stop_id"), F.col("cid").alias("sourceid"), F.col("dist").alias("distance")
    )
    return stops.select("stop_id", stop_bkey("stop_name", "stop_id").alias("bkey")).join(best, "stop_id", "left").select(
        *NEAREST_COLUMNS
    )


def k_nearest_stations(stops: DataFrame, station_dim: DataFrame, k: int = 3) -> DataFrame:
    """Per located stop, the ``k`` nearest stations ranked by distance, then station id."""
    return planar_knn(stops, station_dim, k).select(
        F.col("pid").alias("stop_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("cid").alias("sourceid"),
        F.col("dist").alias("distance"),
    )


def nearest_station_geodesic(stops: DataFrame, station_dim: DataFrame) -> DataFrame:
    """Per located stop, the station nearest along the globe, beside the planar choice.

    The grid runs on points of the unit sphere, where straight-line (chord) distance orders
    like great-circle distance; candidates are ranked by haversine kilometres.
    """
    present = (
        F.col("stop_lat").isNotNull() & ~F.isnan("stop_lat") & F.col("stop_lon").isNotNull() & ~F.isnan("stop_lon")
    )
    sv = unit_vector(F.col("stop_lat"), F.col("stop_lon"))
    points = stops.where(present).select(
        F.col("stop_id").alias("pid"), F.col("stop_lat").alias("plat"), F.col("stop_lon").alias("plon"),
        *[v.alias(f"p{j}") for j, v in enumerate(sv)],
    )
    located = located_stations(station_dim)
    cv = unit_vector(F.col("latitude"), F.col("longitude"))
    cands = located.select(
        F.col("weatherskey").alias("cid"), F.col("latitude").alias("qlat"), F.col("longitude").alias("qlon"),
        *[v.alias(f"q{j}") for j, v in enumerate(cv)],
    )
    geo = grid_knn(
        points,
        cands,
        1,
        3,
        lambda: haversine_km(F.col("plat"), F.col("plon"), F.col("qlat"), F.col("qlon")),
        lambda m: chord_to_km(m) * F.lit(1.0 - 1e-7),
    ).select(F.col("pid").alias("stop_id"), F.col("cid").alias("sourceid"), F.col("dist").alias("distance_km"))
    planar = planar_knn(stops, station_dim, 1).select(
        F.col("pid").alias("stop_id"), F.col("cid").alias("planar_sourceid")
    )
    return geo.join(planar, "stop_id", "left").select("stop_id", "sourceid", "distance_km", "planar_sourceid")


def approx_nearest_station(stops: DataFrame, station_dim: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Nearest station allowing one up to (1 + tolerance) times farther than the true nearest.

    Points settle as soon as their best candidate is within the relaxed bound, so fewer grid
    levels run; the reported distance is the exact one to the chosen station.
    """
    return nearest_station(stops, station_dim, tolerance=tolerance).select("stop_id", "sourceid", "distance")


def stop_station_bridge(nearest: DataFrame) -> DataFrame:
    """Distinct (bkey, sourceid) pairs of the nearest-station rows where both are present."""
    return (
        nearest.where(F.col("bkey").isNotNull() & F.col("sourceid").isNotNull()).select("bkey", "sourceid").distinct()
    )


# Upper edges in kilometres of the distance bands; the last band is open-ended.
DISTANCE_BAND_EDGES_KM = [5.0, 10.0, 25.0, 50.0, 100.0]


def distance_band(km: Column, edges: list[float] = DISTANCE_BAND_EDGES_KM) -> Column:
    """Text label of the band ``km`` falls in ("0-5", "5-10", ..., "100+"), "none" when null."""
    label = F.when(km.isNull(), F.lit("none"))
    low = 0.0
    for edge in edges:
        label = label.when(km < F.lit(edge), F.lit(f"{low:g}-{edge:g}"))
        low = edge
    return label.otherwise(F.lit(f"{low:g}+"))


def station_distance_bands(nearest: DataFrame, stops: DataFrame, station_dim: DataFrame,
                           edges: list[float] = DISTANCE_BAND_EDGES_KM) -> DataFrame:
    """Per stop, the great-circle distance to its chosen station and the band it falls in.

    ``nearest`` holds one row per stop (stop_id, bkey, sourceid); stops without a station
    keep a null distance and the band "none". Coordinates come from one join with the stops
    and one with the stations, both on their unique ids.
    """
    located = nearest.select("stop_id", "bkey", "sourceid").join(
        stops.select("stop_id", "stop_lat", "stop_lon"), "stop_id", "left"
    ).join(
        station_dim.select(F.col("weatherskey").alias("sourceid"), "latitude", "longitude"), "sourceid", "left"
    )
    km = haversine_km(F.col("stop_lat"), F.col("stop_lon"), F.col("latitude"), F.col("longitude"))
    return located.select("stop_id", "bkey", "sourceid", km.alias("distance_km")).withColumn(
        "band", distance_band(F.col("distance_km"), edges)
    )
