"""Route temperature reports over the fact table.

A stop lies on route name N when the route-stop bridge pairs its bkey with a routekey whose
dimension row carries that long name. Aggregates are taken per stop before the route join,
so the wide fan-out of facts to routes never materialises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordcast.operators.transit import route_names_of_stops

ROUTE_REPORT_COLUMNS = ["route_long_name", "stop_name", "max_temperature"]
N = "route_long_name"


def stop_names(stop_dim: DataFrame) -> DataFrame:
    """Distinct (bkey, buss_stopp_name) of the stop dimension; a bkey can carry several names."""
    return stop_dim.where(F.col("bkey").isNotNull()).select("bkey", "buss_stopp_name").distinct()


def _name_at_history_match(route_max: DataFrame, keys: list[str], on_route: DataFrame, facts: DataFrame,
                           stop_dim: DataFrame) -> DataFrame:
    """Greatest stop name among stops on N with a fact of any day equal to N's maximum."""
    history = facts.select("bkey", F.col("temperatur").alias("max_temperature")).distinct()
    matched = (
        route_max.join(on_route, N)
        .join(history, ["bkey", "max_temperature"], "left_semi")
        .join(stop_names(stop_dim), "bkey")
    )
    return matched.groupBy(*keys).agg(F.max("buss_stopp_name").alias("stop_name"))


def route_max_temperature(facts: DataFrame, stop_dim: DataFrame, route_stop: DataFrame, route_dim: DataFrame,
                          day: int, stop_scope: str = "history", history: DataFrame | None = None) -> DataFrame:
    """Per route name, the highest temperature of ``day`` and a stop where it was measured.

    ``stop_scope='history'`` names the greatest stop on the route with a fact of any day at
    that temperature; ``'day'`` requires the fact to be of ``day`` itself. Hottest first.
    ``history`` has the facts of any day when ``facts`` holds only what the maxima need.
    """
    on_route = route_names_of_stops(route_stop, route_dim)
    per_stop = facts.where(F.col("kdate") == day).groupBy("bkey").agg(F.max("temperatur").alias("t"))
    if stop_scope == "day":
        rows = per_stop.join(on_route, "bkey").join(stop_names(stop_dim), "bkey", "left")
        best = rows.groupBy(N).agg(F.max(F.struct("t", "buss_stopp_name")).alias("m"))
        out = best.select(N, F.col("m.buss_stopp_name").alias("stop_name"), F.col("m.t").alias("max_temperature"))
    elif stop_scope == "history":
        route_max = per_stop.join(on_route, "bkey").groupBy(N).agg(F.max("t").alias("max_temperature"))
        names = _name_at_history_match(route_max, [N], on_route, facts if history is None else history, stop_dim)
        out = route_max.join(names, N, "left").select(*ROUTE_REPORT_COLUMNS)
    else:
        raise ValueError(f"stop_scope must be 'history' or 'day', not {stop_scope!r}")
    return out.orderBy(F.desc("max_temperature"), F.asc(N))


def route_max_temperature_all_days(facts: DataFrame, stop_dim: DataFrame, route_stop: DataFrame,
                                   route_dim: DataFrame, first_day: int, last_day: int,
                                   history: DataFrame | None = None) -> DataFrame:
    """The history-scope report for every day from ``first_day`` to ``last_day`` at once."""
    on_route = route_names_of_stops(route_stop, route_dim)
    in_range = facts.where(F.col("kdate").between(first_day, last_day))
    per_stop_day = in_range.groupBy("bkey", "kdate").agg(F.max("temperatur").alias("t"))
    route_max = per_stop_day.join(on_route, "bkey").groupBy(N, "kdate").agg(F.max("t").alias("max_temperature"))
    names = _name_at_history_match(route_max, [N, "kdate"], on_route, facts if history is None else history, stop_dim)
    return route_max.join(names, [N, "kdate"], "left").select(N, "kdate", "stop_name", "max_temperature")


def route_stop_temperatures(facts: DataFrame, stop_dim: DataFrame, route_stop: DataFrame, route_dim: DataFrame,
                            day: int) -> DataFrame:
    """Star join of one day's facts with stops, the route bridge and routes; all inner and exact."""
    day_facts = facts.where(F.col("kdate") == day).select("bkey", "ktime", "temperatur")
    return (
        day_facts.join(stop_dim.select("bkey", "buss_stopp_name"), "bkey")
        .join(route_stop.select("bkey", "routekey"), "bkey")
        .join(route_dim.select("routekey", N), "routekey")
        .select(N, "buss_stopp_name", "bkey", "routekey", "ktime", "temperatur")
    )


def route_daily_max(facts: DataFrame, route_stop: DataFrame, route_dim: DataFrame) -> DataFrame:
    """Per route name and day, the highest temperature and how many distinct facts lie on it.

    Facts are first reduced to one row per (bkey, day) with their maximum and count, so the
    fan-out to route names multiplies stop-days, not hourly facts. A stop is on each name at
    most once, so summing the per-stop counts counts every fact once per name.
    """
    on_route = route_names_of_stops(route_stop, route_dim)
    per_stop_day = facts.groupBy("bkey", "kdate").agg(
        F.max("temperatur").alias("t"), F.count(F.lit(1)).alias("n")
    )
    return (
        per_stop_day.join(on_route, "bkey")
        .groupBy(N, "kdate")
        .agg(F.max("t").alias("max_temperature"), F.sum("n").cast("bigint").alias("fact_count"))
    )


def route_temperature_spread(facts: DataFrame, route_stop: DataFrame, route_dim: DataFrame) -> DataFrame:
    """Per route name and day, how far apart its coldest and warmest stop were.

    Each stop with facts that day is represented by its daily maximum; ``spread`` is the
    warmest minus the coldest of those maxima over the stops on the name. A wide spread marks
    a route whose stops draw temperatures from stations in different weather. Facts are
    reduced per (stop, day) before the fan-out to route names.
    """
    on_route = route_names_of_stops(route_stop, route_dim)
    per_stop_day = facts.groupBy("bkey", "kdate").agg(F.max("temperatur").alias("t"))
    return (
        per_stop_day.join(on_route, "bkey")
        .groupBy(N, "kdate")
        .agg(F.count(F.lit(1)).alias("stops"), F.min("t").alias("coldest_stop_max"),
             F.max("t").alias("warmest_stop_max"))
        .withColumn("spread", F.col("warmest_stop_max") - F.col("coldest_stop_max"))
    )


def stop_daily_max_temperature(facts: DataFrame) -> DataFrame:
    """Per bkey and day, the highest temperature and the first hour it was reached."""
    best = facts.groupBy("bkey", "kdate").agg(F.max(F.struct("temperatur", (-F.col("ktime")).alias("neg"))).alias("m"))
    return best.select(
        "bkey", "kdate", F.col("m.temperatur").alias("max_temperature"), (-F.col("m.neg")).alias("first_hour")
    )


def fact_calendar_enrichment(facts: DataFrame, date_dim: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Every fact with its calendar date, weekday name, weekend flag, hour and part of day."""
    dates = date_dim.select(F.col("datek").alias("kdate"), "date_actual", "day_name", "weekend_indr")
    times = time_dim.select(F.col("timek").alias("ktime"), "military_hour", "time_period_abbrev")
    return (
        facts.join(F.broadcast(times), "ktime")
        .join(dates, "kdate")
        .select("skey", "bkey", "weatherskey", "temperatur", "date_actual", "day_name", "weekend_indr",
                "military_hour", "time_period_abbrev")
    )
