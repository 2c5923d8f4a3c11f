"""Report jobs over the hourly temperature facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fjordcast.operators import reports
from fjordcast.plans.derived import LAST_LOAD_DAY, PERIOD_START, REPORT_DAY, Derived
from fjordcast.plans.warehouse import Warehouse


def route_max_temperature(spark: SparkSession, root: str, day: int = REPORT_DAY) -> DataFrame:
    """Per route name, the day's highest temperature and a stop where it was measured on any day."""
    d = Derived(spark, root)
    return reports.route_max_temperature(d.hottest_facts(), d.stop_dim, d.route_stop, d.route_dim, day, "history",
                                         d.temperatures_met())


def stored_route_max_temperature(wh: Warehouse, day: int = REPORT_DAY, stop_scope: str = "history") -> DataFrame:
    """The route report over a loaded warehouse; the day's maximum reads only that day's partition."""
    return reports.route_max_temperature(wh.table("fact_temperature"), wh.table("dim_stop"),
                                         wh.table("bridge_route_stop"), wh.table("dim_route"), day, stop_scope)


def stored_route_daily_max(wh: Warehouse) -> DataFrame:
    """Highest temperature per route name and day over the facts a warehouse holds."""
    return reports.route_daily_max(wh.table("fact_temperature"), wh.table("bridge_route_stop"), wh.table("dim_route"))


def route_max_temperature_day_scope(spark: SparkSession, root: str, day: int = REPORT_DAY) -> DataFrame:
    """As the route report, but the named stop must have measured the maximum on that day."""
    d = Derived(spark, root)
    return reports.route_max_temperature(d.hottest_facts(), d.stop_dim, d.route_stop, d.route_dim, day, "day")


def route_max_temperature_all_days(spark: SparkSession, root: str, first_day: int = PERIOD_START,
                                   last_day: int = LAST_LOAD_DAY) -> DataFrame:
    """The route report for every day of the period in one pass."""
    d = Derived(spark, root)
    return reports.route_max_temperature_all_days(d.hottest_facts(), d.stop_dim, d.route_stop, d.route_dim, first_day,
                                                  last_day, d.temperatures_met())


def route_stop_temperatures(spark: SparkSession, root: str, day: int = REPORT_DAY) -> DataFrame:
    """Every temperature of the day with each route and stop it belongs to."""
    d = Derived(spark, root)
    return reports.route_stop_temperatures(d.fact_values(), d.stop_dim, d.route_stop, d.route_dim, day)


def route_daily_max(spark: SparkSession, root: str) -> DataFrame:
    """Highest temperature per route name and day over the whole fact history."""
    d = Derived(spark, root)
    return reports.route_daily_max(d.fact_values(), d.route_stop, d.route_dim)


def route_temperature_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per route name and day, the gap between its coldest and warmest stop's daily maximum."""
    d = Derived(spark, root)
    return reports.route_temperature_spread(d.fact_values(), d.route_stop, d.route_dim)


def stop_daily_max_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Highest temperature per stop key and day, with the first hour it occurred."""
    return reports.stop_daily_max_temperature(Derived(spark, root).hottest_facts())


def fact_calendar_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Every fact with its date and time dimension attributes."""
    from fjordcast.operators.calendars import date_dimension, time_dimension

    d = Derived(spark, root)
    return reports.fact_calendar_enrichment(d.facts(), date_dimension(spark), time_dimension(spark))


def approx_route_temperature_median(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median temperature per route name over all facts, exact fact count."""
    from fjordcast.operators.approx import approx_route_temperature_median as median

    d = Derived(spark, root)
    return median(d.fact_values(), d.route_stop, d.route_dim)


def stops_without_readings(spark: SparkSession, root: str, day: int = REPORT_DAY) -> DataFrame:
    """Why a stop got no temperature on a day: no key, no station, station not listed, or no reading."""
    from pyspark.sql import functions as F

    from fjordcast.operators.observations import enabled_station_ids

    d = Derived(spark, root)
    got = d.fact_values(day, day).select("bkey", F.col("weatherskey").alias("sourceid")).distinct().withColumn("_has", F.lit(1))
    listed = enabled_station_ids(d.landed.report_stations).select(F.col("station_id").alias("sourceid"), F.lit(1).alias("_listed"))
    rows = d.nearest.join(got, ["bkey", "sourceid"], "left").join(listed, "sourceid", "left")
    reason = (
        F.when(F.col("bkey").isNull(), "no_key")
        .when(F.col("sourceid").isNull(), "no_station")
        .when(F.col("_listed").isNull(), "not_listed")
        .otherwise("no_reading")
    )
    return rows.where(F.col("_has").isNull()).select("stop_id", reason.alias("reason"))


def daily_load_summary(spark: SparkSession, root: str, first_day: int = PERIOD_START,
                       last_day: int = LAST_LOAD_DAY) -> DataFrame:
    """Per day of the backfill: readings and stations staged, facts and stops written, rejects."""
    from pyspark.sql import functions as F

    from fjordcast.operators.observations import allow_listed, rejected_responses
    from fjordcast.plans.warehouse import day_keys, next_day

    d = Derived(spark, root)
    days = spark.createDataFrame([(x,) for x in day_keys(first_day, last_day)], "datek int")
    staged = allow_listed(d.readings(first_day, next_day(last_day)), d.landed.report_stations)
    read = staged.groupBy("datek").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("sourceid").alias("stations")
    )
    facts = d.fact_values(first_day, last_day).groupBy(F.col("kdate").alias("datek")).agg(
        F.count(F.lit(1)).alias("facts"), F.count_distinct("bkey").alias("stops")
    )
    rejects = (
        rejected_responses(d.landed.obs_responses)
        .join(d.landed.obs_responses.select("response_id", "referencetime"), "response_id")
        .select(F.replace(F.substring("referencetime", 1, 10), F.lit("-"), F.lit("")).try_cast("int").alias("datek"))
        .groupBy("datek")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )
    out = days.join(read, "datek", "left").join(facts, "datek", "left").join(rejects, "datek", "left")
    return out.select(
        "datek", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["readings", "stations", "facts", "stops", "rejected"]]
    )


def trip_temperature_profile(spark: SparkSession, root: str, day: int = REPORT_DAY) -> DataFrame:
    """The temperatures every scheduled trip meets at its calls on one day, and its coldest stop."""
    from fjordcast.operators.trips import latest_hour, trip_temperatures
    from fjordcast.plans.warehouse import next_day
    from fjordcast.plans.weather_jobs import allow_listed_readings

    d = Derived(spark, root)
    end = next_day(day)
    for _ in range(latest_hour(d.landed.feed_stop_times) // 24):
        end = next_day(end)
    readings = allow_listed_readings(spark, root, day, end)
    return trip_temperatures(d.landed.feed_trips, d.landed.feed_stop_times, d.nearest, readings, day)
