"""Hourly temperature facts: readings fanned out to every stop mapped to their station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjordcast.operators.numbering import with_global_rank

FACT_COLUMNS = ["skey", "bkey", "weatherskey", "ktime", "kdate", "temperatur"]
FACT_KEY = ["bkey", "weatherskey", "kdate", "ktime"]

# skey = hour slot * 2^38 + rank of the (bkey, station) pair. The slot counts hours from
# 2000-01-01 on the yyyymmdd scale, so it is below 2^25 for any date before 2100, and the
# pair rank leaves room for 2^38 stop-station pairs: the key stays inside a bigint.
PAIR_RANK_BITS = 38
DATE_KEY_ORIGIN = 20000000


def ranked_pairs(stop_station: DataFrame) -> DataFrame:
    """The stop-station bridge with ``pair_rank``, its position in (bkey, sourceid) order."""
    return with_global_rank(stop_station.select("bkey", "sourceid"), ["bkey", "sourceid"], "pair_rank")


def hour_slot(kdate: Column, ktime: Column) -> Column:
    """The number of an hour in surrogate keys."""
    return (kdate.cast("bigint") - F.lit(DATE_KEY_ORIGIN)) * F.lit(24) + ktime.cast("bigint")


def surrogate_key(kdate: Column, ktime: Column, pair_rank: Column) -> Column:
    """A bigint that is unique per (pair, date, hour) and the same on every load of that row."""
    return hour_slot(kdate, ktime) * F.lit(1 << PAIR_RANK_BITS) + pair_rank


def rank_of_key(skey: Column) -> Column:
    """The ``pair_rank`` in a surrogate key."""
    return skey.bitwiseAND(F.lit((1 << PAIR_RANK_BITS) - 1))


def fan_out(readings: DataFrame, pairs: DataFrame, broadcast_rows: int = 200_000, spread: int = 32) -> DataFrame:
    """Each reading once per bridge pair of its station.

    Up to ``broadcast_rows`` pairs, counted first, are sent to every task. More are joined by
    station and a share of the hours: a station's history is dealt to ``spread`` tasks and its
    pairs are repeated for each, so one station with most of the stops isn't one task's work.
    """
    readings = readings.select("sourceid", "datek", "timek", "value")
    if pairs.limit(broadcast_rows + 1).count() <= broadcast_rows:
        return readings.join(F.broadcast(pairs), "sourceid")
    share = F.pmod(F.hash("datek", "timek"), F.lit(spread))
    shares = F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))
    return readings.withColumn("_share", share).join(pairs.withColumn("_share", shares), ["sourceid", "_share"])


def by_hours(readings: DataFrame, shares: int = 8) -> DataFrame:
    """Deal readings to as many tasks as the session shuffles to, by day and a share of its hours.

    Readings are few and small beside their facts, so left as they lie, a few tasks would make all facts. A
    task has few days, and so writes few files.
    """
    tasks = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return readings.repartition(tasks, "datek", F.pmod("timek", F.lit(shares)))


def fact_rows(readings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each reading to every bridge pair of its station; the temperature is copied unchanged.

    Readings are unique per (station, date, hour) and pairs are distinct, so the result is
    unique on the fact key without a further aggregation.
    """
    joined = fan_out(by_hours(readings), pairs.select("bkey", "sourceid", "pair_rank"))
    return joined.select(
        surrogate_key(F.col("datek"), F.col("timek"), F.col("pair_rank")).alias("skey"),
        "bkey",
        F.col("sourceid").alias("weatherskey"),
        F.col("timek").alias("ktime"),
        F.col("datek").alias("kdate"),
        F.col("value").alias("temperatur"),
    )


def hottest_hours(readings: DataFrame) -> DataFrame:
    """Per station and day, the first of its hottest readings.

    All stops of a station have its readings, so the facts of these have the highest temperature of every stop and day.
    """
    best = readings.groupBy("sourceid", "datek").agg(F.max(F.struct("value", (-F.col("timek")).alias("neg"))).alias("m"))
    return best.select("sourceid", "datek", (-F.col("m.neg")).alias("timek"), F.col("m.value").alias("value"))


def fact_measures(readings: DataFrame, stop_station: DataFrame) -> DataFrame:
    """The fact rows without their surrogate key, for reports that never read it.

    The rows equal ``fact_rows`` minus ``skey``, but need no ranking of the bridge pairs,
    which costs a range partitioning and a round trip to the driver.
    """
    joined = fan_out(readings, stop_station.select("bkey", "sourceid"))
    return joined.select(
        "bkey",
        F.col("sourceid").alias("weatherskey"),
        F.col("timek").alias("ktime"),
        F.col("datek").alias("kdate"),
        F.col("value").alias("temperatur"),
    )
