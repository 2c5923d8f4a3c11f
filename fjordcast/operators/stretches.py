"""Stretches of time: unions of overlapping or touching ones, the gaps they leave, and what overlaps a gap.

Times are whole seconds since 1970, and every end is excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86400
#: Stretches are joined within spans of this many seconds first, so that a key's history shrinks before it meets.
SPAN = 30 * DAY


def joined(stretches: DataFrame, key: str, **measures: Column) -> DataFrame:
    """The longest unbroken stretches of each key (key, start, end), with further aggregates by name.

    The aggregates must give the same when applied to their own results, as a minimum or maximum does.
    """
    names = [key, "start", "end", *measures]
    for span in (F.floor(F.col("start") / SPAN), F.lit(0)):
        before = Window.partitionBy(key, "_span").orderBy("start", "end")
        reach = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
        marked = stretches.withColumn("_span", span).withColumn("_opens", (reach.isNull() | (F.col("start") > reach)).cast("int"))
        numbered = marked.withColumn("_n", F.sum("_opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
        merged = numbered.groupBy(key, "_span", "_n").agg(
            F.min("start").alias("start"), F.max("end").alias("end"), *[m.alias(name) for name, m in measures.items()]
        )
        stretches = merged.select(*names)
    return stretches


def gaps(stretches: DataFrame, keys: DataFrame, key: str, first: int, last: int) -> DataFrame:
    """What the stretches leave uncovered between ``first`` and ``last``, for every row of ``keys``."""
    inside = stretches.where((F.col("end") > first) & (F.col("start") < last) & (F.col("start") < F.col("end")))
    clipped = inside.select(key, F.greatest("start", F.lit(first)).alias("start"), F.least("end", F.lit(last)).alias("end"))
    # An empty stretch at each edge of the period turns the time before the first and after the last one into gaps.
    edges = keys.select(key, F.explode(F.array(F.lit(first), F.lit(last))).alias("start")).select(key, "start", F.col("start").alias("end"))
    covered = joined(clipped.join(keys, key, "left_semi").unionByName(edges), key)
    following = F.lead("start").over(Window.partitionBy(key).orderBy("start"))
    return covered.select(key, F.col("end").alias("start"), following.alias("end")).where("end > start")


def days_of(start: Column, end: Column) -> Column:
    """The days, counted from 1970, that a stretch touches."""
    return F.sequence(F.floor(start / DAY), F.floor((end - 1) / DAY))


def overlapping(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Every stretch of ``left`` with each of ``right`` that shares its key and some time, as structs ``l`` and ``r``.

    They meet day by day, and a pair counts on the first day that both touch.
    """
    l, r = (
        df.where("start < end").select(F.col(key).alias("_key"), F.struct(*df.columns).alias(name), F.explode(days_of(F.col("start"), F.col("end"))).alias("_day"))
        for df, name in ((left, "l"), (right, "r"))
    )
    both = l.join(r, ["_key", "_day"]).where((F.col("l.start") < F.col("r.end")) & (F.col("r.start") < F.col("l.end")))
    return both.where(F.col("_day") == F.floor(F.greatest("l.start", "r.start") / DAY)).select("l", "r")
