"""The gap model predicts held-out readings better than each station's own mean."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from conftest import sf_path
from fjordcast.operators.gap_model import fill_gaps, fit_gap_model, predict
from fjordcast.plans.derived import Derived


def test_held_out_readings(spark, data_dir):
    d = Derived(spark, sf_path(data_dir, "sf0.01"))
    readings = d.readings().withColumn("fold", F.pmod(F.xxhash64("sourceid", "datek", "timek"), F.lit(10)))
    train, test = readings.where("fold <> 0"), readings.where("fold = 0")
    model = fit_gap_model(train, d.station_dim)
    pred = predict(model, test).join(test.select("sourceid", "datek", "timek", F.col("value").alias("y")),
                                     ["sourceid", "datek", "timek"])
    means = train.groupBy("sourceid").agg(F.avg("value").alias("m"))
    scored = pred.join(means, "sourceid").agg(
        F.sqrt(F.avg((F.col("value") - F.col("y")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.col("m") - F.col("y")) ** 2)).alias("station_mean"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert scored.n > 100
    assert scored.model < 0.8 * scored.station_mean


def test_fill_covers_only_missing_hours(spark, data_dir):
    d = Derived(spark, sf_path(data_dir, "sf0.001"))
    filled = fill_gaps(d.readings(), d.station_dim, [20250310, 20250311])
    assert filled.join(d.readings(), ["sourceid", "datek", "timek"], "left_semi").count() == 0
    rows = filled.collect()
    assert rows and all(not math.isnan(r.value) for r in rows)
    assert filled.select("sourceid", "datek", "timek").distinct().count() == len(rows)
