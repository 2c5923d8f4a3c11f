"""Tables that are written once and read on."""

from pyspark.sql import functions as F

from fjordcast.llm.stored import stored


def test_large_rows_are_spread_over_files(spark):
    rows = spark.range(0, 10, 1, 1).withColumn("body", F.repeat(F.lit("x"), 1000))
    kept = stored(rows, "large-rows", rows_per_file=4)
    per_file = kept.groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in per_file) == [2, 4, 4]
    assert len(stored(rows, "small-rows").inputFiles()) == 1
