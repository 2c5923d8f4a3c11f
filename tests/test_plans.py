"""Physical plans: no Python row functions, nested pruning at the scan, and day pruning on facts."""

from __future__ import annotations

import uuid

from conftest import sf_path
from fjordcast.operators import observations
from fjordcast.operators.facts import fact_measures, hottest_hours
from fjordcast.operators.reports import stop_daily_max_temperature
from fjordcast.plans import report_jobs, weather_jobs
from fjordcast.plans.warehouse import Warehouse, inputs_from
from fjordcast.sources.landed import Landed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_functions(spark, data_dir):
    root = sf_path(data_dir, "sf0.001")
    for job in (report_jobs.route_max_temperature, report_jobs.route_daily_max, weather_jobs.sensor_disagreement):
        plan = _plan(job(spark, root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_readings_scan_reads_only_needed_fields(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    items = Landed(spark, sf_path(data_dir, "sf0.001")).obs_items
    plan = _plan(observations.hourly_readings(items))
    assert "ReadSchema: struct<response_id:bigint,item_pos:int,sourceId:string,referenceTime:string," \
           "observations:array<struct<elementId:string,value:double,unit:string,qualityCode:int>>>" in plan


def test_fact_day_filter_prunes_partitions(spark, data_dir, scratch):
    tag = uuid.uuid4().hex[:8]
    wh = Warehouse(spark, f"{scratch}/plan-{tag}", mart=f"pm_{tag}", staging=f"ps_{tag}")
    inputs = inputs_from(Landed(spark, sf_path(data_dir, "sf0.001")))
    wh.bootstrap(inputs)
    wh.backfill(inputs, 20250314, 20250316)
    day = wh.table("fact_temperature").where("kdate = 20250315")
    plan = _plan(day)
    assert "PartitionFilters: [isnotnull(kdate" in plan and "(kdate#" in plan and "= 20250315)" in plan
    assert {r.kdate for r in day.select("kdate").distinct().collect()} == {20250315}


def test_report_facts_equal_keyed_facts_without_key(spark, data_dir):
    from conftest import normalize
    from fjordcast.plans.derived import Derived

    d = Derived(spark, sf_path(data_dir, "sf0.01"))
    keyed = d.facts().drop("skey")
    values = d.fact_values()
    assert values.columns == keyed.columns
    assert normalize(values.collect()) == normalize(keyed.collect())


def test_daily_maxima_send_one_hour_of_a_day_to_the_stops(spark):
    readings = spark.createDataFrame(
        [("SN1", 20250301, 3, 1.0), ("SN1", 20250301, 5, 4.0), ("SN1", 20250301, 9, 4.0), ("SN2", 20250301, 1, 4.0)],
        "sourceid string, datek int, timek int, value double",
    )
    bridge = spark.createDataFrame([("a1", "SN1"), ("a1", "SN2"), ("b2", "SN1")], "bkey string, sourceid string")
    hottest = fact_measures(hottest_hours(readings), bridge)
    assert hottest.count() == 3
    whole = stop_daily_max_temperature(fact_measures(readings, bridge))
    assert sorted(stop_daily_max_temperature(hottest).collect()) == sorted(whole.collect())
