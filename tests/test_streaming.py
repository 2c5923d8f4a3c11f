"""Observation streams that stop between two writes, restart, and see responses land again."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from conftest import normalize, sf_path
from fjordcast.operators import observations as obs
from fjordcast.operators.facts import FACT_COLUMNS, fact_rows
from fjordcast.operators.reports import route_daily_max
from fjordcast.plans.warehouse import Warehouse, inputs_from
from fjordcast.sources.landed import Landed
from fjordcast.streaming.observations import FactFanout, ObservationStream, StreamPlan, on_days


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return Landed(spark, sf_path(data_dir, "sf0.001"))


def _stream(spark, scratch, small, plan_for):
    tag = uuid.uuid4().hex[:8]
    wh = Warehouse(spark, f"{scratch}/wh-{tag}", mart=f"m_{tag}", staging=f"s_{tag}")
    wh.create()
    root = f"{scratch}/stream-{tag}"
    return ObservationStream(
        spark, f"{root}/landing", wh, f"{root}/checkpoint", small.obs_responses.schema, small.obs_items.schema, plan_for(wh)
    )


def _land(stream, small):
    small.obs_responses.coalesce(1).write.mode("append").parquet(f"{stream.landing}/responses")
    small.obs_items.coalesce(1).write.mode("append").parquet(f"{stream.landing}/items")


def _fail_once(monkeypatch, owner, method, table):
    """The first write to ``table`` raises, as if the job were stopped there."""
    write, failed = getattr(owner, method), []

    def stopping(name, *args, **kwargs):
        if name == table and not failed:
            failed.append(name)
            raise RuntimeError("stopped between two writes")
        return write(name, *args, **kwargs)

    monkeypatch.setattr(owner, method, stopping)


def test_restart_makes_up_for_facts_and_maxima(spark, scratch, small, monkeypatch):
    def plan(wh):
        wh.bootstrap(inputs_from(small))
        pairs = wh.numbered_pairs()
        return StreamPlan(facts=FactFanout(small.report_stations, pairs, wh.table("bridge_route_stop"), wh.table("dim_route")))

    stream = _stream(spark, scratch, small, plan)
    fan = stream.plan.facts
    _land(stream, small)
    _fail_once(monkeypatch, stream.wh, "write", "fact_temperature")
    _fail_once(monkeypatch, stream, "_replace_partitions", "route_daily_max")
    for _ in range(2):
        with pytest.raises(Exception, match="stopped between two writes"):
            stream.run_available()
    stream.run_available()
    first = obs.first_in_payload_order(obs.good_observations(small.obs_items), obs.READING_KEY, ["value", "unit"])
    facts = fact_rows(obs.allow_listed(first, small.report_stations), fan.pairs).select(*FACT_COLUMNS).cache()
    assert facts.count() > 0
    assert normalize(stream.facts().collect()) == normalize(facts.collect())
    maxima = route_daily_max(facts, fan.route_stop, fan.route_dim).select(*stream.route_daily_max().columns)
    assert normalize(stream.route_daily_max().collect()) == normalize(maxima.collect())


def test_late_observations_count_once(spark, scratch, small):
    stream = _stream(spark, scratch, small, lambda wh: StreamPlan(late_limit_hours=48.0))
    _land(stream, small)
    stream.run_available()
    _land(stream, small)
    stream.run_available()
    landed = {r["response_id"]: r["fetched"] for r in small.obs_responses.select("response_id", F.unix_seconds("fetched_at").alias("fetched")).collect()}
    hour = F.unix_seconds(F.to_timestamp(F.substring("referenceTime", 1, 13), "yyyy-MM-dd'T'HH"))
    seen = obs.good_observations(small.obs_items).withColumn("hour", hour).select(
        "sourceid", "datek", "response_id", "item_pos", "obs_pos", "hour"
    )
    late = {tuple(r)[:5] for r in seen.collect() if landed[r["response_id"]] > r["hour"] + 49 * 3600}
    expected = {}
    for station, day, *_ in late:
        expected[station, day] = expected.get((station, day), 0) + 1
    assert expected
    assert {(r[0], r[1]): r[2] for r in stream.late_counts().collect()} == expected


def test_facts_without_a_stop_end_the_batch(spark, scratch, small):
    """A stop-station pair whose stop isn't in the warehouse: its facts are refused and none is stored."""

    def plan(wh):
        wh.bootstrap(inputs_from(small))
        pairs = wh.numbered_pairs()
        lost = pairs.dropDuplicates(["sourceid"]).withColumns({"bkey": F.lit("no such stop"), "pair_rank": F.col("pair_rank") + 10**6})
        return StreamPlan(facts=FactFanout(small.report_stations, pairs.unionByName(lost)))

    stream = _stream(spark, scratch, small, plan)
    _land(stream, small)
    with pytest.raises(Exception, match="break keys or references.*no such stop"):
        stream.run_available()
    assert stream.readings().count() > 0
    assert stream.facts().count() == 0


def test_merges_read_only_the_days_of_a_batch(spark, scratch, small):
    stream = _stream(spark, scratch, small, lambda wh: StreamPlan())
    rows = [("SN1", 5, day, 1.0, "degC") for day in (20250301, 20250302, 20250303)]
    readings = spark.createDataFrame(rows, "sourceid string, timek int, datek int, value double, unit string")
    stream.wh.write("stg_reading", readings)
    known = on_days(stream.wh.table("stg_reading"), readings.where("datek = 20250302"), "datek")
    plan = known._jdf.queryExecution().executedPlan().toString()
    assert "20250302" in plan.split("PartitionFilters: ")[1].split("]")[0]
    assert len(known.inputFiles()) >= 1 and [r["datek"] for r in known.collect()] == [20250302]


def test_files_landed_side_by_side_form_one_batch(spark, scratch, small):
    """The file of a later response is the older one; the reading of the first response is kept all the same."""
    stream = _stream(spark, scratch, small, lambda wh: StreamPlan())
    good = small.obs_items.join(obs.good_observations(small.obs_items).select("response_id", "item_pos").limit(1),
                                ["response_id", "item_pos"], "left_semi").select(*small.obs_items.columns)
    value = obs.good_observations(good).first()["value"]
    # Made up for the test: a later response with another value for the same hour.
    other = F.transform("observations", lambda o: o.withField("value", o["value"] + 50))
    later = good.withColumns({"response_id": F.lit(10**9).cast("long"), "observations": other})
    small.obs_responses.coalesce(1).write.parquet(f"{stream.landing}/responses")
    for rows in (later, good):
        rows.coalesce(1).write.mode("append").parquet(f"{stream.landing}/items")
    stream.run_available()
    assert [r["value"] for r in stream.readings().collect()] == [value]


def test_batches_get_only_the_observation_fields_in_use(spark, scratch, small, monkeypatch):
    stream = _stream(spark, scratch, small, lambda wh: StreamPlan())
    _land(stream, small)
    batches = []
    merge = stream._merge_readings
    monkeypatch.setattr(stream, "_merge_readings", lambda good: batches.append(set(good.columns)) or merge(good))
    stream.run_available()
    assert batches and not any({"observations", "elementId", "qualityCode"} & columns for columns in batches)
    assert normalize(stream.readings().collect()) == normalize(obs.hourly_readings(small.obs_items).collect())
