"""Warehouse invariants: idempotent creation and loads, untouched other days, resume, merge, reset."""

from __future__ import annotations

import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from conftest import normalize, sf_path
from fjordcast.operators.facts import FACT_COLUMNS, fact_rows, fan_out
from fjordcast.plans import feed_jobs, report_jobs, weather_jobs
from fjordcast.plans.derived import Derived
from fjordcast.plans.warehouse import WAREHOUSE_TABLES, LoadRejected, Warehouse, inputs_from
from fjordcast.sources.landed import Landed


def _warehouse(spark, scratch):
    tag = uuid.uuid4().hex[:8]
    return Warehouse(spark, f"{scratch}/wh-{tag}", mart=f"m_{tag}", staging=f"s_{tag}")


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return Landed(spark, sf_path(data_dir, "sf0.001"))


def _counts(wh):
    return dict(tuple(r) for r in wh.row_counts(WAREHOUSE_TABLES).collect())


def _facts(wh):
    return normalize(wh.table("fact_temperature").select(*FACT_COLUMNS).collect())


def test_create_and_bootstrap_are_repeatable(spark, scratch, small):
    wh = _warehouse(spark, scratch)
    wh.create()
    wh.create()
    first = dict(tuple(r) for r in wh.bootstrap(inputs_from(small)).collect())
    again = dict(tuple(r) for r in wh.bootstrap(inputs_from(small)).collect())
    assert first == again
    assert first["dim_time"] == 25 and first["dim_date"] == 29220
    assert _counts(wh)["fact_temperature"] == 0


def test_daily_load_replaces_only_its_day(spark, scratch, small):
    wh = _warehouse(spark, scratch)
    inputs = inputs_from(small)
    wh.bootstrap(inputs)
    day1 = normalize(wh.load_day(inputs, 20250315).collect())
    assert day1
    wh.load_day(inputs, 20250316)
    before = _facts(wh)
    assert normalize(wh.load_day(inputs, 20250315).collect()) == day1
    assert _facts(wh) == before
    assert {r.kdate for r in wh.table("fact_temperature").select("kdate").distinct().collect()} == {20250315, 20250316}
    staged = wh.table("stg_reading").select("datek").distinct().collect()
    assert [r.datek for r in staged] == [20250315]


def test_a_reloaded_day_without_readings_is_emptied(spark, scratch, small):
    wh = _warehouse(spark, scratch)
    inputs = inputs_from(small)
    wh.bootstrap(inputs)
    assert wh.load_day(inputs, 20250315).count() > 0
    other = normalize(wh.load_day(inputs, 20250316).collect())
    disabled = replace(inputs, report_stations=inputs.report_stations.withColumn("enabled", F.lit(False)))
    assert wh.load_day(disabled, 20250315).count() == 0
    assert _facts(wh) == other


def test_backfill_resumes_to_the_same_table(spark, scratch, small):
    inputs = inputs_from(small)
    full = _warehouse(spark, scratch)
    full.bootstrap(inputs)
    full.backfill(inputs, 20250301, 20250310, days_per_write=3)
    stopped = _warehouse(spark, scratch)
    stopped.bootstrap(inputs)
    stopped.backfill(inputs, 20250301, 20250310, days_per_write=3, stop_after=2)
    assert stopped.loaded_days() == set(range(20250301, 20250307))
    stopped.backfill(inputs, 20250301, 20250310, days_per_write=3)
    assert _facts(stopped) == _facts(full)
    assert sorted(r.datek for r in stopped.spark.table(stopped.qualified("load_log")).collect()) == list(
        range(20250301, 20250311))
    skeys = full.table("fact_temperature").select("skey")
    assert skeys.count() == skeys.distinct().count()


def test_merge_updates_inserts_and_is_idempotent(spark, scratch, small):
    inputs = inputs_from(small)
    wh = _warehouse(spark, scratch)
    wh.bootstrap(inputs)
    wh.backfill(inputs, 20250301, 20250303)
    before = wh.table("fact_temperature").collect()
    changed = spark.createDataFrame([before[0]]).withColumn("temperatur", F.col("temperatur") + 1)
    pairs = wh.numbered_pairs()
    extra = fact_rows(wh.staged_readings(inputs, 20250304, 20250305), pairs)
    incoming = changed.select(*FACT_COLUMNS).unionByName(extra.select(*FACT_COLUMNS))
    after = normalize(wh.merge_facts(incoming).collect())
    assert normalize(wh.merge_facts(incoming).collect()) == after
    old = {(r.bkey, r.weatherskey, r.kdate, r.ktime): (r.skey, r.temperatur) for r in before}
    new = {(r[1], r[2], r[4], r[3]): (r[0], r[5]) for r in after}
    k0 = (before[0].bkey, before[0].weatherskey, before[0].kdate, before[0].ktime)
    assert new[k0] == (old[k0][0], old[k0][1] + 1)
    assert all(new[k] == v for k, v in old.items() if k != k0)
    assert len(new) == len(old) + extra.count()


def test_merge_leaves_facts_of_other_hours_alone(spark, scratch, small, monkeypatch):
    inputs = inputs_from(small)
    wh = _warehouse(spark, scratch)
    wh.bootstrap(inputs)
    wh.backfill(inputs, 20250301, 20250301)
    before = {tuple(r) for r in wh.table("fact_temperature").collect()}
    one = wh.table("fact_temperature").limit(1).withColumn("temperatur", F.col("temperatur") + 1)
    one = spark.createDataFrame(one.collect(), one.schema)
    checked, check = [], Warehouse._checked_facts

    def counted(self, facts):
        rows = check(self, facts)
        checked.append(rows.count())
        return rows

    monkeypatch.setattr(Warehouse, "_checked_facts", counted)
    after = {tuple(r) for r in wh.merge_facts(one).collect()}
    assert len(after) == len(before) and len(after - before) == 1
    hour = one.first()
    assert checked == [sum(r[2] == hour.weatherskey and r[3] == hour.ktime for r in before)] and checked[0] < len(before)
    # A new fact with the key of one that stays.
    other = next(r for r in before if r[3] != hour.ktime)
    taken = one.withColumns({"skey": F.lit(other[0]), "bkey": F.lit(next(r[0] for r in wh.table("dim_stop").select("bkey").distinct().collect()
                                                                         if r[0] is not None and r[0] != hour.bkey and (r[0], hour.weatherskey) not in {x[1:3] for x in before}))})
    with pytest.raises(LoadRejected):
        wh.merge_facts(taken)
    assert {tuple(r) for r in wh.table("fact_temperature").collect()} == after


def test_cascade_reset_and_measure_column(spark, scratch, small):
    inputs = inputs_from(small)
    wh = _warehouse(spark, scratch)
    wh.bootstrap(inputs)
    wh.backfill(inputs, 20250301, 20250302)
    before = _counts(wh)
    emptied = wh.reset("dim_stop", cascade=True)
    assert sorted(emptied) == ["bridge_route_stop", "dim_stop", "fact_temperature"]
    after = _counts(wh)
    assert all(after[t] == (0 if t in emptied else before[t]) for t in WAREHOUSE_TABLES)
    assert wh.table("dim_stop").columns == ["bkey", "buss_stopp_id", "buss_stopp_name", "latitude", "longitude"]
    assert wh.add_measure_column() is False


def test_loaded_facts_equal_transform(spark, data_dir, scratch):
    landed = Landed(spark, sf_path(data_dir, "sf0.001"))
    wh = _warehouse(spark, scratch)
    inputs = inputs_from(landed)
    wh.bootstrap(inputs)
    wh.backfill(inputs, 20250301, 20250330)
    assert _facts(wh) == normalize(Derived(spark, landed.root).facts().select(*FACT_COLUMNS).collect())
    assert wh.unique_violations().where("table_name = 'fact_temperature'").count() == 0


def test_fact_keys_stay_when_a_stop_joins_the_feed(spark, scratch, small):
    inputs = inputs_from(small)
    wh = _warehouse(spark, scratch)
    wh.bootstrap(inputs)
    before = {tuple(r) for r in wh.load_day(inputs, 20250315).collect()}
    served = wh.table("fact_temperature").select("weatherskey").first().weatherskey
    station = wh.table("dim_station").where(F.col("weatherskey") == served).first()
    # A made-up stop whose key sorts before all others, at the place of a station that reports.
    joined = inputs.feed_stops.limit(1).withColumns({
        "stop_id": F.lit("NET:Quay:999999999"), "stop_name": F.lit(" 0 first"),
        "stop_lat": F.lit(station.latitude), "stop_lon": F.lit(station.longitude)})
    grown = replace(inputs, feed_stops=inputs.feed_stops.unionByName(joined))
    wh.bootstrap(grown)
    incoming = fact_rows(wh.staged_readings(grown, 20250315, 20250316), wh.numbered_pairs())
    after = {tuple(r) for r in wh.merge_facts(incoming).collect()}
    assert before < after
    assert len({r[0] for r in after}) == len(after)


def test_reports_read_the_stored_day(spark, scratch, small):
    inputs = inputs_from(small)
    wh = _warehouse(spark, scratch)
    wh.bootstrap(inputs)
    wh.backfill(inputs, 20250301, 20250330)
    report = report_jobs.stored_route_max_temperature(wh, 20250315)
    plan = report._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(kdate" in plan and "= 20250315)" in plan
    rows = [tuple(r) for r in report.collect()]
    assert len(rows) > 1
    assert rows == sorted(rows, key=lambda r: (-r[2], r[0]))
    assert normalize(rows) == normalize(report_jobs.route_max_temperature(spark, small.root, 20250315).collect())
    assert normalize(report_jobs.stored_route_daily_max(wh).collect()) == normalize(
        report_jobs.route_daily_max(spark, small.root).collect())


def test_a_busy_station_is_spread_without_changing_rows(spark):
    readings = spark.range(200).select(
        F.when(F.col("id") < 150, "busy").otherwise("quiet").alias("sourceid"),
        (F.lit(20250301) + F.col("id") % 25).cast("int").alias("datek"), (F.col("id") % 24).cast("int").alias("timek"),
        F.col("id").cast("double").alias("value"))
    pairs = spark.createDataFrame([("a", "busy"), ("b", "busy"), ("c", "quiet"), ("d", "silent")], "bkey string, sourceid string")
    columns = ["bkey", "sourceid", "datek", "timek", "value"]
    sent = normalize(fan_out(readings, pairs).select(*columns).collect())
    assert len(sent) == 2 * 150 + 50
    assert normalize(fan_out(readings, pairs, broadcast_rows=0).select(*columns).collect()) == sent


def test_single_tables_and_rejects_are_stored(spark, small):
    d = Derived(spark, small.root)
    for job, rows in [(feed_jobs.station_dimension, d.station_dim), (feed_jobs.stop_dimension, d.stop_dim),
                      (feed_jobs.route_dimension, d.route_dim), (feed_jobs.route_stop_bridge, d.route_stop),
                      (feed_jobs.stop_station_bridge, d.stop_station)]:
        stored = job(spark, small.root)
        assert stored.columns == rows.columns
        assert stored.inputFiles()
        assert normalize(stored.collect()) == normalize(rows.collect())
    rejects = weather_jobs.rejected_responses(spark, small.root)
    failed = small.obs_responses.where("status_code <> 200 or error is not null")
    assert rejects.count() == failed.count() > 0


def _older(inputs):
    """The same inputs with a feed that lacks some stops, names others differently and places some elsewhere."""
    stop = F.col("stop_id")
    return replace(inputs, feed_stops=inputs.feed_stops.where(~stop.endswith("3")).withColumns({
        "stop_name": F.when(stop.endswith("7"), F.concat("stop_name", F.lit(" old"))).otherwise(F.col("stop_name")),
        "stop_lat": F.when(stop.endswith("5"), F.col("stop_lat") + 0.5).otherwise(F.col("stop_lat")),
    }))


def test_a_new_feed_changes_only_the_facts_of_changed_pairs(spark, scratch, small, monkeypatch):
    wh = _warehouse(spark, scratch)
    inputs = inputs_from(small)
    wh.bootstrap(_older(inputs))
    wh.backfill(_older(inputs), 20250314, 20250317)
    key = ["bkey", "weatherskey", "kdate", "ktime"]
    before = {tuple(r[k] for k in key): r["skey"] for r in wh.table("fact_temperature").collect()}
    calendars = normalize(wh.table("dim_station").collect())

    # The run stops after half of the days; the next one makes up for it.
    exchange, calls = Warehouse._exchange_pairs, []

    def stopping(self, *args):
        if calls:
            raise InterruptedError
        calls.append(1)
        exchange(self, *args)

    monkeypatch.setattr(Warehouse, "_exchange_pairs", stopping)
    with pytest.raises(InterruptedError):
        wh.refresh_feed(inputs, days_per_write=2)
    monkeypatch.setattr(Warehouse, "_exchange_pairs", exchange)
    after = wh.refresh_feed(inputs, days_per_write=2).collect()

    fresh = _warehouse(spark, scratch)
    fresh.bootstrap(inputs)
    fresh.backfill(inputs, 20250314, 20250317)
    plain = [*key, "temperatur"]
    assert normalize([[r[c] for c in plain] for r in after]) == normalize(fresh.table("fact_temperature").select(*plain).collect())
    assert len({r["skey"] for r in after}) == len(after)
    kept = {tuple(r[k] for k in key): r["skey"] for r in after if not r["added"]}
    assert kept and kept.items() <= before.items() and len(kept) < len(after)
    assert not {tuple(r[k] for k in key) for r in after if r["added"]} & set(before)
    assert normalize(wh.table("dim_station").collect()) == calendars
    stored = _facts(wh)
    assert wh.refresh_feed(inputs).where("added").count() == 0 and _facts(wh) == stored


def test_loads_check_readings_and_pairs_instead_of_all_facts(spark, scratch, small, monkeypatch):
    wh = _warehouse(spark, scratch)
    inputs = inputs_from(small)
    wh.bootstrap(inputs)
    looked, check = [], Warehouse.refuse_violations
    monkeypatch.setattr(Warehouse, "refuse_violations", lambda self, facts: looked.append(1) or check(self, facts))
    assert wh.load_day(inputs, 20250315).count() > 0 and not looked
    readings, pairs = wh.table("stg_reading"), wh.numbered_pairs()
    with pytest.raises(LoadRejected, match="fact_temperature"):
        wh.refuse_unfit(readings.unionByName(readings), pairs)
    with pytest.raises(LoadRejected, match="bkey no such stop"):
        wh.refuse_unfit(readings, pairs.withColumn("bkey", F.concat(F.lit("no such stop"), "pair_rank")))


def test_facts_are_made_by_as_many_tasks_as_a_shuffle_has(spark):
    readings = spark.createDataFrame(
        [("SN1", 20250301 + d, h, 1.5) for d in range(20) for h in range(24)], "sourceid string, datek int, timek int, value double"
    ).coalesce(1)
    pairs = spark.createDataFrame([("a1", "SN1", 0), ("b2", "SN1", 1)], "bkey string, sourceid string, pair_rank bigint")
    facts = fact_rows(readings, pairs)
    assert facts.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert facts.count() == 2 * 20 * 24
