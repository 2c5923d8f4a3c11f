"""Jobs that build and change a stored warehouse. Each run works in a new folder of its own."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordcast.functions.keys import date_key_of, day_end_epoch
from fjordcast.operators import observations as obs
from fjordcast.operators.facts import FACT_COLUMNS, fact_rows
from fjordcast.operators.quality import late_reading_corrections
from fjordcast.plans.derived import LAST_LOAD_DAY, PERIOD_START, REPORT_DAY
from fjordcast.plans.warehouse import WAREHOUSE_TABLES, Inputs, Warehouse, inputs_from, next_day
from fjordcast.session import run_folder
from fjordcast.sources.bulk_text import export_tables
from fjordcast.sources.landed import Landed


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A warehouse in a new folder below the session's warehouse location, with its own namespaces."""
    tag = uuid.uuid4().hex[:10]
    return Warehouse(spark, run_folder(spark, label), mart=f"mart_{tag}", staging=f"staging_{tag}")


def built_warehouse(spark: SparkSession, root: str, label: str, first_day: int = PERIOD_START,
                    last_day: int = LAST_LOAD_DAY) -> tuple[Warehouse, Landed]:
    """A fully loaded warehouse: bootstrap, then a backfill of every day of the period."""
    ld = Landed(spark, root)
    wh = new_warehouse(spark, label)
    inputs = inputs_from(ld)
    wh.bootstrap(inputs)
    wh.backfill(inputs, first_day, last_day)
    return wh, ld


def warehouse_create(spark: SparkSession, root: str) -> DataFrame:
    """Create an empty warehouse and list its nine tables with their row counts."""
    wh = new_warehouse(spark, "create")
    wh.create()
    return wh.row_counts(WAREHOUSE_TABLES)


def warehouse_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    """Create the warehouse and load calendars, dimensions and both bridges from one read of the inputs."""
    wh = new_warehouse(spark, "bootstrap")
    return wh.bootstrap(inputs_from(Landed(spark, root)))


def daily_fact_load(spark: SparkSession, root: str, day: int = REPORT_DAY) -> DataFrame:
    """Bootstrap a warehouse, then stage and load one day; returns that day's fact rows."""
    wh = new_warehouse(spark, "daily")
    inputs = inputs_from(Landed(spark, root))
    wh.bootstrap(inputs)
    return wh.load_day(inputs, day).select(*FACT_COLUMNS)


def fact_history_backfill(spark: SparkSession, root: str, first_day: int = PERIOD_START,
                          last_day: int = LAST_LOAD_DAY) -> DataFrame:
    """Load every day of the period in order into a new warehouse and return the fact table."""
    wh, _ = built_warehouse(spark, root, "backfill", first_day, last_day)
    return wh.table("fact_temperature").select(*FACT_COLUMNS)


def fact_upsert_merge(spark: SparkSession, root: str, lag_hours: float = 30.0, first_day: int = PERIOD_START,
                      last_day: int = LAST_LOAD_DAY) -> DataFrame:
    """Backfill from on-time items only, then merge the late readings by the fact's natural key."""
    ld = Landed(spark, root)
    wh = new_warehouse(spark, "merge")
    inputs = inputs_from(ld)
    wh.bootstrap(inputs)
    on_time_items = ld.obs_items.join(ld.obs_responses.select("response_id", "fetched_at"), "response_id").where(
        F.unix_micros("fetched_at")
        < day_end_epoch(date_key_of("referenceTime")) * F.lit(1_000_000) + F.lit(int(lag_hours * 3600e6))
    ).select(*ld.obs_items.columns)
    wh.backfill(inputs_from_items(inputs, on_time_items), first_day, last_day)
    late = late_reading_corrections(ld.obs_items, ld.obs_responses, lag_hours)
    staged_full = wh.staged_readings(inputs, first_day, next_day(last_day))
    changed = staged_full.join(late.select("sourceid", "datek", "timek"), obs.READING_KEY, "left_semi")
    incoming = fact_rows(changed, wh.numbered_pairs())
    return wh.merge_facts(incoming).select(*FACT_COLUMNS)


def inputs_from_items(inputs: Inputs, items: DataFrame) -> Inputs:
    """The same inputs with other observation items."""
    return replace(inputs, obs_items=items)


def stop_cascade_reset(spark: SparkSession, root: str) -> DataFrame:
    """Empty the stop dimension and the tables referencing it in a fully loaded warehouse."""
    wh, _ = built_warehouse(spark, root, "reset")
    wh.reset("dim_stop", cascade=True)
    return wh.row_counts(WAREHOUSE_TABLES)


def warehouse_unique_check(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values of every declared primary and unique key of a fully loaded warehouse."""
    wh, _ = built_warehouse(spark, root, "unique")
    return wh.unique_violations()


def warehouse_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Dangling values of the six foreign keys of a fully loaded warehouse."""
    wh, _ = built_warehouse(spark, root, "refs")
    return wh.reference_violations()


def warehouse_column_check(spark: SparkSession, root: str) -> DataFrame:
    """Required values, text widths and integer castability over a fully loaded warehouse."""
    wh, ld = built_warehouse(spark, root, "columns")
    return wh.column_violations(ld.feed_stops, ld.feed_routes)


def mart_bulk_export(spark: SparkSession, root: str) -> DataFrame:
    """Export a fully loaded warehouse as text files for a relational database, checked by reading them back."""
    wh, _ = built_warehouse(spark, root, "export")
    return export_tables(spark, {table: wh.table(table) for table in WAREHOUSE_TABLES}, f"{wh.root}/export")
