"""The warehouse: nine Parquet tables in two namespaces, and the loads that fill them.

Tables are external catalog tables (``CREATE TABLE ... USING parquet LOCATION``) below one
root folder, so they survive the session and any engine can read the files. The fact
table is partitioned by ``kdate``: a daily load replaces exactly one partition, and the
report's day filter prunes the rest. Every write selects columns by name in the table's
own order, because ``insertInto`` is positional.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordcast.operators import checks
from fjordcast.operators import observations as obs
from fjordcast.operators.calendars import DATE_COLUMNS, date_dimension, time_dimension
from fjordcast.operators.facts import FACT_COLUMNS, FACT_KEY, fact_rows, hour_slot, ranked_pairs
from fjordcast.operators.spatial import nearest_station, stop_station_bridge
from fjordcast.operators.stations import station_dimension
from fjordcast.operators.transit import route_dimension, route_stop_bridge, stop_dimension
from fjordcast.session import materialize, reuse

log = logging.getLogger(__name__)

MART_TABLES = [
    "dim_time", "dim_date", "dim_route", "dim_stop", "dim_station",
    "bridge_route_stop", "bridge_stop_station", "fact_temperature",
]
STAGING_TABLES = ["stg_reading"]
WAREHOUSE_TABLES = MART_TABLES[:7] + ["stg_reading", "fact_temperature"]

TABLE_SCHEMAS = {
    "dim_time": "timek int, time string, hour smallint, military_hour smallint, minute int, second int, "
    "minute_of_day int, second_of_day int, quarter_hour string, am_pm string, day_night string, "
    "day_night_abbrev string, time_period string, time_period_abbrev string",
    "dim_date": "datek int, date_actual date, epoch bigint, day_suffix string, day_name string, day_of_week int, "
    "day_of_month int, day_of_quarter int, day_of_year int, week_of_month int, week_of_year int, "
    "week_of_year_iso string, month_actual int, month_name string, month_name_abbreviated string, "
    "quarter_actual int, quarter_name string, year_actual int, first_day_of_week date, last_day_of_week date, "
    "first_day_of_month date, last_day_of_month date, first_day_of_quarter date, last_day_of_quarter date, "
    "first_day_of_year date, last_day_of_year date, mmyyyy string, mmddyyyy string, weekend_indr boolean",
    "dim_route": "routekey int, route_long_name string, route_short_name string, type string",
    "dim_stop": "bkey string, buss_stopp_id int, buss_stopp_name string, latitude double, longitude double",
    "dim_station": "weatherskey string, name string, latitude double, longitude double",
    "bridge_route_stop": "bkey string, routekey int",
    "bridge_stop_station": "bkey string, sourceid string",
    "stg_reading": "sourceid string, timek int, datek int, value double, unit string",
    "fact_temperature": "skey bigint, bkey string, weatherskey string, ktime int, kdate int, temperatur double",
}
PARTITION_COLUMNS = {"fact_temperature": "kdate", "stg_reading": "datek"}
# What loads keep for themselves, beside the staging table.
SUPPORT_SCHEMAS = {
    "load_log": "datek int, loaded_at timestamp",
    "pair_number": "bkey string, sourceid string, pair_rank bigint",
    "rejected_response": "response_id bigint, requested_sources string, status_code int, message string, reason string",
}

# Declared keys, in the order they are checked.
UNIQUE_KEYS = [
    ("dim_time", ["timek"]),
    ("dim_date", ["datek"]),
    ("dim_route", ["routekey"]),
    ("dim_stop", ["bkey"]),
    ("dim_station", ["weatherskey"]),
    ("fact_temperature", ["skey"]),
    ("bridge_route_stop", ["bkey", "routekey"]),
    ("fact_temperature", ["bkey", "weatherskey", "ktime", "kdate"]),
]
FOREIGN_KEYS = [
    ("bridge_route_stop", "bkey", "dim_stop", "bkey"),
    ("bridge_route_stop", "routekey", "dim_route", "routekey"),
    ("fact_temperature", "bkey", "dim_stop", "bkey"),
    ("fact_temperature", "weatherskey", "dim_station", "weatherskey"),
    ("fact_temperature", "ktime", "dim_time", "timek"),
    ("fact_temperature", "kdate", "dim_date", "datek"),
]
NOT_NULL = {
    "dim_date": DATE_COLUMNS,
    "dim_time": ["timek"],
    "dim_route": ["routekey"],
    "dim_stop": ["bkey"],
    "dim_station": ["weatherskey"],
    "fact_temperature": ["skey"],
}
DATE_WIDTHS = {
    "day_suffix": 4, "day_name": 9, "month_name": 9, "quarter_name": 9, "week_of_year_iso": 10,
    "month_name_abbreviated": 3, "mmyyyy": 6, "mmddyyyy": 10,
}


class LoadRejected(RuntimeError):
    """A load found key or reference violations and wrote nothing."""


@dataclass
class Inputs:
    """Raw inputs of one snapshot: station list, allow-list, observations and the transit feed."""

    weather_stations: DataFrame
    report_stations: DataFrame
    obs_responses: DataFrame
    obs_items: DataFrame
    feed_stops: DataFrame
    feed_routes: DataFrame
    feed_trips: DataFrame
    feed_stop_times: DataFrame


def day_keys(first: int, last: int) -> list[int]:
    """Every yyyymmdd from ``first`` to ``last``, both included."""
    d = date(first // 10000, first // 100 % 100, first % 100)
    end = date(last // 10000, last // 100 % 100, last % 100)
    out = []
    while d <= end:
        out.append(int(d.strftime("%Y%m%d")))
        d += timedelta(days=1)
    return out


def next_day(day: int) -> int:
    d = date(day // 10000, day // 100 % 100, day % 100) + timedelta(days=1)
    return int(d.strftime("%Y%m%d"))


class Warehouse:
    """A star schema of stops, routes, stations and hourly temperatures below ``root``."""

    def __init__(self, spark: SparkSession, root: str, mart: str = "mart", staging: str = "staging"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.mart = mart
        self.staging = staging

    # -- catalog -------------------------------------------------------------------------
    def namespace(self, table: str) -> str:
        return self.staging if table in STAGING_TABLES or table in SUPPORT_SCHEMAS else self.mart

    def qualified(self, table: str) -> str:
        return f"{self.namespace(table)}.{table}"

    def location(self, table: str) -> str:
        return f"{self.root}/{self.namespace(table)}/{table}"

    def _mkdirs(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)

    def _create_table(self, table: str) -> None:
        schema = TABLE_SCHEMAS.get(table) or SUPPORT_SCHEMAS[table]
        part = PARTITION_COLUMNS.get(table)
        self._mkdirs(self.location(table))
        partition_sql = f" PARTITIONED BY ({part})" if part else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({schema}) USING parquet"
            f"{partition_sql} LOCATION '{self.location(table)}'"
        )

    def create(self, tables: Iterable[str] = (*WAREHOUSE_TABLES, *SUPPORT_SCHEMAS)) -> None:
        """Create both namespaces and the tables when absent; existing data is left alone."""
        for ns in (self.mart, self.staging):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION '{self.root}/{ns}'")
        for table in tables:
            self._create_table(table)

    def columns(self, table: str) -> list[str]:
        """The table's columns in declared order (partition columns included)."""
        stored = set(self.spark.table(self.qualified(table)).columns)
        declared = [c.split()[0] for c in (TABLE_SCHEMAS.get(table) or SUPPORT_SCHEMAS[table]).split(", ")]
        return [c for c in declared if c in stored] + [c for c in self.spark.table(self.qualified(table)).columns
                                                       if c not in declared]

    def table(self, table: str) -> DataFrame:
        """The stored table in declared column order, listing its files afresh.

        Streams write from their own micro-batch sessions, so a cached file listing could
        miss their files; refreshing first keeps every read current.
        """
        self.spark.catalog.refreshTable(self.qualified(table))
        return self.spark.table(self.qualified(table)).select(*self.columns(table))

    def row_counts(self, tables: Iterable[str] = WAREHOUSE_TABLES) -> DataFrame:
        """(table_name, row_count) for each table, as one lazy query."""
        parts = [
            self.spark.table(self.qualified(t)).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(t).alias("table_name"), "row_count"
            )
            for t in tables
        ]
        return _union(parts, "table_name string, row_count bigint", self.spark)

    # -- writes --------------------------------------------------------------------------
    @contextmanager
    def _partition_mode(self, mode: str):
        """Write with this overwrite mode, and with a file open for each day of a task instead of sorting its rows by day."""
        new = {"spark.sql.sources.partitionOverwriteMode": mode, "spark.sql.maxConcurrentOutputFileWriters": "32"}
        old = {key: self.spark.conf.get(key) for key in new}
        try:
            for key, value in new.items():
                self.spark.conf.set(key, value)
            yield
        finally:
            for key, value in old.items():
                self.spark.conf.set(key, value)

    def write(self, table: str, df: DataFrame, mode: str = "overwrite") -> None:
        """Replace (or append to) a whole table, matching columns by name."""
        target = self.spark.table(self.qualified(table)).columns
        with self._partition_mode("static"):
            df.select(*target).write.insertInto(self.qualified(table), overwrite=(mode == "overwrite"))

    def write_partitions(self, table: str, df: DataFrame) -> None:
        """Replace only the partitions present in ``df``; other partitions stay as they were."""
        target = self.spark.table(self.qualified(table)).columns
        with self._partition_mode("dynamic"):
            df.select(*target).write.insertInto(self.qualified(table), overwrite=True)

    def clear_days(self, table: str, days: list[int]) -> None:
        """Empty the partitions of these days."""
        name = self.qualified(table)
        fields = [f for f in self.spark.table(name).schema if f.name != "kdate"]
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
        for day in days:
            self.spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (kdate = {int(day)}) SELECT {nothing} WHERE false")

    def replace_days(self, facts: DataFrame, days: list[int]) -> None:
        """Write the facts of these days; a day that has none any more is emptied."""
        self.write_partitions("fact_temperature", facts)
        filled = {r["kdate"] for r in facts.select("kdate").distinct().collect()}
        self.clear_days("fact_temperature", [d for d in days if d not in filled])

    def reset(self, table: str, cascade: bool = True) -> list[str]:
        """Empty ``table`` and, with ``cascade``, every table whose foreign keys lead to it."""
        emptied = [table]
        if cascade:
            frontier = [table]
            while frontier:
                parent = frontier.pop()
                for child, _, par, _ in FOREIGN_KEYS:
                    if par == parent and child not in emptied:
                        emptied.append(child)
                        frontier.append(child)
        for t in emptied:
            self.write(t, self.spark.createDataFrame([], self.spark.table(self.qualified(t)).schema))
        return emptied

    def add_column(self, table: str, column: str, data_type: str) -> bool:
        """Add a column in place when missing; stored rows read it as null. True if added."""
        if column in self.spark.table(self.qualified(table)).columns:
            return False
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} ADD COLUMNS ({column} {data_type})")
        return True

    def add_measure_column(self) -> bool:
        """Give a fact table stored without its measure the ``temperatur`` double column."""
        return self.add_column("fact_temperature", "temperatur", "double")

    def describe(self, table: str) -> DataFrame:
        """(ordinal, column_name, data_type) of the table in declared column order."""
        schema = self.table(table).schema
        rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
        return self.spark.createDataFrame(rows, "ordinal int, column_name string, data_type string")

    # -- checks --------------------------------------------------------------------------
    def unique_violations(self, overrides: dict[str, DataFrame] | None = None) -> DataFrame:
        """Repeated keys of the stored tables, or of the ``overrides`` that are about to replace them.

        Of stored tables, keys of several columns are only compared where their hashes repeat.
        """
        overrides = overrides or {}

        def rows_of(table: str, key: list[str]) -> DataFrame:
            if table in overrides:
                return overrides[table]
            return checks.rows_alike(self.table(table), key) if len(key) > 1 else self.table(table)

        parts = [
            checks.check_unique(rows_of(t, key), t, key)
            for t, key in UNIQUE_KEYS
            if t in overrides or not overrides
        ]
        return _union(parts, "table_name string, key_columns string, key_value string, row_count bigint", self.spark)

    def reference_violations(self, overrides: dict[str, DataFrame] | None = None) -> DataFrame:
        """Dangling values of the stored tables, or of the ``overrides`` that are about to replace them."""
        overrides = overrides or {}

        def rows_of(table: str) -> DataFrame:
            return overrides[table] if table in overrides else self.table(table)

        parts = [
            checks.check_references(rows_of(child), child, col, rows_of(parent), pcol)
            for child, col, parent, pcol in FOREIGN_KEYS
            if child in overrides or not overrides
        ]
        return _union(parts, "child_table string, child_column string, value string, row_count bigint", self.spark)

    def column_violations(self, feed_stops: DataFrame, feed_routes: DataFrame) -> DataFrame:
        from fjordcast.functions.keys import stripped_id

        parts = []
        for t, cols in NOT_NULL.items():
            rules = checks.not_null_rules(cols)
            if t == "dim_date":
                rules += checks.width_rules(DATE_WIDTHS)
            parts.append(checks.count_violations(self.table(t), t, rules))
        # An integer key is broken where the source id has a stripped id but no int came of it.
        stops = feed_stops.select(stripped_id("stop_id").alias("s"))
        parts.append(
            checks.count_violations(
                stops, "dim_stop", [("buss_stopp_id", "integer", F.col("s").isNotNull() & _not_int("s"))]
            )
        )
        routes = feed_routes.select(stripped_id("route_id").alias("s"))
        parts.append(
            checks.count_violations(
                routes, "dim_route", [("routekey", "integer", F.col("s").isNotNull() & _not_int("s"))]
            )
        )
        return _union(parts, "table_name string, column_name string, rule string, row_count bigint", self.spark)

    # -- loads ---------------------------------------------------------------------------
    def bootstrap(self, inputs: Inputs) -> DataFrame:
        """Create the warehouse and (re)write calendars, dimensions and both bridges.

        The station list and the stops, each used by several tables, are cached for the run
        so every input is scanned once. Key and reference violations are logged before the
        write and don't stop it.
        Returns (table_name, row_count) for the seven tables written.
        """
        self.create()
        stations = inputs.weather_stations.persist()
        stops = inputs.feed_stops.persist()
        try:
            station_dim = station_dimension(stations)
            written = {
                "dim_time": time_dimension(self.spark),
                "dim_date": date_dimension(self.spark).sortWithinPartitions("datek"),
                "dim_station": station_dim,
                "dim_stop": stop_dimension(stops),
                "dim_route": route_dimension(inputs.feed_routes),
                "bridge_route_stop": route_stop_bridge(inputs.feed_stop_times, inputs.feed_trips, stops),
                "bridge_stop_station": stop_station_bridge(nearest_station(stops, station_dim)),
            }
            self._replace_tables(written)
        finally:
            stations.unpersist()
            stops.unpersist()
        return self.row_counts(list(written))

    def replace_table(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite one dimension or bridge on its own and return what is stored.

        The table and those it refers to are created when absent. Violations are logged first.
        """
        self.create([table, *dict.fromkeys(parent for child, _, parent, _ in FOREIGN_KEYS if child == table)])
        self._replace_tables({table: rows})
        return self.table(table)

    def _replace_tables(self, new: dict[str, DataFrame]) -> None:
        """Check the new rows, log what breaks a key or a reference, then overwrite the tables."""
        kept = {table: reuse(rows) for table, rows in new.items()}
        try:
            for label, v in (("key", self.unique_violations(kept)), ("reference", self.reference_violations(kept))):
                n = v.count()
                if n:
                    log.warning("found %d %s violations in the new rows of %s", n, label, ", ".join(kept))
            for table, rows in kept.items():
                self.write(table, rows)
        finally:
            for rows in kept.values():
                rows.unpersist()

    def numbered_pairs(self, bridge: DataFrame | None = None) -> DataFrame:
        """The stop-station bridge (by default the stored one) with ``pair_rank``, the pair's part in the ``skey`` of its facts.

        A pair is numbered once, when a load first meets it. Its number and so its facts' keys
        stay the same when stops or stations join or leave the feed.
        """
        bridge = self.table("bridge_stop_station") if bridge is None else bridge
        known = self.table("pair_number")
        new = bridge.join(known, ["bkey", "sourceid"], "left_anti")
        if not new.isEmpty():
            first = known.agg(F.coalesce(F.max("pair_rank") + 1, F.lit(0))).first()[0]
            numbered = ranked_pairs(new).withColumn("pair_rank", F.col("pair_rank") + F.lit(first))
            self.write("pair_number", numbered, mode="append")
        return bridge.join(self.table("pair_number"), ["bkey", "sourceid"])

    def quarantine(self, obs_responses: DataFrame) -> DataFrame:
        """Store the failed responses with message and reason; loads go on without them."""
        self.write("rejected_response", obs.rejected_responses(obs_responses))
        return self.table("rejected_response")

    def staged_readings(self, inputs: Inputs, start: int, end: int) -> DataFrame:
        """Accepted first readings of allow-listed stations for ``start <= datek < end``."""
        items = obs.accepted_items(inputs.obs_items, inputs.obs_responses)
        return obs.allow_listed(obs.hourly_readings(items, start, end), inputs.report_stations)

    def _checked_facts(self, facts: DataFrame) -> DataFrame:
        """Store ``facts``, computed from the table about to be overwritten, and refuse them if they break a key or a reference."""
        facts = materialize(facts.select(*FACT_COLUMNS))
        self.refuse_violations(facts)
        return facts

    def refuse_violations(self, facts: DataFrame) -> None:
        """Raise :class:`LoadRejected` if these fact rows break a key among themselves or a reference.

        All checks run as one query that returns the number of violations and the first one, never an
        unbounded list.
        """
        self._refuse(
            checks.check_unique(facts, "fact_temperature", ["skey"])
            .unionByName(checks.check_unique(facts, "fact_temperature", ["bkey", "weatherskey", "ktime", "kdate"]))
            .select(F.concat_ws(" ", "table_name", "key_columns", "key_value").alias("v"))
            .unionByName(
                self.reference_violations({"fact_temperature": facts}).select(
                    F.concat_ws(" ", "child_table", "child_column", "value").alias("v")
                )
            )
        )

    @staticmethod
    def _refuse(violations: DataFrame) -> None:
        found = violations.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("first")).first()
        if found["n"]:
            raise LoadRejected(f"facts break keys or references: {found['n']} violations, first {found['first']}")

    def refuse_unfit(self, readings: DataFrame, pairs: DataFrame) -> None:
        """Raise :class:`LoadRejected` if the facts of these readings and pairs break a key or a reference.

        A fact is one reading with one pair. So its values are those of the two, and a key can repeat only
        where a station's hour, a pair or a pair's number does. The facts themselves, many times as
        many rows, are looked at only then.
        """
        hours = readings.join(pairs.select("sourceid"), "sourceid", "left_semi").select(
            "sourceid", "datek", "timek", hour_slot(F.col("datek"), F.col("timek")).alias("slot"))
        met = pairs.join(readings.select("sourceid"), "sourceid", "left_semi")
        repeated = [checks.check_unique(rows, "", key) for rows, key in (
            (hours, ["sourceid", "slot"]), (met, ["bkey", "sourceid"]), (met, ["pair_rank"]))]
        if _union([r.select("row_count") for r in repeated], "row_count bigint", self.spark).count():
            self.refuse_violations(fact_rows(readings, pairs).select(*FACT_COLUMNS))
            return
        values = met.select("bkey", F.col("sourceid").alias("weatherskey")).unionByName(
            hours.select(F.col("timek").alias("ktime"), F.col("datek").alias("kdate")).distinct(), allowMissingColumns=True)
        self._refuse(self.reference_violations({"fact_temperature": values}).select(
            F.concat_ws(" ", "child_table", "child_column", "value").alias("v")))

    def _load_staged(self, staged: DataFrame, pairs: DataFrame, days: list[int]) -> None:
        self.write("stg_reading", staged)
        readings = self.table("stg_reading")
        self.refuse_unfit(readings, pairs)
        self.write_partitions("fact_temperature", fact_rows(readings, pairs))
        met = readings.join(pairs.select("sourceid"), "sourceid", "left_semi")
        filled = {r["datek"] for r in met.select("datek").distinct().collect()}
        self.clear_days("fact_temperature", [d for d in days if d not in filled])

    def load_day(self, inputs: Inputs, day: int) -> DataFrame:
        """Stage one day's readings and replace that day's partition of the fact table.

        Loading a day again gives the same rows and keys; other days are not touched.
        """
        self.quarantine(inputs.obs_responses)
        self._load_staged(self.staged_readings(inputs, day, next_day(day)), self.numbered_pairs(), [day])
        self._log_days([day])
        return self.table("fact_temperature").where(F.col("kdate") == day)

    def loaded_days(self) -> set[int]:
        return {r["datek"] for r in self.spark.table(self.qualified("load_log")).select("datek").distinct().collect()}

    def _log_days(self, days: list[int]) -> None:
        rows = self.spark.createDataFrame([(d,) for d in days], "datek int").withColumn(
            "loaded_at", F.current_timestamp()
        )
        self.write("load_log", rows, mode="append")

    def backfill(self, inputs: Inputs, first: int, last: int, days_per_write: int = 15,
                 stop_after: int | None = None) -> DataFrame:
        """Load every day from ``first`` to ``last`` in order, skipping days already logged.

        Days are staged, checked, written and logged in groups of ``days_per_write``, with the
        rows and keys a load of each day alone writes, so a run holds one group at a time however
        long the period is, and a bad day stops only the groups from its own on. A run that
        stops resumes after its last logged group; writing a group again is harmless because a
        load replaces its days. ``days_per_write=1`` loads one day at a time.
        ``stop_after`` ends the run after that many groups, as an interrupted run would.
        """
        done = self.loaded_days()
        pending = [d for d in day_keys(first, last) if d not in done]
        if pending:
            self.quarantine(inputs.obs_responses)
            pairs = self.numbered_pairs()
            groups = [pending[i:i + days_per_write] for i in range(0, len(pending), days_per_write)][:stop_after]
            for group in groups:
                staged = self.staged_readings(inputs, group[0], next_day(group[-1]))
                self._load_staged(staged.where(F.col("datek").isin(group)), pairs, group)
                self._log_days(group)
            if groups and len(groups[-1]) > 1:
                # Staging ends as a day-by-day run leaves it: holding the last loaded day.
                last_day = groups[-1][-1]
                self.write("stg_reading", self.staged_readings(inputs, last_day, next_day(last_day)))
        return self.table("fact_temperature")

    def refresh_feed(self, inputs: Inputs, days_per_write: int = 15) -> DataFrame:
        """Apply a new release of the transit feed: stops, routes, bridges, and the facts that depend on them.

        Facts of stop-station pairs that no longer exist go, and new pairs get the history of every loaded
        day. Only their facts are computed; all others are kept with their keys. Stations and calendars stay as
        they are. The stop-station bridge is replaced last, so a run that stops in between is made up for
        by the next one, and applying the same feed again changes no fact.
        Returns the facts with ``added``, true for those that this run brought in.
        """
        stops = inputs.feed_stops
        new_bridge = materialize(stop_station_bridge(nearest_station(stops, self.table("dim_station"))))
        old_bridge = materialize(self.table("bridge_stop_station"))
        pair = ["bkey", "sourceid"]
        gone = materialize(old_bridge.join(new_bridge, pair, "left_anti"))
        new = materialize(new_bridge.join(old_bridge, pair, "left_anti"))
        self._replace_tables({
            "dim_stop": stop_dimension(stops), "dim_route": route_dimension(inputs.feed_routes),
            "bridge_route_stop": route_stop_bridge(inputs.feed_stop_times, inputs.feed_trips, stops),
        })
        days = [] if gone.isEmpty() and new.isEmpty() else sorted(self.loaded_days())
        numbered = self.numbered_pairs(new) if days else None
        for group in (days[i : i + days_per_write] for i in range(0, len(days), days_per_write)):
            self._exchange_pairs(inputs, group, gone.unionByName(new), numbered)
        self._replace_tables({"bridge_stop_station": new_bridge})
        added = new.select("bkey", F.col("sourceid").alias("weatherskey"), F.lit(True).alias("added"))
        return self.table("fact_temperature").join(added, ["bkey", "weatherskey"], "left").select(
            *FACT_COLUMNS, F.coalesce("added", F.lit(False)).alias("added")
        )

    def _exchange_pairs(self, inputs: Inputs, days: list[int], out: DataFrame, numbered: DataFrame) -> None:
        """On some loaded days, drop the facts of the pairs ``out`` and compute those of the pairs ``numbered``."""
        stored = self.table("fact_temperature").where(F.col("kdate").isin(days))
        kept = stored.join(out.withColumnRenamed("sourceid", "weatherskey"), ["bkey", "weatherskey"], "left_anti")
        readings = self.staged_readings(inputs, days[0], next_day(days[-1])).where(F.col("datek").isin(days))
        facts = kept.unionByName(fact_rows(readings.join(numbered, "sourceid", "left_semi"), numbered))
        self.replace_days(self._checked_facts(facts), days)

    def merge_facts(self, incoming: DataFrame, broadcast_rows: int = 5_000_000) -> DataFrame:
        """Upsert fact rows on the natural key: update temperatures, insert new keys.

        Only the days present in ``incoming`` are rewritten. Rows already stored keep their
        skey; new rows bring theirs. Merging the same rows again changes nothing. Stored facts of
        station hours that ``incoming`` hasn't got stay where they are read: only the others are matched and
        checked. Up to ``broadcast_rows`` such hours, counted first, are sent to every task.
        """
        incoming = materialize(incoming.select(*FACT_COLUMNS))
        days = [r["kdate"] for r in incoming.select("kdate").distinct().collect()]
        if not days:
            return self.table("fact_temperature")
        # Two hours with the same hash only make a few more facts take part.
        hour = F.xxhash64("weatherskey", F.col("kdate").cast("int"), F.col("ktime").cast("int")).alias("_hour")
        hours = materialize(incoming.select(hour).distinct())
        if hours.limit(broadcast_rows + 1).count() <= broadcast_rows:
            hours = F.broadcast(hours)
        stored = self.table("fact_temperature").where(F.col("kdate").isin(days)).select("*", hour)
        current = stored.join(hours, "_hour", "left_semi")
        new = incoming.select(*FACT_KEY, F.col("skey").alias("new_skey"), F.col("temperatur").alias("new_t"))
        merged = self._checked_facts(current.join(new, FACT_KEY, "full_outer").select(
            F.coalesce("skey", "new_skey").alias("skey"),
            *FACT_KEY,
            F.when(F.col("new_skey").isNotNull(), F.col("new_t")).otherwise(F.col("temperatur")).alias("temperatur"),
        ))
        kept = stored.join(hours, "_hour", "left_anti").select(*FACT_COLUMNS)
        self._refuse(kept.join(merged.select("skey"), "skey", "left_semi").select(
            F.concat_ws(" ", F.lit("fact_temperature skey"), "skey").alias("v")))
        self.write_partitions("fact_temperature", kept.unionByName(merged))
        return self.table("fact_temperature")

    def publish(self, url: str, mode: str = "overwrite", properties: dict | None = None,
                batch_size: int = 10000, tables: Iterable[str] = WAREHOUSE_TABLES) -> DataFrame:
        """Copy the tables to a relational database over JDBC, in batches, and count them back."""
        props = dict(properties or {})
        props.setdefault("batchsize", str(batch_size))
        counts = []
        for t in tables:
            self.table(t).write.jdbc(url, t, mode=mode, properties=props)
            counts.append((t, self.spark.read.jdbc(url, t, properties=props).count()))
        return self.spark.createDataFrame(counts, "table_name string, row_count bigint")


def _not_int(col: str):
    from fjordcast.functions.keys import integer_key

    return integer_key(F.col(col)).isNull()


def _union(parts: list[DataFrame], schema: str, spark: SparkSession) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def inputs_from(landed) -> Inputs:
    """Inputs from a :class:`fjordcast.sources.landed.Landed` folder."""
    return Inputs(**{name: landed.table(name) for name in Inputs.__dataclass_fields__})
