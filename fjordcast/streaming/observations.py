"""Observation responses as a stream: readings, quarantine, facts, route maxima and hourly windows.

Landed responses and their items are read with Structured Streaming file sources and
declared schemas, and every micro-batch is merged into stored tables inside
``foreachBatch``. Each merge is idempotent (insert what is absent, or recompute the
partitions a batch touched), so a batch replayed after a failure, a restart from the
checkpoint, or a response landing a second time leaves the tables as they were. Facts, route
maxima and windows follow from what is stored for the keys of a batch, not from what the batch
itself added, so a replay makes up for any of them that a failure left out. A merge reads only the
stored partitions of the days that its batch has, so its cost doesn't grow with the history, and facts
that break a key or a reference stop the batch before anything of them is written. Responses
land in ``response_id`` order, so the first reading kept for a key is never replaced. A batch takes all
files landed since the last one: tasks that land files side by side finish them in any order. Observations are
picked in the stream itself, since a batch hands over whole rows: so only the fields in use are read from the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fjordcast.functions.keys import hour_start_epoch, station_of_source
from fjordcast.operators import observations as obs
from fjordcast.operators.facts import FACT_COLUMNS, FACT_KEY, fact_rows, rank_of_key
from fjordcast.operators.quality import late_observation_flags
from fjordcast.operators.reports import route_daily_max
from fjordcast.plans.warehouse import Warehouse
from fjordcast.session import materialize, reuse

QUARANTINE_SCHEMA = "response_id bigint, requested_sources string, status_code int, message string, reason string"
LATE_SCHEMA = "sourceid string, datek int, response_id bigint, item_pos int, obs_pos int, batch_id bigint"
ROUTE_MAX_SCHEMA = "route_long_name string, kdate int, max_temperature double, fact_count bigint"
FIRST_MEASURE_SCHEMA = (
    "sensor_id string, referenceTime string, sourceid string, window_epoch bigint, datek int, value double, "
    "response_id bigint, item_pos int, obs_pos int"
)
WINDOW_SCHEMA = (
    "sourceid string, window_start timestamp, observations bigint, min_value double, max_value double, "
    "mean_value double, datek int"
)


def on_days(stored: DataFrame, batch: DataFrame, day: str) -> DataFrame:
    """The rows of a table partitioned by ``day`` whose day also occurs in ``batch``.

    The days, one number for each day of a batch, are put into the filter, so that other partitions aren't read.
    """
    return stored.where(F.col(day).isin([r[0] for r in batch.select(day).distinct().collect()]))


@dataclass
class FactFanout:
    """What the continuous fact load needs: the allow-list and the ranked stop-station pairs."""

    report_stations: DataFrame
    pairs: DataFrame
    route_stop: DataFrame | None = None
    route_dim: DataFrame | None = None


@dataclass
class StreamPlan:
    """Which stored results one observation stream keeps up to date."""

    readings: bool = True
    late_limit_hours: float | None = None
    facts: FactFanout | None = None
    hourly_windows: bool = False


class ObservationStream:
    """Runs the response and item streams below ``landing`` into ``warehouse``.

    ``landing/responses`` and ``landing/items`` hold Parquet files of the two tables as they
    land. Stream-only state lives in ``warehouse.root/stream``; progress in ``checkpoint``.
    ``files_per_batch`` bounds a batch, for files that each follow on the one before.
    """

    def __init__(self, spark: SparkSession, landing: str, warehouse: Warehouse, checkpoint: str,
                 responses_schema: StructType, items_schema: StructType, plan: StreamPlan,
                 files_per_batch: int | None = None):
        self.spark = spark
        self.landing = landing.rstrip("/")
        self.wh = warehouse
        self.checkpoint = checkpoint.rstrip("/")
        self.responses_schema = responses_schema
        self.items_schema = items_schema
        self.plan = plan
        self.files_per_batch = files_per_batch
        self.state_root = f"{warehouse.root}/stream"

    # -- stored state --------------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.state_root}/{name}"

    def _ensure(self, name: str, schema: str, partition: str | None = None) -> None:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(p):
            w = self.spark.createDataFrame([], schema).write.mode("ignore")
            if partition:
                w = w.partitionBy(partition)
            w.parquet(self.path(name))

    def state(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def _replace_partitions(self, name: str, df: DataFrame, partition: str) -> None:
        """Replace only the partitions in ``df``, in whichever session the batch runs."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(partition).parquet(self.path(name))

    def landed_responses(self) -> DataFrame:
        """Each response once, with the time it first landed."""
        landed = self.spark.read.schema(self.responses_schema).parquet(f"{self.landing}/responses")
        return landed.groupBy("response_id").agg(F.min("fetched_at").alias("fetched_at"))

    # -- micro-batches -------------------------------------------------------------------
    def _quarantine_batch(self, batch: DataFrame, batch_id: int) -> None:
        rejects = obs.rejected_responses(batch).dropDuplicates(["response_id"])
        known = self.state("quarantine", QUARANTINE_SCHEMA).select("response_id")
        new = materialize(rejects.join(known, "response_id", "left_anti"))
        new.write.mode("append").parquet(self.path("quarantine"))

    def _observations(self, items: DataFrame) -> DataFrame:
        """The good observations that the plan needs: of any time for windows, else of the load's period."""
        good = obs.element_observations(items) if self.plan.hourly_windows else obs.good_observations(items)
        return good.drop("elementId", "qualityCode")

    def _observations_batch(self, good: DataFrame, batch_id: int) -> None:
        if self.plan.readings or self.plan.late_limit_hours is not None:
            in_period = obs.in_period(good)
            if self.plan.late_limit_hours is None:
                self._merge_observations(in_period)
            else:
                flagged = reuse(late_observation_flags(in_period, self.landed_responses(), self.plan.late_limit_hours).select(
                    *obs.READING_KEY, "value", "unit", *obs.PAYLOAD_ORDER, "_late"))
                try:
                    self._note_late(flagged.where("_late"), batch_id)
                    self._merge_observations(flagged.where(~F.col("_late")))
                finally:
                    flagged.unpersist()
        if self.plan.hourly_windows:
            self._merge_windows(good)

    def _merge_observations(self, good: DataFrame) -> None:
        if self.plan.readings:
            readings = self._merge_readings(good)
            if self.plan.facts is not None:
                self._merge_facts(readings)

    def _note_late(self, late: DataFrame, batch_id: int) -> None:
        """Store late observations by their place in the payload."""
        places = late.select(
            "sourceid", "datek", F.col("response_id").cast("bigint"), F.col("item_pos").cast("int"),
            F.col("obs_pos").cast("int"), F.lit(batch_id).cast("bigint").alias("batch_id"),
        ).distinct()
        self._replace_partitions("late_observations", places, "batch_id")

    def _merge_readings(self, good: DataFrame) -> DataFrame:
        """Insert first readings for keys the staging table lacks; returns what it then holds for the batch's keys."""
        first = materialize(obs.first_in_payload_order(good, obs.READING_KEY, ["value", "unit"]))
        known = on_days(self.wh.table("stg_reading"), first, "datek").select(*obs.READING_KEY)
        new = materialize(first.join(known, obs.READING_KEY, "left_anti").select(*obs.READING_COLUMNS))
        self.wh.write("stg_reading", new, mode="append")
        return on_days(self.wh.table("stg_reading"), first, "datek").join(first.select(*obs.READING_KEY), obs.READING_KEY, "left_semi")

    def _merge_facts(self, readings: DataFrame) -> None:
        """Insert the facts of these readings that are absent, then recompute the maxima of their days."""
        fan = self.plan.facts
        staged = materialize(obs.allow_listed(readings, fan.report_stations))
        self.wh.refuse_unfit(staged, fan.pairs)
        dated = staged.select(F.col("datek").alias("kdate"))
        stored = on_days(self.wh.table("fact_temperature"), dated, "kdate")
        # A reading's facts are all there when they are as many as its station's pairs and have their numbers.
        have = stored.groupBy(F.col("weatherskey").alias("sourceid"), F.col("kdate").alias("datek"), F.col("ktime").alias("timek")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(rank_of_key(F.col("skey"))).alias("ranks"))
        due = fan.pairs.groupBy("sourceid").agg(F.count(F.lit(1)).alias("pairs"), F.sum("pair_rank").alias("due_ranks"))
        lacking = materialize(staged.join(due, "sourceid").join(have, obs.READING_KEY, "left").where(
            F.col("n").isNull() | (F.col("n") != F.col("pairs")) | (F.col("ranks") != F.col("due_ranks"))))
        new = fact_rows(lacking, fan.pairs)
        if not lacking.where("n > 0").isEmpty():
            new = materialize(new.join(stored, FACT_KEY, "left_anti"))
        self.wh.write("fact_temperature", new.select(*FACT_COLUMNS), mode="append")
        if fan.route_stop is not None and fan.route_dim is not None:
            touched = on_days(self.wh.table("fact_temperature"), dated, "kdate")
            maxima = materialize(route_daily_max(touched, fan.route_stop, fan.route_dim))
            self._replace_partitions("route_daily_max", maxima, "kdate")

    def _merge_windows(self, good: DataFrame) -> None:
        """Keep the first measurement per (sensor, referenceTime), then recompute touched days."""
        first = good.groupBy("sensor_id", "referenceTime").agg(
            F.min(F.struct(*obs.PAYLOAD_ORDER, "value")).alias("f")
        )
        epoch = hour_start_epoch("referenceTime")
        keyed = materialize(first.select(
            "sensor_id", "referenceTime", station_of_source("sensor_id").alias("sourceid"),
            epoch.alias("window_epoch"),
            F.date_format(F.timestamp_seconds(epoch), "yyyyMMdd").cast("int").alias("datek"),
            F.col("f.value").alias("value"), F.col("f.response_id").alias("response_id"),
            F.col("f.item_pos").alias("item_pos"), F.col("f.obs_pos").alias("obs_pos"),
        ).where(F.col("window_epoch").isNotNull()))
        known = on_days(self.state("first_measure", FIRST_MEASURE_SCHEMA), keyed, "datek").select("sensor_id", "referenceTime")
        new = materialize(keyed.join(known, ["sensor_id", "referenceTime"], "left_anti"))
        new.write.mode("append").partitionBy("datek").parquet(self.path("first_measure"))
        stored = on_days(self.state("first_measure", FIRST_MEASURE_SCHEMA), keyed, "datek")
        windows = stored.groupBy("sourceid", "window_epoch", "datek").agg(
            F.count(F.lit(1)).alias("observations"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
        ).select(
            "sourceid", F.timestamp_seconds("window_epoch").alias("window_start"), "observations", "min_value",
            "max_value", "mean_value", "datek",
        )
        self._replace_partitions("hourly_windows", materialize(windows), "datek")

    # -- running -------------------------------------------------------------------------
    def _landed_stream(self, name: str, schema: StructType) -> DataFrame:
        reader = self.spark.readStream.schema(schema)
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(f"{self.landing}/{name}")

    def run_available(self) -> None:
        """Process every file landed so far, then stop; a later call continues from the checkpoint."""
        self.wh.create()
        self._ensure("quarantine", QUARANTINE_SCHEMA)
        self._ensure("late_observations", LATE_SCHEMA, "batch_id")
        self._ensure("route_daily_max", ROUTE_MAX_SCHEMA, "kdate")
        self._ensure("first_measure", FIRST_MEASURE_SCHEMA, "datek")
        self._ensure("hourly_windows", WINDOW_SCHEMA, "datek")
        responses = self._landed_stream("responses", self.responses_schema)
        q1 = (
            responses.writeStream.foreachBatch(self._quarantine_batch)
            .option("checkpointLocation", f"{self.checkpoint}/responses")
            .trigger(availableNow=True)
            .start()
        )
        q1.awaitTermination()
        good = self._observations(self._landed_stream("items", self.items_schema))
        q2 = (
            good.writeStream.foreachBatch(self._observations_batch)
            .option("checkpointLocation", f"{self.checkpoint}/items")
            .trigger(availableNow=True)
            .start()
        )
        q2.awaitTermination()

    # -- results -------------------------------------------------------------------------
    def readings(self) -> DataFrame:
        return self.wh.table("stg_reading").select(*obs.READING_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.state("quarantine", QUARANTINE_SCHEMA)

    def facts(self) -> DataFrame:
        return self.wh.table("fact_temperature").select(*FACT_COLUMNS)

    def late_counts(self) -> DataFrame:
        """Late observations per station and day; one that landed again counts once."""
        late = self.state("late_observations", LATE_SCHEMA).drop("batch_id").distinct()
        return late.groupBy("sourceid", "datek").agg(F.count(F.lit(1)).alias("late_observations"))

    def route_daily_max(self) -> DataFrame:
        return self.state("route_daily_max", ROUTE_MAX_SCHEMA).select(
            "route_long_name", "kdate", "max_temperature", "fact_count"
        )

    def hourly_windows(self) -> DataFrame:
        return self.state("hourly_windows", WINDOW_SCHEMA).select(
            "sourceid", "window_start", "observations", "min_value", "max_value", "mean_value"
        )
