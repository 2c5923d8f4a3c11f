"""Session helpers: where lineage is cut, and a local session for tools and tests."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a folder below the SQL warehouse location is used, since on a
    cluster that location is shared storage every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def reuse(df: DataFrame) -> DataFrame:
    """Keep ``df`` in executor memory (spilling to disk) because several later steps read it.

    A lost executor's blocks are recomputed from the lineage, so results stay whole.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once below the checkpoint folder, as Parquet, and continue from the stored copy.

    Used where an iteration would otherwise grow its lineage without bound, and for rows that are about to
    change the table they come from.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder name below the warehouse location for one run's stored tables."""
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{base}/fjordcast_runs/{label}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "fjordcast", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution, UTC time and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
