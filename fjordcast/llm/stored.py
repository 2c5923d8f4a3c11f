"""Intermediate tables and token files in the storage that every executor reaches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fjordcast.session import checkpoint_dir


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new folder name below the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` once and go on from the written table, which a lost executor can't take along.

    Parquet holds a hundred rows or more in memory at a time, however large they are. ``rows_per_file``
    bounds that for tables whose rows have megabytes; 0 is no bound.
    """
    spark = df.sparkSession
    path = shared_folder(spark, label)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
