"""Tables as comma-separated text that a relational database can load in bulk, and read back exactly.

A null is an empty field, an empty text is ``""``. Fields with a comma, quote or line break are quoted and
inner quotes doubled; a backslash is an ordinary character. Every file begins with the column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FORMAT = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
#: What the reader takes an empty field for, so that it isn't mixed up with an empty text.
NO_VALUE = "\u0001\u0002"


class ExportDiffers(RuntimeError):
    """The files of a table, read back, don't hold the table's rows."""


def write_text(table: DataFrame, folder: str, rows_per_file: int = 1_000_000) -> None:
    """Write the table's rows in place of what an earlier export wrote to ``folder``."""
    table.write.mode("overwrite").options(**FORMAT, nullValue="", emptyValue='""', maxRecordsPerFile=rows_per_file).csv(folder)


def read_text(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The rows of an export; a field that doesn't fit its type is an error."""
    options = {**FORMAT, "nullValue": NO_VALUE, "emptyValue": "", "multiLine": "true", "mode": "FAILFAST", "enforceSchema": "false"}
    return spark.read.schema(schema).options(**options).csv(folder)


def differing_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows that one side holds more often than the other, with the difference as ``surplus``."""
    both = left.withColumn("surplus", F.lit(1)).unionAll(right.withColumn("surplus", F.lit(-1)))
    return both.groupBy(*left.columns).agg(F.sum("surplus").alias("surplus")).where("surplus <> 0")


def row_digest(table: DataFrame) -> list[int]:
    """The number of rows and two sums of row hashes: the same for two tables that hold equal rows equally often.

    Every column counts, nulls included. Rows that differ give the same sums about once in 2^128 times.
    """
    values = [c for name in table.columns for c in (F.col(name).isNull(), F.col(name))]
    hashes = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")) for seed in (1, 2)]
    return [int(v or 0) for v in table.agg(F.count(F.lit(1)), *hashes).first()]


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each table to its own folder below ``folder``, read it back and compare. Returns the rows read.

    Both sides are compared by their digests, for which no row has to be moved.
    """
    counts = []
    for name, table in tables.items():
        write_text(table, f"{folder}/{name}")
        back = read_text(spark, f"{folder}/{name}", table.schema)
        found = row_digest(back)
        if found != row_digest(table):
            raise ExportDiffers(name)
        counts.append((name, found[0]))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
