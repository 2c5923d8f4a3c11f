"""Key and column checks. Parquet tables enforce no constraints, so loads run these first.

Each check returns the violating values, never a boolean, so a report can show them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordcast.session import materialize

UNIQUE_COLUMNS = ["table_name", "key_columns", "key_value", "row_count"]
REFERENCE_COLUMNS = ["child_table", "child_column", "value", "row_count"]
COLUMN_CHECK_COLUMNS = ["table_name", "column_name", "rule", "row_count"]


def rows_alike(df: DataFrame, columns: list[str], broadcast_rows: int = 5_000_000) -> DataFrame:
    """Every row that has the same values in ``columns`` as another one, and hardly any others.

    Equal values have equal hashes, so only the hashes are dealt out, and rows stay where they are read. If more than
    ``broadcast_rows`` hashes occur again, all rows are returned.
    """
    digest = F.xxhash64(*columns)
    again = materialize(df.select(digest.alias("_h")).groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_h"))
    if again.limit(broadcast_rows + 1).count() > broadcast_rows:
        return df
    return df.withColumn("_h", digest).join(F.broadcast(again), "_h", "left_semi").select(*df.columns)


def check_unique(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """Key values held by more than one row; rows with a null key part are exempt."""
    present = df
    for k in key:
        present = present.where(F.col(k).isNotNull())
    return (
        present.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(",".join(key)).alias("key_columns"),
            F.concat_ws("|", *[F.col(k).cast("string") for k in key]).alias("key_value"),
            "row_count",
        )
    )


def check_references(child: DataFrame, child_table: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-null child values missing from the parent column, with their row counts.

    The child is reduced to its distinct values (map-side, before the shuffle) first, so only
    one row per value reaches the anti join, however large the child table is.
    """
    values = (
        child.select(F.col(column).alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy("_v")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    keys = parent.select(F.col(parent_column).alias("_v"))
    return (
        values.join(keys, "_v", "left_anti")
        .select(
            F.lit(child_table).alias("child_table"),
            F.lit(column).alias("child_column"),
            F.col("_v").cast("string").alias("value"),
            "row_count",
        )
    )


def count_violations(df: DataFrame, table: str, rules: list[tuple[str, str, object]]) -> DataFrame:
    """One pass over ``df`` counting rows that break each (column, rule, predicate) rule.

    Only rules with at least one violating row are returned.
    """
    if not rules:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, rule string, row_count bigint")
    counts = df.agg(*[F.count(F.when(pred, 1)).alias(f"_r{i}") for i, (_, _, pred) in enumerate(rules)])
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"_r{i}").alias("row_count"))
                for i, (col, rule, _) in enumerate(rules)
            ]
        )
    )
    return (
        counts.select(stacked.alias("r"))
        .select(
            F.lit(table).alias("table_name"), "r.column_name", "r.rule", F.col("r.row_count").cast("bigint").alias("row_count")
        )
        .where(F.col("row_count") > 0)
    )


def not_null_rules(columns: list[str]) -> list[tuple[str, str, object]]:
    return [(c, "not_null", F.col(c).isNull()) for c in columns]


def width_rules(widths: dict[str, int]) -> list[tuple[str, str, object]]:
    return [(c, "width", F.length(c) > n) for c, n in widths.items()]
