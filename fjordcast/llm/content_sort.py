"""Exact copies found by sorting whole texts.

Texts are lower-cased (A-Z only) and range-partitioned at sampled splitters by their first
characters, their digest and the doc_id, so a text that a third of all documents share is spread
over many tasks. Spark's
external sort places equal texts next to each other, and each text is compared in full with its
neighbour. Groups that reach over a partition's edge are joined through the texts at those edges,
of which each partition has two at most.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from fjordcast.llm.stored import stored
from fjordcast.llm.words import slices

MARKS = StructType([
    StructField("keep_id", LongType()), StructField("group_size", LongType()), StructField("last", BooleanType()),
    StructField("edge", LongType()), StructField("edge_text", StringType()), StructField("text_sha256", StringType()),
])


class Runs:
    """Cuts a sorted stream of rows into runs of equal texts, and yields each run once it ended.

    Of a run that is still open only the rows without their texts are held, and its text once.
    """

    def __init__(self, partition: int, survivors: bool):
        self.partition, self.survivors = partition, survivors
        self.rows: list[pa.RecordBatch] = []
        self.text: str | None = None
        self.first = True

    def close(self, final: bool) -> pa.RecordBatch:
        """The open run with its marks. The first and the last run of a partition are edges."""
        rows = pa.Table.from_batches(self.rows).combine_chunks().to_batches()[0]
        size = rows.num_rows
        edge = self.partition * 2 + (not self.first) if self.first or final else None
        last = np.zeros(size, dtype=bool)
        last[-1] = True
        digest = hashlib.sha256(self.text.encode()).hexdigest()
        keep = rows.column("doc_id")[size - 1].as_py()
        marks = [
            pa.array([keep] * size, pa.int64()), pa.array([size] * size, pa.int64()), pa.array(last),
            pa.array([edge] * size, pa.int64()),
            pa.array([None] * (size - 1) + [self.text if edge is not None else None], pa.string()),
            pa.array([digest] * size, pa.string()),
        ]
        out = pa.RecordBatch.from_arrays([*rows.columns, *marks], names=[*rows.schema.names, *MARKS.names])
        self.first, self.rows = False, []
        return out.slice(size - 1) if self.survivors else out

    def feed(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts, batch = batch.column("sort_text"), batch.drop_columns(["sort_text"])
        changes = np.flatnonzero(pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)) + 1
        bounds = [0, *changes.tolist(), len(texts)]
        if self.rows and texts[0].as_py() != self.text:
            yield self.close(final=False)
        for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if i:
                yield self.close(final=False)
            self.text = texts[a].as_py()
            self.rows.append(batch.slice(a, b - a))


def joined(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, n = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def sorted_runs(docs: DataFrame, survivors: bool) -> DataFrame:
    """Rows with their run's marks: all rows, or only the last row of each run."""
    lowered = StructType([*docs.schema, StructField("sort_text", StringType())])

    def lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text = pc.ascii_lower(pc.fill_null(batch.column("text"), ""))
            yield pa.RecordBatch.from_arrays([*batch.columns, text], names=lowered.names)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = Runs(TaskContext.get().partitionId(), survivors)

        def all_runs() -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "sort_text"):
                yield from runs.feed(batch)
            if runs.rows:
                yield runs.close(final=True)

        yield from joined(all_runs())

    ordered = docs.mapInArrow(lower, lowered)
    if survivors:
        carried = docs.schema
    else:
        ordered, carried = ordered.select("doc_id", "sort_text"), docs.select("doc_id").schema
    # The splitters' sample goes to the driver, so it holds a text's head and digest, not the text.
    keyed = ordered.withColumns({"sort_head": F.substring("sort_text", 1, 32), "sort_digest": F.sha2("sort_text", 256)})
    ordered = (
        keyed.repartitionByRange("sort_head", "sort_digest", "doc_id")
        .sortWithinPartitions("sort_head", "sort_digest", "sort_text", "doc_id")
        .drop("sort_head", "sort_digest")
    )
    return stored(ordered.mapInArrow(mark, StructType([*carried, *MARKS])), "content-sort")


def edge_groups(runs: DataFrame) -> DataFrame:
    """Runs at partition edges, grouped by their full text; two rows per partition at most."""
    edges = runs.where(F.col("edge_text").isNotNull())
    groups = edges.groupBy("edge_text").agg(
        F.collect_list("edge").alias("edges"),
        F.max("edge").alias("last_edge"),
        F.max("keep_id").alias("edge_keep"),
        F.sum("group_size").alias("edge_size"),
    )
    return groups.select(F.explode("edges").alias("edge"), "last_edge", "edge_keep", "edge_size")


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its group of equal texts and whether it is the one to keep.

    Texts are equal if they are identical once A-Z are lower-cased; a null text is an empty one.
    The row with the largest doc_id stays, null being the smallest; of rows that repeat it, one.
    Returns doc_id, keep_id, group_size, kept and text_sha256.
    """
    runs = sorted_runs(docs.select("doc_id", "text"), survivors=False)
    return runs.join(F.broadcast(edge_groups(runs)), "edge", "left").select(
        "doc_id",
        F.when(F.col("last_edge").isNull(), F.col("keep_id")).otherwise(F.col("edge_keep")).alias("keep_id"),
        F.coalesce("edge_size", "group_size").alias("group_size"),
        (F.col("last") & (F.col("last_edge").isNull() | (F.col("edge") == F.col("last_edge")))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`copy_groups` keeps, unchanged and with all their columns."""
    packed = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others"))
    runs = sorted_runs(packed, survivors=True)
    kept = runs.join(F.broadcast(edge_groups(runs)), "edge", "left").where(
        F.col("last_edge").isNull() | (F.col("edge") == F.col("last_edge"))
    )
    return kept.select(*[F.col("text") if c == "text" else F.col(f"others.`{c}`") for c in docs.columns])


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and the document of each group that stays."""
    return copy_groups(spark.read.parquet(f"{folder}/documents.parquet"))
