"""Hard negatives of anchor vectors: rows of another label that score just below a positive.

An anchor's positives are its best rows of the same label. Each positive asks for the negatives in a
window below its own score, and these windows overlap. So the positives' scores, as upper limits, part
the negatives' scores into disjoint slots. Every task keeps the best few negatives of each slot, and
these lists are merged. A window is then the end of the row of slots, from its own limit downwards, and
its answer the first few of them that lie above its lower limit.

Anchors are compared with all rows, in blocks: rows are dealt into shares and anchors into blocks, and
each task streams one share past one block. Only the best few of each anchor leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordcast.llm.bpe import ragged
from fjordcast.llm.stored import stored
from fjordcast.llm.words import mix

#: Vectors that travel in one row, and anchors that are compared at a time.
PACKED, TOGETHER = 4096, 1024
#: Anchors that a task holds, in parts of TOGETHER.
PER_BLOCK = 64 * TOGETHER
HIGHEST, LOWEST = 1 << 62, -(1 << 62)
PACKS = "home int, ids binary, labels binary, vectors binary, limits binary, floors binary"
PARTS = "part int, anchors binary, owners binary, slots binary, scores binary, ids binary"
BEST = "anchor_id long, best array<struct<slot:int,score:long,id:long>>"


def matrix(vectors: pa.Array, steps: int) -> np.ndarray:
    """Vectors as rows of whole numbers, floor(steps * x); shorter ones end in zeros."""
    size = pc.list_value_length(vectors).to_numpy().astype(np.int64)
    values = np.floor(steps * pc.list_flatten(vectors).to_numpy().astype(float))
    width = int(size.max(initial=0))
    out = np.zeros(len(size) * width)
    out[ragged(np.arange(len(size)) * width, size)] = values
    return out.reshape(len(size), width)


def pack(batches: Iterator[pa.RecordBatch], steps: int, homes: int, by_id: bool) -> Iterator[pa.RecordBatch]:
    """Some thousand rows as one; anchors go to the block of their id, other rows to shares in turn."""
    turn = TaskContext.get().partitionId()
    for batch in batches:
        for at in range(0, batch.num_rows, PACKED):
            some = batch.slice(at, PACKED)
            ids, labels = (some.column(c).to_numpy() for c in ("vec_id", "label"))
            vectors = matrix(some.column("vector"), steps)
            home = (mix(ids) % np.uint64(homes)).astype(int) if by_id else np.full(len(ids), turn % homes)
            turn += 1
            limits = np.stack(some.column("limits").to_pylist()) if by_id else None
            rows = []
            for h in np.unique(home).tolist():
                own = home == h
                bounds = (limits[own].tobytes(), some.column("floor").to_numpy()[own].tobytes()) if by_id else (None, None)
                rows.append((h, ids[own].tobytes(), labels[own].tobytes(), vectors[own].tobytes(), *bounds))
            types = (pa.int32(), *[pa.binary()] * 5)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["home", "ids", "labels", "vectors", "limits", "floors"]
            )


class Best:
    """The best ``keep`` rows of each slot of some anchors, from all rows seen so far."""

    def __init__(self, anchors: np.ndarray, slots: int, keep: int):
        self.anchors, self.slots, self.keep = anchors, slots, keep
        self.key, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.bar = np.full(len(anchors) * slots, LOWEST)

    def add(self, key: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Merge entries in; equal ones count once. A key is the anchor's place times slots, plus the slot."""
        worth = score >= self.bar[key]
        key, score, ids = (np.concatenate([a, b[worth]]) for a, b in ((self.key, key), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, key))
        key, score, ids = key[order], score[order], ids[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (score[1:] != score[:-1]) | (ids[1:] != ids[:-1])
        key, score, ids = key[new], score[new], ids[new]
        rank = np.arange(len(key)) - np.searchsorted(key, key)
        top = rank < self.keep
        self.key, self.score, self.id = key[top], score[top], ids[top]
        full = rank[top] == self.keep - 1
        self.bar[self.key[full]] = self.score[full]


def compare(batches: Iterator[pa.RecordBatch], blocks: int, slots: int, keep: int, same_label: bool) -> Iterator[pa.RecordBatch]:
    """Streams a share of the rows past a block of anchors, which come first; one row per part of the anchors."""
    held, parts = [], []
    for batch in batches:
        for row in batch.to_pylist():
            ids, labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels"))
            vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
            if row["limits"] is not None:
                held.append((ids, labels, vectors, np.frombuffer(row["limits"], np.int64).reshape(-1, slots), np.frombuffer(row["floors"], np.int64)))
                continue
            parts = parts or anchor_parts(held, slots, keep)
            for best, own, vector, limits, floor in parts:
                width = min(vector.shape[1], vectors.shape[1])
                scores = np.clip(vector[:, :width] @ vectors[:, :width].T, LOWEST, HIGHEST).astype(np.int64)
                fit = (own[:, None] == labels) == same_label
                fit &= (best.anchors[:, None] != ids) & (scores <= limits[:, :1]) & (scores >= floor[:, None])
                anchor, other = np.nonzero(fit)
                score = scores[anchor, other]
                slot = (limits[anchor] >= score[:, None]).sum(axis=1) - 1
                best.add(anchor * slots + slot, score, ids[other])
    block = TaskContext.get().partitionId() % blocks
    for number, (best, *_) in enumerate(parts):
        yield packed_part(block << 12 | number, best)


def anchor_parts(held: list[tuple], slots: int, keep: int) -> list[tuple]:
    """A block's anchors by id, in parts; all tasks of the block part them alike."""
    width = max(v.shape[1] for _, _, v, _, _ in held) if held else 0
    held = [(i, n, np.pad(v, ((0, 0), (0, width - v.shape[1]))), b, f) for i, n, v, b, f in held]
    if not held:
        return []
    ids, *rest = (np.concatenate(c) for c in zip(*held))
    order = np.argsort(ids)
    cuts = [order[a : a + TOGETHER] for a in range(0, len(order), TOGETHER)]
    return [(Best(ids[c], slots, keep), *(x[c] for x in rest)) for c in cuts]


def packed_part(part: int, best: Best) -> pa.RecordBatch:
    columns = (best.anchors, best.key // best.slots, best.key % best.slots, best.score, best.id)
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), *(pa.array([c.tobytes()], pa.binary()) for c in columns)],
        names=["part", "anchors", "owners", "slots", "scores", "ids"],
    )


def merge(batches: Iterator[pa.RecordBatch], slots: int, keep: int) -> Iterator[pa.RecordBatch]:
    """The best of each anchor over all shares. Rows come sorted by part, so one part is held at a time."""
    part, best = None, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["part"] != part:
                if best is not None:
                    yield from listed(best)
                part, best = row["part"], Best(np.frombuffer(row["anchors"], np.int64), slots, keep)
            owner, slot, score, ids = (np.frombuffer(row[c], np.int64) for c in ("owners", "slots", "scores", "ids"))
            best.add(owner * slots + slot, score, ids)
    if best is not None:
        yield from listed(best)


def listed(best: Best) -> Iterator[pa.RecordBatch]:
    """A row per anchor with its entries by slot, higher scores first."""
    bounds = np.searchsorted(best.key, np.arange(len(best.anchors) + 1) * best.slots).astype(np.int32)
    entries = pa.StructArray.from_arrays(
        [pa.array((best.key % best.slots).astype(np.int32)), pa.array(best.score), pa.array(best.id)], names=["slot", "score", "id"]
    )
    yield pa.RecordBatch.from_arrays([pa.array(best.anchors), pa.ListArray.from_arrays(bounds, entries)], names=["anchor_id", "best"])


def search(rows: DataFrame, anchors: DataFrame, steps: int, slots: int, keep: int, same_label: bool) -> DataFrame:
    """Per anchor, its ``keep`` best rows of each slot; ``anchors`` also has ``limits`` (descending) and ``floor``."""
    shares = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, -(-anchors.count() // PER_BLOCK))
    dealt = rows.mapInArrow(lambda b: pack(b, steps, shares, False), PACKS).withColumn("side", F.lit(1))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = anchors.mapInArrow(lambda b: pack(b, steps, blocks, True), PACKS).withColumn("side", F.lit(0))
    asked = asked.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    share, block = F.when(F.col("side") == 1, F.col("home")), F.when(F.col("side") == 0, F.col("home"))
    cell = F.coalesce(share, "other") * blocks + F.coalesce(block, "other")
    cells = dealt.unionByName(asked).repartitionById(shares * blocks, cell.cast("int")).sortWithinPartitions("side")
    parts = cells.drop("side", "other").mapInArrow(lambda b: compare(b, blocks, slots, keep, same_label), PARTS)
    return parts.repartition(shares, "part").sortWithinPartitions("part").mapInArrow(lambda b: merge(b, slots, keep), BEST)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, steps: int = 256, positives: int = 5, negatives: int = 5, percent: int = 80
) -> DataFrame:
    """For each anchor and positive, the best rows of other labels from ``percent`` of its score up to it.

    ``rows`` has vec_id, label and embedding; other columns are ignored. Scores are inner products of
    floor(steps * x), exact below 2^53. Higher ones come first, ties by smaller vec_id. Rows take no part
    if their id, label, vector or any component is null or not finite. Vectors of different lengths are
    compared as if the shorter ended in zeros. Repeated rows, and other rows that share id and score, count
    once; no row with the anchor's id is its positive or negative. Of different anchors with one id, the least by label and vector stays.
    Positives below zero have an empty window. An empty table gives no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    used = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").alias("vector"))
    anchors = rows.where(is_anchor).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"))).alias("row")
    )
    anchors = stored(anchors.select("vec_id", "row.label", "row.vector"), "anchors")
    anyone = anchors.withColumns({"limits": F.array(F.lit(HIGHEST)), "floor": F.lit(LOWEST)})
    near = stored(search(used, anyone, steps, 1, positives, True).where(F.size("best") > 0), "positives")
    scores = F.transform("best", lambda b: b["score"])
    last = F.element_at(scores, -1)
    unused = F.array_repeat(F.lit(LOWEST), F.lit(positives) - F.size("best"))
    limited = anchors.join(near, F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id", "label", "vector", F.concat(scores, unused).alias("limits"),
        F.least(F.ceil(last * percent / 100) - 1, last).alias("floor"),
    )
    slots = search(used, limited, steps, positives, negatives, False).withColumnRenamed("best", "slots")
    windows = near.join(slots, "anchor_id").select("anchor_id", "slots", F.posexplode("best").alias("window", "positive"))
    inside = F.filter(
        "slots", lambda s: (s["slot"] >= F.col("window")) & (100 * s["score"] >= percent * F.col("positive.score"))
        & (s["score"] <= F.col("positive.score")),
    )
    return windows.select("anchor_id", "positive", F.posexplode(F.slice(inside, 1, negatives)).alias("place", "negative")).select(
        "anchor_id", F.col("positive.id").alias("positive_id"), (F.col("place") + 1).cast("int").alias("rank"),
        F.col("negative.id").alias("negative_id"), F.col("positive.score").alias("positive_score"),
        F.col("negative.score").alias("negative_score"),
    )


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for one row in a hundred, after every seventh row has moved on to the next label."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").withColumn("label", moved)
    return hard_negatives(rows, F.col("vec_id") % 100 == 0)
