"""Quality of texts, learned from trusted good texts and all others without a label.

Every text is measured once: capitals, signs, digits, repeated words and the like. A linear model of these
measures minimises the non-negative unbiased risk of positive-unlabelled learning under the squared
loss. Under that loss the risk of any slice of the corpus follows from sums of products of the measures,
so all texts take part, one pass adds them up, and the steps of the descent need only these sums.

The share of good texts isn't known. Where texts are ordered by how much likelier they are among the
trusted ones, no bad text should stand at the top. So the share is the least ratio between the part of all
texts and the part of the trusted ones above a threshold, with a margin for small numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordcast.llm.stored import stored
from fjordcast.llm.words import SIGNS, SPACE, find_words, slices, text_buffers

MEASURES = ("capitals", "signs", "neighbouring_signs", "sign_words", "digits", "repeated_words", "same_as_before", "word_length", "length", "beyond_ascii", "lines")
#: A measure enters the model as its share of each of these, at most 1.
KNEES = np.array([0.01, 0.05, 0.2, 0.5, 1.0])
WIDTH = len(MEASURES) * len(KNEES) + 1
#: Slices of the corpus that the descent goes through in turn, how often, its pace, and the ridge.
SLICES, ROUNDS, PACE, RIDGE = 8, 100, 0.1, 1e-4
#: Thresholds at which the share of good texts is estimated, and the chance that its margin fails.
BINS, FAILING = 500, 0.1
SUMS = "slice int, n long, products binary"


def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def measures(texts: pa.Array) -> np.ndarray:
    """A row of numbers from 0 to 1 for each text, in the order of MEASURES. A text without words has zeros."""
    data, offsets = text_buffers(texts)
    words = find_words(texts)
    count, owner = words.counts(), words.owner()

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[offsets])

    sign = (SIGNS & ~SPACE)[data]
    upto = np.append(0, np.cumsum(sign))
    only_signs = upto[words.end] - upto[words.start] == words.end - words.start
    capital, letter = (data >= 65) & (data <= 90), ((data | 32) >= 97) & ((data | 32) <= 122)
    again = np.append(False, (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1]))[: len(owner)]
    order = np.lexsort((words.hashes, owner))
    new = np.ones(len(order), bool)
    new[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    visible = per_text(~SPACE[data])
    columns = [
        share(per_text(capital), per_text(letter)), share(per_text(sign), visible),
        share(per_text(np.append(sign[1:] & sign[:-1], False)[: len(sign)]), count), share(np.bincount(owner[only_signs], minlength=len(count)), count),
        share(per_text((data >= 48) & (data <= 57)), visible), share(count - np.bincount(owner[order][new], minlength=len(count)), count),
        share(np.bincount(owner[again], minlength=len(count)), count), share(visible, count) / 32, np.log1p(count) / 16,
        share(per_text(data >= 0x80), visible), share(per_text(data == 10), count),
    ]
    return np.clip(np.stack(columns, axis=1) * (count > 0)[:, None], 0, 1)


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        values = measures(pc.fill_null(batch.column("text"), "")).astype(np.float32)
        bounds = np.arange(len(values) + 1, dtype=np.int32) * len(MEASURES)
        column = pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column], names=["doc_id", "measures"])


def inputs(column: pa.Array) -> np.ndarray:
    """What the model sees of each text: its measures against every knee, and a one."""
    values = pc.list_flatten(column).to_numpy().reshape(len(column), -1, 1)
    return np.append(np.minimum(values / KNEES, 1).reshape(len(column), WIDTH - 1), np.ones((len(column), 1)), axis=1)


def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the products of all inputs, for each slice and (as slice -1) for the trusted texts."""
    total, n = np.zeros((SLICES + 1, WIDTH, WIDTH)), np.zeros(SLICES + 1, np.int64)
    for batch in batches:
        x, part = inputs(batch.column("measures")), batch.column("slice").to_numpy()
        trusted = batch.column("trusted").to_numpy(zero_copy_only=False)
        for k, some in [(-1, trusted), *((k, part == k) for k in range(SLICES))]:
            total[k] += x[some].T @ x[some]
            n[k] += some.sum()
    rows = [pa.array([*range(SLICES), -1], pa.int32()), pa.array(n), pa.array([t.tobytes() for t in total], pa.binary())]
    yield pa.RecordBatch.from_arrays(rows, names=["slice", "n", "products"])


def added(group: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py()) for x in group.column("products"))
    return pa.table({"slice": group.column("slice")[:1], "n": [pc.sum(group.column("n")).as_py()], "products": pa.array([total.tobytes()], pa.binary())})


def good_share(measured: DataFrame, ratio: np.ndarray) -> float:
    """The estimated share of good texts, from the order that ``ratio`` gives them."""
    place = F.least(F.greatest(F.floor(F.col("ratio") * 100), F.lit(0)), F.lit(BINS - 1))
    rows = weighed(measured, ratio, "ratio").groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.sum(F.col("trusted").cast("int")).alias("good"))
    counts = np.zeros((2, BINS))
    for row in rows.collect():  # at most BINS rows
        counts[:, int(row["bin"])] = row["n"], row["good"]
    everyone, good = counts[:, ::-1].cumsum(axis=1)
    all_above, good_above = everyone / everyone[-1], np.maximum(good / good[-1], 1e-9)
    margin = sum(math.sqrt(math.log(4 / FAILING) / 2 / n) for n in (everyone[-1], good[-1]))
    best = np.argmin((all_above + margin) / good_above)
    return float(min(1.0, all_above[best] / good_above[best]))


def descend(corpus: list[np.ndarray], trusted: np.ndarray, prior: float) -> np.ndarray:
    """Weights of least non-negative risk. Each matrix has mean products; its last column is the mean input."""
    everyone = sum(corpus) / len(corpus) + RIDGE * np.eye(WIDTH)
    steer = np.linalg.inv(everyone)
    weights = steer @ (2 * prior * trusted[:, -1] - everyone[:, -1])
    one = np.eye(WIDTH)[-1]
    for _ in range(ROUNDS):
        for part in corpus:
            above = weights + one  # the model's value plus one, as weights
            rest = above @ part @ above / 4 - prior * (above @ trusted @ above) / 4
            slope = (part @ above - prior * trusted @ above) / 2
            # A negative risk of the bad texts means overfitting; that step is taken back instead.
            step = prior * trusted @ (weights - one) / 2 + slope + RIDGE * weights if rest >= 0 else -slope
            weights = weights - PACE * steer @ step
    return weights


def weighed(measured: DataFrame, weights: np.ndarray, name: str) -> DataFrame:
    """Adds the model's value for each row."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in measured.schema) + f", {name} double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = inputs(batch.column("measures")) @ weights
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], names=[*batch.schema.names, name])

    return measured.mapInArrow(run, schema)


def score_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """doc_id and ``quality`` (0 to 1) of every row of ``docs``; ``trusted`` has the doc_ids of good texts.

    Whole texts count; null and empty ones have all measures zero and are scored like any other. Other
    columns are ignored, repeated rows are scored alike, and a null doc_id is never trusted. Without any
    trusted text every score is one half. An empty table gives no rows.
    """
    known = trusted.select(F.col("doc_id").alias("good")).distinct()
    measured = docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, measures array<float>")
    measured = measured.join(known, F.col("doc_id") == F.col("good"), "left").select(
        "doc_id", "measures", F.col("good").isNotNull().alias("trusted"), F.pmod(F.xxhash64("measures"), F.lit(SLICES)).cast("int").alias("slice")
    )
    measured = stored(measured, "measures")
    sums = {r["slice"]: r for r in measured.mapInArrow(products, SUMS).groupBy("slice").applyInArrow(added, SUMS).collect()}  # SLICES + 1 rows
    mean = {k: np.frombuffer(r["products"]).reshape(WIDTH, WIDTH) / r["n"] for k, r in sums.items() if r["n"]}
    if -1 not in mean:
        return measured.select("doc_id", F.lit(0.5).alias("quality"))
    good, corpus = mean.pop(-1), list(mean.values())
    ratio = np.linalg.solve(sum(corpus) / len(corpus) + RIDGE * np.eye(WIDTH), good[:, -1])
    weights = descend(corpus, good, good_share(measured, ratio))
    value = F.least(F.greatest((F.col("value") + 1) / 2, F.lit(0.0)), F.lit(1.0))
    return weighed(measured, weights, "value").select("doc_id", value.alias("quality"))


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from the good labels that are not held out."""
    trusted = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out() & (F.col("quality") == 1))
    scores = score_quality(spark.read.parquet(f"{folder}/documents.parquet"), trusted)
    return scores.select("doc_id", held_out().alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.5).cast("int").alias("predicted"))
