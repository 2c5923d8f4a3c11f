"""Cleans a document corpus in stages and encodes what is left.

Every stage takes (spark, docs, folder) and returns the documents that stay; the last one adds
their token ids. ``folder`` holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordcast.llm import bpe, content_sort, decontamination, similar_sets, toxicity
from fjordcast.llm.stored import stored


def document_key() -> F.Column:
    """What tells documents apart: the doc_id or, where it is null, a large number drawn from the text."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.lit("no id"), "text").bitwiseAND(F.lit((1 << 63) - 1)))


def without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents whose key isn't a ``doc_id`` of ``found``."""
    gone = found.select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(gone, document_key() == gone["gone"], "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity is below one half; empty texts stay."""
    stems, prior = toxicity.learn_stems(docs, toxicity.training_labels(spark, folder))
    return toxicity.score_toxicity(docs, stems, prior).where("toxicity < 0.5").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return content_sort.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the smallest id, of each group that similar five-word shingles link."""
    classes = similar_sets.similar_documents(docs.select(document_key().alias("doc_id"), "text"), n=5, percent=80)
    return without(docs, classes.where("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark item in their text."""
    keyed = docs.select(document_key().alias("doc_id"), "text")
    return without(docs, decontamination.contaminated(keyed, spark.read.parquet(f"{folder}/benchmark.parquet")))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents with their token ids."""
    return bpe.encode(docs, bpe.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
