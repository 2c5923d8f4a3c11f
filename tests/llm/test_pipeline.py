"""The whole corpus pipeline over a small table with planted rows, and retrieval against plain BM25."""

from __future__ import annotations

import math
import random
import uuid
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import sf_path
from fjordcast.llm import decontamination


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeinorst", k=draw.randint(3, 8))) for _ in range(n))


def test_each_stage_drops_its_own_documents(spark, data_dir, scratch):
    """Rows with and without ids are judged alike, and clean ones stay. The texts are made up for the test."""
    tables, folder = sf_path(data_dir, "sf0.001"), f"{scratch}/corpus-{uuid.uuid4().hex}"
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{tables}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    toxic = docs.join(labels.where("toxic = 1"), "doc_id", "left_semi").orderBy("doc_id").first()["text"]
    item = spark.read.parquet(f"{tables}/benchmark.parquet").where(F.length("text") > 100).orderBy("item_id").first()["text"]
    base, other = prose(1, 200), prose(2, 200)
    planted = [
        (10**9, base, "kept"), (10**9 + 1, base.upper(), "copy"), (None, base + " more", "near copy"),
        (None, prose(3, 80) + " " + item + " " + prose(4, 80), "leak"), (10**9 + 2, prose(5, 80) + " " + item, "leak"),
        (None, toxic + " " + prose(6, 10), "toxic"), (None, other, "kept"), (None, None, "kept"), (10**9 + 3, prose(7, 50), "kept"),
    ]
    extra = spark.createDataFrame(planted, "doc_id long, text string, source string")
    docs.unionByName(extra, allowMissingColumns=True).write.parquet(f"{folder}/documents.parquet")
    left = corpus_pipeline.run(spark, folder)
    assert set(docs.columns) < set(left.columns)
    rows = left.where(F.col("source").isin([s for _, _, s in planted])).select("doc_id", "text", "source").collect()
    # Which of two equal texts stays is up to the stage that drops copies.
    texts = Counter((r["text"] or "").lower() for r in rows)
    assert texts[base] == 1 and texts[other] == 1 and texts[prose(7, 50)] == 1
    assert {r["source"] for r in rows} <= {"kept", "copy"}
    assert 0 < left.count() < docs.count() + len(planted)


def test_retrieval_equals_plain_bm25():
    """Skipping blocks of items loses none that reaches the threshold."""
    draw = random.Random(8)
    words = prose(9, 400).split()
    items = [(i, " ".join(draw.choices(words, k=draw.randint(5, 40)))) for i in range(300)]
    index = decontamination.build_index(items)
    sizes = [len(text.split()) for _, text in items]
    spread = Counter(w for _, text in items for w in set(text.split()))
    k1, b, mean = decontamination.K1, decontamination.B, sum(sizes) / len(sizes)
    queries = [set(items[q][1].split()[: draw.randint(3, 40)]) | set(draw.choices(words, k=30)) for q in range(0, 300, 3)]
    expected = {}
    for i, text in items:
        weights = {
            w: math.log(1 + (len(items) - spread[w] + 0.5) / (spread[w] + 0.5)) * n * (k1 + 1)
            / (n + k1 * (1 - b + b * len(text.split()) / mean))
            for w, n in Counter(text.split()).items()
        }
        for q, query in enumerate(queries):
            score = sum(x for w, x in weights.items() if w in query) / sum(weights.values())
            if score >= decontamination.LEAST_SCORE:
                expected[q, i] = score
    number = {int(h): at for at, h in enumerate(index.words)}
    pairs = sorted((q, number[int(decontamination.item_words(w)[0])]) for q, query in enumerate(queries) for w in query if w in spread)
    found = decontamination.retrieve(index, *(np.array(x) for x in zip(*pairs)))
    got = {(q, index.ids[i]): s for q, i, s in zip(*(x.tolist() for x in found))}
    assert got.keys() == expected.keys() and len(got) > 50
    assert all(math.isclose(got[key], expected[key], rel_tol=1e-9) for key in got)
