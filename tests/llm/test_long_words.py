"""Long words that a polynomial hash takes for one another, and token files read by several tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fjordcast.llm import bpe, token_files, words

#: Two words of the letters a and b whose places follow the parity of their binary digits, made up for the test.
ALIKE = ["".join("ab"[(i.bit_count() + k) % 2] for i in range(2048)) for k in (0, 1)]


def test_unlike_long_words_have_unlike_hashes():
    found = words.find_words(pa.array([f"x {ALIKE[0]}  \n", f"{ALIKE[1]} {ALIKE[0]}", None]))
    assert found.hashes[1] == found.hashes[3] != found.hashes[2]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_long_words_encode_as_the_library_does(name):
    coder = bpe.Codec(bpe.tokenizer_file(name))
    ids, offsets = coder.encode(pa.array(ALIKE))
    whole = coder.tokenizer.encode_batch(ALIKE, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [w.ids for w in whole]


def test_several_tasks_read_the_files_back(spark, scratch):
    docs = spark.createDataFrame([(i, f"text {i} " * 50) for i in range(2000)], "doc_id long, text string").repartition(8)
    folder = f"file://{scratch}/many-token-files"
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        parts = token_files.write_token_files(docs, bpe.tokenizer_file("word_bpe_49k.json"), folder)
    finally:
        spark.conf.unset(merging)
    rows = token_files.read_token_files(parts, folder)
    assert parts.count() > 1 and rows.select(F.spark_partition_id()).distinct().count() > 1
    assert rows.count() == 2000 and np.frombuffer(rows.first()["token_ids"], "<u4").size
