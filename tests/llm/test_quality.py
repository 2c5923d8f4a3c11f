"""Quality learned from good texts alone, on prose and junk made up for the tests."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from fjordcast.llm import quality

SCHEMA = "doc_id long, text string, quality int, good string"


def text(draw: random.Random, good: bool) -> str:
    words = ["".join(draw.choices("aeinorst", k=draw.randint(2, 9))) for _ in range(draw.randint(30, 200))]
    if good:
        return " ".join(words).capitalize() + "."
    kind = draw.randrange(3)
    return " | ".join(words) if kind == 0 else "!! ".join(words).upper() if kind == 1 else " ".join(words[:3] * 40)


@pytest.fixture(scope="module")
def texts():
    """Three quarters are good."""
    draw = random.Random(5)
    return [(i, text(draw, i % 4 > 0)) for i in range(4000)]


def test_bad_texts_are_told_without_any_bad_label(spark, texts):
    odd = [(None, None), (9000, ""), (9001, None), (1, texts[1][1]), (9002, "a" * 100_000)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in texts + odd], SCHEMA).repartition(3)
    trusted = spark.createDataFrame([(i,) for i in range(0, 1200) if i % 4] + [(1,), (None,), (77777,)], "doc_id long")
    rows = quality.score_quality(docs, trusted).collect()
    assert len(rows) == len(texts) + len(odd) and all(0 <= r["quality"] <= 1 for r in rows)
    unseen = [(r["doc_id"] % 4 > 0, r["quality"] >= 0.5) for r in rows if r["doc_id"] is not None and 1200 <= r["doc_id"] < 4000]
    for kind in (True, False):
        told = [guess == kind for good, guess in unseen if good == kind]
        assert sum(told) >= 0.98 * len(told)


def test_without_trusted_or_any_texts(spark, texts):
    docs = spark.createDataFrame([(*r, 1, "x") for r in texts[:5]], SCHEMA)
    nobody = spark.createDataFrame([], "doc_id long")
    assert {r["quality"] for r in quality.score_quality(docs, nobody).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), nobody).count() == 0


def test_measures_of_hand_counted_texts():
    named = [dict(zip(quality.MEASURES, row)) for row in quality.measures(pa.array(["Ab ab !! 12 12\n", "", "é é é"])).tolist()]
    first = named[0]
    assert first["capitals"] == 1 / 4 and first["signs"] == 2 / 10 and first["digits"] == 4 / 10
    assert (first["sign_words"], first["repeated_words"], first["same_as_before"], first["lines"]) == (1 / 5, 1 / 5, 1 / 5, 1 / 5)
    assert set(named[1].values()) == {0.0}
    assert named[2]["beyond_ascii"] == 1 and named[2]["repeated_words"] == pytest.approx(2 / 3)
