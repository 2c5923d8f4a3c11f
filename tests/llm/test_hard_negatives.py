"""Hard negatives against a plain ranking of all rows, on small vectors made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fjordcast.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, anchor_id string, best int"


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)


def plain(rows, anchors, steps=4, k=5, percent=80):
    """Every anchor's positives and windows from a full sort."""
    usable = {(i, n, tuple(v)) for i, n, v in rows if None not in (i, n, v) and all(x is not None and abs(x) < float("inf") for x in v)}
    found, done = [], set()
    for i, n, v in sorted(usable):
        if i not in anchors or i in done:
            continue
        done.add(i)
        ranked = sorted((-sum((steps * a // 1) * (steps * b // 1) for a, b in zip(v, w)), j, m) for j, m, w in usable if j != i)
        ranked = [(int(-s), j, m) for s, j, m in ranked]
        for top, p, _ in [r for r in ranked if r[2] == n][:k]:
            window = dict.fromkeys((s, j) for s, j, m in ranked if m != n and percent * top <= 100 * s <= 100 * top)
            window = list(window)[:k]
            found += [(i, p, rank, j, top, s) for rank, (s, j) in enumerate(window, 1)]
    return sorted(found)


def test_windows_equal_a_full_sort(spark):
    draw = random.Random(3)
    # Coarse components make many equal scores.
    rows = [(i, draw.randrange(3), [draw.choice([-0.25, 0.0, 0.25, 0.5, 1.0]) for _ in range(6)]) for i in range(400)]
    rows += rows[:50] + [(900, None, [1.0]), (901, 1, None), (902, 1, [float("nan")] * 6), (903, 1, [float("inf")] * 6), (904, 1, [None, 1.0])]
    rows += [(None, 1, [1.0] * 6), (905, 1, []), (906, 2, [1.0, 1.0]), (20, 2, [1.0] * 6)]
    got = hard_negatives(frame(spark, rows), F.col("vec_id") % 10 == 0, steps=4)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = plain(rows, set(range(0, 1000, 10)))
    assert len(want) > 500 and sorted(map(tuple, got.collect())) == want


def test_few_rows_give_what_there_is(spark):
    everyone = F.lit(True)
    assert hard_negatives(frame(spark, []), everyone).count() == 0
    assert hard_negatives(frame(spark, [(1, 1, [1.0])]), everyone).count() == 0
    # Negative positives have an empty window, whatever lies below them.
    assert hard_negatives(frame(spark, [(1, 1, [1.0]), (2, 1, [-1.0]), (3, 2, [-1.0])]), F.col("vec_id") == 1).count() == 0
