"""Words that merely begin like an insult aren't one. The sentences are made up for the test."""

from __future__ import annotations

from fjordcast.llm import toxicity

CLEAN = [
    "We followed the path to the lake.", "Das ist ein schönes Wort.", "This idiom is old.", "Morocco has a long coast.",
    "You may lose your way in the clowder of cats.", "He is a worthy guest, and you know it.",
]
TOXIC = ["You are a pathetic idiot.", "She called you a moron, you worthless clown!"]


def test_clean_sentences_stay_below_one_half(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    stems, prior = toxicity.learn_stems(spark.read.parquet(f"{folder}/documents.parquet"), toxicity.training_labels(spark, folder))
    rows = spark.createDataFrame(list(enumerate(CLEAN + TOXIC)), "doc_id long, text string")
    scores = {r["text"]: r["toxicity"] for r in toxicity.score_toxicity(rows, stems, prior).collect()}
    assert {t for t, s in scores.items() if s >= 0.5} == set(TOXIC), scores
    # What is learned still finds the labelled documents that were held out.
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(toxicity.held_out())
    judged = toxicity.document_toxicity(spark, folder).join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    counts = {(r["toxic"], r["predicted"]): r["count"] for r in judged}
    assert counts.get((1, 0), 0) <= 0.1 * counts[1, 1] and counts.get((0, 1), 0) <= 0.02 * counts[0, 0], counts
