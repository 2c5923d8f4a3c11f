"""Toxicity of whole texts by a weighted finite-state grammar over clauses.

Insulting stems and their weights are learned from labelled documents. Small transducers follow a
clause word by word: insults and threats emit weight; a target raises it, negation and reported
speech lower it. A threat counts only beside the one it is aimed at, so a murder weapon is none, and
labelled documents correct its weight. Composed, they form one machine whose states are combinations of
theirs. Only texts with a match are run through it, and a document's score comes from its heaviest
clause, so that it doesn't grow with the length of the text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fjordcast.llm.words import SIGNS, find_words, slices

#: Labelled documents that the stems are learned from, at most; those with the smallest id hashes.
MOST_LABELLED = 20_000
#: Lengths in bytes of the word beginnings that can be learned as stems.
STEM_LENGTHS = (4, 5, 6, 7, 8)
#: A stem occurs in this share of the toxic documents at least, and so much likelier than in others.
LEAST_SHARE, LEAST_DOCUMENTS, LEAST_LOG_ODDS = 0.01, 3, 3.0
#: A stem gives way to a longer one that has this share of its toxic documents, so that it fits no other words.
AS_FREQUENT = 0.9
#: A stem this many times as frequent as the least is kept even if others explain its texts.
FREQUENT = 3
#: Weight of a threat, in the unit of the learned log odds, before labelled documents show another one,
#: and how many documents it counts for.
THREAT_WEIGHT, THREAT_DOCUMENTS = 4.0, 3
CLAUSE_END = re.compile(r"[.!?;:\n]+")
WORD = re.compile(r"[^\x00-\x26\x28-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")

#: Words that steer the grammar, in English, German, French and Spanish.
TARGETS = "you your you're he she they them du dich dein ihr euch sie tu te toi vous ton tú ti usted ustedes"
NEGATIONS = "not never no don't isn't aren't nicht nie kein keine ne pas jamais nunca jamás tampoco"
REPORTS = "said says quoted claimed called wrote reported sagte schrieb zitierte dit écrit déclaré dijo escribió"
THREATS = "kill murder strangle umbringen töten tuer matar"
#: Targets that only act, and threats whose target follows; that of the others may also stand before.
SUBJECTS, FOLLOWED = set("he she they du tu tú".split()), {"kill", "murder", "strangle"}
#: Words between a threat and its target, the target included.
AIM = 3
CLASSES = {w: c for c, words in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS), ("threat", THREATS)) for w in words.split()}
SYMBOLS = ("insult", "threat", "target", "negation", "report", "word")


def transducers() -> list[tuple[int, dict[tuple[int, str], tuple[int, float]]]]:
    """Each one's number of states, and by state and symbol the next state and the factor emitted."""
    match = {(0, s): (0, float(s in ("insult", "threat"))) for s in SYMBOLS}
    target = {(q, s): (int(q or s == "target"), 1.5 if q else 1.0) for q in (0, 1) for s in SYMBOLS}
    negation = {(q, s): (3 if s == "negation" else max(0, q - 1), 0.4 if q else 1.0) for q in range(4) for s in SYMBOLS}
    report = {(q, s): (int(q or s == "report"), 0.6 if q else 1.0) for q in (0, 1) for s in SYMBOLS}
    return [(1, match), (2, target), (4, negation), (2, report)]


def composed() -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], float]]:
    """The machine that runs all transducers side by side and multiplies what they emit."""
    parts = transducers()
    table = {}
    for state in product(*(range(n) for n, _ in parts)):
        for symbol in SYMBOLS:
            steps = [arcs[q, symbol] for q, (_, arcs) in zip(state, parts)]
            table[state, symbol] = tuple(q for q, _ in steps), math.prod(f for _, f in steps)
    return table


GRAMMAR = composed()
START = (0, 0, 0, 0)


def aimed(words: list[str], at: int) -> bool:
    """Whether the threat at a place of a clause has a target beside it."""
    near = words[at + 1 : at + 1 + AIM] + ([] if words[at] in FOLLOWED else words[max(0, at - AIM) : at])
    return any(CLASSES.get(w) == "target" and w not in SUBJECTS for w in near)


def threat_key(word: str) -> bytes:
    """The name under which a threat's learned weight stands among the stems; no word begins like it."""
    return word.encode() + b" "


def clauses(text: str) -> Iterator[list[str]]:
    return (WORD.findall(clause) for clause in CLAUSE_END.split(text.lower()))


def clause_weight(words: list[str], stems: dict[bytes, float]) -> float:
    """Total weight that the grammar emits over one clause."""
    state, total = START, 0.0
    for at, word in enumerate(words):
        raw = word.encode()
        weight = next((stems[raw[:k]] for k in STEM_LENGTHS if raw[:k] in stems), 0.0)
        symbol = "insult" if weight else CLASSES.get(word, "word")
        if symbol == "threat":
            symbol, weight = ("threat", stems.get(threat_key(word), THREAT_WEIGHT)) if aimed(words, at) else ("word", 0.0)
        state, factor = GRAMMAR[state, symbol]
        total += factor * weight
    return total


def text_weight(text: str, stems: dict[bytes, float]) -> float:
    """Weight of the heaviest clause."""
    return max(clause_weight(words, stems) for words in clauses(text))


def stem_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The first eight bytes of every word as one integer (short words end in zeros), and its text."""
    words = find_words(texts, SIGNS)
    padded = np.append(words.data, np.zeros(8, np.uint8))
    keys = np.zeros(len(words.start), np.uint64)
    for i in range(8):
        letter = np.where(words.start + i < words.end, padded[words.start + i], 0).astype(np.uint64)
        keys |= letter << np.uint64(56 - 8 * i)
    return keys, words.owner()


def beginnings(keys: np.ndarray, length: int) -> np.ndarray:
    """The keys cut to their first ``length`` bytes; zero for words that are shorter."""
    cut = keys >> np.uint64(64 - 8 * length)
    return np.where(cut & np.uint64(0xFF), cut, np.uint64(0))


def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice, label and stem: the number of documents that have it."""
    for batch in slices(batches):
        keys, owner = stem_keys(pc.utf8_lower(pc.fill_null(batch.column("text"), "")))
        toxic = batch.column("toxic").to_numpy().astype(np.int64)
        for length in STEM_LENGTHS:
            cut = beginnings(keys, length)
            pairs = np.unique(np.stack([cut, owner.astype(np.uint64)], axis=1)[cut > 0], axis=0)
            stems, at = np.unique(pairs[:, 0], return_inverse=True)
            bad = np.bincount(at, weights=toxic[pairs[:, 1].astype(np.int64)], minlength=len(stems)).astype(np.int64)
            count = np.bincount(at, minlength=len(stems))
            yield pa.RecordBatch.from_arrays(
                [pa.array([length] * len(stems), pa.int32()), pa.array(stems.view(np.int64)), pa.array(bad), pa.array(count - bad)],
                names=["length", "stem", "toxic", "clean"],
            )


def find_stems(batches: Iterator[pa.RecordBatch], stems: list[bytes]) -> Iterator[pa.RecordBatch]:
    """For each text, which of the stems begin any of its words."""
    values = np.array([int.from_bytes(s, "big") for s in stems], np.uint64)
    lengths = np.array([len(s) for s in stems])
    for batch in slices(batches):
        keys, owner = stem_keys(pc.utf8_lower(pc.fill_null(batch.column("text"), "")))
        found = [[] for _ in range(batch.num_rows)]
        for length in STEM_LENGTHS:
            cut = beginnings(keys, length)
            for i in np.flatnonzero(lengths == length).tolist():
                for text in np.unique(owner[cut == values[i]]).tolist():
                    found[text].append(i)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))], names=["found"])


def find_threats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each labelled text and threat word that it aims at someone."""
    for batch in slices(batches):
        rows = [
            (word, toxic)
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist())
            for word in {w for words in clauses(text or "") for i, w in enumerate(words) if CLASSES.get(w) == "threat" and aimed(words, i)}
        ]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in ((0, pa.string()), (1, pa.int32()))], names=["word", "toxic"])


def covering(found: list[set[int]], odds: list[float], least: int) -> list[int]:
    """Stems that are frequent in toxic texts, and rarer ones that explain texts which others don't.

    Rare words that merely occur in near copies of one toxic text explain nothing more and fall away.
    """
    texts: dict[int, set[int]] = {}
    for t, stems in enumerate(found):
        for i in stems:
            texts.setdefault(i, set()).add(t)
    chosen = [i for i in texts if len(texts[i]) >= FREQUENT * least]
    left = set(range(len(found))).difference(*(texts.pop(i) for i in chosen))
    while texts:
        best = max(texts, key=lambda i: (len(texts[i] & left), odds[i], -i))
        if len(texts[best] & left) < least:
            break
        chosen.append(best)
        left -= texts.pop(best)
    return chosen


def learn_stems(docs: DataFrame, labels: DataFrame) -> tuple[dict[bytes, float], float]:
    """Insulting stems with their log odds, weights of threats that the labels show, and the share of toxic documents.

    ``labels`` has doc_id and toxic (0 or 1; null is left out). At most MOST_LABELLED of them are
    used, and texts that repeat count once.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))
    texts = texts.select("text", "toxic").persist()
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    counts = texts.mapInArrow(count_stems, "length int, stem long, toxic long, clean long")
    odds = F.log((F.sum("toxic") + 0.5) / (bad + 1)) - F.log((F.sum("clean") + 0.5) / (good + 1))
    least = max(LEAST_DOCUMENTS, math.ceil(bad * LEAST_SHARE))
    found = (
        counts.groupBy("length", "stem")
        .agg(F.sum("toxic").alias("documents"), odds.alias("odds"))
        .where((F.col("documents") >= least) & (F.col("odds") >= LEAST_LOG_ODDS))
        .orderBy("length", "stem")
        .collect()
    )
    candidates = {(r["stem"] % (1 << 64)).to_bytes(8, "big")[-r["length"] :]: (r["documents"], r["odds"]) for r in found}
    given_way = {
        stem[:k] for stem, (documents, _) in candidates.items() for k in range(1, len(stem))
        if stem[:k] in candidates and documents >= AS_FREQUENT * candidates[stem[:k]][0]
    }
    stems: dict[bytes, float] = {}
    for stem, (_, weight) in candidates.items():  # shorter ones come first
        if stem not in given_way and not any(stem[:k] in stems for k in range(1, len(stem))):
            stems[stem] = weight
    names, weights = list(stems), list(stems.values())
    toxic = texts.where("toxic = 1").select("text").mapInArrow(lambda rows: find_stems(rows, names), "found array<int>")
    chosen = covering([set(r["found"]) for r in toxic.collect()], weights, least)
    threats = texts.mapInArrow(find_threats, "word string, toxic int").groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    learned = {names[i]: weights[i] for i in chosen}
    for word, with_threat, n in threats.collect():  # a row per threat word at most
        shown = math.log((with_threat + 0.5) / (bad + 1)) - math.log((n - with_threat + 0.5) / (good + 1))
        learned[threat_key(word)] = max(0.0, (THREAT_DOCUMENTS * THREAT_WEIGHT + n * shown) / (THREAT_DOCUMENTS + n))
    texts.unpersist()
    return learned, (bad + 1) / (bad + good + 2)


def weigh(batches: Iterator[pa.RecordBatch], stems: dict[bytes, float], prior: float) -> Iterator[pa.RecordBatch]:
    """Adds each text's score. Texts without any match are known from their words' first bytes."""
    by_length = {k: np.array(sorted(int.from_bytes(s, "big") for s in stems if len(s) == k), np.uint64) for k in STEM_LENGTHS}
    threats = [w.encode()[:8].ljust(8, b"\0") for w in THREATS.split()]
    by_length[8] = np.union1d(by_length[8], np.array([int.from_bytes(w, "big") for w in threats], np.uint64))
    base = math.log(prior / (1 - prior)) - LEAST_LOG_ODDS
    for batch in slices(batches):
        texts = pc.utf8_lower(pc.fill_null(batch.column("text"), ""))
        keys, owner = stem_keys(texts)
        hit = np.zeros(len(keys), dtype=bool)
        for length, known in by_length.items():
            if len(known):
                cut = keys >> np.uint64(64 - 8 * length)
                hit |= known[np.minimum(np.searchsorted(known, cut), len(known) - 1)] == cut
        scores = np.full(batch.num_rows, 1 / (1 + math.exp(-base)))
        for i in np.unique(owner[hit]).tolist():
            scores[i] = 1 / (1 + math.exp(-min(50.0, base + 2 * text_weight(texts[i].as_py(), stems))))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "toxicity"])


def score_toxicity(docs: DataFrame, stems: dict[bytes, float], prior: float) -> DataFrame:
    """Adds ``toxicity`` (0 to 1) to every row, from its whole text; null and empty texts get the
    score of a text without matches. A column of that name is replaced."""
    kept = docs.drop("toxicity")
    schema = StructType([*kept.schema, StructField("toxicity", DoubleType())])
    return kept.mapInArrow(lambda rows: weigh(rows, stems, prior), schema)


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels but for the fifth of the documents that is held out."""
    return spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())


def held_out() -> F.Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labels that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    stems, prior = learn_stems(docs, training_labels(spark, folder))
    return score_toxicity(docs, stems, prior).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
