"""Benchmark items that occur in training texts, found by ranked retrieval and then verified.

The items form an inverted index with BM25 weights. Weights are divided by the score of an item
against itself, so one threshold suits items of any length. Every document is cut into overlapping
passages, each long enough to hold the longest item, and every passage is a query. Block-max WAND
skips what can't reach the threshold: passages first by the highest weights of their words over all
items, then items by the highest weights in their block, and only the rest is scored. No result is
lost by this, as both are upper bounds. A retrieved item counts if the passage covers its question
and its answer.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordcast.llm.bpe import ragged
from fjordcast.llm.stored import stored
from fjordcast.llm.words import SIGNS, find_words, slices

#: Items per index. A larger benchmark takes several indexes, each broadcast in turn.
ITEMS_PER_INDEX = 20_000
#: Items whose highest weights are kept together.
BLOCK_ITEMS = 16
K1, B = 1.2, 0.75
#: Least share of an item's score against itself, and of the word pairs of its question and answer.
LEAST_SCORE, LEAST_OVERLAP = 0.5, 0.5
HITS = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, first_word long"


def item_words(text: str | None) -> np.ndarray:
    """Hashes of an item's lower-cased words without punctuation."""
    return find_words(pa.array([(text or "").lower()]), SIGNS).hashes


def pairs(words: np.ndarray) -> set[tuple[int, int]]:
    """Neighbouring words; of a single word, the word itself."""
    listed = words.tolist()
    return set(zip(listed, listed[1:])) or {(w, w) for w in listed}


class Postings:
    """Weights of words in numbered places (items or blocks of them), word after word."""

    def __init__(self, entries: dict[int, dict[int, float]], words: list[int]):
        self.size = np.array([len(entries[w]) for w in words])
        self.start = np.cumsum(self.size) - self.size
        self.place = np.array([p for w in words for p in entries[w]])
        self.weight = np.array([x for w in words for x in entries[w].values()])

    def scores(
        self, query: np.ndarray, word: np.ndarray, places: int, blocks: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Total weight per query and place, from the distinct words of each query, as key and sum.

        A key is the query's number times ``places`` plus the place. If ``blocks`` lists keys of queries and
        blocks of places, places in other blocks are skipped.
        """
        at = ragged(self.start[word], self.size[word])
        owner = np.repeat(query, self.size[word])
        if blocks is not None:
            inside = np.isin(owner * -(-places // BLOCK_ITEMS) + self.place[at] // BLOCK_ITEMS, blocks)
            at, owner = at[inside], owner[inside]
        keys = owner * places + self.place[at]
        order = np.argsort(keys, kind="stable")
        keys, weight = keys[order], self.weight[at][order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        return keys[first], np.add.reduceat(weight, first) if len(first) else np.zeros(0)


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's answer is its last line or sentence; without one, its last third."""
    body = text.strip()
    at = max(body.rstrip(".!?\n ").rfind(c) for c in ".!?\n") + 1
    if not body[:at].split() or not body[at:].split():
        words = body.split()
        cut = len(words) - max(1, len(words) // 3)
        return " ".join(words[:cut]), " ".join(words[cut:])
    return body[:at], body[at:]


@dataclass
class Index:
    """Postings of word hashes by item and by block of items, and each word's highest weight."""

    ids: list[int]
    items: Postings
    blocks: Postings
    words: np.ndarray
    highest: np.ndarray
    parts: list[tuple[set, set]]
    longest: int


@dataclass
class Benchmark:
    """What the weights of an item depend on besides its own words, over the items of all indexes."""

    items: int
    mean: float
    longest: int
    spread: dict[int, int]  # by word, the number of items that have it


def item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each item and distinct word of it; the item's first row has its length, the others 0."""
    for batch in batches:
        for shard, text in zip(batch.column("shard").to_pylist(), batch.column("text").to_pylist()):
            words = item_words(text)
            terms = np.unique(words).view(np.int64)
            if len(terms):
                sizes = np.append(len(words), np.zeros(len(terms) - 1, np.int64))
                columns = (np.full(len(terms), shard), terms, sizes)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shard", "word", "size"])


def build_index(items: list[tuple[int, str]], benchmark: Benchmark | None = None) -> Index:
    """An index over items of (id, text); items without words are left out.

    If these are only some of the items, ``benchmark`` describes all.
    """
    texts = [(i, t, item_words(t)) for i, t in items]
    texts = [(i, t, w) for i, t, w in texts if len(w)]
    if benchmark is None:
        sizes = [len(w) for _, _, w in texts]
        spread = Counter(x for _, _, w in texts for x in set(w.tolist()))
        benchmark = Benchmark(len(texts), sum(sizes) / max(1, len(texts)), max(sizes, default=1), spread)
    total, mean, spread = benchmark.items, benchmark.mean, benchmark.spread
    postings, blocks = defaultdict(dict), defaultdict(dict)
    for at, (_, _, words) in enumerate(texts):
        norm = K1 * (1 - B + B * len(words) / mean)
        weight = {
            x: math.log(1 + (total - spread[x] + 0.5) / (spread[x] + 0.5)) * n * (K1 + 1) / (n + norm)
            for x, n in Counter(words.tolist()).items()
        }
        own = sum(weight.values())
        for x, w in weight.items():
            postings[x][at] = w / own
            block = blocks[x]
            block[at // BLOCK_ITEMS] = max(block.get(at // BLOCK_ITEMS, 0.0), w / own)
    known = np.array(sorted(postings), np.uint64)
    highest = np.array([max(postings[x].values()) for x in known.tolist()])
    parts = [tuple(pairs(item_words(half)) for half in question_and_answer(t)) for _, t, _ in texts]
    listed = known.tolist()
    return Index([i for i, _, _ in texts], Postings(postings, listed), Postings(blocks, listed), known, highest, parts, benchmark.longest)


def retrieve(index: Index, query: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, item and score wherever an item's score reaches the threshold.

    ``query`` and ``word`` list the distinct words of all queries. Queries whose words can't reach
    the threshold go first, then, for each query, the blocks of items in which it can't reach it.
    """
    least = LEAST_SCORE - 1e-9
    hopeful = np.bincount(query, index.highest[word]) >= least
    query, word = query[hopeful[query]], word[hopeful[query]]
    blocks = -(-len(index.ids) // BLOCK_ITEMS)
    keys, bound = index.blocks.scores(query, word, blocks)
    open_blocks = keys[bound >= least]
    some = np.isin(query, open_blocks // blocks)
    keys, score = index.items.scores(query[some], word[some], len(index.ids), open_blocks)
    found = score >= least
    return keys[found] // len(index.ids), keys[found] % len(index.ids), score[found]


def search(batches: Iterator[pa.RecordBatch], index: Index) -> Iterator[pa.RecordBatch]:
    """One row per document and item found in it, with the best of its passages."""
    stride = index.longest
    for batch in slices(batches):
        words = find_words(pc.utf8_lower(pc.fill_null(batch.column("text"), "")), SIGNS)
        counts = words.counts()
        passages = np.maximum(1, -(-counts // stride) - 1)
        before = np.cumsum(passages) - passages
        place = np.minimum(np.searchsorted(index.words, words.hashes), len(index.words) - 1)
        known = np.flatnonzero(index.words[place] == words.hashes)
        owner = words.owner()[known]
        piece = (known - words.first[owner]) // stride
        late, early = piece < passages[owner], piece > 0
        query = np.append((before[owner] + piece)[late], (before[owner] + piece - 1)[early])
        entries = np.unique(query * len(index.words) + np.append(place[known][late], place[known][early]))
        if not len(entries):
            continue
        found = retrieve(index, entries // len(index.words), entries % len(index.words))
        best: dict[tuple[int, int], tuple] = {}
        for passage, item, score in zip(*(x.tolist() for x in found)):
            text = int(np.searchsorted(before, passage, side="right")) - 1
            first = (passage - int(before[text])) * stride
            near = words.hashes[words.first[text] + first : min(words.first[text] + first + 2 * stride, words.first[text + 1])]
            grams = pairs(near) | {(w, w) for w in near.tolist()}
            overlaps = [len(part & grams) / max(1, len(part)) for part in index.parts[item]]
            if min(overlaps) >= LEAST_OVERLAP and ((text, item) not in best or score > best[text, item][2]):
                best[text, item] = batch.column("doc_id")[text].as_py(), index.ids[item], score, *overlaps, first
        if best:
            columns = [pa.array(c, t) for c, t in zip(zip(*best.values()), (pa.int64(), pa.int64(), *[pa.float64()] * 3, pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "first_word"])


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document of ``docs`` and item of ``items`` (item_id, text) that its text holds.

    Returns doc_id, item_id, score (share of the item's score against itself), the shares of its
    question and answer that the passage covers, and the passage's first word. Null or empty texts
    on either side match nothing. Rows that repeat a document are reported again; rows that repeat
    an item count once.
    """
    spark = docs.sparkSession
    listed = items.select("item_id", "text").where("text is not null").distinct()
    shards = max(1, -(-listed.count() // ITEMS_PER_INDEX))
    listed = listed.withColumn("shard", F.expr(f"pmod(xxhash64(item_id, text), {shards})"))
    if shards > 1:
        terms = stored(listed.mapInArrow(item_terms, "shard long, word long, size long"), "item-terms")
        sizes = terms.where("size > 0").agg(F.count("*"), F.avg("size"), F.max("size")).first()
        spread = stored(terms.groupBy("word").agg(F.count("*").alias("n"), F.collect_set("shard").alias("shards")), "item-words")
    found = None
    for shard in range(shards):
        benchmark = None
        if shards > 1:
            own_words = spread.where(F.array_contains("shards", F.lit(shard).cast("long"))).select("word", "n").collect()
            benchmark = Benchmark(*sizes, {w % (1 << 64): n for w, n in own_words})
        own = listed.where(F.col("shard") == shard).select("item_id", "text").orderBy("item_id", "text")
        index = build_index([tuple(r) for r in own.collect()], benchmark)
        if not index.ids:
            continue
        shipped = spark.sparkContext.broadcast(index)
        hits = docs.select("doc_id", "text").mapInArrow(lambda rows, shipped=shipped: search(rows, shipped.value), HITS)
        found = hits if found is None else found.union(hits)
    return spark.createDataFrame([], HITS) if found is None else found


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that the documents contain."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
