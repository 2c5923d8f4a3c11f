"""Passages that repeat across documents, found by parsing every document against all others.

Each document is factored against the whole corpus, in the manner of relative Lempel-Ziv parsing:
a factor is a stretch of words that also stands earlier, in a smaller doc_id or earlier in the same
document. The reference index holds every phrase of ``length`` words with its earliest place. It
is cut into blocks by phrase, so a phrase meets the one block that can hold it and no document is
compared with blocks that can't match. Every start is looked up, also those that straddle the end
of a factor, so a span is found whichever earlier document each of its parts came from. Factors of
at least ``length`` words become duplicate spans.

Phrases travel as 64-bit hashes: among n phrases, a phrase is taken for another with probability
n / 2^64, which is one in a million at 10^13 phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from fjordcast.llm.bpe import binary_column
from fjordcast.llm.words import Words, find_words, mix, sequence_hashes, slices

WINDOW = 20
#: Text whose phrases are looked up together; a phrase that it repeats is sent once.
CHUNK_BYTES = 1 << 22
NULL_ID = np.iinfo(np.int64).min
PHRASES = "block int, docs binary, counts binary, starts binary, hashes binary"
ANSWERS = "team int, docs binary, counts binary, starts binary"
REPEATS = "doc_key long, starts binary"


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of about CHUNK_BYTES of text, in order of doc_id."""
    held, size = [], 0
    for batch in slices(batches):
        held.append(batch)
        size += batch.column("text").nbytes
        if size >= CHUNK_BYTES:
            yield pa.Table.from_batches(held).sort_by("doc_key").combine_chunks().to_batches()[0]
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).sort_by("doc_key").combine_chunks().to_batches()[0]


def phrase_starts(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and start within the text of every phrase that lies in one text."""
    hashes = sequence_hashes(words.hashes, length)
    owner = words.owner()
    whole = owner[: len(hashes)] == owner[length - 1 :] if len(hashes) else np.zeros(0, bool)
    at = np.flatnonzero(whole)
    return hashes[at], owner[at], at - words.first[owner[at]]


def planes(values: np.ndarray) -> bytes:
    """32-bit integers with all first bytes together, then all second ones, which compresses well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def pack(docs: np.ndarray, starts: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Entries sorted by document: each document, how many it has, and the steps between starts."""
    first = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])[: len(docs)])
    steps = np.diff(starts, prepend=0)
    steps[first] = starts[first]
    return docs[first].tobytes(), planes(np.diff(np.append(first, len(docs)))), planes(steps)


def unpack(docs: bytes, counts: bytes, steps: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The document and the start of every entry that :func:`pack` has packed."""
    counts, steps = from_planes(counts), from_planes(steps)
    upto = np.cumsum(steps)
    before = np.cumsum(counts) - counts
    base = upto[before] - steps[before]
    return np.repeat(np.frombuffer(docs, np.int64), counts), upto - np.repeat(base, counts)


def look_up(batches: Iterator[pa.RecordBatch], blocks: int, length: int) -> Iterator[pa.RecordBatch]:
    """One row per chunk and index block with the phrases to look up there.

    A phrase that repeats within the chunk is settled here: its later places are repeats, and go
    along in rows without hashes.
    """
    for chunk in chunks(batches):
        keys = chunk.column("doc_key").to_numpy()
        hashes, docs, starts = phrase_starts(find_words(chunk.column("text")), length)
        order = np.argsort(hashes, kind="stable")
        ranked = hashes[order]
        new = np.append(True, ranked[1:] != ranked[:-1])[: len(order)]
        first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        earliest = order[first]
        same = (keys[docs[order]] == keys[docs[earliest]]) & (starts[order] == starts[earliest])
        later = np.sort(order[~same])
        rows = [(int(keys[0] % blocks), *pack(keys[docs[later]], starts[later]), b"")] if len(later) else []
        fresh = order[new]
        block = ((hashes[fresh] >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        bounds = np.searchsorted(block, np.arange(blocks + 1))
        for b in np.flatnonzero(np.diff(bounds)).tolist():
            part = np.sort(fresh[bounds[b] : bounds[b + 1]])
            rows.append((b, *pack(keys[docs[part]], starts[part]), hashes[part].tobytes()))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int32()), *(pa.array([r[i] for r in rows], pa.binary()) for i in range(1, 5))],
                names=["block", "docs", "counts", "starts", "hashes"],
            )


def answers(docs: np.ndarray, starts: np.ndarray, teams: int) -> Iterator[pa.RecordBatch]:
    """Repeats as one row per team of documents."""
    team = (mix(docs) % np.uint64(teams)).astype(np.int64)
    order = np.lexsort((starts, docs, team))
    docs, starts, bounds = docs[order], starts[order], np.searchsorted(team[order], np.arange(teams + 1))
    rows = [(t, *pack(docs[bounds[t] : bounds[t + 1]], starts[bounds[t] : bounds[t + 1]])) for t in np.flatnonzero(np.diff(bounds)).tolist()]
    if rows:
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3))]
        yield pa.RecordBatch.from_arrays(columns, names=["team", "docs", "counts", "starts"])


def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All repeats of a team's documents, a row for each document."""
    found = [unpack(r["docs"], r["counts"], r["starts"]) for batch in batches for r in batch.to_pylist()]
    if found:
        docs, starts = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(docs, kind="stable")
        docs, starts = docs[order], starts[order]
        first = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
        column = binary_column(starts.astype("<u4"), np.append(first, len(docs)))
        yield pa.RecordBatch.from_arrays([pa.array(docs[first]), column], names=["doc_key", "starts"])


def index_block(batches: Iterator[pa.RecordBatch], teams: int) -> Iterator[pa.RecordBatch]:
    """Answers all look-ups of one index block: the places whose phrase stands earlier elsewhere."""
    hashes, docs, starts = [], [], []
    for batch in batches:
        for row in batch.to_pylist():
            doc, start = unpack(row["docs"], row["counts"], row["starts"])
            if row["hashes"]:
                hashes.append(np.frombuffer(row["hashes"], np.uint64))
                docs.append(doc)
                starts.append(start.astype(np.uint32))
            else:
                yield from answers(doc, start, teams)
    if not hashes:
        return
    hashes, docs, starts = np.concatenate(hashes), np.concatenate(docs), np.concatenate(starts)
    order = np.argsort(hashes)
    ranked = hashes[order]
    again = ranked[1:] == ranked[:-1]
    order = order[np.append(again, False) | np.append(False, again)]
    hashes, docs, starts = hashes[order], docs[order], starts[order]
    order = np.lexsort((starts, docs, hashes))
    hashes, docs, starts = hashes[order], docs[order], starts[order]
    new = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(hashes)), 0))
    later = (docs != docs[first]) | (starts != starts[first])
    yield from answers(docs[later], starts[later].astype(np.int64), teams)


def cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Adds each text's duplicate spans and the words that stay."""
    for batch in slices(batches):
        words = find_words(batch.column("text"))
        covered = np.zeros(len(words.hashes) + 1, dtype=np.int32)
        found = [(i, np.frombuffer(x, "<u4")) for i, x in enumerate(batch.column("repeats").to_pylist()) if x]
        if found:
            at = np.concatenate([x + words.first[i] for i, x in found])
            np.add.at(covered, at, 1)
            np.add.at(covered, at + length, -1)
        gone = np.cumsum(covered[:-1]) > 0
        raw, spans, kept = words.data.tobytes(), [], []
        for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
            edge = np.flatnonzero(np.diff(gone[a:b].astype(np.int8), prepend=0, append=0)).tolist()
            spans.append([{"start": x, "end": y} for x, y in zip(edge[::2], edge[1::2])])
            stay = np.flatnonzero(~gone[a:b]) + a
            kept.append(b" ".join([raw[x:y] for x, y in zip(words.start[stay].tolist(), words.end[stay].tolist())]).decode())
        new = [pa.array(words.counts(), pa.int64()), pa.array(spans, SPANS_ARROW), pa.array(kept, pa.string())]
        columns = [c for c in batch.schema.names if c not in ("doc_key", "repeats")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in columns), *new], names=[*columns, "n_words", "duplicate_spans", "kept_text"]
        )


SPANS_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])


def remove_repeated_passages(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """Adds ``n_words``, ``duplicate_spans`` (word ranges, end exclusive) and ``kept_text``.

    A word goes if a run of ``length`` words around it, all of one document, also starts earlier.
    Runs are judged on the input, not on what is left of it. ``kept_text`` has the other words with
    one space between them. A null text has no words; shorter texts than ``length`` stay whole. A
    null doc_id comes before all others. Rows that share a doc_id count as one document. Columns named
    like the new ones, doc_key or repeats are dropped.
    """
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.drop("doc_key", "repeats", "n_words", "duplicate_spans", "kept_text").withColumn(
        "doc_key", F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NULL_ID)))
    )
    asked = keyed.select("doc_key", "text").mapInArrow(lambda rows: look_up(rows, blocks, length), PHRASES)
    found = asked.repartitionById(blocks, F.col("block")).mapInArrow(lambda rows: index_block(rows, blocks), ANSWERS)
    repeats = found.repartitionById(blocks, F.col("team")).mapInArrow(gather, REPEATS)
    joined = keyed.join(repeats.withColumnRenamed("starts", "repeats"), "doc_key", "left")
    schema = StructType([
        *(f for f in keyed.schema if f.name != "doc_key"),
        StructField("n_words", LongType()), StructField("duplicate_spans", ArrayType(SPAN)), StructField("kept_text", StringType()),
    ])
    return joined.mapInArrow(lambda rows: cut(rows, length), schema)


def passage_removals(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, and a digest of the others."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    gone = F.aggregate("duplicate_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", gone.alias("n_removed"), F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
