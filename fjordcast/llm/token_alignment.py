"""Aligns the tokens of two tokenizers over whole texts, and tells how usual each link is in the corpus.

Both tokenizers encode a whole text first. Where a token of each begins with a space at the same byte,
the text is parted into windows, which are mostly words. A window is its two tuples of token ids, and
each distinct one is aligned once for a chunk of texts: the places where tokens of both end part it into
groups, and tokens whose bytes overlap are linked.

A chunk keeps its distinct windows and, for each text, their numbers. Its distinct links travel with
their counts to the block of their second token, where all chunks' counts are added; the sums travel back.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordcast.llm.bpe import Codec, binary_column, ragged, tokenizer_file, vocabulary_bytes
from fjordcast.llm.repeated_passages import from_planes, planes
from fjordcast.llm.stored import stored
from fjordcast.llm.words import mix, piece_hashes, slices, text_buffers

#: Bytes of text that are encoded at a time, and that make a chunk.
ENCODED_BYTES, CHUNK_BYTES = 1 << 19, 1 << 21
#: Chunks in a stored file, and so in memory at once while the file is written or read.
CHUNKS_PER_FILE = 4
CHUNKS = (
    "chunk long, docs array<long>, sizes binary, windows binary, "
    "ids_a binary, lengths_a binary, ids_b binary"
)
ASKED = "block int, chunk long, pairs binary, counts binary"
ANSWERS = "chunk long, pairs binary, counts binary, best binary"
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
SPACE_MARK = "▁"


def piece_model(name: str, folder: str | None = None) -> bytes:
    """Contents of a sentencepiece model; the folder defaults to the one TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def piece_bytes(model) -> list[bytes]:
    """The bytes of each piece id."""
    pieces = [(model.id_to_piece(i), model.is_byte(i)) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if raw else p.replace(SPACE_MARK, " ").encode() for p, raw in pieces]


class Spelling:
    """The bytes of a tokenizer's tokens."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens])
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.spaced = np.array([t[:1] == b" " for t in tokens])
        self.marks = mix(np.arange(1, len(tokens) + 1))

    def spells(self, ids: np.ndarray, upto: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text, whether its tokens' bytes are those of the text."""
        length = np.diff(np.append(0, np.cumsum(self.size[ids]))[upto])
        same = length == np.diff(offsets)
        some = ids[np.repeat(same, np.diff(upto))]
        wrong = self.data[ragged(self.start[some], self.size[some])] != data[np.repeat(same, np.diff(offsets))]
        same[np.repeat(np.flatnonzero(same), length[same])[wrong]] = False
        return same


class PlainCodec(Codec):
    """Encodes special tokens' names in a text as plain text."""

    def __init__(self, text: str):
        super().__init__(text)
        self.plain = type(self.tokenizer).from_str(text)
        self.plain.no_truncation()
        self.plain.encode_special_tokens = True

    def fragment_ids(self, fragments: list[bytes]) -> list[list[int]]:
        named = {i: self.plain.encode(f.decode(), add_special_tokens=False).ids for i, f in enumerate(fragments) if b"<|" in f or b"|>" in f}
        others = iter(super().fragment_ids([f for i, f in enumerate(fragments) if i not in named]))
        return [named[i] if i in named else next(others) for i in range(len(fragments))]


class Aligner:
    """A byte-level tokenizer (A) and a sentencepiece model (B)."""

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor

        self.codec, self.model = PlainCodec(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.a, self.b = Spelling(vocabulary_bytes(json.loads(byte_level))), Spelling(piece_bytes(self.model))

    def encode(self, texts: pa.Array) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """All ids of the texts after a space, and each text's number of them, by both tokenizers.

        Texts that are empty or that the tokens don't spell have none.
        """
        spaced = pc.binary_join_element_wise(" ", texts, "")
        data, offsets = text_buffers(spaced)
        a, upto_a = self.codec.encode(spaced)
        listed = self.model.encode(texts.to_pylist(), num_threads=1)
        upto_b = np.cumsum([0, *map(len, listed)])
        b = np.fromiter(chain.from_iterable(listed), np.uint32, int(upto_b[-1]))
        good = (np.diff(offsets) > 1) & self.a.spells(a, upto_a, data, offsets) & self.b.spells(b, upto_b, data, offsets)
        sizes = np.diff(upto_a), np.diff(upto_b)
        return tuple((ids[np.repeat(good, n)], n * good) for ids, n in zip((a, b), sizes))


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: bytes) -> Aligner:
    """One per Python worker."""
    return Aligner(byte_level, pieces)


def distinct(hashes: np.ndarray, parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The first of each kind of window, and the kind of every window. A part has ids, first places and lengths.

    Windows that share a hash are compared; one that differs from the first is a kind of its own.
    """
    _, first, kind = np.unique(hashes, return_index=True, return_inverse=True)
    like = first[kind]
    other = np.zeros(len(hashes), bool)
    for ids, start, length in parts:
        other |= length != length[like]
        same = np.flatnonzero(~other)
        differs = ids[ragged(start[same], length[same])] != ids[ragged(start[like[same]], length[same])]
        other[np.repeat(same, length[same])[differs]] = True
    kind[other] = len(first) + np.arange(other.sum())
    return np.append(first, np.flatnonzero(other)), kind


def one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of all batches; each may hold a whole chunk. Arrow's spare memory is given back in between."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]
            pa.default_memory_pool().release_unused()


def chunk_windows(batches: Iterator[pa.RecordBatch], both: Aligner) -> Iterator[pa.RecordBatch]:
    """A row per chunk: its texts as numbers of windows, and the ids of its distinct windows."""
    docs, encoded, size, number = [], [], 0, TaskContext.get().partitionId() << 32
    for batch in slices(batches, most=ENCODED_BYTES):
        docs += batch.column("doc_id").to_pylist()
        encoded.append(both.encode(pc.fill_null(batch.column("text"), "")))
        size += batch.column("text").nbytes
        if size >= CHUNK_BYTES:
            yield packed_windows(number, docs, encoded, both)
            docs, encoded, size, number = [], [], 0, number + 1
            pa.default_memory_pool().release_unused()
    if docs:
        yield packed_windows(number, docs, encoded, both)


def packed_windows(number: int, docs: list[int | None], encoded: list[tuple], both: Aligner) -> pa.RecordBatch:
    """The row of one chunk, from the ids and token counts of its texts."""
    sides = [tuple(np.concatenate(c) for c in zip(*side)) for side in zip(*encoded)]
    starts = [np.cumsum(s.size[ids]) - s.size[ids] for s, (ids, _) in zip((both.a, both.b), sides)]
    shared = np.intersect1d(*(at[s.spaced[ids]] for s, (ids, _), at in zip((both.a, both.b), sides, starts)), assume_unique=True)
    parts, hashes = [], np.zeros(len(shared), np.uint64)
    for s, (ids, _), at in zip((both.a, both.b), sides, starts):
        first = np.searchsorted(at, shared)
        hashes = mix(hashes + piece_hashes(ids, first, s.marks)) if len(first) else hashes
        parts.append((ids, first, np.diff(np.append(first, len(ids)))))
    some, kind = distinct(hashes, parts)
    (_, n_a), (_, n_b) = sides
    ends = np.searchsorted(parts[0][1], np.cumsum(n_a))
    sizes = np.stack([n_a, n_b, np.diff(ends, prepend=0)], axis=1)
    (ids_a, length), (ids_b, _) = ((ids[ragged(first[some], n[some])], n[some]) for ids, first, n in parts)
    columns = [pa.array([c], pa.binary()) for c in (sizes.astype("<i8").tobytes(), *map(planes, (kind, ids_a, length, ids_b)))]
    return pa.RecordBatch.from_arrays(
        [pa.array([number]), pa.array([docs], pa.list_(pa.int64())), *columns],
        names=["chunk", "docs", "sizes", "windows", "ids_a", "lengths_a", "ids_b"],
    )


@dataclass
class Links:
    """The alignment of a chunk's distinct windows, which lie back to back."""

    ids: list[np.ndarray]  # of each tokenizer
    ends: list[np.ndarray]  # byte after each token
    groups: np.ndarray  # byte after each group
    pairs: np.ndarray  # second id times the number of first ids, plus the first id
    per_window: np.ndarray  # links of each window
    stops: np.ndarray  # byte after each window


def links_of(row: dict, sizes: list[np.ndarray]) -> Links:
    """Between two neighbouring token ends lies one token of each tokenizer, and these two are linked."""
    ids = [from_planes(row[c]) for c in ("ids_a", "ids_b")]
    ends = [np.cumsum(s[i]) for s, i in zip(sizes, ids)]
    every = np.union1d(*ends)
    first, second = (i[np.searchsorted(e, every)].astype(np.uint64) for i, e in zip(ids, ends))
    stops = ends[0][np.cumsum(from_planes(row["lengths_a"])) - 1] if len(ids[0]) else np.zeros(0, np.int64)
    per_window = np.diff(np.searchsorted(every, stops, "right"), prepend=0)
    return Links(ids, ends, np.intersect1d(*ends, assume_unique=True), second * np.uint64(len(sizes[0])) + first, per_window, stops)


def ask_counts(batches: Iterator[pa.RecordBatch], blocks: int, sizes: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The distinct links of each chunk with their counts, a row for each block of second tokens."""
    for row in one_by_one(batches):
        links = links_of(row, sizes)
        often = np.bincount(from_planes(row["windows"]), minlength=len(links.per_window))
        pairs, place = np.unique(links.pairs, return_inverse=True)
        counts = np.zeros(len(pairs), np.int64)
        np.add.at(counts, place, np.repeat(often, links.per_window))
        block = (mix(pairs // np.uint64(len(sizes[0]))) % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        bounds = np.searchsorted(block[order], np.arange(blocks + 1))
        rows = [(b, row["chunk"], *(x[order[bounds[b] : bounds[b + 1]]].tobytes() for x in (pairs, counts))) for b in np.flatnonzero(np.diff(bounds)).tolist()]
        if rows:
            types = (pa.int32(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["block", "chunk", "pairs", "counts"])


def answer_counts(batches: Iterator[pa.RecordBatch], kinds: int) -> Iterator[pa.RecordBatch]:
    """Adds up a block's counts and gives each chunk those of its links, and which are their second token's best."""
    asked = [(r["chunk"], np.frombuffer(r["pairs"], "<u8"), np.frombuffer(r["counts"], "<i8")) for batch in batches for r in batch.to_pylist()]
    if not asked:
        return
    pairs, place = np.unique(np.concatenate([p for _, p, _ in asked]), return_inverse=True)
    total = np.zeros(len(pairs), np.int64)
    np.add.at(total, place, np.concatenate([n for _, _, n in asked]))
    second = pairs // np.uint64(kinds)
    first = np.flatnonzero(np.append(True, second[1:] != second[:-1]))
    best = total == np.repeat(np.maximum.reduceat(total, first), np.diff(np.append(first, len(pairs))))
    at = 0
    for chunk, own, _ in asked:
        here = place[at : at + len(own)]
        at += len(own)
        columns = ([chunk], [own.tobytes()], [total[here].tobytes()], [best[here].tobytes()])
        types = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["chunk", "pairs", "counts", "best"])


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sums of consecutive stretches of ``values``, which may be empty."""
    upto = np.append(0, np.cumsum(values))
    ends = np.cumsum(sizes)
    return upto[ends] - upto[ends - sizes]


def group_texts(links: Links, numerals: Spelling) -> tuple[np.ndarray, np.ndarray]:
    """The groups of all windows as text, such as ``12,5|7;3|8,9;``, and where each window's text ends."""
    side = np.concatenate([2 * np.searchsorted(links.groups, e) + k for k, e in enumerate(links.ends)])
    order = np.argsort(side, kind="stable")
    side, ids = side[order], np.concatenate(links.ids)[order]
    text = numerals.data[ragged(numerals.start[ids], numerals.size[ids])]
    after = np.cumsum(numerals.size[ids])
    last = np.flatnonzero(np.append(side[1:] != side[:-1], True)[: len(side)])
    text[after[last] - 1] = np.where(side[last] % 2, ord(";"), ord("|"))
    return text, after[last[1::2]][np.searchsorted(links.groups, links.stops)]


def finish(batches: Iterator[pa.RecordBatch], sizes: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Each text's alignment and sums, from its chunk's windows and the counts that came back."""
    numerals = Spelling([b"%d," % i for i in range(max(map(len, sizes)))])
    for row in one_by_one(batches):
        links, answers = links_of(row, sizes), row["answers"] or ()
        n_a, n_b, n_windows = np.frombuffer(row["sizes"], "<i8").reshape(-1, 3).T
        pairs, counts, best = (np.frombuffer(b"".join(x[c] for x in answers), t) for c, t in (("pairs", "<u8"), ("counts", "<i8"), ("best", bool)))
        order = np.argsort(pairs)
        place = order[np.searchsorted(pairs[order], links.pairs)]
        n_groups = np.diff(np.searchsorted(links.groups, links.stops, "right"), prepend=0)
        per_window = n_groups, links.per_window, *(sums(x[place].astype(np.int64), links.per_window) for x in (best, counts))
        windows = from_planes(row["windows"])
        text, after = group_texts(links, numerals)
        length = np.diff(after, prepend=0)
        text = text[ragged((after - length)[windows], length[windows])]
        upto = np.append(0, np.cumsum(sums(length[windows], n_windows)))
        filled = np.diff(upto) > 0
        text = np.delete(text, upto[1:][filled] - 1)
        upto = upto - np.append(0, np.cumsum(filled))
        columns = [n_a, n_b, *(sums(v[windows], n_windows) for v in per_window)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(row["docs"], pa.int64()), *(pa.array(c, pa.int64()) for c in columns), binary_column(text, upto).cast(pa.string())],
            names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"],
        )


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """One row per row of ``docs`` (doc_id and text; other columns are ignored) with its aligned tokens.

    ``byte_level`` and ``pieces`` are the contents of the two tokenizer files. A space is put before each
    text, and special tokens' names in it are plain text. ``groups`` lists the groups in order, such as
    ``12,5|7;3|8,9``: ids of the first tokenizer, then of the second. ``n_links`` counts pairs of tokens
    that share bytes, ``count_sum`` adds up how often the corpus links the same two ids, and ``n_best``
    counts links that are the most frequent of their second id, ties included. A text that is null or
    empty, or that the tokens don't spell, has zeros and no groups. Repeated rows are texts of their own.
    """
    from sentencepiece import SentencePieceProcessor

    session = docs.sparkSession
    blocks = int(session.conf.get("spark.sql.shuffle.partitions"))
    tokens = vocabulary_bytes(json.loads(byte_level)), piece_bytes(SentencePieceProcessor(model_proto=pieces))
    sizes = [np.array([len(t) for t in own]) for own in tokens]
    files = session.sparkContext.broadcast((byte_level, pieces))
    chunks = stored(docs.select("doc_id", "text").mapInArrow(lambda rows: chunk_windows(rows, aligner(*files.value)), CHUNKS), "windows", CHUNKS_PER_FILE)
    asked = chunks.drop("docs", "sizes").mapInArrow(lambda rows: ask_counts(rows, blocks, sizes), ASKED)
    counted = asked.repartitionById(blocks, F.col("block")).mapInArrow(lambda rows: answer_counts(rows, len(sizes[0])), ANSWERS)
    answers = counted.groupBy("chunk").agg(F.collect_list(F.struct("pairs", "counts", "best")).alias("answers"))
    return chunks.join(answers, "chunk", "left").mapInArrow(lambda rows: finish(rows, sizes), ALIGNED)


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned tokens of all documents: counts, and a digest of the groups."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    aligned = align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), piece_model("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
