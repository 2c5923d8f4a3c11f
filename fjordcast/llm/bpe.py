"""Byte-pair encoding and decoding of whole texts, one distinct fragment at a time.

A pair of neighbouring bytes that occurs inside no vocabulary token can never be merged, so every
text may be cut there. Fragments between such cuts are encoded on their own, each distinct one
once, and the ids are concatenated. The result equals encoding the text in one piece.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from fjordcast.llm.words import BYTE_VALUES, SPACE, piece_hashes, slices, text_buffers

#: Fragments whose ids a Python worker remembers before it starts afresh.
REMEMBERED = 1_500_000
#: Characters below this one are letters in every Unicode version, if they are letters at all.
LATIN_END = "\u0250"
#: Fragments handed to the tokenizer in one string, parted by a special token.
TOGETHER = 256
#: Last bytes of the white space beyond ASCII (U+0085, U+00A0, U+1680, U+2000-200A, U+2028-2029,
#: U+202F, U+205F, U+3000), and the bytes they start with.
WIDE_SPACE_LAST = [0x85, 0xA0, *range(0x80, 0x8B), 0xA8, 0xA9, 0xAF, 0x9F]
WIDE_SPACE_FIRST = [0xC2, 0xE1, 0xE2, 0xE3]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for U+0100 onwards.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def vocabulary_bytes(spec: dict) -> list[bytes]:
    """The bytes of each token id, in order of the ids."""
    alphabet = byte_alphabet()
    added = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    tokens = {i: bytes(alphabet[c] for c in t) for t, i in spec["model"]["vocab"].items() if i not in added}
    tokens |= added
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def ragged(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Indices of the ranges ``start[i]`` to ``start[i] + size[i]``, one range after another."""
    before = np.cumsum(size) - size
    return np.repeat(start - before, size) + np.arange(int(size.sum()))


def class_cuts(spec: dict) -> np.ndarray:
    """Pairs of bytes that the tokenizer's word pattern always parts.

    These are an ASCII letter or digit before ASCII punctuation, and letters beside digits. An
    apostrophe can open a contraction, and special tokens are matched whole, so neither is cut.
    """
    letter, digit, sign = (np.zeros(256, dtype=bool) for _ in range(3))
    letter[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
    digit[0x30:0x3A] = True
    sign[0x21:0x7F] = True
    sign &= ~letter & ~digit
    sign[ord("'")] = False
    apart = np.outer(letter | digit, sign) | np.outer(letter, digit) | np.outer(digit, letter)
    for token in spec["added_tokens"]:
        content = token["content"].encode()
        apart[list(content[:-1]), list(content[1:])] = False
    return apart


def blank_cuts(spec: dict) -> Callable[[np.ndarray], np.ndarray]:
    """Finds certain cuts of a tokenizer that drops white space: where a word begins after it."""
    apart = class_cuts(spec)
    apart[np.ix_(SPACE, ~SPACE)] = True
    flat = apart.ravel()
    return lambda data: flat[data[:-1].astype(np.uint16) << 8 | data[1:]]


def forced_cuts(spec: dict, tokens: list[bytes]) -> Callable[[np.ndarray], np.ndarray]:
    """Finds the places between bytes that no token spans.

    White space stays with what follows it, apostrophes with what precedes them, and characters
    of several bytes stay whole, since the tokenizer's word pattern looks at these together.
    """
    joined = np.frombuffer(b"".join(tokens), dtype=np.uint8)
    last = np.cumsum([len(t) for t in tokens])[:-1] - 1
    within = np.ones(len(joined) - 1, dtype=bool)
    within[last[(last >= 0) & (last < len(within))]] = False
    apart = np.ones((256, 256), dtype=bool)
    apart[joined[:-1][within], joined[1:][within]] = False
    apart[SPACE] = False
    apart[0x1C:0x20] = False
    apart[:, 0x80:0xC0] = False
    apart[:, ord("'")] = False
    apart |= class_cuts(spec)
    wide_last, wide_first = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
    wide_last[WIDE_SPACE_LAST], wide_first[WIDE_SPACE_FIRST] = True, True
    flat = apart.ravel()

    def find(data: np.ndarray) -> np.ndarray:
        cut = flat[data[:-1].astype(np.uint16) << 8 | data[1:]]
        wide = wide_last[data]
        first = wide_first[data]
        blank = np.zeros(len(data), dtype=bool)
        blank[1:] = wide[1:] & first[:-1]
        blank[2:] |= wide[2:] & first[:-2]
        return cut & ~blank[:-1]

    return find


class Codec:
    """Encodes and decodes columns of texts with one tokenizer file."""

    def __init__(self, text: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        spec = json.loads(text)
        self.tokenizer = Tokenizer.from_str(text)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.mark, self.mark_id = spec["added_tokens"][-1]["content"], spec["added_tokens"][-1]["id"]
        self.letters = {b: c for c, b in byte_alphabet().items()}
        self.forget()
        self.drops_blanks = spec["model"].get("end_of_word_suffix") is not None
        if self.drops_blanks:
            self.cuts = blank_cuts(spec)
            self.values = np.where(SPACE, np.uint64(0), BYTE_VALUES)
        else:
            tokens = vocabulary_bytes(spec)
            self.cuts = forced_cuts(spec, tokens)
            self.values = BYTE_VALUES
            self.token_size = np.array([len(t) for t in tokens], dtype=np.int64)
            self.token_start = np.cumsum(self.token_size) - self.token_size
            self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def forget(self) -> None:
        """Start with no known fragments: sorted hashes, and where the ids of each one lie."""
        self.known = np.zeros(0, np.uint64)
        self.begin = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def word(self, fragment: bytes) -> str | None:
        """A fragment that is one word of Latin letters, as the vocabulary spells it; else None."""
        text = fragment.decode()
        if self.drops_blanks:
            text = text.lower()
        letters = text[1:] if text.startswith(" ") and not self.drops_blanks else text
        if not letters.isalpha() or max(letters) >= LATIN_END:
            return None
        return text.encode().decode("latin-1").translate(self.letters)

    def fragment_ids(self, fragments: list[bytes]) -> list[list[int]]:
        """The ids of each fragment. Single words go straight to the merges, others in groups."""
        found: list[list[int]] = [[]] * len(fragments)
        rest, merges = [], self.tokenizer.model.tokenize
        for i, f in enumerate(fragments):
            word = self.word(f)
            if word is not None:
                found[i] = [t.id for t in merges(word)]
            elif b"<|" in f or b"|>" in f:
                found[i] = self.tokenizer.encode(f.decode(), add_special_tokens=False).ids
            elif f:
                rest.append(i)
        for at in range(0, len(rest), TOGETHER):
            group = rest[at : at + TOGETHER]
            joined = self.mark.join(fragments[i].decode() for i in group)
            ids = self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids
            marks = [k for k, x in enumerate(ids) if x == self.mark_id]
            for i, a, b in zip(group, [0, *(m + 1 for m in marks)], [*marks, len(ids)], strict=True):
                found[i] = ids[a:b]
        return found

    def learn(self, hashes: np.ndarray, fragments: list[bytes]) -> None:
        """Remember the ids of fragments that are new; ``hashes`` are sorted."""
        found = self.fragment_ids(fragments)
        size = np.fromiter(map(len, found), np.int64, len(found))
        at = np.searchsorted(self.known, hashes)
        self.begin = np.insert(self.begin, at, len(self.ids) + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)
        self.known = np.insert(self.known, at, hashes)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(size.sum()))])

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash stands among the known ones, and whether it is there."""
        at = np.searchsorted(self.known, hashes)
        return at, np.append(self.known, np.uint64(0))[at] == hashes if len(self.known) else np.zeros(len(at), bool)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, and the offsets that part the texts."""
        data, offsets = text_buffers(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        opens = np.zeros(len(data), dtype=bool)
        opens[1:] = self.cuts(data)
        opens[offsets[:-1][offsets[:-1] < len(data)]] = True
        start = np.flatnonzero(opens)
        end = np.append(start[1:], len(data))
        hashes = piece_hashes(data, start, self.values)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.forget()
        at, there = self.places(distinct)
        if not there.all():
            raw = data.tobytes()
            new = [raw[a:b] for a, b in zip(start[first[~there]].tolist(), end[first[~there]].tolist())]
            self.learn(distinct[~there], [f.strip() for f in new] if self.drops_blanks else new)
            at, _ = self.places(distinct)
        at = at[which]
        sizes = self.size[at]
        tokens = self.ids[ragged(self.begin[at], sizes)]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        return tokens, upto[np.searchsorted(start, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts of sequences of ids that lie back to back."""
        size = self.token_size[ids]
        data = self.token_bytes[ragged(self.token_start[ids], size)].tobytes()
        upto = np.concatenate([[0], np.cumsum(size)])[offsets].tolist()
        return [data[a:b].decode("utf-8", errors="replace") for a, b in zip(upto, upto[1:])]


@lru_cache(maxsize=2)
def codec(text: str) -> Codec:
    """One codec per Python worker and tokenizer file; tasks share what it remembers."""
    return Codec(text)


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Sequences that lie back to back as a binary column."""
    bounds = (offsets * values.itemsize).astype(np.int64)
    column = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(values)])
    return column.cast(pa.binary())


def encode(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Adds ``token_ids`` (little-endian unsigned 32-bit integers) and ``n_tokens`` to every row.

    ``tokenizer`` is the content of a tokenizer file. Whole texts are encoded; a null or empty text
    has no tokens. Columns of those names that ``docs`` already has are replaced; the others,
    repeated rows included, stay as they are.
    """
    kept = docs.drop("token_ids", "n_tokens")
    schema = StructType([*kept.schema, StructField("token_ids", BinaryType()), StructField("n_tokens", LongType())])
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(shipped.value)
        for batch in slices(batches, text):
            ids, offsets = coder.encode(batch.column(text))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, binary_column(ids, offsets), pa.array(np.diff(offsets), pa.int64())],
                names=schema.names,
            )

    return kept.mapInArrow(run, schema)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Adds ``decoded_text``, the text that each row's ``token_ids`` stand for (null: empty)."""
    kept = encoded.drop("decoded_text")
    schema = StructType([*kept.schema, StructField("decoded_text", StringType())])
    shipped = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(shipped.value)
        for batch in slices(batches, "token_ids"):
            data, offsets = text_buffers(batch.column("token_ids"))
            texts = coder.decode(np.frombuffer(data.tobytes(), dtype="<u4"), offsets // 4)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return kept.mapInArrow(run, schema)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token count, with digests of its ids and of the text decoded from them."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = encode(docs, tokenizer).select("doc_id", "token_ids", "n_tokens")
    return decode(encoded, tokenizer).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )
