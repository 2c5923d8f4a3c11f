"""Words of whole texts as numpy arrays, read straight from Arrow string buffers.

A word is a run of bytes other than space and the controls 0x09-0x0D. A null text has no words.
Each word is known by a 64-bit hash, so a corpus is compared as arrays of integers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a longer single text forms a slice of its own.
SLICE_BYTES = 1 << 21
#: Odd multiplier of the polynomial over a word's bytes, and its inverse modulo 2^64.
RADIX = 0x9E3779B97F4A7C15
RADIX_INVERSE = pow(RADIX, -1, 1 << 64)
#: Multiplier of the polynomial over a sequence of words, and its inverse modulo 2^64.
STEP = 0xD1342543DE82EF95
STEP_INVERSE = pow(STEP, -1, 1 << 64)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole word (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: ASCII bytes that are no letter, digit or apostrophe: what parts words without punctuation.
SIGNS = np.array([b < 0x80 and not chr(b).isalnum() and b != 0x27 for b in range(256)])
#: What a byte adds to a word's hash.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


#: From this length on a piece gets a digest, as unlike long pieces can share a polynomial's value.
DIGESTED = 512
#: Bytes of text whose words are hashed at a time.
HASHED_BYTES = 1 << 19
#: The longest table of powers so far, by base.
TABLES: dict[int, np.ndarray] = {}


def power_table(base: int, n: int) -> np.ndarray:
    """base^0, base^1, ... modulo 2^64, ``n`` of them."""
    if len(TABLES.get(base, ())) < n:
        table = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        TABLES[base] = np.multiply.accumulate(table)
    return TABLES[base][:n]


def piece_hashes(data: np.ndarray, start: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hashes of the pieces of ``data`` that begin at ``start``; ``values`` has what a byte adds."""
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        upto = max(at + 1, int(np.searchsorted(start, start[at] + HASHED_BYTES)))
        stop = start[upto] if upto < len(start) else len(data)
        part, first = data[start[at] : stop], start[at:upto] - start[at]
        sums = np.add.reduceat(values[part] * power_table(RADIX, len(part)), first)
        out[at:upto] = sums * power_table(RADIX_INVERSE, len(part))[first]
        at = upto
    end = np.append(start[1:], len(data))
    for i in np.flatnonzero(end - start >= DIGESTED).tolist():
        piece = data[start[i] : end[i]]
        piece = piece[values[piece] > 0]
        if len(piece) >= DIGESTED:
            out[i] = int.from_bytes(blake2b(piece.tobytes(), digest_size=8).digest(), "little")
    return out


@dataclass
class Words:
    """The words of consecutive texts: text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray  # bytes of all texts
    start: np.ndarray  # byte at which each word starts
    end: np.ndarray  # byte after each word
    first: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """For each word, the text it belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts back to back, and the offsets that part them. Null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "")
    large = texts.cast(pa.large_binary())
    offsets = np.frombuffer(large.buffers()[1], dtype=np.int64)[large.offset : large.offset + len(large) + 1]
    data = large.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, blank: np.ndarray = SPACE) -> Words:
    """Bounds and hashes of all words, whole texts, no word crossing from one text into the next.

    ``blank`` marks the bytes that part words.
    """
    data, offsets = text_buffers(texts)
    n = len(data)
    inside = np.zeros(n + 1, dtype=bool)
    inside[:n] = ~blank[data]
    opens = inside[:n].copy()
    opens[1:] &= ~inside[: n - 1]
    edges = offsets[(offsets > 0) & (offsets < n)]
    opens[edges] = inside[edges]
    closes = inside[:n] & ~inside[1:]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(start, offsets)
    hashes = mix(piece_hashes(data, start, np.where(blank, np.uint64(0), BYTE_VALUES)))
    return Words(data, start, end, first, hashes)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive words, by the word it starts at.

    Runs are taken over the whole array; the caller drops those that cross into another text.
    """
    n = len(hashes)
    if n < length:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(hashes * power_table(STEP, n), out=total[1:])
    return mix((total[length:] - total[:-length]) * power_table(STEP_INVERSE, n)[: n - length + 1])


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text, to bound what numpy holds at once."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes.astype(np.int64)) // most
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
