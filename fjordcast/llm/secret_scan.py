"""Secrets in texts: known patterns, and strings that tests of randomness set apart.

Beside assignments, access keys and long hexadecimal runs, any run of key characters with letters
and digits is a candidate. Its encoding is inferred from its characters, and four tests measure how
far it is from random characters of that encoding: chi-squared uniformity over the alphabet, runs
above and below the middle, runs of digits, small letters and capitals, and serial correlation of
neighbours. Neighbouring short words and numbers,
joined and cut to the shortest length of each band, are measured in the same way, as are joined common
words, so that small tables have enough to compare with. They show, for each band of lengths and each
encoding, how often ordinary text looks so random, and a candidate counts only where the expected share
of false discoveries is at most FALSE_SHARE.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fjordcast.llm import spans
from fjordcast.llm.bpe import ragged
from fjordcast.llm.words import Words, find_words, slices, text_buffers

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
KEYWORDS = re.compile(r"(?ai)passw|secret|token|api_?key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Shortest candidate, and the upper ends of the length bands.
SHORTEST, BANDS = 20, (24, 32, 40, 64, 128)
#: The shortest length of each band, where ordinary text looks most random.
PIECES = np.array([SHORTEST, *(b + 1 for b in BANDS)])
#: Sizes of the alphabets of the encodings: hexadecimal, lower case with digits, and base 64.
ALPHABETS = np.array([16, 36, 64])
#: Chance that random neighbours differ in being a digit, small letter, capital or sign.
CHANGES = 1 - np.array([10**2 + 6**2, 10**2 + 26**2, 10**2 + 26**2 + 26**2 + 2**2]) / ALPHABETS**2
#: Ordinary words, and about how many strings of each band are made from them and numbers.
COMMON = """the of and to in is that for it was with as his on be at by had not are but from or have they which one you
were all her she there would their we him been has when who will no more if out so what up said about than its into them
can only other time new some could these two may first then do any like my now over such our man me even most made after
also did many off before must well back through years much where your way down should because long each just state people
world work life day part every under great house never place system during however another between government
der die und das nicht von sie ist des sich mit dem dass ein eine auf auch wird werden haben
les des est une que dans pour pas sur qui avec plus sont los las del por con para como pero sus"""
COMMON_PIECES = 20_000
#: Steps in which the distance from randomness is counted, and how many there are.
STEP, STEPS = 0.5, 64
FALSE_SHARE = 0.01
KEY_BYTES = np.array([chr(b).isalnum() and b < 128 or chr(b) in "+/_-=" for b in range(256)])
DIGIT = np.array([0x30 <= b < 0x3A for b in range(256)])
LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
#: Place of each character among digits, lower-case letters, capitals and signs.
PLACE = np.zeros(256, np.int64)
for _i, _c in enumerate("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_-="):
    PLACE[ord(_c)] = _i


def known_secrets(text: str) -> list[tuple[int, int, str, int]]:
    """Start, rank of the kind, kind and end of every secret that a pattern finds."""
    found = []
    if KEYWORDS.search(text):
        found += [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, "access", m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def distances(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each string's encoding, and how far it is from random characters of it; random ones are near 4."""
    size = end - start
    owner = np.repeat(np.arange(len(start)), size)
    value = PLACE[data[ragged(start, size)]]
    first = np.cumsum(size) - size
    highest = np.maximum.reduceat(value, first)
    encoding = np.searchsorted(ALPHABETS[:-1], highest, side="right")
    letters = ALPHABETS[encoding]
    kinds, count = np.unique(owner * 128 + value, return_counts=True)
    chi = np.bincount(kinds // 128, count.astype(float) ** 2, len(start)) * letters / size - size
    uniform = np.maximum(0, (chi - (letters - 1)) / np.sqrt(2 * (letters - 1) * (size - 1) / size))
    inside = np.ones(len(value), dtype=bool)
    inside[first] = False
    upper = value >= letters[owner] / 2
    switches = np.bincount(owner[1:][(upper[1:] != upper[:-1]) & inside[1:]], minlength=len(start))
    runs = (switches - (size - 1) / 2) / np.sqrt((size - 1) / 4)
    kind = np.searchsorted((10, 36, 62), value, side="right")
    changes = np.bincount(owner[1:][(kind[1:] != kind[:-1]) & inside[1:]], minlength=len(start))
    rate = CHANGES[encoding]
    mixture = (changes - (size - 1) * rate) / np.sqrt((size - 1) * rate * (1 - rate))
    centred = value - (letters[owner] - 1) / 2
    product = np.where(inside[1:], centred[1:] * centred[:-1], 0)
    serial = np.bincount(owner[1:], product, len(start)) / ((letters**2 - 1) / 12) / np.sqrt(size - 1)
    return encoding, uniform**2 + runs**2 + mixture**2 + serial**2


def key_like(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The strings that have letters and digits, and a number for their length band, encoding and step."""
    digits, letters = np.append(0, np.cumsum(DIGIT[data])), np.append(0, np.cumsum(LETTER[data]))
    chosen = np.flatnonzero((digits[end] > digits[start]) & (letters[end] > letters[start]))
    if not len(chosen):
        return chosen, chosen
    start, end = start[chosen], end[chosen]
    encoding, distance = distances(data, start, end)
    step = np.minimum(STEPS - 1, distance / STEP).astype(np.int64)
    return chosen, (np.searchsorted(BANDS, end - start) * len(ALPHABETS) + encoding) * STEPS + step


def candidates(runs: Words) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the long runs with letters and digits, and their cells."""
    long = np.flatnonzero(runs.end - runs.start >= SHORTEST)
    chosen, cell = key_like(runs.data, runs.start[long], runs.end[long])
    return long[chosen], cell


def joined_words(runs: Words) -> np.ndarray:
    """Cells of the short runs, joined and cut to the lengths of all bands in turn."""
    size = runs.end - runs.start
    short = size < SHORTEST
    data = runs.data[ragged(runs.start[short], size[short])]
    length = np.tile(PIECES, -(-len(data) // PIECES.sum()))
    end = np.cumsum(length)
    whole = end <= len(data)
    return key_like(data, (end - length)[whole], end[whole])[1]


@cache
def common_words() -> np.ndarray:
    """How many strings of joined common words and numbers are in each cell.

    Half of the text is running words, half is written like names in code, of longer words with capitals.
    """
    draw, plain = np.random.default_rng(0), COMMON.split()
    texts = []
    for words in (plain, [w.capitalize() for w in plain if len(w) > 4]):
        picks = draw.integers(len(words) * 8 // 7, size=COMMON_PIECES * int(PIECES.sum()) // 8)
        numbers = draw.integers(10 ** draw.integers(1, 5, len(picks)))
        texts.append(" ".join(words[i] if i < len(words) else str(n) for i, n in zip(picks.tolist(), numbers.tolist())))
    return np.bincount(joined_words(find_words(pa.array(texts), ~KEY_BYTES)), minlength=len(PIECES) * len(ALPHABETS) * STEPS)


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice: how many candidates and strings of joined words are in each cell."""
    for batch in slices(batches):
        runs = find_words(pc.fill_null(batch.column("text"), ""), ~KEY_BYTES)
        found, count = np.unique(np.append(candidates(runs)[1] * 2, joined_words(runs) * 2 + 1), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(count)], names=["cell", "n"])


def limits(docs: DataFrame) -> list[int]:
    """For each length band and encoding, the steps within which candidates count, from all texts of ``docs``."""
    grid = np.zeros((len(PIECES), len(ALPHABETS), STEPS, 2))
    grid[..., 1] = common_words().reshape(grid.shape[:-1])
    counted = docs.select("text").mapInArrow(measure, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    for row in counted.collect():  # a row per band, encoding, step and kind at most
        grid[np.unravel_index(row["cell"], grid.shape)] += row["n"]
    within, total = grid.cumsum(axis=2), grid.sum(axis=(1, 2))[:, None, None]
    ordinary = (within[..., 1] + 1) / (total[..., 1] + 1)
    false = ordinary * total[..., 0] / np.maximum(1, within[..., 0])
    passing = (false <= FALSE_SHARE) & (within[..., 0] > 0)
    return [int(np.flatnonzero(row).max(initial=-1)) for row in passing.reshape(-1, STEPS)]


def scan(batches: Iterator[pa.RecordBatch], most: list[int]) -> Iterator[pa.RecordBatch]:
    """Adds the spans of all secrets."""
    allowed = np.array(most)
    for batch in slices(batches):
        texts = pc.fill_null(batch.column("text"), "")
        found = [known_secrets(t) for t in texts.to_pylist()]
        runs = find_words(texts, ~KEY_BYTES)
        chosen, cell = candidates(runs)
        chosen = chosen[cell % STEPS <= allowed[cell // STEPS]]
        data, offsets = text_buffers(texts)
        for text, a, b in zip(runs.owner()[chosen].tolist(), runs.start[chosen].tolist(), runs.end[chosen].tolist()):
            at = len(data[offsets[text] : a].tobytes().decode())
            if not any(s < at + b - a and at < e for s, _, _, e in found[text]):
                found[text].append((at, 3, "random", at + b - a))
        rows = [[{"start": s, "rank": r, "kind": k, "end": e} for s, r, k, e in spans_] for spans_ in found]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind)], names=[*batch.schema.names, "spans"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Adds ``spans`` to every row: secrets of the kinds assign, access, hex and random.

    Whole texts are read; a null text has no spans, and repeated rows have the same ones. Random
    strings that overlap a known secret are left out. A column named spans is replaced.
    """
    kept, most = docs.drop("spans"), limits(docs)
    schema = StructType([*kept.schema, StructField("spans", StructType.fromDDL(f"s {spans.SPANS}")["s"].dataType)])
    return kept.mapInArrow(lambda rows: scan(rows, most), schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *(spans.count("spans", k).alias(f"n_{k}") for k in KINDS[:3]),
        spans.digest(base).alias("base_sha256"), spans.listed(F.col("spans")).alias("spans"),
    )
