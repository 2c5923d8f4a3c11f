"""Documents with similar sets of word n-grams, joined by vertical partitioning.

N-grams are put in order from rare to frequent. Two similar sets must have one of their first n-grams
in common, so documents that only share frequent lines never meet. Documents that share such a rare
n-gram and may be similar by size form clusters, and only within these are overlaps counted: the order
of the n-grams' hashes is cut into fragments, each fragment gives a matrix of partial overlaps between
blocks of documents, and these are summed per pair. Frequencies are counted in a table of fixed size;
they only decide how many documents are compared. No link is estimated or left out.

Equal sets are one set from the start. Pairs never become rows, however large a cluster is: a block
of documents reports each document's number of links and the smallest document it is joined with.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordcast.llm.bpe import binary_column
from fjordcast.llm.components import connected_components
from fjordcast.llm.repeated_passages import NULL_ID
from fjordcast.llm.stored import stored
from fjordcast.llm.words import STEP_INVERSE, STEP, find_words, mix, power_table, sequence_hashes, slices

#: Documents of a cluster that are compared with one another at a time.
BLOCK = 1024
#: Fragments of the global order whose overlaps are counted apart.
FRAGMENTS = 4
#: N-grams that a matrix of partial overlaps is made from at a time.
COLUMNS = 4096
#: The frequency table has 2^CELL_BITS cells and is summed in TABLE_PARTS parts.
CELL_BITS = 22
TABLE_PARTS = 64


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text as sorted hashes, back to back, and each text's number.

    Words are lower-cased (A-Z). A text with fewer than ``n`` words has one entry, the whole of it.
    """
    words = find_words(pc.ascii_lower(pc.fill_null(texts, "")))
    counts, owner = words.counts(), words.owner()
    hashes = sequence_hashes(words.hashes, n)
    at = np.flatnonzero(owner[: len(hashes)] == owner[n - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        total = np.append(np.uint64(0), np.cumsum(words.hashes * power_table(STEP, len(words.hashes))))
        whole = total[words.first[short + 1]] - total[words.first[short]]
        whole *= power_table(STEP_INVERSE, len(words.hashes))[words.first[short]]
        whole = mix(whole + counts[short].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    else:
        whole = np.zeros(0, np.uint64)
    hashes, owner = np.append(hashes[at], whole), np.append(owner[at], short)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(texts))


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum per set of values that lie back to back, modulo 2^64."""
    total = np.append(np.zeros(1, values.dtype), np.cumsum(values))
    upto = np.append(0, np.cumsum(sizes))
    return total[upto[1:]] - total[upto[:-1]]


def set_digests(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """128 bits per set, equal for equal sets."""
    other = mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    return np.stack([sums(mix(hashes), sizes), sums(other, sizes)], axis=1)


def describe(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Size and digest of each document's set."""
    for batch in slices(batches):
        hashes, sizes = ngram_sets(batch.column("text"), n)
        digests = binary_column(set_digests(hashes, sizes).ravel(), np.arange(len(sizes) + 1) * 2)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_key"), pa.array(sizes, pa.int64()), digests], names=["doc_key", "n_shingles", "digest"]
        )


def distinct_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``ngram_sets``, but of equal sets all except the first are empty."""
    hashes, sizes = ngram_sets(texts, n)
    _, first = np.unique(set_digests(hashes, sizes), axis=0, return_index=True)
    chosen = np.zeros(len(sizes), dtype=bool)
    chosen[first] = True
    return hashes[np.repeat(chosen, sizes)], np.where(chosen, sizes, 0)


def cell_of(hashes: np.ndarray) -> np.ndarray:
    """The cell of the frequency table that an n-gram is counted in."""
    return (mix(hashes) >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def count_cells(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """How many sets of this partition have an n-gram of each cell, packed, a row for each part of the table."""
    table = np.zeros(1 << CELL_BITS, np.uint32)
    for batch in slices(batches):
        table += np.bincount(cell_of(distinct_sets(batch.column("text"), n)[0]), minlength=len(table)).astype(np.uint32)
    if table.any():
        packed = [zlib.compress(part.tobytes(), 1) for part in table.reshape(TABLE_PARTS, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(TABLE_PARTS), pa.int32()), pa.array(packed)], names=["part", "counts"])


def sum_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the counts of all partitions and keeps their logarithm, which is enough for an order."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
            counts = np.frombuffer(zlib.decompress(counts.as_py()), np.uint32)
            totals[part] = totals.get(part, 0) + counts.astype(np.int64)
    if totals:
        levels = [(np.log2(counts + 1) * 1000).astype("<u2").tobytes() for counts in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(levels)], names=["part", "levels"])


def frequency_levels(texts: DataFrame, n: int, blocks: int) -> np.ndarray:
    """Roughly how frequent the n-grams of each cell are. The table has the same size for any corpus."""
    counted = texts.mapInArrow(lambda rows: count_cells(rows, n), "part int, counts binary")
    summed = counted.repartitionById(min(blocks, TABLE_PARTS), F.col("part") % min(blocks, TABLE_PARTS))
    levels = np.zeros((TABLE_PARTS, (1 << CELL_BITS) // TABLE_PARTS), np.uint16)
    for row in summed.mapInArrow(sum_cells, "part int, levels binary").collect():
        levels[row.part] = np.frombuffer(row.levels, "<u2")
    return levels.ravel()


def rare_grams(
    hashes: np.ndarray, sizes: np.ndarray, levels: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams that may be the first one, from rare to frequent, that a set has in common with a similar set.

    Returns them with the number of their set and the largest size that such a similar set can have:
    the n-grams from there on must hold the whole overlap.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((hashes, levels[cell_of(hashes)], owner))
    size = sizes[owner]
    left = size - (np.arange(len(hashes)) - (np.cumsum(sizes) - sizes)[owner])
    largest = left * (100 + percent) // percent - size
    sent = 100 * largest >= percent * size
    return hashes[order][sent], owner[sent], largest[sent]


def spread_keys(
    batches: Iterator[pa.RecordBatch], levels: Broadcast, blocks: int, n: int, percent: int
) -> Iterator[pa.RecordBatch]:
    """Rare n-grams by block of n-grams. Of equal sets in a slice, only the first one sends any."""
    types = {"block": pa.int32(), "docs": pa.binary(), "sizes": pa.binary(), "counts": pa.binary(), "keys": pa.binary(), "largest": pa.binary()}
    for batch in slices(batches):
        hashes, sizes = distinct_sets(batch.column("text"), n)
        keys, owner, largest = rare_grams(hashes, sizes, levels.value, percent)
        docs = batch.column("doc_key").to_numpy()
        block = (((keys >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)).astype(np.int64)
        order = np.lexsort((owner, block))
        keys, owner, largest = keys[order], owner[order], largest[order].astype("<u4")
        bounds = np.searchsorted(block[order], np.arange(blocks + 1))
        rows = []
        for b in np.flatnonzero(np.diff(bounds)).tolist():
            x, y = bounds[b], bounds[b + 1]
            senders, counts = np.unique(owner[x:y], return_counts=True)
            packed = docs[senders], sizes[senders].astype("<u4"), counts.astype("<u4"), keys[x:y], largest[x:y]
            rows.append((b, *(values.tobytes() for values in packed)))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], names=list(types))


def starts(keys: np.ndarray) -> np.ndarray:
    """Where a new key begins in sorted keys."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])


def group_numbers(first: np.ndarray, n: int) -> np.ndarray:
    """The number of the group that each of ``n`` entries belongs to."""
    return np.repeat(np.arange(len(first)), np.diff(np.append(first, n)))


def possible_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that have a rare n-gram in common and may be similar by their sizes.

    The documents of an n-gram are put in order of size and parted where no smaller one allows a
    partner as large as the next. Each is returned with the smallest document of its part.
    """
    parts = []
    for batch in batches:
        for row in batch.to_pylist():
            counts = np.frombuffer(row["counts"], "<u4")
            parts.append((
                np.frombuffer(row["keys"], np.uint64), np.repeat(np.frombuffer(row["docs"], np.int64), counts),
                np.repeat(np.frombuffer(row["sizes"], "<u4"), counts), np.frombuffer(row["largest"], "<u4"),
            ))
    if not parts:
        return
    keys, docs, sizes, largest = (np.concatenate(values) for values in zip(*parts))
    del parts
    order = np.lexsort((sizes, keys))
    keys, docs, sizes, largest = keys[order], docs[order], sizes[order], largest[order]
    first = starts(keys)
    able = largest >= sizes[first][group_numbers(first, len(keys))]
    keys, docs, sizes, largest = keys[able], docs[able], sizes[able], largest[able]
    group = group_numbers(starts(keys), len(keys)) << 32
    reach = np.maximum.accumulate(group + largest)
    part = np.cumsum(np.append(True, reach[:-1] < (group + sizes)[1:])[: len(keys)])
    order = np.lexsort((docs, part))
    docs, first = docs[order], starts(part)
    lowest = docs[first][group_numbers(first, len(docs))]
    pairs = np.unique(np.stack([docs, lowest], axis=1)[docs != lowest], axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def segments(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Each document's set cut at the fragments of the global order, a row for each fragment."""
    names = ["team", "side", "doc_key", "size", "fragment", "grams"]
    for batch in slices(batches):
        hashes, sizes = ngram_sets(batch.column("text"), n)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        fragment = (hashes >> np.uint64(32)).astype(np.int64) * FRAGMENTS >> 32
        bounds = np.append(0, np.cumsum(np.bincount(owner * FRAGMENTS + fragment, minlength=len(sizes) * FRAGMENTS)))
        rows = pa.array(np.repeat(np.arange(len(sizes)), FRAGMENTS))
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c).take(rows) for c in names[:3]), pa.array(np.repeat(sizes, FRAGMENTS)),
                pa.array(np.tile(np.arange(FRAGMENTS), len(sizes)), pa.int32()), binary_column(hashes, bounds),
            ],
            names=names,
        )


def count_type(sizes: np.ndarray) -> str:
    """The smallest integers that hold any overlap of sets of these sizes."""
    return "<u2" if sizes.max() < 1 << 16 else "<u4"


def partial_overlaps(group: pa.Table) -> pa.Table:
    """Overlaps of all documents of two blocks within one fragment, as a matrix of counts."""
    group = group.sort_by([("side", "ascending"), ("doc_key", "ascending")])
    grams = [np.frombuffer(x, np.uint64) for x in group.column("grams").to_pylist()]
    owner = np.repeat(np.arange(len(grams)), [len(x) for x in grams])
    _, column, count = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    common = count > 1
    column, owner = (np.cumsum(common) - 1)[column[common[column]]], owner[common[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    side = group.column("side").to_numpy()
    left, right = side == side.min(), side == side.max()
    overlap = np.zeros((int(left.sum()), int(right.sum())), dtype=np.float32)
    for at in range(0, int(common.sum()), COLUMNS):
        a, b = np.searchsorted(column, [at, at + COLUMNS])
        present = np.zeros((len(grams), COLUMNS), dtype=np.float32)
        present[owner[a:b], column[a:b] - at] = 1
        overlap += present[left] @ present[right].T
    width = count_type(group.column("size").to_numpy())
    return pa.table({
        "team": group.column("team")[:1], "sides": [group.column("side").to_numpy().astype("<i4").tobytes()],
        "docs": [group.column("doc_key").to_numpy().tobytes()], "sizes": [group.column("size").to_numpy().tobytes()],
        "overlap": pa.array([overlap.astype(width).tobytes()], pa.large_binary()).cast(pa.binary()),
    })


def summed_links(group: pa.Table, percent: int) -> pa.Table:
    """Sums the partial overlaps of each pair and reports what every document is linked with."""
    docs = np.frombuffer(group.column("docs")[0].as_py(), np.int64)
    sizes = np.frombuffer(group.column("sizes")[0].as_py(), np.int64)
    sides = np.frombuffer(group.column("sides")[0].as_py(), "<i4")
    left, right = np.flatnonzero(sides == sides.min()), np.flatnonzero(sides == sides.max())
    overlap = np.zeros(len(left) * len(right), dtype=np.int64)
    for part in group.column("overlap"):
        overlap += np.frombuffer(part.as_py(), count_type(sizes))
    overlap = overlap.reshape(len(left), len(right))
    linked = np.zeros((len(docs), len(docs)), dtype=bool)
    linked[np.ix_(left, right)] = 100 * overlap >= percent * (sizes[left][:, None] + sizes[right] - overlap)
    linked |= linked.T
    np.fill_diagonal(linked, False)
    lowest, before = np.arange(len(docs)), None
    while before is None or (lowest != before).any():
        before = lowest
        lowest = np.minimum(before, np.where(linked, before[None, :], len(docs)).min(axis=1, initial=len(docs)))
    degree = linked.sum(axis=1)
    some = degree > 0
    smallest = np.full(len(docs), np.iinfo(np.int64).max)
    np.minimum.at(smallest, lowest, docs)
    return pa.table({"a": docs[some], "b": smallest[lowest[some]], "n_links": degree[some].astype(np.int64)})


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` with its class of documents that links of similar sets connect.

    Two documents are linked if the Jaccard similarity of their sets of word n-grams is at least
    ``percent`` in a hundred. Returns doc_id, n_shingles, component_id (the smallest doc_id that
    links lead to) and n_links (how many other sets the document's own is linked with). Documents
    without words are linked with nothing. Rows that share a doc_id count as one document if their
    texts agree; a null doc_id is the smallest.
    """
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NULL_ID))).alias("doc_key"), "text")
    texts = keyed.select("doc_key", "text")
    sets = stored(texts.mapInArrow(lambda rows: describe(rows, n), "doc_key long, n_shingles long, digest binary"), "sets")
    filled = sets.where("n_shingles > 0")
    first = filled.groupBy("digest").agg(F.min("doc_key").alias("first"))

    levels = docs.sparkSession.sparkContext.broadcast(frequency_levels(texts, n, blocks))
    asked = texts.mapInArrow(
        lambda rows: spread_keys(rows, levels, blocks, n, percent),
        "block int, docs binary, sizes binary, counts binary, keys binary, largest binary",
    )
    shared = asked.repartitionById(blocks, F.col("block")).mapInArrow(possible_partners, "a long, b long").distinct()
    named = filled.join(first, "digest").select("doc_key", "first").distinct()
    pairs = shared.join(named.toDF("a", "first_a"), "a").join(named.toDF("b", "first_b"), "b")
    clusters = stored(
        connected_components(pairs.select(F.col("first_a").alias("a"), F.col("first_b").alias("b")).where("a <> b")), "clusters"
    )

    links = stored(cluster_links(texts, clusters, n, percent), "links")
    joined = connected_components(links.select("a", "b"))
    degrees = links.groupBy("a").agg(F.sum("n_links").alias("n_links"))
    classes = (
        first.join(joined.withColumnRenamed("node", "first"), "first", "left")
        .join(degrees.withColumnRenamed("a", "first"), "first", "left")
        .select("digest", F.coalesce("component", "first").alias("component"), "n_links")
    )
    return sets.join(classes, "digest", "left").select(
        named_id("doc_key").alias("doc_id"),
        "n_shingles",
        named_id(F.coalesce("component", "doc_key")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def named_id(key) -> F.Column:
    """The doc_id that a key stands for."""
    key = F.col(key) if isinstance(key, str) else key
    return F.when(key != F.lit(int(NULL_ID)), key)


def cluster_links(texts: DataFrame, clusters: DataFrame, n: int, percent: int) -> DataFrame:
    """Links between the sets of each cluster: a document, one it is joined with, and how many.

    A cluster beyond BLOCK documents is split into blocks that meet in pairs; small clusters share
    a team, since documents of different clusters have no links anyway.
    """
    members = clusters.groupBy("component").agg(F.count("*").alias("members"))
    teams = F.ceil(F.lit(clusters.count()) / (BLOCK // 2))
    split = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), "split").cast("int")
    placed = (
        clusters.join(members, "component")
        .withColumn("split", split)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("split") - 1)))
        .select(
            F.col("node").alias("doc_key"),
            F.when(F.col("split") == 1, F.concat(F.lit("shared "), F.pmod(F.xxhash64("component"), teams)))
            .otherwise(F.concat_ws(" ", "component", F.least("own", "other"), F.greatest("own", "other")))
            .alias("team"),
            F.col("own").alias("side"),
        )
    )
    chosen = texts.dropDuplicates(["doc_key"]).join(placed, "doc_key").select("team", "side", "doc_key", "text")
    cut = chosen.mapInArrow(
        lambda rows: segments(rows, n), "team string, side int, doc_key long, size long, fragment int, grams binary"
    )
    parts = cut.groupBy("team", "fragment").applyInArrow(
        partial_overlaps, "team string, sides binary, docs binary, sizes binary, overlap binary"
    )
    return parts.groupBy("team").applyInArrow(lambda group: summed_links(group, percent), "a long, b long, n_links long")


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents whose sets of four-word shingles have a similarity of 0.85 or more."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), n=4, percent=85)
