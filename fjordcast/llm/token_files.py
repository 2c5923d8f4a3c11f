"""Token sequences as files of length-delimited, checksummed records with an offset index.

A record is: the payload's length (8 bytes), the masked checksum of those 8 bytes (4 bytes), the
payload, and the payload's masked checksum (4 bytes). A payload is one flag byte (1: the document
has an id), the id (8 bytes) and the token ids, each in the width named by the folder's part names
(2 or 4 bytes). All integers are little-endian. Beside each ``part-N.rec`` lies ``part-N.idx`` with
three 8-byte integers per record: its offset, its number of tokens, and the tokens before it in the
part. So any record can be read alone, in any order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fjordcast.llm.bpe import binary_column, codec, tokenizer_file
from fjordcast.llm.stored import shared_folder, stored
from fjordcast.llm.words import slices

WRITE_BUFFER = 1 << 20
HEAD, FOOT, OWNER = struct.Struct("<QI"), struct.Struct("<I"), struct.Struct("<Bq")
PARTS = "part int, width int, records long, tokens long"
RECORDS = "doc_id long, part int, tokens_before long, n_tokens long, token_ids binary"


class DamagedRecord(ValueError):
    """A record whose length or payload doesn't match its checksum."""


def masked_checksum(data: bytes) -> int:
    """CRC-32, rotated and shifted, so that checksums of data that holds checksums stay sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + FOOT.pack(masked_checksum(length)) + payload + FOOT.pack(masked_checksum(payload))


def read_frame(source) -> bytes | None:
    """The next payload, or None at the end of the file."""
    head = source.read(HEAD.size)
    if not head:
        return None
    if len(head) < HEAD.size or masked_checksum(head[:8]) != HEAD.unpack(head)[1]:
        raise DamagedRecord("the length of a record is damaged")
    payload = source.read(HEAD.unpack(head)[0])
    foot = source.read(FOOT.size)
    if len(foot) < FOOT.size or FOOT.unpack(foot)[0] != masked_checksum(payload):
        raise DamagedRecord("the payload of a record is damaged")
    return payload


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a URI or a plain path."""
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def write_part(
    batches: Iterator[pa.RecordBatch], tokenizer: str, folder: str, end_id: int | None
) -> Iterator[pa.RecordBatch]:
    """Write one partition's documents as a record file with its index."""
    coder, part = codec(tokenizer), TaskContext.get().partitionId()
    dtype = np.dtype("<u2" if max(coder.tokenizer.get_vocab_size(), end_id or 0) < 1 << 16 else "<u4")
    target, path = open_folder(folder)
    own = f"{path}/writing-{uuid.uuid4().hex}"
    end = np.array([] if end_id is None else [end_id], dtype)
    index, at, before, out = [], 0, 0, None
    for batch in slices(batches):
        if out is None:
            target.create_dir(path)
            out = target.open_output_stream(own, buffer_size=WRITE_BUFFER)
        ids, offsets = coder.encode(batch.column("text"))
        ids = ids.astype(dtype)
        for doc, a, b in zip(batch.column("doc_id").to_pylist(), offsets.tolist(), offsets[1:].tolist()):
            record = frame(OWNER.pack(doc is not None, doc or 0) + ids[a:b].tobytes() + end.tobytes())
            out.write(record)
            index.append((at, b - a + len(end), before))
            at, before = at + len(record), before + b - a + len(end)
    if out is not None:
        out.close()
        name = f"{path}/part-{part:06d}-{dtype.itemsize}"
        with target.open_output_stream(f"{own}-index") as side:
            side.write(np.array(index, "<i8").tobytes())
        target.move(f"{own}-index", f"{name}.idx")
        target.move(own, f"{name}.rec")
        row = [pa.array([part], pa.int32()), pa.array([dtype.itemsize], pa.int32()), pa.array([len(index)]), pa.array([before])]
        yield pa.RecordBatch.from_arrays(row, names=["part", "width", "records", "tokens"])


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int | None = None) -> DataFrame:
    """Encode whole texts and write them in ascending ``doc_id`` order; one row per file written.

    ``folder`` must be one that every executor reaches, and new. ``end_id`` closes each document.
    A null text is empty; a null doc_id sorts first; rows that repeat are written again. An empty
    table makes no files. A task that runs again replaces its own files, each in one step.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(tokenizer)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    return stored(ordered.mapInArrow(lambda rows: write_part(rows, spec.value, folder, end_id), PARTS), "token-parts")


def read_token_files(parts: DataFrame, folder: str) -> DataFrame:
    """All records of the files that ``parts`` lists: ids as little-endian 32-bit integers."""
    tasks = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return parts.repartition(tasks, "part").mapInArrow(lambda rows: read_parts(rows, folder), RECORDS)


def read_parts(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """The records of every file that the rows list."""
    source, path = open_folder(folder)
    for batch in batches:
        for row in batch.to_pylist():
            name = f"{path}/part-{row['part']:06d}-{row['width']}"
            with source.open_input_stream(f"{name}.rec", buffer_size=WRITE_BUFFER) as file:
                yield from record_batches(file, row["part"], np.dtype(f"<u{row['width']}"))


def record_batches(file, part: int, dtype: np.dtype, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The records of one open file, some at a time."""
    names, before, more = ["doc_id", "part", "tokens_before", "n_tokens", "token_ids"], 0, True
    while more:
        owners, tokens = [], []
        while len(owners) < rows and (more := (payload := read_frame(file)) is not None):
            known, doc = OWNER.unpack_from(payload)
            owners.append(doc if known else None)
            tokens.append(np.frombuffer(payload, dtype, offset=OWNER.size))
        if owners:
            size = np.array([len(x) for x in tokens])
            upto = np.concatenate([[0], np.cumsum(size)])
            ids = binary_column(np.concatenate(tokens).astype("<u4"), upto)
            arrays = [pa.array(owners, pa.int64()), pa.array([part] * len(owners), pa.int32()), pa.array(before + upto[:-1], pa.int64()), pa.array(size, pa.int64()), ids]
            yield pa.RecordBatch.from_arrays(arrays, names=names)
            before += int(upto[-1])


def read_record(folder: str, part: int, width: int, record: int) -> np.ndarray:
    """The token ids of one record, found through the offset index."""
    source, path = open_folder(folder)
    name = f"{path}/part-{part:06d}-{width}"
    with source.open_input_file(f"{name}.idx") as side:
        offset = int(np.frombuffer(side.read_at(24, record * 24), "<i8")[0])
    with source.open_input_file(f"{name}.rec") as file:
        file.seek(offset)
        return np.frombuffer(read_frame(file), np.dtype(f"<u{width}"), offset=OWNER.size)


def part_starts(parts: DataFrame) -> DataFrame:
    """Per file, the tokens in all files before it: one row per written file, so a small table."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("part_start"))


def token_file_records(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files, each closed by id 1, and reports them as read back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = shared_folder(spark, "tokens")
    parts = write_token_files(docs, tokenizer_file("word_bpe_49k.json"), target, end_id=1)
    records = read_token_files(parts, target)
    return records.join(F.broadcast(part_starts(parts)), "part").select(
        "doc_id",
        (F.col("part_start") + F.col("tokens_before")).alias("start"),
        "n_tokens",
        F.crc32("token_ids").alias("ids_crc32"),
    )
