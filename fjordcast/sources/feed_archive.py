"""GTFS feed archives: ZIP files of CSV text, read by header name into typed tables.

A compressed file can't be split, so one task unpacks each file of an archive, piece by piece, into shared storage,
and never holds more than a piece. Pieces end
where a record ends and start with their file's header, so Spark's CSV reader takes them apart in many tasks,
quoted line breaks included. Files with different headers are read on their own and united by column
name: their column order does not matter and extra columns are ignored. Values stay text until Spark
casts them to the declared types.
"""

from __future__ import annotations

import hashlib
import io
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordcast.session import run_folder

#: Bytes of a member that are unpacked at a time.
PIECE_BYTES = 1 << 24
# Declared column types of each feed table, in output order.
FEED_SCHEMAS = {
    "stops": [
        ("stop_id", "string"), ("stop_name", "string"), ("stop_lat", "double"), ("stop_lon", "double"),
        ("location_type", "int"), ("parent_station", "string"), ("platform_code", "string"),
        ("wheelchair_boarding", "int"),
    ],
    "routes": [
        ("route_id", "string"), ("agency_id", "string"), ("route_short_name", "string"),
        ("route_long_name", "string"), ("route_type", "int"), ("route_color", "string"),
    ],
    "trips": [
        ("trip_id", "string"), ("route_id", "string"), ("service_id", "string"), ("direction_id", "int"),
        ("trip_headsign", "string"), ("shape_id", "string"),
    ],
    "stop_times": [
        ("trip_id", "string"), ("arrival_time", "string"), ("departure_time", "string"), ("stop_id", "string"),
        ("stop_sequence", "int"), ("pickup_type", "int"), ("drop_off_type", "int"),
        ("shape_dist_traveled", "double"),
    ],
}


def record_pieces(member: BinaryIO, size: int) -> Iterator[tuple[str, str]]:
    """The header of a CSV file and, piece by piece, its records; a piece ends with a whole record."""
    header, held = None, b""
    while True:
        block = member.read(size)
        held += block
        end = held.rfind(b"\n") if block else len(held)
        while block and end >= 0 and held.count(b'"', 0, end) % 2:
            # This line break is quoted: the one to cut at lies before the quote that opens.
            end = held.rfind(b"\n", 0, held.rfind(b'"', 0, end))
        if end >= 0:
            piece, held = held[:end].decode("utf-8"), held[end + 1 :]
            if header is None:
                header, _, piece = piece.removeprefix("\ufeff").partition("\n")
                header = header.rstrip("\r")
            yield header, piece
        if not block:
            return


def opened(path: str) -> BinaryIO:
    """A stored file, to be read from any place on without holding all of it."""
    storage, name = fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and path[6] != "/" else path)
    return storage.open_input_file(name)


def can_open(path: str) -> bool:
    """Whether tasks can read this file piece by piece; other files are handed to them whole."""
    try:
        opened(path).close()
    except (pa.ArrowException, OSError):
        return False
    return True


def unpack(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """A row for each piece of the feed's tables: the table, a digest of its header, and the text.

    Each row names a table and has its archive's ``path``, or the archive itself as ``content``.
    """
    for batch in batches:
        for source, table in zip(batch.column(0), batch.column("table").to_pylist()):
            file = opened(source.as_py()) if batch.schema.names[0] == "path" else io.BytesIO(source.as_buffer())
            with file, zipfile.ZipFile(file) as archive:
                if f"{table}.txt" not in archive.namelist():
                    continue
                with archive.open(f"{table}.txt") as member:
                    for header, piece in record_pieces(member, size):
                        layout = hashlib.sha256(header.encode()).hexdigest()[:16]
                        yield pa.RecordBatch.from_pydict({"table": [table], "layout": [layout], "text": [f"{header}\n{piece}"]})


def _layouts(spark: SparkSession, folder: str, table: str) -> list[str]:
    """The folders of one table's pieces, one for each header."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/table={table}/layout=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return [status.getPath().toString() for status in found or []]


def _read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    fields = FEED_SCHEMAS[table]
    out = spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in fields))
    for path in _layouts(spark, folder, table):
        # The sign for null is one that no text has, so that quoted empty fields aren't taken for it.
        text = spark.read.options(header=True, multiLine=True, escape='"', nullValue="\0").csv(path)
        columns = [F.col(f"`{n}`") if n in text.columns else F.lit(None).cast("string") for n, _ in fields]
        out = out.unionByName(text.select(*[c.try_cast(t).alias(n) for c, (n, t) in zip(columns, fields)]))
    return out


def read_feed(spark: SparkSession, archives: str, piece_bytes: int = PIECE_BYTES) -> dict[str, DataFrame]:
    """The feed tables (stops, routes, trips, stop_times) of every archive matching ``archives``.

    Empty fields are null, quoted empty ones are empty text. A column that a file lacks is null, and a
    table that no archive has is empty. An archive in a store that only Spark reads is at most 2 GB, packed.
    """
    folder = run_folder(spark, "feed")
    found = spark.read.format("binaryFile").load(archives)
    first = found.select("path").first()
    tables = F.explode(F.array(*[F.lit(t) for t in FEED_SCHEMAS])).alias("table")
    packed = found.select("content", tables)
    if first is not None and can_open(first["path"]):
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        packed = found.select("path", tables).repartition(tasks, "path", "table")
    pieces = packed.mapInArrow(lambda rows: unpack(rows, piece_bytes), "table string, layout string, text string")
    pieces.write.option("maxRecordsPerFile", 1).partitionBy("table", "layout").text(folder)
    return {table: _read_table(spark, folder, table) for table in FEED_SCHEMAS}


def feed_row_counts(feed: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) per feed table, as one query."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
             for t, df in feed.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
