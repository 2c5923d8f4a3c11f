"""Feed archives and API documents read back as they were written."""

from __future__ import annotations

import gzip
import json
import uuid
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest

from conftest import normalize
from fjordcast.sources import feed_archive


# Pieces of a few bytes are cut in the middle of quoted names, so they have to wait for the record's end.
@pytest.mark.parametrize("piece", [40, feed_archive.PIECE_BYTES])
def test_archives_with_other_headers_are_read_by_name(spark, scratch, piece):
    folder = Path(scratch) / f"feeds-{uuid.uuid4().hex}"
    folder.mkdir()
    first = '﻿stop_name,extra,stop_id,stop_lat\r\n"Line\nbreak, ""quoted""",x,S1,59.5\r\n"",x,S2,\r\n  Blanks  ,x,S2,bad\r\n'
    second = "stop_id,stop_name,platform_code\nS3,Ærø,7"
    for name, stops in (("a", first), ("b", second)):
        with zipfile.ZipFile(folder / f"{name}.zip", "w") as archive:
            archive.writestr("stops.txt", stops.encode())
            archive.writestr("trips.txt", "trip_id,route_id\n")
    feed = feed_archive.read_feed(spark, f"{folder}/*.zip", piece)
    stops = feed["stops"].select("stop_id", "stop_name", "stop_lat", "platform_code")
    assert normalize(stops.collect()) == normalize([
        ("S1", 'Line\nbreak, "quoted"', 59.5, None), ("S2", "", None, None), ("S2", "  Blanks  ", None, None), ("S3", "Ærø", None, "7"),
    ])
    assert {r["table_name"]: r["row_count"] for r in feed_archive.feed_row_counts(feed).collect()} == {
        "stops": 4, "routes": 0, "trips": 0, "stop_times": 0,
    }


def test_many_tasks_parse_one_member(spark, scratch):
    path = f"{scratch}/feed-{uuid.uuid4().hex}.zip"
    lines = [f"T{i},25:{i % 60:02d}:00,S{i % 7},{i}" for i in range(5000)]
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr("stop_times.txt", "\n".join(["trip_id,arrival_time,stop_id,stop_sequence", *lines, ""]))
    spark.conf.set("spark.sql.files.openCostInBytes", "64m")
    try:
        times = feed_archive.read_feed(spark, path, 10_000)["stop_times"].select("trip_id", "arrival_time", "stop_id", "stop_sequence")
        assert times.rdd.getNumPartitions() > 4
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(",".join(map(str, r)) for r in times.collect()) == sorted(lines)


def test_archives_are_unpacked_from_where_they_lie(spark, scratch):
    path = f"{scratch}/whole-feed.zip"
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("routes.txt", "route_id,route_type\n1,3\n2,3\n")
    assert feed_archive.can_open(f"file:{path}") and not feed_archive.can_open("viewfs://tables/feed.zip")
    whole = pa.RecordBatch.from_pydict({"content": [open(path, "rb").read()] * 2, "table": ["routes", "stops"]})
    named = pa.RecordBatch.from_pydict({"path": [f"file:{path}"] * 2, "table": ["routes", "stops"]})
    pieces = [[r for b in feed_archive.unpack([rows], 9) for r in b.to_pylist()] for rows in (whole, named)]
    assert pieces[0] == pieces[1] and "".join(p["text"].partition("\n")[2] for p in pieces[1]) == "1,32,3"
