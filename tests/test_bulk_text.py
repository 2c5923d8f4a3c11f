"""Text exports keep every value, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from conftest import normalize
from fjordcast.sources import bulk_text

SCHEMA = "name string, n smallint, x double, d date, b boolean, last string"
ODD = ["", None, " padded ", 'a "quoted" word', "back\\slash \\n", "comma, here", "line\nbreak", "carriage\rreturn", "both\r\nends", '"', "\\", "#", "NULL", "e\u0301 Ø 漢", "\t"]


def test_odd_values_survive_and_a_new_export_replaces_the_old(spark, scratch):
    rows = [(t, None if i % 3 else i, 0.1 + i if i % 2 else None, dt.date(2025, 1, 1 + i) if i % 4 else None, i % 2 == 0 or None, ODD[-i - 1]) for i, t in enumerate(ODD)]
    table = spark.createDataFrame(rows + rows[:2] + [(None,) * 6], SCHEMA).repartition(2)
    folder = f"{scratch}/export"
    for content in (table, table.limit(5), table.limit(0), table):
        counted = bulk_text.export_tables(spark, {"odd": content}, folder).collect()
        assert [tuple(r) for r in counted] == [("odd", content.count())]
    back = bulk_text.read_text(spark, f"{folder}/odd", table.schema)
    assert normalize(back.collect()) == normalize(table.collect())
    files = list(Path(folder, "odd").glob("*.csv"))
    assert files and all(f.read_text(encoding="utf-8").startswith("name,n,x,d,b,last\n") for f in files)


def test_the_text_is_what_databases_load(spark, scratch):
    table = spark.createDataFrame([(None, 1, 1.5, dt.date(2025, 1, 2), True, 'say "hi", \\'), ("", None, None, None, False, "x")], SCHEMA).coalesce(1)
    bulk_text.write_text(table, f"{scratch}/plain")
    (file,) = Path(scratch, "plain").glob("*.csv")
    assert file.read_text(encoding="utf-8") == 'name,n,x,d,b,last\n,1,1.5,2025-01-02,true,"say ""hi"", \\"\n"",,,,false,x\n'


def test_a_changed_file_is_noticed(spark):
    left, right = (spark.createDataFrame([(x,) for x in rows], "a string") for rows in (["x", "x", None], ["x", None, ""]))
    assert sorted(map(tuple, bulk_text.differing_rows(left, right).collect())) == [("", -1), ("x", 1)]


def test_digests_tell_tables_apart(spark):
    rows = [("a", None), (None, "a"), ("", None), ("x", "y"), ("x", "y")]
    digest = bulk_text.row_digest(spark.createDataFrame(rows, "a string, b string"))
    assert digest == bulk_text.row_digest(spark.createDataFrame(rows[::-1], "a string, b string").repartition(3))
    for other in (rows[1:], [rows[1], *rows[1:]], [(None, None), *rows[1:]], [*rows[:2], (None, ""), *rows[3:]], [*rows[:4], ("", None)]):
        assert digest != bulk_text.row_digest(spark.createDataFrame(other, "a string, b string"))


@pytest.mark.parametrize("bad", ["12x", "99999"])
def test_values_that_do_not_fit_are_errors(spark, scratch, bad):
    folder = f"{scratch}/bad-{bad}"
    bulk_text.write_text(spark.createDataFrame([(bad,)], "n string"), folder)
    with pytest.raises(Exception, match="MALFORMED|malformed|FAILFAST"):
        bulk_text.read_text(spark, folder, spark.createDataFrame([], "n smallint").schema).collect()
