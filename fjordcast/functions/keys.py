"""Key expressions: stripped feed ids, integer keys, stop business keys and payload slices."""

from __future__ import annotations

from calendar import timegm

from pyspark.sql import Column
from pyspark.sql import functions as F

# The trailing run of letters, digits and underscores in any script, such as
# "123" in "NET:Quay:123" or "12b" in "NET:Quay:12b".
STRIPPED_ID_PATTERN = r"([\p{L}\p{N}_]+)$"
ASCII_DIGITS_PATTERN = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped_id(feed_id: Column | str) -> Column:
    """The final word of a namespaced feed id, or null when the id ends in none."""
    return F.nullif(F.regexp_extract(_col(feed_id), STRIPPED_ID_PATTERN, 1), F.lit(""))


def integer_key(stripped: Column | str) -> Column:
    """The stripped id as an int when it is all ASCII digits and fits, else null."""
    s = _col(stripped)
    return F.when(s.rlike(ASCII_DIGITS_PATTERN), s.try_cast("int"))


def stop_bkey(stop_name: Column | str, stop_id: Column | str) -> Column:
    """Stop business key: the stop name followed directly by its stripped id."""
    return F.concat(_col(stop_name), stripped_id(stop_id))


def station_of_source(source_id: Column | str) -> Column:
    """Station id of a sensor id: the text up to the first colon (SN123:0 gives SN123)."""
    return F.substring_index(_col(source_id), ":", 1)


def date_key_of(reference_time: Column | str) -> Column:
    """yyyymmdd int from the first ten characters of an ISO timestamp text, no zone conversion."""
    return F.replace(F.substring(_col(reference_time), 1, 10), F.lit("-"), F.lit("")).try_cast("int")


def hour_key_of(reference_time: Column | str) -> Column:
    """Hour of day as an int from characters 12 and 13 of an ISO timestamp text."""
    return F.substring(_col(reference_time), 12, 2).try_cast("int")


def hour_start_epoch(reference_time: Column | str) -> Column:
    """Epoch seconds of the UTC hour that an ISO timestamp text falls in (date and hour only)."""
    ts = F.try_to_timestamp(
        F.concat(F.substring(_col(reference_time), 1, 13), F.lit(":00:00Z")),
        F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"),
    )
    return F.unix_seconds(ts)


def day_end_epoch(date_key: Column | str) -> Column:
    """Epoch seconds of the UTC midnight that ends the day of a yyyymmdd key."""
    d = F.try_to_timestamp(F.concat(_col(date_key).cast("string"), F.lit("Z")), F.lit("yyyyMMddXXX"))
    return F.unix_seconds(d) + F.lit(86400)


def day_start_seconds(date_key: int) -> int:
    """Seconds since 1970 of the UTC midnight that begins the day of a yyyymmdd key."""
    return timegm((date_key // 10000, date_key // 100 % 100, date_key % 100, 0, 0, 0))


def is_present(value: Column | str) -> Column:
    """True when a double is neither null nor NaN."""
    v = _col(value)
    return v.isNotNull() & ~F.isnan(v)
