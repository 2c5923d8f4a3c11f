"""Observation responses: flattening, rejects, and the first good reading per station and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjordcast.functions.keys import date_key_of, hour_key_of, is_present, station_of_source

DEFAULT_START = 20250301
DEFAULT_END = 20250331
DEFAULT_ELEMENT = "air_temperature"

# Element fields that can be flattened, with the path inside one observations[] element.
OBSERVATION_FIELDS = {
    "elementId": "elementId",
    "value": "value",
    "unit": "unit",
    "level_value": "level.value",
    "timeResolution": "timeResolution",
    "qualityCode": "qualityCode",
}
FLATTEN_COLUMNS = [
    "response_id", "item_pos", "obs_pos", "sourceId", "referenceTime",
    "elementId", "value", "unit", "level_value", "timeResolution", "qualityCode",
]
READING_COLUMNS = ["sourceid", "timek", "datek", "value", "unit"]
READING_KEY = ["sourceid", "datek", "timek"]
PAYLOAD_ORDER = ["response_id", "item_pos", "obs_pos"]


def _field_array(path: str) -> Column:
    col = F.col("observations")
    for part in path.split("."):
        col = col.getField(part)
    return col


def flatten_observations(items: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per element of every observations array, with its 0-based ``obs_pos``.

    Only the requested element fields are zipped, so the Parquet scan reads just those
    nested columns. Items with a null or empty array give no rows.
    """
    fields = list(OBSERVATION_FIELDS) if fields is None else fields
    zipped = F.arrays_zip(*[_field_array(OBSERVATION_FIELDS[f]).alias(f) for f in fields])
    return items.select(
        "response_id", "item_pos", "sourceId", "referenceTime",
        F.posexplode(zipped).alias("obs_pos", "o"),
    ).select(
        "response_id", "item_pos", "obs_pos", "sourceId", "referenceTime",
        *[F.col("o").getField(f).alias(f) for f in fields],
    )


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Failed responses (status other than 200, or an error body) with their message and reason."""
    return responses.where((F.col("status_code") != 200) | F.col("error").isNotNull()).select(
        "response_id",
        "requested_sources",
        "status_code",
        F.col("error.message").alias("message"),
        F.col("error.reason").alias("reason"),
    )


def accepted_items(items: DataFrame, responses: DataFrame, broadcast_rows: int = 5_000_000) -> DataFrame:
    """Items whose response was not rejected; a reject never contributes readings.

    Up to ``broadcast_rows`` ids of rejects, counted first, are sent to every task, so the items with all
    their observations aren't dealt out by response.
    """
    rejected = rejected_responses(responses).select("response_id")
    if rejected.limit(broadcast_rows + 1).count() <= broadcast_rows:
        rejected = F.broadcast(rejected)
    return items.join(rejected, "response_id", "left_anti")


def _day_text(day: int) -> str:
    """A date key as the text that times of that day begin with."""
    digits = f"{day:08d}"
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:]}"


def element_observations(items: DataFrame, element: str = DEFAULT_ELEMENT) -> DataFrame:
    """Observations of ``element`` with quality 0 and a value, keyed by station, date and hour, of any time.

    The full sensor id is kept as ``sensor_id`` (Spark resolves names without regard to
    case, so it cannot sit beside ``sourceid``).
    """
    obs = flatten_observations(items, ["elementId", "value", "unit", "qualityCode"])
    return (
        obs.where((F.col("elementId") == element) & (F.col("qualityCode") == 0) & is_present("value"))
        .withColumnRenamed("sourceId", "sensor_id")
        .withColumns(
            {
                "sourceid": station_of_source("sensor_id"),
                "datek": date_key_of("referenceTime"),
                "timek": hour_key_of("referenceTime"),
            }
        )
    )


def good_observations(
    items: DataFrame,
    start: int = DEFAULT_START,
    end: int = DEFAULT_END,
    element: str = DEFAULT_ELEMENT,
) -> DataFrame:
    """The period's observations of ``element`` with quality 0 and a value, keyed by station, date and hour.

    Filters run before any grouping so that only surviving rows are shuffled. The period is also a
    plain range on the time's text, which the scan can use to skip other days.
    """
    time = F.col("referenceTime")
    items = items.where((time >= _day_text(start)) & (time < _day_text(end)))
    return in_period(element_observations(items, element), start, end)


def in_period(keyed: DataFrame, start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Rows with ``start <= datek < end``."""
    return keyed.where((F.col("datek") >= start) & (F.col("datek") < end))


def first_in_payload_order(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the ``values`` of the row that comes first in (response, item, observation) order.

    The minimum of one struct led by the payload position is computed map-side before the
    shuffle, so a hot key is pre-aggregated and only one row per key and task moves.
    """
    picked = F.min(F.struct(*PAYLOAD_ORDER, *values)).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("_first").getField(v).alias(v) for v in values])


def hourly_readings(
    items: DataFrame,
    start: int = DEFAULT_START,
    end: int = DEFAULT_END,
    element: str = DEFAULT_ELEMENT,
) -> DataFrame:
    """One reading per (station, date, hour): the first good observation in payload order.

    Sensors of one station compete; later responses never replace earlier ones, and
    identical repeated item rows change nothing. ``start``/``end`` are yyyymmdd, half-open.
    """
    good = good_observations(items, start, end, element)
    return first_in_payload_order(good, READING_KEY, ["value", "unit"]).select(*READING_COLUMNS)


def enabled_station_ids(report_stations: DataFrame) -> DataFrame:
    """Distinct station ids of enabled allow-list rows, exactly as written."""
    return report_stations.where(F.col("enabled")).select(F.col("station_id")).distinct()


def allow_listed(readings: DataFrame, report_stations: DataFrame, id_col: str = "sourceid") -> DataFrame:
    """Rows whose station id equals an enabled allow-list id exactly; repeats add no rows."""
    ids = enabled_station_ids(report_stations)
    return readings.join(ids, readings[id_col] == ids["station_id"], "left_semi")
