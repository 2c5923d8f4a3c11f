"""Weather station dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATION_COLUMNS = ["weatherskey", "name", "latitude", "longitude"]


def county_matches(county_col, county: str):
    """Case-insensitive equality; blanks are not trimmed and a null county never matches."""
    return F.lower(county_col) == F.lower(F.lit(county))


def station_dimension(stations: DataFrame, county: str | None = None) -> DataFrame:
    """One row per station; longitude is the first and latitude the second coordinate."""
    if county is not None:
        stations = stations.where(county_matches(F.col("county"), county))
    coords = F.col("geometry.coordinates")
    return stations.select(
        F.col("station_id").alias("weatherskey"),
        "name",
        F.get(coords, 1).alias("latitude"),
        F.get(coords, 0).alias("longitude"),
    )


def located_stations(station_dim: DataFrame) -> DataFrame:
    """Stations that can be nearest to something: both coordinates present and not NaN."""
    return station_dim.where(
        F.col("latitude").isNotNull() & ~F.isnan("latitude") & F.col("longitude").isNotNull() & ~F.isnan("longitude")
    )
