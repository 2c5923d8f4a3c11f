"""Fill station-hours without a good reading from time and location.

The model is additive: a reading is a station effect plus a regional effect of its date
and hour, fitted by alternating grouped means (each round is two aggregations). A station's
effect is shrunk toward the mean effect of its nearest reporting stations, so stations with
few readings borrow from their neighbourhood. A date-hour that no station reported falls
back to the mean regional effect of that hour of day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordcast.operators.spatial import grid_knn
from fjordcast.operators.stations import located_stations
from fjordcast.session import reuse

KEY = ["sourceid", "datek", "timek"]


@dataclass
class GapModel:
    station_effect: DataFrame  # sourceid, mu
    time_effect: DataFrame  # datek, timek, tau
    hour_effect: DataFrame  # timek, tau_h


def fit_gap_model(readings: DataFrame, station_dim: DataFrame, rounds: int = 3, neighbours: int = 3,
                  shrink: float = 24.0) -> GapModel:
    """Fit station and date-hour effects on ``readings`` (sourceid, datek, timek, value)."""
    r = reuse(readings.select(*KEY, "value"))
    mu = r.groupBy("sourceid").agg(F.avg("value").alias("mu"), F.count(F.lit(1)).alias("n"))
    tau = None
    for _ in range(rounds):
        tau = reuse(r.join(mu.select("sourceid", "mu"), "sourceid").groupBy("datek", "timek").agg(
            F.avg(F.col("value") - F.col("mu")).alias("tau")))
        mu = reuse(r.join(tau, ["datek", "timek"]).groupBy("sourceid").agg(
            F.avg(F.col("value") - F.col("tau")).alias("mu"), F.count(F.lit(1)).alias("n")))
    located = located_stations(station_dim).join(mu, station_dim["weatherskey"] == mu["sourceid"], "left_semi")
    points = located.select(F.col("weatherskey").alias("pid"), F.col("latitude").alias("p0"),
                            F.col("longitude").alias("p1"))
    cands = located.select(F.col("weatherskey").alias("cid"), F.col("latitude").alias("q0"),
                           F.col("longitude").alias("q1"))
    near = grid_knn(points, cands, neighbours + 1,
                    2, lambda: (F.col("p0") - F.col("q0")) ** 2 + (F.col("p1") - F.col("q1")) ** 2, lambda m: m * m)
    prior = (
        near.where(F.col("pid") != F.col("cid"))
        .join(mu.select(F.col("sourceid").alias("cid"), F.col("mu").alias("nmu")), "cid")
        .groupBy(F.col("pid").alias("sourceid"))
        .agg(F.avg("nmu").alias("prior"))
    )
    shrunk = mu.join(prior, "sourceid", "left").select(
        "sourceid",
        F.when(F.col("prior").isNull(), F.col("mu"))
        .otherwise((F.col("n") * F.col("mu") + F.lit(shrink) * F.col("prior")) / (F.col("n") + F.lit(shrink)))
        .alias("mu"),
    )
    hour = tau.groupBy("timek").agg(F.avg("tau").alias("tau_h"))
    return GapModel(reuse(shrunk), tau, reuse(hour))


def predict(model: GapModel, keys: DataFrame) -> DataFrame:
    """Predicted value for each (sourceid, datek, timek) of ``keys`` whose station has an effect."""
    return (
        keys.select(*KEY)
        .join(model.station_effect, "sourceid")
        .join(model.time_effect, ["datek", "timek"], "left")
        .join(F.broadcast(model.hour_effect), "timek", "left")
        .select(
            *KEY,
            (F.col("mu") + F.coalesce("tau", "tau_h", F.lit(0.0))).alias("value"),
            F.when(F.col("tau").isNotNull(), "date_hour").otherwise("hour_of_day").alias("method"),
        )
    )


def fill_gaps(readings: DataFrame, station_dim: DataFrame, days: list[int]) -> DataFrame:
    """Model values for every hour of ``days`` that a reporting station has no reading for."""
    model = fit_gap_model(readings, station_dim)
    stations = model.station_effect.select("sourceid")
    grid = stations.select(
        "sourceid",
        F.explode(F.array(*[F.lit(d) for d in days])).alias("datek"),
    ).select("sourceid", "datek", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("timek"))
    missing = grid.join(readings.select(*KEY), KEY, "left_anti")
    return predict(model, missing)
