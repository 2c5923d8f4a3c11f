"""Distances between points given in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def squared_degrees(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Planar squared distance in degrees, latitude term first, with no globe correction."""
    dlat = lat1 - lat2
    dlon = lon1 - lon2
    return dlat * dlat + dlon * dlon


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in kilometres on a sphere of radius 6371 km."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def unit_vector(lat: Column, lon: Column) -> list[Column]:
    """Point on the unit sphere; chord length between two such points orders like arc length."""
    p = F.radians(lat)
    lm = F.radians(lon)
    return [F.cos(p) * F.cos(lm), F.cos(p) * F.sin(lm), F.sin(p)]


def chord_to_km(chord: Column) -> Column:
    """Great-circle kilometres spanned by a chord of the unit sphere."""
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), chord / 2))


def chord_to_km_py(chord: float) -> float:
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, chord / 2))
