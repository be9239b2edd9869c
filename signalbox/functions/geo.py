"""Geographic coordinates and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def position(latitude: Column, longitude: Column) -> Column:
    """Return a (lat, lon) struct in radians, or null for incomplete, out-of-range or placeholder (0, 0) coordinates."""
    is_valid = (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )
    return F.when(
        is_valid,
        F.struct(F.radians(latitude).alias("lat"), F.radians(longitude).alias("lon")),
    )


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in km between two positions, or null if either is null."""
    lat_term = F.pow(F.sin((end["lat"] - start["lat"]) / 2), 2)
    lon_term = F.pow(F.sin((end["lon"] - start["lon"]) / 2), 2)
    haversine = lat_term + F.cos(start["lat"]) * F.cos(end["lat"]) * lon_term
    return F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine))) * (
        2 * EARTH_RADIUS_KM
    )
