"""Geospatial helpers for coordinates and distances."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: str, longitude: str) -> Column:
    """Check whether latitude and longitude are within their valid ranges."""
    return F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180)


def to_cartesian(latitude: str, longitude: str) -> Column:
    """Convert coordinates to a struct of ``x``, ``y`` and ``z``, in km from the Earth's centre.

    Cartesian coordinates need no special handling at the antimeridian or the poles.
    """
    lat = F.radians(F.col(latitude).cast("double"))
    lon = F.radians(F.col(longitude).cast("double"))
    return F.struct(
        (F.cos(lat) * F.cos(lon) * EARTH_RADIUS_KM).alias("x"),
        (F.cos(lat) * F.sin(lon) * EARTH_RADIUS_KM).alias("y"),
        (F.sin(lat) * EARTH_RADIUS_KM).alias("z"),
    )


def chord_km(great_circle_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance, in km."""
    return 2 * EARTH_RADIUS_KM * math.sin(great_circle_km / (2 * EARTH_RADIUS_KM))
