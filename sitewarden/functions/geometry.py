"""Geospatial helpers for points stored as longitude and latitude columns in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, cos, lit, radians, sin

EARTH_RADIUS_METRES = 6_371_008.8


def to_wkt_point(lon: str = "lon", lat: str = "lat") -> Column:
    """Format a point as WKT, ``POINT (lon lat)``; null if either coordinate is null."""
    x = col(lon).cast("string")
    y = col(lat).cast("string")
    return concat(lit("POINT ("), x, lit(" "), y, lit(")"))


def to_cartesian(lon: str = "lon", lat: str = "lat") -> dict[str, Column]:
    """Convert a point to geocentric ``x``, ``y`` and ``z`` coordinates in metres.

    Euclidean distance increases monotonically with great-circle distance, and the poles and
    antimeridian need no special handling.
    """
    lon_rad, lat_rad = radians(lon), radians(lat)
    return {
        "x": cos(lat_rad) * cos(lon_rad) * EARTH_RADIUS_METRES,
        "y": cos(lat_rad) * sin(lon_rad) * EARTH_RADIUS_METRES,
        "z": sin(lat_rad) * EARTH_RADIUS_METRES,
    }


def chord_length(arc_metres: float) -> float:
    """Convert a great-circle distance to the equivalent chord length in metres."""
    return 2 * EARTH_RADIUS_METRES * math.sin(arc_metres / (2 * EARTH_RADIUS_METRES))
