"""Points and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_point() -> Column:
    """Return whether the ``lat`` and ``lon`` columns are valid coordinates; never null."""
    return F.expr("(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) IS TRUE")


def great_circle_km(start: str, end: str) -> Column:
    """Return the haversine distance between two struct columns with ``lat`` and ``lon`` fields."""
    haversine = (
        f"pow(sin(radians({end}.lat - {start}.lat) / 2), 2) + cos(radians({start}.lat))"
        f" * cos(radians({end}.lat)) * pow(sin(radians({end}.lon - {start}.lon) / 2), 2)"
    )
    return F.expr(f"{2 * EARTH_RADIUS_KM}D * asin(sqrt({haversine}))")


def cartesian_km() -> dict[str, Column]:
    """Convert the ``lat`` and ``lon`` columns to Earth-centred ``x``, ``y`` and ``z``."""
    radius = f"{EARTH_RADIUS_KM}D"
    return {
        "x": F.expr(f"{radius} * cos(radians(lat)) * cos(radians(lon))"),
        "y": F.expr(f"{radius} * cos(radians(lat)) * sin(radians(lon))"),
        "z": F.expr(f"{radius} * sin(radians(lat))"),
    }


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line chord length through the Earth."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
