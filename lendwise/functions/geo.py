"""Great-circle distance as a built-in column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column, radius_km: float) -> Column:
    """Haversine distance in km between two points given in degrees.

    The argument of ``asin`` is clamped to 1 so antipodal rounding cannot
    produce NaN.  NULL when a coordinate is.
    """
    dlat = F.radians(lat2 - lat1)
    dlng = F.radians(lng2 - lng1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.when(h < 1, F.sqrt(h)).when(h >= 1, F.lit(1.0)))
