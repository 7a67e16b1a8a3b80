"""Shop coordinates for distance scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def located_shops(locations: DataFrame) -> DataFrame:
    """The rows holding both coordinates, which is all that scoring a shop asks for."""
    held = F.col("shop_id").isNotNull() & F.col("shop_lng").isNotNull() & F.col("shop_lat").isNotNull()
    return locations.where(held).select("shop_id", "shop_lng", "shop_lat")


def load_shop_locations(locations: DataFrame) -> DataFrame:
    """One coordinate pair per shop: rows with both coordinates in range.

    The table is longitude first, unlike the order points, which are
    latitude first.
    """
    in_range = F.col("shop_lng").between(-180.0, 180.0) & F.col("shop_lat").between(-90.0, 90.0)
    return located_shops(locations).where(in_range)
