"""Where a shop seems to be, from the points that its orders were delivered to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.geo import great_circle_km
from lendwise.policy import DOCUMENTED, Policy

BINS_PER_DEGREE = 1000


def medians(values: DataFrame, keys: list[str]) -> DataFrame:
    """The exact median of ``value`` and the number of rows for each combination of ``keys``.

    Equal values are counted first.  Counts of narrow bins then tell which bin holds the middle, and only
    that bin's values are sorted, so no task sorts all values of a large group.
    """
    counts = values.withColumn("bin", F.floor(F.col("value") * BINS_PER_DEGREE)).groupBy(*keys, "bin", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    group = Window.partitionBy(*keys)
    bins = counts.groupBy(*keys, "bin").agg(F.sum("n").alias("in_bin")).select(
        *keys,
        "bin",
        (F.sum("in_bin").over(group.orderBy("bin")) - F.col("in_bin")).alias("before"),
        "in_bin",
        F.sum("in_bin").over(group).alias("points"),
    )
    low, high = F.floor((F.col("points") + 1) / 2), F.floor(F.col("points") / 2) + 1
    bins = bins.where((F.col("before") < high) & (F.col("before") + F.col("in_bin") >= low))
    up_to = F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "bin").orderBy("value"))
    middle = counts.join(bins, [*keys, "bin"]).withColumn("up_to", up_to)
    middle = middle.where((F.col("up_to") - F.col("n") < high) & (F.col("up_to") >= low))
    return middle.groupBy(*keys).agg(((F.min("value") + F.max("value")) / 2).alias("median"), F.max("points").alias("points"))


def estimate_shop_locations(coordinates: DataFrame, locations: DataFrame, policy: Policy = DOCUMENTED) -> DataFrame:
    """Median delivery point of every shop, and how far its recorded location is from there.

    ``coordinates`` has shop_id, lat and lng of each order.  Points out of range or at 0, 0 don't count.
    """
    lat, lng = F.col("lat"), F.col("lng")
    usable = coordinates.where(lat.between(-90, 90) & lng.between(-180, 180) & ((lat != 0) | (lng != 0)))
    both = F.inline(F.array(F.struct(F.lit("lat").alias("axis"), lat.alias("value")), F.struct(F.lit("lng").alias("axis"), lng.alias("value"))))
    found = medians(usable.select("shop_id", both), ["shop_id", "axis"]).groupBy("shop_id").agg(
        F.max("points").alias("points"),
        F.max(F.when(F.col("axis") == "lat", F.col("median"))).alias("est_lat"),
        F.max(F.when(F.col("axis") == "lng", F.col("median"))).alias("est_lng"),
    )
    offset = great_circle_km(F.col("est_lat"), F.col("est_lng"), F.col("shop_lat"), F.col("shop_lng"), policy.earth_radius_km)
    return found.join(locations, "shop_id", "left").select(
        "shop_id", "points", "est_lat", "est_lng", "shop_lat", "shop_lng", F.when(F.col("shop_lat").isNotNull(), offset).alias("offset_km")
    )
