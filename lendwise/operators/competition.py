"""Shops that compete for the same customers: all pairs within a delivery's reach.

Points on the globe are put into cubes as wide as the radius, so that a pair within it lies in the same or
in neighbouring cubes, also at the poles and across the 180th meridian.  Shops at one point are summed up
first: a food court is one point, however many shops it has.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.geo import great_circle_km
from lendwise.policy import DOCUMENTED, Policy


def _cube(lng: Column, lat: Column, km: float, radius_km: float) -> list[Column]:
    # The straight line through the globe between points ``km`` apart, with room for rounding.
    width = 2 * math.sin(min(km / radius_km, math.pi) / 2) * (1 + 1e-9) + 1e-9
    lat, lng = F.radians(lat), F.radians(lng)
    return [F.floor(x / width) for x in (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))]


def pairs_within(points: DataFrame, km: float, radius_km: float) -> DataFrame:
    """(a, b, km) for every two different ``point`` values of ``points`` (point, lng, lat) at most ``km`` apart, both ways."""
    cubes = points.select("point", "lng", "lat", F.array(*_cube(F.col("lng"), F.col("lat"), km, radius_km)).alias("cube"))
    steps = F.array(*(F.array(*map(F.lit, step)) for step in product((-1, 0, 1), repeat=3)))
    near = F.transform(steps, lambda step: F.zip_with(F.col("cube"), step, lambda c, s: c + s))
    a = cubes.select(F.col("point").alias("a"), F.col("lng").alias("a_lng"), F.col("lat").alias("a_lat"), F.explode(near).alias("cube"))
    b = cubes.select(F.col("point").alias("b"), F.col("lng").alias("b_lng"), F.col("lat").alias("b_lat"), "cube")
    apart = great_circle_km(F.col("a_lat"), F.col("a_lng"), F.col("b_lat"), F.col("b_lng"), radius_km)
    return a.join(b, "cube").where(F.col("a") != F.col("b")).select("a", "b", apart.alias("km")).where(F.col("km") <= km)


def delivery_area_competition(sales: DataFrame, locations: DataFrame, policy: Policy = DOCUMENTED) -> DataFrame:
    """How many rivals each shop has within ``policy.far_km``, the nearest, and its share of all their sales.

    ``sales``: shop_id and last_12_months_avg_sales; shops without a location are left out.  Of rivals at
    the same distance the smallest id is the nearest.  Without rivals a shop has its whole area.
    """
    own = F.col("last_12_months_avg_sales")
    shops = sales.join(locations, "shop_id").select("shop_id", own.alias("own_sales"), F.struct(F.col("shop_lng").alias("lng"), F.col("shop_lat").alias("lat")).alias("point"))
    first = F.row_number().over(Window.partitionBy("point").orderBy("shop_id"))
    # Two ids are enough to name the nearest of a shop's own point.
    ids = shops.withColumn("n", first).where("n <= 2").groupBy("point").agg(F.array_sort(F.collect_list("shop_id")).alias("ids"))
    totals = shops.groupBy("point").agg(F.count(F.lit(1)).alias("shops"), F.sum("own_sales").alias("sales"))
    points = totals.join(ids, "point")

    pairs = pairs_within(points.select("point", "point.lng", "point.lat"), policy.far_km, policy.earth_radius_km)
    around = (
        pairs.join(points.withColumnRenamed("point", "b"), "b")
        .groupBy(F.col("a").alias("point"))
        .agg(F.sum("shops").alias("other_shops"), F.sum("sales").alias("other_sales"), F.min(F.struct("km", F.get("ids", 0).alias("shop_id"))).alias("other"))
    )
    beside = F.when(F.get("ids", 0) != F.col("shop_id"), F.get("ids", 0)).otherwise(F.get("ids", 1))
    beside = F.when(beside.isNotNull(), F.struct(F.lit(0.0).alias("km"), beside.alias("shop_id")))
    area = F.col("sales") + F.coalesce("other_sales", F.lit(0.0))
    joined = shops.join(points, "point").join(around, "point", "left").withColumn("nearest", F.least(beside, "other"))
    return joined.select(
        "shop_id",
        (F.col("shops") - 1 + F.coalesce("other_shops", F.lit(0))).alias("rivals"),
        F.col("nearest.shop_id").alias("nearest_rival"),
        F.col("nearest.km").alias("nearest_km"),
        "own_sales",
        area.alias("area_sales"),
        F.when(area != 0, F.col("own_sales") / area).alias("market_share"),
    )
