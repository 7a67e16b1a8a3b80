"""Facts that change over time, met as they were on a given day; delivery distances of shops that move."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.geo import great_circle_km
from lendwise.functions.parse import point_numbers
from lendwise.policy import DOCUMENTED, Policy


def as_of_join(rows: DataFrame, history: DataFrame, key: str, at: str, since: str) -> DataFrame:
    """Each of ``rows`` with the fields of the ``history`` row of its ``key`` that held at ``at``, null if none did.

    A history row holds from ``since``, inclusive, until the next one of its key starts.  Of several that
    start together the greatest holds, compared field by field.  Null keys and times meet nothing.

    Only the distinct times of each key meet the history, in one sorted pass without a range join; the
    result goes back to the rows by key and time, which spreads a key that holds many of them.
    """
    fields = [c for c in history.columns if c != key]
    state = F.struct(since, *(c for c in fields if c != since))
    starts = history.where(F.col(since).isNotNull()).groupBy(key, F.col(since).alias("at")).agg(F.max(state).alias("state"))
    times = rows.select(key, F.col(at).alias("at")).where(F.col(key).isNotNull() & F.col("at").isNotNull()).distinct()
    line = starts.withColumn("asked", F.lit(False)).unionByName(times.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(key).orderBy("at", "asked").rowsBetween(Window.unboundedPreceding, 0)
    held = line.withColumn("state", F.last("state", ignorenulls=True).over(so_far)).where("asked")
    held = held.select(F.col(key).alias("held_key"), F.col("at").alias("held_at"), *(F.col("state")[c].alias(c) for c in fields))
    return rows.join(held, (rows[key] == F.col("held_key")) & (rows[at] == F.col("held_at")), "left").drop("held_key", "held_at")


def order_distances(orders: DataFrame, locations: DataFrame, policy: Policy = DOCUMENTED) -> DataFrame:
    """Distance of each order's delivery point from where its shop was on the order's day.

    ``locations``: shop_id, valid_from, shop_lng and shop_lat for each place that a shop has had.  Orders
    before the first one, and those of shops without any, have no distance and aren't odd.
    """
    lat, lng = point_numbers(F.col("lng_lat"))
    places = locations.select("shop_id", "valid_from", "shop_lng", "shop_lat")
    placed = as_of_join(orders.select("order_id", "shop_id", "order_date", "lng_lat"), places, "shop_id", "order_date", "valid_from")
    km = great_circle_km(lat, lng, F.col("shop_lat"), F.col("shop_lng"), policy.earth_radius_km)
    far = (F.col("distance_km") < policy.near_km) | (F.col("distance_km") > policy.far_km)
    return placed.select("order_id", "shop_id", "order_date", "valid_from", km.alias("distance_km")).withColumn(
        "is_odd_distance", F.coalesce(far, F.lit(False))
    )
