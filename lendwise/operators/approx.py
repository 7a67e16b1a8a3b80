"""Approximate per-shop statistics: distinct customers, amount quantiles and heavy customers.

Sketches (HyperLogLog++, the quantile summary behind ``percentile_approx``)
merge map-side like any partial aggregate, so a hot shop costs no more than
a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ sketch (about 1 %).
DISTINCT_RSD = 0.01
# Below this sketch estimate a group's distinct count is recounted exactly.
EXACT_BELOW = 200


def _known_customers(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("custom_id").isNotNull() & (F.col("custom_id") != ""))


def approx_distinct_customers(orders: DataFrame) -> DataFrame:
    """Distinct customers per shop and month: HyperLogLog++ estimate, exact for small groups.

    Groups whose estimate is below ``EXACT_BELOW`` are recounted exactly from
    the distinct (shop, month, customer) triples of those groups only, so small
    counts are exact while large ones cost one sketch.
    """
    rows = _known_customers(orders).withColumn("month", F.trunc("order_date", "month"))
    est = rows.groupBy("shop_id", "month").agg(
        F.approx_count_distinct("custom_id", DISTINCT_RSD).alias("approx"), F.count(F.lit(1)).alias("orders")
    )
    small = est.where(F.col("approx") < EXACT_BELOW).select("shop_id", "month")
    exact = (
        rows.join(small, ["shop_id", "month"], "left_semi")
        .select("shop_id", "month", "custom_id")
        .distinct()
        .groupBy("shop_id", "month")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return est.join(exact, ["shop_id", "month"], "left").select(
        "shop_id", "month", F.coalesce("exact", "approx").cast("bigint").alias("customers"), "orders"
    )


def approx_amount_quantiles(orders: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per shop: row count and approximate median, 90th and 99th percentile of order amount.

    ``accuracy`` 1000 bounds the rank error by n / 1000.
    """
    q = F.percentile_approx("order_money", [0.5, 0.9, 0.99], accuracy)
    agg = orders.groupBy("shop_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "shop_id",
        "n",
        *[F.col("q")[i].cast("decimal(18,2)").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def approx_heavy_customers(orders: DataFrame, min_share: float = 0.045) -> DataFrame:
    """(shop, customer) pairs holding at least ``min_share`` of the shop's orders with a customer.

    Counts per pair and per shop are partial aggregates; the shop totals are
    one row per shop.
    """
    rows = _known_customers(orders)
    pairs = rows.groupBy("shop_id", "custom_id").agg(F.count(F.lit(1)).alias("n"))
    totals = pairs.groupBy("shop_id").agg(F.sum("n").alias("total"))
    return (
        pairs.join(totals, "shop_id")
        .select("shop_id", "custom_id", (F.col("n") / F.col("total")).alias("share"))
        .where(F.col("share") >= min_share)
    )
