"""Collusion rings: shops linked through customers who repeatedly order from them the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.operators.components import connected_components
from lendwise.session import shared_dir


def connected_shop_groups(edges: DataFrame) -> DataFrame:
    """(shop_id, group_id) for every shop of ``edges`` (shop_id, custom_id); group_id = smallest shop id.

    Each shop is linked to the smallest shop of each of its customers, so a customer of many shops
    adds one link for each, not one for each pair.
    """
    first = edges.groupBy("custom_id").agg(F.min("shop_id").alias("first_shop"))
    links = edges.join(first, "custom_id").select("shop_id", "first_shop")
    grouped = connected_components(links, "shop_id", "first_shop").withColumnRenamed("node", "shop_id")
    return (
        edges.select("shop_id")
        .distinct()
        .join(grouped, "shop_id", "left")
        .select("shop_id", F.coalesce("component", "shop_id").alias("group_id"))
    )


def collusion_groups(edges: DataFrame) -> DataFrame:
    """Shops in components with at least two shops, linked by shared flagged customers.

    ``edges`` are (shop_id, custom_id) pairs, e.g. the repeat-buyer pairs of
    :func:`lendwise.operators.fraud.repeat_buyer_edges`.  The distinct edges
    are materialized once in the checkpoint folder and reused by every round
    and by the size count.
    """
    shared_dir(edges.sparkSession)
    e = edges.select("shop_id", "custom_id").distinct().checkpoint()
    groups = connected_shop_groups(e)
    members = e.join(groups, "shop_id")
    sizes = members.groupBy("group_id").agg(
        F.countDistinct("shop_id").alias("shops"), F.countDistinct("custom_id").alias("customers")
    )
    return groups.join(sizes, "group_id").where(F.col("shops") >= 2).select("shop_id", "group_id", "shops", "customers")
