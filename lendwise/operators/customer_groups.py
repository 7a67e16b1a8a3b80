"""Groups of customers who turn up together at several shops, as hired crews that place faked orders do.

The customers of one shop on one day form a basket.  A group that meets at ``min_shops`` shops lies in
that many baskets, and one that can't grow is exactly what those baskets have in common.  So groups are
found by intersecting baskets instead of trying out combinations of customers, whatever their size.

Baskets are only compared if they share a customer other than the busiest of either one: two sets with
two customers in common always do.  A company account that orders everywhere thus links nothing by itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.session import written

MIN_SHOPS = 2


def customer_groups(orders: DataFrame, min_shops: int = MIN_SHOPS) -> DataFrame:
    """(customers, shops, meetings) of every group of two or more that meets at ``min_shops`` shops and can't grow.

    A group meets at a shop on a day if each of its customers has an order there.  Orders without a
    customer are left out; ``min_shops`` is 2 or more, since one busy day is no sign of a crew.
    """
    if min_shops < 2:
        raise ValueError("min_shops must be 2 or more")
    known = F.col("custom_id").isNotNull() & (F.col("custom_id") != "")
    visits = written(orders.where(known).select("shop_id", "order_date", "custom_id").distinct(), "visits")
    busy = visits.groupBy("custom_id").agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("shop_id").alias("shops"))
    basket, customer = F.struct("shop_id", "order_date").alias("basket"), F.struct("visits", "custom_id").alias("customer")
    # The customer with the fewest visits comes first.
    baskets = written(visits.join(busy.where(F.col("shops") >= min_shops), "custom_id").select(basket, customer), "baskets")

    groups = _shared(baskets, baskets, F.col("set.shop_id") < F.col("basket.shop_id"))
    for step in range(2, min_shops):
        # Meeting a basket that holds it leaves a group as it is, so none is lost on the way.
        members = groups.select(F.col("group").alias("basket"), F.explode("group").alias("customer"))
        groups = _shared(written(members, f"groups-of-{step}"), baskets, F.lit(True))
    counted = written(_meetings(written(groups, "groups"), baskets).where(F.col("shops") >= min_shops), "meetings")
    customers = F.array_sort(F.transform("group", lambda c: c.custom_id)).alias("customers")
    return _largest(counted).select(customers, "shops", "meetings")


def _shared(sets: DataFrame, baskets: DataFrame, allowed: Column) -> DataFrame:
    """(group): each distinct intersection, of two customers or more, of a set and a basket; both have rows (basket, customer).

    The customers by whom a set and a basket are matched are what they have in common, but for the busiest of either
    one.  Only the less busy of those two can be in both, so one lookup for each pair completes it, however large they are.
    """
    last = F.max("customer").over(Window.partitionBy("basket"))

    def keys(rows: DataFrame, side: str) -> DataFrame:
        rows = rows.withColumn("last", last).where(F.col("customer") < F.col("last"))
        return rows.select(F.col("basket").alias(side), "customer", F.col("last").alias(f"{side}_last"))

    matched = keys(sets, "set").join(keys(baskets, "basket"), "customer").where(allowed).groupBy("set", "basket")
    pairs = matched.agg(F.collect_list("customer").alias("group"), *[F.min(c).alias(c) for c in ("set_last", "basket_last")])
    pairs = written(pairs, "pairs")
    set_last, basket_last, found = F.col("set_last"), F.col("basket_last"), F.lit(True).alias("found")
    in_baskets = baskets.select("basket", F.col("customer").alias("set_last"), found)
    in_sets = sets.select(F.col("basket").alias("set"), F.col("customer").alias("basket_last"), found)
    completed = [
        pairs.where(set_last == basket_last).select("group", "set_last", found),
        pairs.where(set_last < basket_last).join(in_baskets, ["basket", "set_last"], "left").select("group", "set_last", "found"),
        pairs.where(set_last > basket_last).join(in_sets, ["set", "basket_last"], "left").select("group", "basket_last", "found"),
    ]
    both = reduce(DataFrame.union, completed).toDF("group", "last", "found")
    group = F.when(F.col("found"), F.array_append("group", F.col("last"))).otherwise(F.col("group"))
    return both.select(F.array_sort(group).alias("group")).where(F.size("group") > 1).distinct()


def _meetings(groups: DataFrame, baskets: DataFrame) -> DataFrame:
    """``groups`` with the number of shops, and of shops and days, at which all of a group meet."""
    first = F.element_at("group", 1)
    there = groups.withColumn("customer", first).join(baskets, "customer").select("group", "basket")
    each = there.select("group", "basket", F.explode("group").alias("customer"))
    met = each.join(baskets, ["basket", "customer"], "left_semi").groupBy("group", "basket").agg(F.count(F.lit(1)).alias("n"))
    met = met.where(F.col("n") == F.size("group"))
    return met.groupBy("group").agg(F.count_distinct("basket.shop_id").alias("shops"), F.count(F.lit(1)).alias("meetings"))


def _largest(groups: DataFrame) -> DataFrame:
    """The groups that are no part of another one."""
    larger = groups.select(F.col("group").alias("larger"), F.explode("group").alias("customer"))
    inside = (F.size("group") < F.size("larger")) & (F.size(F.array_except("group", "larger")) == 0)
    keyed = groups.withColumn("first", F.element_at("group", 1))
    return keyed.join(larger, (F.col("first") == F.col("customer")) & inside, "left_anti").drop("first")
