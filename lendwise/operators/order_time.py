"""Fraud indicators that use only what was known when an order was placed.

Each order is compared with the earlier orders of its groups: those of the shop, of the same quarter and
weekday, of the same day, and of the same customer that day.  Orders placed at the same moment don't count
as earlier than each other.  Later orders therefore never change a verdict, and a faked order can be
stopped at once.

A shop's running totals are split by day.  The days before an order come from a small table with one row
for each shop, day, quarter and weekday, whose sums are carried on; only the orders of its own day are
sorted by time.  No task holds more than one day of a shop.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.parse import exact_ratio, money_cents
from lendwise.operators.fraud import rule_flags
from lendwise.policy import DOCUMENTED, Policy

_SINCE = "1970-01-01"
_EARLIER = Window.unboundedPreceding, -1


def _micros(time: Column) -> Column:
    """Microseconds since 1970 of a time without zone, whatever the session's time zone."""
    second = (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("long")
    minutes = F.datediff(time, F.lit(_SINCE)).cast("long") * 1440 + F.hour(time) * 60 + F.minute(time)
    return minutes * 60_000_000 + second


def order_time_scores(verdicts: DataFrame, policy: Policy = DOCUMENTED) -> DataFrame:
    """The rows of a fraud run's ``verdicts`` scored against earlier rows only; repeated rows stay repeated.

    fqz1, fqz2 and fqz5 are null without earlier rows or if those add up to 0; fqz3 counts the order itself too.
    """
    rows = verdicts.select(
        "order_id",
        "shop_id",
        "order_date",
        "custom_id",
        "place_order_time",
        "order_money",
        "fqz4",
        money_cents(F.col("order_money")).alias("cents"),
        F.trunc("order_date", "quarter").alias("quarter"),
        F.dayofweek("order_date").alias("weekday"),
        F.datediff("place_order_time", F.lit(_SINCE)).alias("placed_on"),
        _micros(F.col("place_order_time")).alias("placed_at"),
    )
    groups = {"shop": ["shop_id"], "weekday": ["shop_id", "quarter", "weekday"]}

    cell = ["shop_id", "quarter", "weekday", "placed_on"]
    days = rows.groupBy(*cell).agg(F.count(F.lit(1)).alias("n"), F.sum("cents").alias("c"))
    before = {k: Window.partitionBy(*keys).orderBy("placed_on").rangeBetween(*_EARLIER) for k, keys in groups.items()}
    carried = days.select(*cell, *(_total(F.sum(x).over(w)).alias(f"{k}_{x}_before") for k, w in before.items() for x in ("n", "c")))

    count = F.count(F.lit(1))
    today = {k: Window.partitionBy("shop_id", "placed_on", *keys[1:]) for k, keys in groups.items()}
    today |= {"day": Window.partitionBy("shop_id", "order_date"), "customer": Window.partitionBy("shop_id", "order_date", "custom_id")}
    today = {k: w.orderBy("placed_at").rangeBetween(*_EARLIER) for k, w in today.items()}
    running = rows.join(carried, cell)
    for k, w in today.items():
        running = running.withColumns({f"{k}_n": _total(count.over(w)), f"{k}_c": _total(F.sum("cents").over(w))})

    def ratio(n: Column, c: Column) -> Column:
        return exact_ratio(F.col("cents").cast("decimal(20,0)") * n, c)

    scored = running.select(
        "order_id",
        "shop_id",
        "place_order_time",
        "order_money",
        ratio(F.col("shop_n") + F.col("shop_n_before"), F.col("shop_c") + F.col("shop_c_before")).alias("fqz1"),
        ratio(F.col("weekday_n") + F.col("weekday_n_before"), F.col("weekday_c") + F.col("weekday_c_before")).alias("fqz2"),
        (F.col("customer_n") + 1).alias("fqz3"),
        "fqz4",
        ratio(F.col("day_n"), F.col("day_c")).alias("fqz5"),
    )
    return scored.withColumn("is_faked", reduce(or_, rule_flags(F.hour("place_order_time"), policy)))


def _total(x: Column) -> Column:
    return F.coalesce(x, F.lit(0)).cast("long")
