"""Closed shops that came back under a new id: pairs of shops with many of the same customers, one after the other.

Two sets can only overlap enough if they share one of their rarest customers.  Each shop is therefore
looked up by its rarest customers, as many as the wanted overlap asks for, and only the pairs found this
way are counted in full.  Customers of many shops come last in that order and seldom matter.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.session import written

MIN_OVERLAP = "0.1"


def reopened_shops(orders: DataFrame, min_overlap: str | float = MIN_OVERLAP) -> DataFrame:
    """Pairs where the old shop's last order is earlier than the new one's first, and their customers overlap.

    ``overlap``: customers of both over customers of either; ``min_overlap`` is inclusive and compared in
    whole numbers.  Orders without a customer only count for the shops' periods.
    """
    part, whole = Decimal(str(min_overlap)).as_integer_ratio()
    periods = orders.groupBy("shop_id").agg(F.min("order_date").alias("opened"), F.max("order_date").alias("closed"))
    known = F.col("custom_id").isNotNull() & (F.col("custom_id") != "")
    customers = written(orders.where(known).select("shop_id", "custom_id").distinct(), "shop-customers")
    sizes = customers.groupBy("shop_id").agg(F.count(F.lit(1)).alias("size"))
    shops = written(sizes.join(periods, "shop_id"), "shop-periods")

    shops_of = customers.groupBy("custom_id").agg(F.count(F.lit(1)).alias("shops"))
    rarest = Window.partitionBy("shop_id").orderBy("shops", "custom_id")
    ranked = customers.join(shops_of.where("shops > 1"), "custom_id").withColumn("place", F.row_number().over(rarest))
    # Customers of one shop only come first in the order, and can't be shared.
    ranked = ranked.join(shops, "shop_id").withColumn("alone", F.col("size") - F.count(F.lit(1)).over(Window.partitionBy("shop_id")))
    needed = F.greatest(F.lit(1), F.call_function("div", F.col("size") * part + (whole - 1), F.lit(whole)))
    keys = ranked.where(F.col("place") + F.col("alone") <= F.col("size") - needed + 1)
    old = keys.select("custom_id", F.col("shop_id").alias("old_shop_id"), F.col("closed").alias("closed_on"), F.col("size").alias("old_size"))
    new = keys.select("custom_id", F.col("shop_id").alias("new_shop_id"), F.col("opened").alias("opened_on"), F.col("size").alias("new_size"))
    fits = (F.least("old_size", "new_size") * whole >= F.greatest("old_size", "new_size") * part) & (F.col("closed_on") < F.col("opened_on"))
    pairs = old.join(new, "custom_id").where(fits).drop("custom_id").distinct()

    both = pairs.join(customers.withColumnRenamed("shop_id", "old_shop_id"), "old_shop_id")
    both = both.join(customers.withColumnRenamed("shop_id", "new_shop_id"), ["new_shop_id", "custom_id"], "left_semi")
    counted = both.groupBy(*pairs.columns).agg(F.count(F.lit(1)).alias("shared"))
    either = F.col("old_size") + F.col("new_size") - F.col("shared")
    return counted.where(F.col("shared") * whole >= either * part).select(
        "old_shop_id", "new_shop_id", "closed_on", "opened_on", "shared", (F.col("shared") / either).alias("overlap")
    )
