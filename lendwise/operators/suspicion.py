"""Suspicion spread from faked orders through shared customers.

A shop's suspicion is half its own share of faked orders and half the mean suspicion of its customers,
order by order, and the same holds for customers.  Each round halves the distance to the one solution
twice.  Values are whole numbers of a tiny unit, so sums don't depend on their order and a run repeats exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.session import written

#: Values are counted in this part of 1.
UNIT = 10**12
#: After so many rounds every value is within 1e-8 of the solution.
ROUNDS = 15
#: Nodes with more partners than this are dealt out to several tasks.
HUB, PARTS = 10_000, 32
_WRITE_EVERY = 3


def _nodes(links: DataFrame, end: str) -> DataFrame:
    own = F.floor(F.sum("faked").cast("decimal(20,0)") * UNIT / F.sum("n")).cast("long")
    return links.groupBy(end).agg(F.sum("n").alias("orders"), F.sum("faked").alias("faked"), own.alias("own"), F.count(F.lit(1)).alias("partners"))


def _passed_on(links: DataFrame, values: DataFrame, start: str, end: str, nodes: DataFrame) -> DataFrame:
    """(``end``, partners, value): half the own share plus half the mean value at the other end of each order."""
    # A hub's value goes to every part of its links, any other to the only one.
    parts = F.when(F.col("partners") > HUB, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    sent = links.join(values.select(start, "value", F.explode(parts).alias(f"{start}_part")), [start, f"{start}_part"])
    total = sent.groupBy(end).agg(F.sum(F.col("value").cast("decimal(20,0)") * F.col("n")).alias("total"))
    value = F.floor((F.col("own") + F.col("total") / F.col("orders")) / 2).cast("long")
    return nodes.join(total, end).select(end, "partners", value.alias("value"))


def suspicion_spread(verdicts: DataFrame) -> DataFrame:
    """(kind, id, orders, own_share, suspicion) of every shop and customer; orders without a customer are left out."""
    known = verdicts.where(F.col("custom_id").isNotNull() & (F.col("custom_id") != ""))
    links = known.groupBy("shop_id", "custom_id").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_faked").alias("faked"))
    links = written(links, "suspicion-links")
    shops, customers = written(_nodes(links, "shop_id"), "suspicion-shops"), written(_nodes(links, "custom_id"), "suspicion-customers")
    for nodes, end, other in ((shops, "shop_id", "custom_id"), (customers, "custom_id", "shop_id")):
        hubs = nodes.where(F.col("partners") > HUB).select(end, F.lit(True).alias("hub"))
        part = F.when(F.col("hub"), F.pmod(F.xxhash64(other), F.lit(PARTS))).otherwise(0).cast("int")
        links = links.join(hubs, end, "left").withColumn(f"{end}_part", part).drop("hub")
    links = written(links, "suspicion-parts")

    of_shops = shops.select("shop_id", "partners", F.col("own").alias("value"))
    for k in range(1, ROUNDS + 1):
        of_customers = _passed_on(links, of_shops, "shop_id", "custom_id", customers)
        of_shops = _passed_on(links, of_customers, "custom_id", "shop_id", shops)
        if k % _WRITE_EVERY == 0:
            of_shops = written(of_shops, "suspicion-round")
    of_customers = _passed_on(links, of_shops, "shop_id", "custom_id", customers)

    def report(kind: str, nodes: DataFrame, values: DataFrame, end: str) -> DataFrame:
        share, suspicion = F.col("faked") / F.col("orders"), F.col("value") / UNIT
        return nodes.join(values.select(end, "value"), end).select(F.lit(kind).alias("kind"), F.col(end).alias("id"), "orders", share.alias("own_share"), suspicion.alias("suspicion"))

    return report("shop", shops, of_shops, "shop_id").unionByName(report("customer", customers, of_customers, "custom_id"))
