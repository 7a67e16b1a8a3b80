"""Monthly turnover kept up to date from the days that a feed changes.

The saved state holds the orders, in a folder for each order date, and each shop's turnover by date.  A run writes only the days that it
changes, under its own number, and lists them last; the newest run that lists a day holds it.  A run that
stops half way is therefore never seen, and nothing that a reader may still use is overwritten.

A correction may replace an order of any day.  Every saved day knows its lowest and highest order id, so only
days that can hold an id of the feed are read.  Ids that grow with time make those few.
"""

from __future__ import annotations

import datetime as dt
import json
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.plans.store import path_exists
from lendwise.session import written
from lendwise.sources.feed import latest_feed_versions

_ORDER = ("order_id", "shop_id", "order_date", "order_money")


class TurnoverState:
    """The saved orders and turnover under ``folder``; feeds are applied in the order of their arrival."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def _held(self) -> dict[int, list[dt.date]]:
        """The days that each run holds: one entry for each calendar day with orders."""
        if not path_exists(self._spark, f"{self._folder}/days"):
            return {}
        held: dict[int, list[dt.date]] = {}
        runs = self._spark.read.schema("order_date date, run int").parquet(f"{self._folder}/days")
        for day, run in runs.groupBy("order_date").agg(F.max("run")).collect():
            held.setdefault(run, []).append(day)
        return held

    def _read(self, table: str, schema: str, only: set[dt.date] | None = None) -> DataFrame:
        """Rows of the days in ``only``, or of all days; other days' files are never opened."""
        days = {run: [d for d in held if only is None or d in only] for run, held in self._held().items()}
        chosen = [(F.col("run") == run) & F.col("order_date").isin(held) for run, held in days.items() if held]
        if not chosen:
            return self._spark.createDataFrame([], f"{schema}, order_date date")
        rows = self._spark.read.schema(f"{schema}, run int, order_date date").parquet(f"{self._folder}/{table}")
        return rows.where(reduce(or_, chosen)).drop("run")

    def _write(self, orders: DataFrame, days: DataFrame) -> None:
        run = max(self._held(), default=-1) + 1
        orders.select(*_ORDER).repartition("order_date").write.partitionBy("order_date").parquet(f"{self._folder}/orders/run={run}")
        saved = self._spark.read.schema("order_id string, shop_id string, order_money decimal(18,2), order_date date")
        turnover = (
            saved.parquet(f"{self._folder}/orders/run={run}")
            .groupBy("order_date", "shop_id")
            .agg(F.sum("order_money").cast("decimal(28,2)").alias("sales"), F.count(F.lit(1)).alias("orders"), F.min("order_id").alias("first_id"), F.max("order_id").alias("last_id"))
        )
        turnover.write.parquet(f"{self._folder}/turnover/run={run}")
        days.select("order_date").distinct().coalesce(1).write.parquet(f"{self._folder}/days/run={run}")

    def orders(self, only: set[dt.date] | None = None) -> DataFrame:
        return self._read("orders", "order_id string, shop_id string, order_money decimal(18,2)", only)

    def turnover(self) -> DataFrame:
        """(shop_id, order_date, sales, orders, first_id, last_id) as it is now; later runs don't change this table."""
        return self._read("turnover", "shop_id string, sales decimal(28,2), orders long, first_id string, last_id string")

    def monthly(self) -> DataFrame:
        """Turnover and number of orders per shop and month."""
        month = F.trunc("order_date", "month").alias("month")
        return self.turnover().groupBy("shop_id", month).agg(F.sum("sales").cast("decimal(28,2)").alias("sales"), F.sum("orders").alias("orders"))

    def start(self, orders: DataFrame) -> None:
        """Save the whole history; later runs only add to it."""
        orders = orders.select(*_ORDER)
        self._write(orders, orders)

    def days_to_read(self, ids: DataFrame) -> set[dt.date]:
        """The saved days that can hold one of the order ids, by each day's lowest and highest id."""
        bounds = self.turnover().groupBy("order_date").agg(F.min("first_id"), F.max("last_id")).collect()
        if not bounds:
            return set()
        known = json.dumps([{"day": str(day), "low": low, "high": high} for day, low, high in bounds])
        ranges = F.from_json(F.lit(known), "array<struct<day:date,low:string,high:string>>")

        def holds(day: Column) -> Column:
            return F.col("order_id").between(day.low, day.high)

        found = ids.select(F.explode(F.filter(ranges, holds)).alias("held")).select("held.day").distinct()
        return {row.day for row in found.collect()}

    def apply(self, accepted: DataFrame) -> set[dt.date]:
        """Merge accepted feed lines by order id and bring the turnover of the changed days up to date.

        The latest version of an order replaces all its saved rows, on whatever day they are.  Applying a
        feed again changes nothing.  Returns the days whose orders were read.
        """
        latest = written(latest_feed_versions(accepted).select(*_ORDER), "latest-orders")
        new_days = {row.order_date for row in latest.select("order_date").distinct().collect()}
        read = self.days_to_read(latest.select("order_id")) | new_days
        saved = self.orders(read)
        replaced = saved.join(latest.select("order_id"), "order_id", "left_semi").select("order_date")
        changed = {row.order_date for row in replaced.distinct().collect()} | new_days
        if changed:
            kept = saved.where(F.col("order_date").isin(list(changed))).join(latest.select("order_id"), "order_id", "left_anti")
            days = self._spark.createDataFrame([(d,) for d in sorted(changed)], "order_date date")
            self._write(kept.select(*_ORDER).unionByName(latest), days)
        return read


def turnover_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Monthly turnover before and after a refresh, 0 where a shop had no orders in the month."""
    none = F.lit(0).cast("decimal(28,2)")
    joined = old.select("shop_id", "month", F.col("sales").alias("old")).join(new.withColumnRenamed("sales", "new"), ["shop_id", "month"], "full")
    return joined.select(
        "shop_id", "month", F.coalesce("old", none).alias("old_sales"), F.coalesce("new", none).alias("new_sales"), F.coalesce("orders", F.lit(0)).alias("orders")
    )
