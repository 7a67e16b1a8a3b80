"""Table preparation: projection and filter, calendar attributes, coordinates, month remapping
and duplicate handling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.parse import point_numbers
from lendwise.schemas import ORDER_COLUMNS


def select_where(df: DataFrame, exprs: list[str] | None = None, where: str | None = None) -> DataFrame:
    """Project SQL expressions (default every column) from the rows matching an optional SQL predicate.

    The predicate is a plain Catalyst filter, so it reaches the scan when it
    only touches stored columns.  A NULL predicate result never matches.
    """
    out = df.where(where) if where else df
    return out.selectExpr(*exprs) if exprs else out


def order_calendar(orders: DataFrame) -> DataFrame:
    """Calendar attributes per order: month, weekday (Sunday = 1), quarter start, hour and month length."""
    return orders.select(
        "order_id",
        "shop_id",
        "order_date",
        F.trunc("order_date", "month").alias("order_month"),
        F.dayofweek("order_date").alias("weekday"),
        F.trunc("order_date", "quarter").alias("quarter_start"),
        F.hour("place_order_time").alias("order_hour"),
        F.dayofmonth(F.last_day("order_date")).alias("days_in_month"),
    )


def order_coordinates(orders: DataFrame) -> DataFrame:
    """Numeric delivery point of every order; the text is latitude first."""
    lat, lng = point_numbers(F.col("lng_lat"))
    return orders.select("order_id", "shop_id", lat.alias("lat"), lng.alias("lng"))


def _shift_months(ts, months):
    """Move a TIMESTAMP_NTZ by whole calendar months, clamping the day and keeping the time of day."""
    day = F.to_date(ts)
    return F.timestamp_add("DAY", F.date_diff(F.add_months(day, months), day), ts)


def remap_order_months(orders: DataFrame, remaps: DataFrame) -> DataFrame:
    """Move orders dated inside a remap range by that rule's number of months.

    ``order_date`` and ``place_order_time`` each move by ``shift_months``
    calendar months; the day is clamped to the target month's last day and the
    time of day is kept.  Rules are expanded to the calendar months they cover
    and joined on the order's month (an equi-join, so no nested loop), then
    the exact range is checked; ranges do not overlap, so at most one rule
    matches.
    """
    months = F.sequence(F.trunc("from_date", "month"), F.trunc("to_date", "month"), F.expr("interval 1 month"))
    rules = remaps.select(
        F.col("remap_id"),
        F.col("from_date").alias("__from"),
        F.col("to_date").alias("__to"),
        F.col("shift_months").alias("__shift"),
        F.explode(months).alias("__month"),
    )
    joined = orders.withColumn("__order_month", F.trunc("order_date", "month")).join(
        rules,
        (F.col("__order_month") == F.col("__month"))
        & (F.col("order_date") >= F.col("__from"))
        & (F.col("order_date") <= F.col("__to")),
        "left",
    )
    shift = F.coalesce(F.col("__shift"), F.lit(0))
    cols = []
    for c in ORDER_COLUMNS:
        if c == "order_date":
            cols.append(F.add_months(F.col("order_date"), shift).alias(c))
        elif c == "place_order_time":
            cols.append(_shift_months(F.col("place_order_time"), shift).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols, F.col("remap_id"))


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Typed orders with exact repeats removed (all columns compared, NULLs equal).

    Few orders repeat, so collecting distinct rows before the shuffle would only hold a task's whole input in memory.
    """
    return orders.repartition(*orders.columns).distinct()


def duplicate_order_ids(raw: DataFrame) -> DataFrame:
    """Raw order ids on more than one row: copies, distinct full-row versions, and whether amended.

    Two partial aggregations: distinct full rows per id, then per id.
    """
    versions = raw.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("order_id").agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
    return per_id.where(F.col("copies") > 1).select(
        "order_id", F.col("copies").cast("bigint"), F.col("versions").cast("bigint"), (F.col("versions") > 1).alias("amended")
    )
