"""Shop x business-month sales terms shared by the access, credit and warning models.

Monthly terms are computed with one ``groupBy(shop_id)`` of conditional sums
(one column per month lag), so a shop's whole window is reduced map-side and
the per-month terms are added in a fixed lag order, which keeps results
bit-for-bit reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.calendar import BusinessCalendar, month_index, month_index_col
from lendwise.operators.fraud import in_window


def lag_sums(rows: DataFrame, cal: BusinessCalendar, amount: Column, prefix: str, present: bool = False) -> DataFrame:
    """Per shop: ``<prefix><i>`` = sum of ``amount`` at month lag i (NULL when none).

    With ``present`` also ``has<i>``: whether the shop has any row at lag i.
    """
    scoped = in_window(rows, cal)
    aggs = []
    for m in cal.months:
        at = F.col("month_lag") == m.lag
        aggs.append(F.sum(F.when(at, amount)).alias(f"{prefix}{m.lag}"))
        if present:
            aggs.append(F.max(at).alias(f"has{m.lag}"))
    return scoped.groupBy("shop_id").agg(*aggs)


def daily_term(total: Column, days: int) -> Column:
    """Amount per day of a month: double(total) / days, 0 when the month is empty."""
    return F.coalesce(total.cast("double") / F.lit(float(days)), F.lit(0.0))


def day_average(prefix: str, cal: BusinessCalendar, n: int) -> Column:
    """(sum over lags 0..n-1 of <prefix><lag> / days(lag)) / n, added in lag order."""
    total = None
    for m in cal.months[:n]:
        term = daily_term(F.col(f"{prefix}{m.lag}"), m.days)
        total = term if total is None else total + term
    return total / F.lit(float(n))


def clean_sums(verdicts: DataFrame, cal: BusinessCalendar) -> DataFrame:
    """Per scored shop: clean turnover at each lag of ``cal`` (``clean<i>``)."""
    amount = F.when(~F.col("is_faked"), F.col("order_money"))
    return lag_sums(verdicts, cal, amount, "clean")


def sale_rate(avg_n: Column, avg6: Column) -> Column:
    """avg(n) / avg(6), 0 when avg(6) is 0."""
    return F.when(avg6 != 0, avg_n / avg6).otherwise(F.lit(0.0))


def shop_duration(orders: DataFrame, cal: BusinessCalendar) -> DataFrame:
    """Consecutive business months with orders, counted back from M0; 0 when M0 has none.

    Uses all history up to the run date, faked orders included.  February is
    not a business month, so it neither counts nor breaks a run.  The run is
    measured on the distinct (shop, month) pairs, at most one row per month of
    history per shop, so the ranking window never holds raw orders.
    """
    m0 = next(m.month for m in cal.months if m.month.month != 2)
    newest = F.lit(month_index(m0.year, m0.month))
    dated = orders.where(F.col("order_date") <= F.lit(cal.as_of))
    shops = dated.select("shop_id").distinct()
    lags = (
        dated.select("shop_id", (newest - month_index_col(F.col("order_date"))).alias("lag"))
        .where(F.col("lag") >= 0)
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("shop_id").orderBy("lag")) - 1
    runs = (
        lags.withColumn("rank", rank)
        .groupBy("shop_id")
        .agg(F.count_if(F.col("lag") == F.col("rank")).alias("shop_duration"))
    )
    return shops.join(runs, "shop_id", "left").select(
        "shop_id", F.coalesce(F.col("shop_duration"), F.lit(0)).cast("bigint").alias("shop_duration")
    )
