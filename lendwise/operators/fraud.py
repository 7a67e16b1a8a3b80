"""Anti-fraud model: five indicators per order, the order verdict, and each shop's fraud rate.

Indicators (all over the shop's scored orders of the last twelve business months):

* fqz1 - amount / the shop's mean amount; flags above 2.5.
* fqz2 - amount / the shop's mean for the same calendar quarter and weekday; flags above 3.
* fqz3 - orders by the same customer at the shop that day; flags above 2.
* fqz4 - great-circle km from shop to delivery point; flags below 0.1 or above 5.
* fqz5 - amount / the shop's mean that day; flags from 2.45 in peak hours, 2.55 otherwise.

Plan shape.  The orders are read twice.  The first pass sums them by shop and day,
combined before the shuffle, and writes that small table; quarter and shop totals
are windows over a shop's days, at most a year of rows.  The second pass shuffles the orders once, by shop
and day: a customer's orders of the day are counted there, and the totals joined,
without moving the orders again.  No task needs a whole shop's orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.calendar import BusinessCalendar, business_calendar
from lendwise.functions.geo import great_circle_km
from lendwise.functions.parse import exact_ratio, money_cents, point_numbers
from lendwise.policy import DOCUMENTED, Policy
from lendwise.schemas import FAKED_INFO, names
from lendwise.session import written

FAKED_INFO_COLUMNS = names(FAKED_INFO)


def in_window(orders: DataFrame, cal: BusinessCalendar) -> DataFrame:
    """Orders dated up to the run date whose month is a business month of ``cal``, with ``month_lag``.

    The filter is two date bounds and a literal IN-list of month starts, each
    referencing order_date once: pushed into a Parquet scan of typed orders
    the bounds skip row groups by their statistics, and pushed into a text
    read they add one field parse per row, not one per window month.
    """
    day = F.col("order_date")
    return orders.where(
        (day <= F.lit(cal.as_of)) & (day >= F.lit(cal.first_day)) & cal.contains(day)
    ).withColumn("month_lag", cal.lag_of(day))


def recent_orders(orders: DataFrame, as_of: dt.date | str, n: int = 6, policy: Policy = DOCUMENTED) -> DataFrame:
    """Orders in the last ``n`` business months up to ``as_of`` (repeats kept), with their month lag."""
    cal = business_calendar(as_of, n, policy)
    return in_window(orders, cal).select("order_id", "shop_id", "order_date", "order_money", F.col("month_lag").cast("int"))


def _flag(cond) -> F.Column:
    return F.coalesce(cond, F.lit(False))


def rule_flags(hour: Column, policy: Policy = DOCUMENTED) -> list[Column]:
    """``flag_1`` to ``flag_5``: whether fqz1 to fqz5 fire for an order placed in ``hour``; a null value never does."""
    daily_limit = F.when(hour.isin(*policy.peak_hours), policy.peak_ratio_limit).otherwise(policy.offpeak_ratio_limit)
    fires = (
        F.col("fqz1") > policy.yearly_ratio_limit,
        F.col("fqz2") > policy.weekday_ratio_limit,
        F.col("fqz3") > policy.repeat_buyer_limit,
        (F.col("fqz4") < policy.near_km) | (F.col("fqz4") > policy.far_km),
        F.col("fqz5") >= daily_limit,
    )
    return [_flag(cond).alias(f"flag_{n}") for n, cond in enumerate(fires, 1)]


def score_orders(
    orders: DataFrame,
    locations: DataFrame,
    as_of: dt.date | str,
    policy: Policy = DOCUMENTED,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Order verdicts (faked_info columns) plus ``month_lag``, the five flags and ``extra`` order columns.

    ``orders`` are typed orders, ``locations`` one (shop_lng, shop_lat) per
    shop.  Only shops with a location are scored; one output row per scored
    order row, repeats kept.
    """
    cal = business_calendar(as_of, policy.scoring_months, policy)
    rows = in_window(orders, cal).select(
        "order_id",
        "order_date",
        "shop_id",
        "shop_name",
        "custom_id",
        "place_order_time",
        "order_money",
        "lng_lat",
        "month_lag",
        *extra,
        money_cents(F.col("order_money")).alias("cents"),
    )

    day = ["shop_id", "order_date"]
    per_day = written(rows.groupBy(*day).agg(F.count(F.lit(1)).alias("day_n"), F.sum("cents").alias("day_c")), "order-counts")
    per_day = per_day.withColumns({"quarter_start": F.trunc("order_date", "quarter"), "weekday": F.dayofweek("order_date")})
    shop = Window.partitionBy("shop_id")
    same_weekday = Window.partitionBy("shop_id", "quarter_start", "weekday")
    day_stats = per_day.withColumns(
        {"shop_n": F.sum("day_n").over(shop), "shop_c": F.sum("day_c").over(shop)}
    ).withColumns({"qw_n": F.sum("day_n").over(same_weekday), "qw_c": F.sum("day_c").over(same_weekday)})
    day_stats = day_stats.drop("quarter_start", "weekday").join(locations.select("shop_id", "shop_lng", "shop_lat"), "shop_id")
    by_customer = Window.partitionBy(*day, "custom_id")
    joined = rows.repartition(*day).withColumn("key_n", F.count(F.lit(1)).over(by_customer)).join(day_stats, day)

    lat, lng = point_numbers(F.col("lng_lat"))
    # Products of cents and row counts can exceed 64 bits.
    cents = F.col("cents").cast("decimal(20,0)")
    hour = F.hour("place_order_time")
    fqz1 = exact_ratio(cents * F.col("shop_n"), F.col("shop_c"))
    fqz2 = exact_ratio(cents * F.col("qw_n"), F.col("qw_c"))
    fqz3 = F.col("key_n")
    fqz4 = great_circle_km(lat, lng, F.col("shop_lat"), F.col("shop_lng"), policy.earth_radius_km)
    fqz5 = exact_ratio(cents * F.col("day_n"), F.col("day_c"))
    scored = joined.select(
        "order_id",
        "order_date",
        "shop_id",
        "shop_name",
        "custom_id",
        "place_order_time",
        "order_money",
        fqz1.alias("fqz1"),
        fqz2.alias("fqz2"),
        fqz3.alias("fqz3"),
        fqz4.alias("fqz4"),
        fqz5.alias("fqz5"),
        "month_lag",
        hour.alias("order_hour"),
        *extra,
    )
    flags = scored.select("*", *rule_flags(F.col("order_hour"), policy))
    used = ["flag_2", "flag_3", "flag_4", "flag_5"] if policy.ignore_yearly_flag else ["flag_1", "flag_2", "flag_3", "flag_4", "flag_5"]
    is_faked = F.lit(False)
    for f in used:
        is_faked = is_faked | F.col(f)
    return flags.withColumn("is_faked", is_faked)


def faked_info(orders: DataFrame, locations: DataFrame, as_of, policy: Policy = DOCUMENTED) -> DataFrame:
    """The order-verdict report: one row per scored order with fqz1..fqz5 and is_faked."""
    return score_orders(orders, locations, as_of, policy).select(*FAKED_INFO_COLUMNS)


def repeat_buyer_edges(orders: DataFrame, locations: DataFrame, as_of, policy: Policy = DOCUMENTED) -> DataFrame:
    """Distinct (shop_id, custom_id) pairs flagged by the repeat-buyer rule (fqz3) for ``as_of``.

    The same scored rows as :func:`score_orders` (window, located shops) and
    the same count per (shop, day, customer), without the other four
    indicators: one partial aggregation, then a distinct.  Empty customer ids
    link nothing and are left out.
    """
    cal = business_calendar(as_of, policy.scoring_months, policy)
    rows = in_window(orders, cal).join(locations.select("shop_id"), "shop_id", "left_semi")
    counts = rows.groupBy("shop_id", "order_date", "custom_id").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("custom_id").isNotNull() & (F.col("custom_id") != "")
    return counts.where((F.col("n") > policy.repeat_buyer_limit) & known).select("shop_id", "custom_id").distinct()


def shops_missing_location(orders: DataFrame, locations: DataFrame, as_of, policy: Policy = DOCUMENTED) -> DataFrame:
    """Shops with orders in the scoring window but no usable location, with their order counts."""
    cal = business_calendar(as_of, policy.scoring_months, policy)
    counts = in_window(orders, cal).groupBy("shop_id").agg(F.count(F.lit(1)).alias("orders"))
    return counts.join(locations.select("shop_id"), "shop_id", "left_anti")


def most_frequent_name(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: the most frequent shop_name, ties to the greatest name (code-point order).

    Two partial aggregations: counts per (keys, name), then ``max`` over
    (count, name) structs; no group is ever collected.
    """
    counts = rows.groupBy(*keys, "shop_name").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy(*keys).agg(F.max(F.struct("n", "shop_name")).alias("best"))
    return best.select(*keys, F.col("best.shop_name").alias("shop_name"))


def canonical_shop_name(orders: DataFrame, as_of, n: int = 6, policy: Policy = DOCUMENTED) -> DataFrame:
    """Each shop's most frequent name over its orders in the last ``n`` business months."""
    cal = business_calendar(as_of, n, policy)
    return most_frequent_name(in_window(orders, cal), ["shop_id"])


def faked_rate(verdicts: DataFrame, as_of, policy: Policy = DOCUMENTED) -> DataFrame:
    """Per shop: faked and total turnover of the last six business months and their ratio.

    ``verdicts`` are the order verdicts (faked_info) of the run.  Only shops
    with turnover above 0 get a row; the name is the shop's most frequent one
    over the same rows (ties to the greatest name).

    One scan and two partial aggregations: sums and a row count per
    (shop, name), then per shop the sums and ``max(struct(count, name))``.
    No join, and a hot shop is combined map-side at both levels.
    """
    cal = business_calendar(as_of, policy.rate_months, policy)
    zero = F.lit(0).cast("decimal(18,2)")
    per_name = (
        in_window(verdicts, cal)
        .groupBy("shop_id", "shop_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(F.col("is_faked"), F.col("order_money")).otherwise(zero)).alias("faked"),
            F.sum("order_money").alias("total"),
        )
    )
    per_shop = per_name.groupBy("shop_id").agg(
        F.sum("faked").alias("last_six_months_faked_sales"),
        F.sum("total").alias("last_six_months_total_sales"),
        F.max(F.struct("n", "shop_name")).alias("best"),
    )
    rate = exact_ratio(
        money_cents(F.col("last_six_months_faked_sales")), money_cents(F.col("last_six_months_total_sales"))
    )
    return per_shop.where(F.col("last_six_months_total_sales") > 0).select(
        "shop_id",
        F.col("best.shop_name").alias("shop_name"),
        F.col("last_six_months_faked_sales").cast("decimal(28,2)").alias("last_six_months_faked_sales"),
        F.col("last_six_months_total_sales").cast("decimal(28,2)").alias("last_six_months_total_sales"),
        rate.alias("faked_rate"),
    )


def split_by_verdict(verdicts: DataFrame, faked: bool = False) -> DataFrame:
    """The clean (``faked=False``) or faked order verdicts of a run, unchanged."""
    return verdicts.where(F.col("is_faked") == F.lit(faked))
