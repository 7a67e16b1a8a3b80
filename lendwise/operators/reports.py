"""Reports built on the model outputs: profiles, rollups, watchlists, comparisons and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.calendar import business_calendar
from lendwise.functions.parse import exact_ratio, money_cents
from lendwise.operators.fraud import in_window, most_frequent_name
from lendwise.policy import DOCUMENTED, Policy
from lendwise.session import shared_dir


def zero_money() -> Column:
    return F.lit(0).cast("decimal(28,2)")


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Dense 1..n position of every row in ``order`` without moving all rows to one task.

    The rows are range-partitioned by the sort, numbered inside each
    partition, and shifted by the row counts of the partitions before them
    (one small row per partition, broadcast).  The partitioned rows are
    written once, since sorting again could draw other partition bounds.
    """
    shared_dir(df.sparkSession)
    sorted_ = df.orderBy(*order).withColumn("__part", F.spark_partition_id()).checkpoint()
    within = sorted_.withColumn("__pos", F.row_number().over(Window.partitionBy("__part").orderBy(*order)))
    sizes = sorted_.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part", (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off")
    )
    return (
        within.join(F.broadcast(offsets), "__part")
        .withColumn(name, (F.coalesce(F.col("__off"), F.lit(0)) + F.col("__pos")).cast("int"))
        .drop("__part", "__pos", "__off")
    )


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, ranked 1..k.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its
    best ``k`` rows and only those meet in the final task, so at most
    ``k`` x tasks rows move regardless of table size.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def shop_risk_profile(rates: DataFrame, access: DataFrame, credit: DataFrame, warning: DataFrame) -> DataFrame:
    """One line per fraud-rate shop joining access, credit and warning; absent reports give NULLs."""
    return (
        rates.select("shop_id", "shop_name", "faked_rate")
        .join(access.select("shop_id", "shop_duration", "day_average_sales", "is_access"), "shop_id", "left")
        .join(credit.select("shop_id", "beta", "credit_line"), "shop_id", "left")
        .join(warning.select("shop_id", "is_warning"), "shop_id", "left")
        .select(
            "shop_id",
            "shop_name",
            "faked_rate",
            "shop_duration",
            "day_average_sales",
            "is_access",
            "beta",
            "credit_line",
            "is_warning",
        )
    )


def monthly_net_sales_wide(orders: DataFrame, verdicts: DataFrame, as_of, policy: Policy = DOCUMENTED) -> DataFrame:
    """Net sales of the last twelve business months side by side (net_m0 newest), 0 when missing.

    One conditional-sum aggregation over order rows (+amount) and faked verdict
    rows (-amount); shops are those with orders in the twelve months.
    """
    cal = business_calendar(as_of, policy.scoring_months, policy)
    gross = orders.select("shop_id", "order_date", F.col("order_money").alias("net"))
    faked = verdicts.where(F.col("is_faked")).select("shop_id", "order_date", (-F.col("order_money")).alias("net"))
    shops = in_window(orders, cal).select("shop_id").distinct()
    scoped = in_window(gross.unionByName(faked), cal)
    sums = scoped.groupBy("shop_id").agg(
        *[F.sum(F.when(F.col("month_lag") == m.lag, F.col("net"))).alias(f"net_m{m.lag}") for m in cal.months]
    )
    return shops.join(sums, "shop_id", "left").select(
        "shop_id", *[F.coalesce(F.col(f"net_m{m.lag}"), zero_money()).cast("decimal(28,2)").alias(f"net_m{m.lag}") for m in cal.months]
    )


def mode_reconciliation(scored: DataFrame) -> DataFrame:
    """Per shop: verdicts under the documented rules vs the legacy flag combination.

    ``scored`` carries flag_1..flag_5 of one scoring run; both verdicts are
    derived from the same rows, so they correspond one to one.
    """
    documented = F.col("flag_1") | F.col("flag_2") | F.col("flag_3") | F.col("flag_4") | F.col("flag_5")
    legacy = F.col("flag_2") | F.col("flag_3") | F.col("flag_4") | F.col("flag_5")
    return scored.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(documented).alias("faked_documented"),
        F.count_if(legacy).alias("faked_as_coded"),
        F.count_if(documented != legacy).alias("differ"),
    )


def fraud_indicator_summary(scored: DataFrame) -> DataFrame:
    """Per shop: scored orders, orders flagged by each rule, faked orders and faked amount."""
    return scored.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.count_if(F.col(f"flag_{i}")).alias(f"flag_{i}") for i in range(1, 6)],
        F.count_if(F.col("is_faked")).alias("faked"),
        F.coalesce(F.sum(F.when(F.col("is_faked"), F.col("order_money"))), zero_money()).cast("decimal(28,2)").alias("faked_amount"),
    )


def city_month_fraud_rollup(scored: DataFrame) -> DataFrame:
    """Faked and total turnover by city and month, with city subtotals and a grand total (ROLLUP)."""
    rows = scored.withColumn("order_month", F.trunc("order_date", "month"))
    agg = rows.rollup("city_id", "order_month").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("is_faked")).alias("faked_orders"),
        F.coalesce(F.sum("order_money"), zero_money()).cast("decimal(28,2)").alias("total_amount"),
        F.coalesce(F.sum(F.when(F.col("is_faked"), F.col("order_money"))), zero_money()).cast("decimal(28,2)").alias("faked_amount"),
    )
    level = F.when(F.col("gid") == 0, "city_month").when(F.col("gid") == 1, "city").otherwise("all")
    return agg.select(
        level.alias("level"), "city_id", "order_month", "orders", "faked_orders", "total_amount", "faked_amount"
    )


def admitted_watchlist(access: DataFrame, warning: DataFrame, credit: DataFrame) -> DataFrame:
    """Shops admitted to borrow that are also warned for falling sales, with their credit lines."""
    admitted = access.where(F.col("is_access")).select("shop_id")
    warned = warning.where(F.col("is_warning")).select(
        "shop_id", "shop_name", "sale_rate_in_three_months", "sale_rate_in_one_months"
    )
    return (
        warned.join(admitted, "shop_id", "left_semi")
        .join(credit.select("shop_id", "credit_line"), "shop_id", "left")
    )


def credit_portfolio_summary(credit: DataFrame) -> DataFrame:
    """Credit lines rolled up by access decision and multiplier, with subtotals and a grand total."""
    agg = credit.rollup("is_access", "beta").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("shops"),
        F.sum("credit_line").alias("total_credit_line"),
        F.max("credit_line").alias("max_credit_line"),
    )
    level = F.when(F.col("gid") == 0, "access_beta").when(F.col("gid") == 1, "access").otherwise("all")
    return agg.select(level.alias("level"), "is_access", "beta", "shops", "total_credit_line", "max_credit_line")


def credit_line_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare credit lines of two run dates: new, dropped, up, down or same."""
    o = old.select("shop_id", F.col("credit_line").alias("old_line"), F.col("is_access").alias("old_access"), F.lit(True).alias("in_old"))
    n = new.select("shop_id", F.col("credit_line").alias("new_line"), F.col("is_access").alias("new_access"), F.lit(True).alias("in_new"))
    both = o.join(n, "shop_id", "full_outer")
    change = F.col("new_line") - F.col("old_line")
    status = (
        F.when(F.col("in_old").isNull(), "new")
        .when(F.col("in_new").isNull(), "dropped")
        .when(change > 0, "up")
        .when(change < 0, "down")
        .otherwise("same")
    )
    return both.select("shop_id", "old_line", "new_line", change.alias("change"), "old_access", "new_access", status.alias("status"))


def top_credit_lines(credit: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest credit lines, ties by shop_id."""
    ranked = top_k(credit, [F.col("credit_line").desc(), F.col("shop_id").asc()], k)
    return ranked.select("rank", "shop_id", "shop_name", "credit_line", "is_access")


def order_limit(orders: DataFrame, k: int = 100) -> DataFrame:
    """Top-k orders by amount; ties by order_id, shop_id, then place_order_time."""
    order = [F.col("order_money").desc(), F.col("order_id").asc(), F.col("shop_id").asc(), F.col("place_order_time").asc()]
    ranked = top_k(orders, order, k)
    return ranked.select("rank", "order_id", "shop_id", "place_order_time", "order_money")


def shop_name_history(orders: DataFrame) -> DataFrame:
    """Periods during which one name was a shop's most frequent name of the month.

    Each month's usual name comes from partial aggregations; the periods are
    then found over the (shop, month) table, at most one row per month of
    history per shop.
    """
    monthly = most_frequent_name(orders.withColumn("month", F.trunc("order_date", "month")), ["shop_id", "month"])
    w = Window.partitionBy("shop_id").orderBy("month")
    changed = F.coalesce(F.lag("shop_name").over(w) != F.col("shop_name"), F.lit(True))
    runs = monthly.withColumn("__new", changed.cast("int")).withColumn(
        "__run", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return runs.groupBy("shop_id", "__run").agg(
        F.min("month").alias("valid_from"),
        F.max("month").alias("valid_to"),
        F.first("shop_name").alias("shop_name"),
        F.count(F.lit(1)).alias("months"),
    ).select("shop_id", "valid_from", "valid_to", "shop_name", "months")


def shop_month_fraud_trend(verdicts: DataFrame, as_of, policy: Policy = DOCUMENTED) -> DataFrame:
    """Per shop and business month: the faked share of turnover, and its change from the business month before."""
    cal = business_calendar(as_of, policy.scoring_months, policy)
    zero = F.lit(0).cast("decimal(18,2)")
    months = (
        in_window(verdicts, cal)
        .groupBy("shop_id", F.trunc("order_date", "month").alias("month"), F.col("month_lag").cast("int").alias("month_lag"))
        .agg(
            F.sum("order_money").cast("decimal(28,2)").alias("total_sales"),
            F.sum(F.when(F.col("is_faked"), F.col("order_money")).otherwise(zero)).cast("decimal(28,2)").alias("faked_sales"),
        )
        .withColumn("faked_share", exact_ratio(money_cents(F.col("faked_sales")), money_cents(F.col("total_sales"))))
    )
    before = Window.partitionBy("shop_id").orderBy("month_lag").rangeBetween(1, 1)
    return months.withColumn("share_change", F.col("faked_share") - F.max("faked_share").over(before))


def standing(access: DataFrame, credit: DataFrame, warning: DataFrame, prefix: str) -> DataFrame:
    """Access, credit line and warning of every shop that has an access or a warning report."""
    return (
        access.select("shop_id", F.col("is_access").alias(f"{prefix}_access"))
        .join(warning.select("shop_id", F.col("is_warning").alias(f"{prefix}_warning")), "shop_id", "full")
        .join(credit.select("shop_id", F.col("credit_line").alias(f"{prefix}_line")), "shop_id", "left")
    )


def standing_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Two results of :func:`standing`, 'old' and 'new', side by side."""
    same = F.col("old_access").eqNullSafe(F.col("new_access")) & F.col("old_warning").eqNullSafe(F.col("new_warning"))
    return old.join(new, "shop_id", "full").select(
        "shop_id", "old_access", "new_access", "old_line", "new_line", "old_warning", "new_warning", (~same).alias("decision_changed")
    )
