"""Access model: may a scored shop borrow?

A shop qualifies when it has traded at least six consecutive business months,
sells at least 1000 a day (clean, six-month average), its three-month and
one-month daily averages are at least its six-month one, and at most 20 % of
its six-month turnover was faked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.calendar import business_calendar
from lendwise.operators.sales import clean_sums, day_average, sale_rate, shop_duration
from lendwise.policy import DOCUMENTED, Policy
from lendwise.schemas import ACCESS_INFO, names


def day_average_metrics(verdicts: DataFrame, as_of, policy: Policy = DOCUMENTED, windows=(1, 3, 6)) -> DataFrame:
    """Per scored shop: ``avg<N>`` = average daily clean sales over L(N) for each N in ``windows``."""
    cal = business_calendar(as_of, max(windows), policy)
    sums = clean_sums(verdicts, cal)
    shops = verdicts.select("shop_id").distinct()
    return shops.join(sums, "shop_id", "left").select(
        "shop_id", *[day_average("clean", cal, n).alias(f"avg{n}") for n in windows]
    )


def day_average_net_sales(verdicts: DataFrame, as_of, policy: Policy = DOCUMENTED) -> DataFrame:
    """Long form (shop_id, n, day_average_sales) for N = 1, 3, 6 and 12."""
    wide = day_average_metrics(verdicts, as_of, policy, windows=(1, 3, 6, 12))
    pairs = F.explode(
        F.array(*[F.struct(F.lit(n).alias("n"), F.col(f"avg{n}").alias("day_average_sales")) for n in (1, 3, 6, 12)])
    ).alias("p")
    return wide.select("shop_id", pairs).select("shop_id", "p.n", "p.day_average_sales")


def shop_duration_report(orders: DataFrame, as_of, policy: Policy = DOCUMENTED) -> DataFrame:
    """Consecutive business months each shop has traded up to ``as_of``."""
    return shop_duration(orders, business_calendar(as_of, 1, policy.with_(february_run_month=False)))


def access_info(
    orders: DataFrame,
    verdicts: DataFrame,
    rates: DataFrame,
    as_of,
    policy: Policy = DOCUMENTED,
) -> DataFrame:
    """The access report: one row per shop of the fraud-rate report.

    ``orders`` are the typed orders (for trading duration), ``verdicts`` the
    run's order verdicts and ``rates`` its shop fraud rates.
    """
    durations = shop_duration_report(orders, as_of, policy)
    metrics = day_average_metrics(verdicts, as_of, policy)
    joined = (
        rates.select("shop_id", "shop_name", "faked_rate")
        .join(durations, "shop_id", "left")
        .join(metrics, "shop_id", "left")
    )
    duration = F.coalesce(F.col("shop_duration"), F.lit(0)).cast("bigint")
    avg6 = F.coalesce(F.col("avg6"), F.lit(0.0))
    rate3 = sale_rate(F.coalesce(F.col("avg3"), F.lit(0.0)), avg6)
    rate1 = sale_rate(F.coalesce(F.col("avg1"), F.lit(0.0)), avg6)
    faked = F.coalesce(F.col("faked_rate"), F.lit(0.0))
    out = joined.select(
        "shop_id",
        "shop_name",
        duration.alias("shop_duration"),
        avg6.alias("day_average_sales"),
        rate3.alias("sale_rate_in_three_months"),
        rate1.alias("sale_rate_in_one_months"),
        faked.alias("faked_sales_rate"),
    )
    is_access = (
        (F.col("shop_duration") >= policy.min_duration)
        & (F.col("day_average_sales") >= policy.min_day_sales)
        & (F.col("sale_rate_in_three_months") >= policy.min_sale_rate)
        & (F.col("sale_rate_in_one_months") >= policy.min_sale_rate)
        & (F.col("faked_sales_rate") <= policy.max_faked_rate)
    )
    return out.withColumn("is_access", is_access).select(*names(ACCESS_INFO))


def access_failure_reasons(access: DataFrame, policy: Policy = DOCUMENTED) -> DataFrame:
    """Which of the five access conditions each shop meets, and how many it fails."""
    checks = {
        "duration_ok": F.col("shop_duration") >= policy.min_duration,
        "sales_ok": F.col("day_average_sales") >= policy.min_day_sales,
        "three_month_ok": F.col("sale_rate_in_three_months") >= policy.min_sale_rate,
        "one_month_ok": F.col("sale_rate_in_one_months") >= policy.min_sale_rate,
        "fraud_ok": F.col("faked_sales_rate") <= policy.max_faked_rate,
    }
    failed = sum((F.when(c, 0).otherwise(1) for c in checks.values()), F.lit(0))
    return access.select(
        "shop_id",
        *[F.coalesce(c, F.lit(False)).alias(k) for k, c in checks.items()],
        failed.cast("int").alias("failed"),
        "is_access",
    )


def sale_rates(verdicts: DataFrame, as_of, policy: Policy = DOCUMENTED) -> DataFrame:
    """Per scored shop with clean six-month sales: avg(1), avg(3), avg(6) and the two sale rates.

    ``sale_rate_in_three_months`` = avg(3) / avg(6) and
    ``sale_rate_in_one_months`` = avg(1) / avg(6); shops whose avg(6) is 0
    have no row.  One partial aggregation over the verdicts.
    """
    metrics = day_average_metrics(verdicts, as_of, policy).where(F.col("avg6") > 0)
    return metrics.select(
        "shop_id",
        "avg1",
        "avg3",
        "avg6",
        sale_rate(F.col("avg3"), F.col("avg6")).alias("sale_rate_in_three_months"),
        sale_rate(F.col("avg1"), F.col("avg6")).alias("sale_rate_in_one_months"),
    )
