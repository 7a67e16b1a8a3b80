"""Credit model: how much may a scored shop borrow?

credit_line = min(yearly daily gross sales x (1 - fraud rate) x 30 x beta, 500000),
where beta comes from a fixed matrix over the shop's weighted sales growth G
and its clean six-month daily sales.  G weights the month-over-month ratios of
daily net sales over the five newest business-month steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.functions.calendar import BusinessCalendar, business_calendar
from lendwise.operators.fraud import in_window
from lendwise.operators.sales import daily_term, lag_sums
from lendwise.policy import DOCUMENTED, Policy
from lendwise.schemas import CREDIT, names

GROWTH_STEPS = 5


def credit_calendar(as_of, n: int, policy: Policy) -> BusinessCalendar:
    """The business months of the credit model, with the day counts that ``policy`` asks for."""
    cal = business_calendar(as_of, n, policy)
    return cal.with_full_months() if policy.full_month_days else cal


def monthly_sales(orders: DataFrame, as_of) -> DataFrame:
    """Gross turnover and order count per shop and calendar month, all history up to ``as_of``."""
    return (
        orders.where(F.col("order_date") <= F.lit(business_calendar(as_of, 1).as_of))
        .groupBy("shop_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("order_money").cast("decimal(28,2)").alias("gross_sales"), F.count(F.lit(1)).alias("orders"))
    )


def monthly_faked_sales(verdicts: DataFrame) -> DataFrame:
    """Faked turnover per shop and month from the run's order verdicts."""
    return (
        verdicts.where(F.col("is_faked"))
        .groupBy("shop_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("order_money").cast("decimal(28,2)").alias("faked_sales"))
    )


def monthly_net_sales(orders: DataFrame, verdicts: DataFrame, as_of) -> DataFrame:
    """Gross minus faked turnover per shop and month (faked counts 0 when absent)."""
    gross = monthly_sales(orders, as_of)
    faked = monthly_faked_sales(verdicts)
    net = F.col("gross_sales") - F.coalesce(F.col("faked_sales"), F.lit(0).cast("decimal(28,2)"))
    return gross.join(faked, ["shop_id", "month"], "left").select(
        "shop_id", "month", net.cast("decimal(28,2)").alias("net_sales")
    )


def net_daily_terms(orders: DataFrame, verdicts: DataFrame, cal: BusinessCalendar) -> DataFrame:
    """Per shop: ``net<i>`` (gross minus faked turnover at lag i) and ``has<i>`` (any order at lag i).

    Order rows add their amount and faked verdict rows subtract theirs, so one
    partial aggregation yields net turnover without joining two monthly tables.
    """
    gross = orders.select("shop_id", "order_date", F.col("order_money").alias("net"), F.lit(True).alias("is_order"))
    faked = verdicts.where(F.col("is_faked")).select(
        "shop_id", "order_date", (-F.col("order_money")).alias("net"), F.lit(False).alias("is_order")
    )
    scoped = in_window(gross.unionByName(faked), cal)
    aggs = []
    for m in cal.months:
        at = F.col("month_lag") == m.lag
        aggs.append(F.sum(F.when(at, F.col("net"))).alias(f"net{m.lag}"))
        aggs.append(F.coalesce(F.max(at & F.col("is_order")), F.lit(False)).alias(f"has{m.lag}"))
    return scoped.groupBy("shop_id").agg(*aggs)


def monthly_daily_net_sales(orders: DataFrame, verdicts: DataFrame, as_of, policy: Policy = DOCUMENTED) -> DataFrame:
    """Net sales per day of each shop in each of the six newest business months it traded."""
    cal = business_calendar(as_of, policy.rate_months, policy)
    net = monthly_net_sales(orders, verdicts, as_of)
    lag = cal.lag_of(F.col("month"))
    return (
        net.withColumn("month_lag", lag)
        .where(F.col("month_lag").isNotNull())
        .select(
            "shop_id",
            F.col("month_lag").cast("int").alias("month_lag"),
            "month",
            (F.col("net_sales").cast("double") / cal.days_of_lag(F.col("month_lag")).cast("double")).alias("daily_net_sales"),
        )
    )


def growth_terms(orders: DataFrame, verdicts: DataFrame, as_of, policy: Policy = DOCUMENTED) -> DataFrame:
    """Per shop with orders in L(6): ``d<i>`` daily net sales, ``has<i>`` and ratios ``r<i>``.

    r_i = d(i-1) / d(i) for each lag i in 1..5 at which the shop traded; a
    missing d(i-1) counts 0 and d(i) = 0 gives NULL.  With ``policy.pooled_growth``
    (legacy) d(i-1) is that of all shops together.
    """
    cal = credit_calendar(as_of, GROWTH_STEPS + 1, policy)
    terms = net_daily_terms(orders, verdicts, cal)
    d = {m.lag: daily_term(F.col(f"net{m.lag}"), m.days) for m in cal.months}
    has = {m.lag: F.col(f"has{m.lag}") for m in cal.months}
    cols = [d[i].alias(f"d{i}") for i in d] + [has[i].alias(f"has{i}") for i in has]
    newer = pooled_sales(terms, cal) if policy.pooled_growth else {i: d[i - 1] for i in range(1, GROWTH_STEPS + 1)}
    ratios = [F.when(has[i] & (d[i] != 0), newer[i] / d[i]).alias(f"r{i}") for i in newer]
    return terms.select("shop_id", *cols, *ratios)


def pooled_sales(terms: DataFrame, cal: BusinessCalendar) -> dict[int, Column]:
    """Legacy growth numerators: for each step i, the daily net sales of all shops at lag i - 1.

    The newest step counts 0, and so does the one from January, whose successor was taken to be February.
    """
    steps = range(1, GROWTH_STEPS + 1)
    totals = terms.agg(*[F.sum(f"net{i - 1}").alias(f"net{i - 1}") for i in steps]).first()
    none = {i for i in steps if i == 1 or cal.months[i].month.month == 1}
    return {i: F.lit(0.0 if i in none else float(totals[f"net{i - 1}"] or 0) / cal.days(i - 1)) for i in steps}


def month_over_month(orders: DataFrame, verdicts: DataFrame, as_of, policy: Policy = DOCUMENTED) -> DataFrame:
    """Long form (shop_id, month_lag, ratio) for each lag 1..5 at which the shop traded."""
    g = growth_terms(orders, verdicts, as_of, policy)
    items = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("month_lag"), F.col(f"has{i}").alias("has"), F.col(f"r{i}").alias("ratio"))
                for i in range(1, GROWTH_STEPS + 1)
            ]
        )
    ).alias("x")
    return g.select("shop_id", items).where(F.col("x.has")).select("shop_id", "x.month_lag", "x.ratio")


def weighted_growth_expr(policy: Policy = DOCUMENTED) -> Column:
    """G = sum of w_i x r_i over i = 1..5, a NULL ratio adding 0; weights are not rescaled."""
    total = None
    for i, w in enumerate(policy.growth_weights, start=1):
        term = F.lit(float(w)) * F.coalesce(F.col(f"r{i}"), F.lit(0.0))
        total = term if total is None else total + term
    return total


def yearly_day_average_sales(orders: DataFrame, as_of, policy: Policy = DOCUMENTED) -> DataFrame:
    """(sum over L(12) of gross(m) / days(m)) / 12 per shop with orders in L(12)."""
    cal = credit_calendar(as_of, policy.scoring_months, policy)
    sums = lag_sums(orders, cal, F.col("order_money"), "gross")
    total = None
    for m in cal.months:
        term = daily_term(F.col(f"gross{m.lag}"), m.days)
        total = term if total is None else total + term
    return sums.select("shop_id", (total / F.lit(float(len(cal.months)))).alias("last_12_months_avg_sales"))


def weighted_growth(orders: DataFrame, verdicts: DataFrame, as_of, policy: Policy = DOCUMENTED) -> DataFrame:
    """Weighted growth G per shop with orders in L(12); 0 for a shop trading only in M0."""
    shops = yearly_day_average_sales(orders, as_of, policy).select("shop_id")
    g = growth_terms(orders, verdicts, as_of, policy).select("shop_id", weighted_growth_expr(policy).alias("g"))
    return shops.join(g, "shop_id", "left").select(
        "shop_id", F.coalesce(F.col("g"), F.lit(0.0)).alias("sales_rate_weighting")
    )


def beta_expr(growth: Column, sales: Column, policy: Policy = DOCUMENTED) -> Column:
    """Loan multiplier from the policy's matrix; bands exclude lower and include upper bounds."""
    expr = None
    for g_low, row in zip(policy.growth_bands, policy.beta_matrix):
        cell = None
        for s_low, value in zip(policy.sales_bands, row):
            cond = sales > F.lit(s_low)
            cell = F.when(cond, F.lit(value)) if cell is None else cell.when(cond, F.lit(value))
        cell = cell.otherwise(F.lit(row[-1]))
        gcond = growth > F.lit(g_low)
        expr = F.when(gcond, cell) if expr is None else expr.when(gcond, cell)
    return expr.otherwise(F.lit(policy.beta_low_growth))


def loan_multiplier(growth: DataFrame, access: DataFrame, policy: Policy = DOCUMENTED) -> DataFrame:
    """Beta per shop of ``growth``, with daily sales and access from the access report (0 / false if absent)."""
    joined = growth.join(access.select("shop_id", "day_average_sales", "is_access"), "shop_id", "left")
    sales = F.coalesce(F.col("day_average_sales"), F.lit(0.0))
    return joined.select(
        "shop_id",
        "sales_rate_weighting",
        sales.alias("day_average_sales"),
        beta_expr(F.col("sales_rate_weighting"), sales, policy).alias("beta"),
        F.coalesce(F.col("is_access"), F.lit(False)).alias("is_access"),
    )


def credit(
    orders: DataFrame,
    verdicts: DataFrame,
    rates: DataFrame,
    access: DataFrame,
    as_of,
    policy: Policy = DOCUMENTED,
) -> DataFrame:
    """The credit report: one row per fraud-rate shop with orders in L(12); refused shops get a line too."""
    yearly = yearly_day_average_sales(orders, as_of, policy)
    growth = weighted_growth(orders, verdicts, as_of, policy)
    beta = loan_multiplier(growth, access, policy)
    joined = rates.select("shop_id", "shop_name", "faked_rate").join(yearly, "shop_id").join(beta, "shop_id", "left")
    faked = F.coalesce(F.col("faked_rate"), F.lit(0.0))
    line = F.least(
        F.col("last_12_months_avg_sales") * (F.lit(1.0) - faked) * F.lit(float(policy.credit_days)) * F.col("beta"),
        F.lit(float(policy.credit_cap)),
    )
    return joined.select(
        "shop_id",
        "shop_name",
        "sales_rate_weighting",
        "day_average_sales",
        "beta",
        "last_12_months_avg_sales",
        faked.alias("faked_rate"),
        line.alias("credit_line"),
        "is_access",
    ).select(*names(CREDIT))
