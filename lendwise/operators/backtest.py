"""Past reports set against what followed, to calibrate credit lines and warnings.

``known_at`` is the date up to which later sales are known.  Reports are those of their own run date, so
later orders never change them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.calendar import BusinessMonth, business_calendar
from lendwise.policy import DOCUMENTED, Policy


def later_months(as_of: dt.date, known_at: dt.date, policy: Policy = DOCUMENTED) -> list[BusinessMonth]:
    """The business months known at ``known_at`` that come after the month of ``as_of``."""
    return [m for m in business_calendar(known_at, policy.scoring_months, policy).months if m.month > as_of.replace(day=1)]


def next_month(as_of: dt.date, known_at: dt.date, policy: Policy = DOCUMENTED) -> BusinessMonth | None:
    """The first business month after that of ``as_of``, if it is known at ``known_at``."""
    after = (as_of.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    after = after.replace(month=3) if after.month == 2 else after
    return next((m for m in later_months(as_of, known_at, policy) if m.month == after), None)


def with_months(report: DataFrame, as_of: dt.date, months: list[BusinessMonth]) -> DataFrame:
    """Each row of ``report`` once for each month, with ``as_of``, ``month`` and its ``days``."""
    pairs = F.array(*[F.struct(F.lit(m.month).alias("month"), F.lit(m.days).alias("days")) for m in months])
    return report.select(F.lit(as_of).alias("as_of"), "*", F.inline(pairs))


def credit_line_backtest(lines: DataFrame, net_sales: DataFrame, policy: Policy = DOCUMENTED) -> DataFrame:
    """Credit lines of several run dates (see :func:`with_months`) against the shops' net sales in later months.

    ``coverage``: how many times a month of such sales would repay the line.  A shop without sales stays in, with 0.
    """
    daily = F.coalesce(F.col("net_sales").cast("double") / F.col("days"), F.lit(0.0))
    return lines.join(net_sales, ["shop_id", "month"], "left").withColumn("daily_net_sales", daily).select(
        "as_of",
        "shop_id",
        "month",
        "sales_rate_weighting",
        "day_average_sales",
        "beta",
        "credit_line",
        "is_access",
        "daily_net_sales",
        F.when(F.col("credit_line") != 0, policy.credit_days * F.col("daily_net_sales") / F.col("credit_line")).alias("coverage"),
    )


def warning_backtest(warnings: DataFrame, verdicts: DataFrame, policy: Policy = DOCUMENTED) -> DataFrame:
    """Per run date: how many warned and other shops' clean sales stayed low in the next month.

    ``warnings``: is_warning and avg6 of each shop and run date, with that month (see :func:`with_months`).
    """
    sales = verdicts.where(~F.col("is_faked")).groupBy("shop_id", F.trunc("order_date", "month").alias("month"))
    joined = warnings.join(sales.agg(F.sum("order_money").alias("sales")), ["shop_id", "month"], "left")
    later = F.coalesce(F.col("sales").cast("double") / F.col("days"), F.lit(0.0))
    fallen, warned = later < policy.warning_rate * F.col("avg6"), F.col("is_warning")
    counts = joined.groupBy("as_of", F.col("month").alias("next_month")).agg(
        F.count_if(warned & fallen).alias("tp"),
        F.count_if(warned & ~fallen).alias("fp"),
        F.count_if(~warned & fallen).alias("fn"),
        F.count_if(~warned & ~fallen).alias("tn"),
    )
    return counts.select(
        "*",
        F.try_divide("tp", F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide("tp", F.col("tp") + F.col("fn")).alias("recall"),
    )
