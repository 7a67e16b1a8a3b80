"""Stress test of the loan book: access, credit lines and warnings if recent sales had been lower.

All amounts of the newest months are multiplied by a factor, and the models then run as usual.  They only
use a shop's monthly totals, so the orders are summed up once, and each factor runs on one row per shop and month.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.calendar import BusinessCalendar, business_calendar
from lendwise.operators.access import access_info
from lendwise.operators.credit import credit
from lendwise.operators.warning import loan_warning
from lendwise.policy import DOCUMENTED, Policy
from lendwise.session import written

FACTORS = ("1.0", "0.9", "0.7", "0.5")
#: Business months whose sales are lowered.
SHOCK_MONTHS = 3


def _month_rows(rows: DataFrame, as_of, *keys: str) -> DataFrame:
    """One row per shop and month that stands for all its rows up to ``as_of``, dated the first of the month."""
    known = rows.where(F.col("order_date") <= F.lit(as_of))
    totals = known.groupBy("shop_id", F.trunc("order_date", "month").alias("order_date"), *keys)
    return totals.agg(F.sum("order_money").alias("order_money")).withColumn("shop_name", F.lit(None).cast("string"))


def _shocked(rows: DataFrame, months: BusinessCalendar, factor: Decimal) -> DataFrame:
    lowered = F.when(months.contains(F.col("order_date")), F.lit(factor)).otherwise(F.lit(Decimal(1)))
    return rows.withColumn("order_money", F.col("order_money") * lowered)


def sales_shock_stress_test(
    orders: DataFrame, verdicts: DataFrame, rates: DataFrame, as_of, factors=FACTORS, policy: Policy = DOCUMENTED
) -> DataFrame:
    """(factor, shop_id, is_access, credit_line, is_warning) for each factor and each shop of ``rates``.

    ``verdicts`` and ``rates`` are the fraud model's for ``as_of`` and stay as they are.  Products are
    exact decimals, so factor 1 gives the unshocked reports.  ``is_warning`` is null without clean sales.
    """
    months = business_calendar(as_of, SHOCK_MONTHS, policy)
    orders = written(_month_rows(orders, as_of), "monthly-orders")
    verdicts = written(_month_rows(verdicts, as_of, "is_faked"), "monthly-verdicts")
    reports = []
    for factor in sorted({Decimal(str(f)) for f in factors}, reverse=True):
        sales, judged = _shocked(orders, months, factor), _shocked(verdicts, months, factor)
        access = access_info(sales, judged, rates, as_of, policy)
        lines = credit(sales, judged, rates, access, as_of, policy).select("shop_id", "credit_line")
        warnings = loan_warning(sales, judged, as_of, policy).select("shop_id", "is_warning")
        standing = access.select("shop_id", "is_access").join(lines, "shop_id", "left").join(warnings, "shop_id", "left")
        reports.append(standing.select(F.lit(float(factor)).alias("factor"), "shop_id", "is_access", "credit_line", "is_warning"))
    return reduce(DataFrame.unionByName, reports)
