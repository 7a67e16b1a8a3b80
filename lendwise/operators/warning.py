"""Post-loan warning: shops whose recent clean sales fell well below their six-month level.

There is no table of granted loans, so every scored shop with clean sales in
the last six business months is covered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.calendar import business_calendar
from lendwise.operators.fraud import canonical_shop_name, in_window
from lendwise.operators.access import day_average_metrics
from lendwise.operators.sales import sale_rate
from lendwise.policy import DOCUMENTED, Policy
from lendwise.schemas import LOAN_WARNING, names


def loan_warning(orders: DataFrame, verdicts: DataFrame, as_of, policy: Policy = DOCUMENTED) -> DataFrame:
    """The warning report: either sale rate below ``policy.warning_rate`` warns.

    A shop without clean orders in L(3) or L(1) has rate 0 there and is
    warned.  With ``policy.drop_unsold_warnings`` (legacy) a shop without
    clean orders in L(3) gets no row at all.
    """
    metrics = day_average_metrics(verdicts, as_of, policy).where(F.col("avg6") > 0)
    if policy.drop_unsold_warnings:
        cal3 = business_calendar(as_of, 3, policy)
        sold = in_window(verdicts.where(~F.col("is_faked")), cal3).select("shop_id").distinct()
        metrics = metrics.join(sold, "shop_id", "left_semi")
    names_ = canonical_shop_name(orders, as_of, policy.rate_months, policy)
    rate3 = sale_rate(F.col("avg3"), F.col("avg6"))
    rate1 = sale_rate(F.col("avg1"), F.col("avg6"))
    return (
        metrics.join(names_, "shop_id", "left")
        .select(
            "shop_id",
            "shop_name",
            rate3.alias("sale_rate_in_three_months"),
            rate1.alias("sale_rate_in_one_months"),
        )
        .withColumn(
            "is_warning",
            (F.col("sale_rate_in_three_months") < policy.warning_rate) | (F.col("sale_rate_in_one_months") < policy.warning_rate),
        )
        .select(*names(LOAN_WARNING))
    )
