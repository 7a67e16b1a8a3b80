"""The day on which a shop's clean sales collapsed, by the one break that explains its daily series best."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.calendar import business_calendar
from lendwise.functions.parse import money_cents
from lendwise.policy import DOCUMENTED, Policy

#: Days that each side of a break must have.
LEAST_DAYS = 28
#: How much better than a steady level a break must explain the series, in logarithms of its length.
PENALTY = 3


def _spread(n: Column, total: Column, squares: Column) -> Column:
    """``n`` times the squared deviations from the mean of ``n`` whole numbers, exactly."""
    total = total.cast("decimal(19,0)")
    return (n.cast("decimal(6,0)") * squares - total * total).cast("decimal(38,0)")


def sales_collapse_dates(verdicts: DataFrame, as_of, policy: Policy = DOCUMENTED) -> DataFrame:
    """(shop_id, collapsed_on, before, after) for each shop whose clean sales fell below ``policy.warning_rate`` of their level.

    A shop's series runs from its first scored order to the run date, or to the end of the newest business
    month if that is earlier; days without clean sales count 0, and February is left out.  Sums are whole
    cents, so equal breaks tie exactly and the earliest one wins.
    """
    cal = business_calendar(as_of, 1, policy)
    end = F.least(F.lit(cal.as_of), F.last_day(F.lit(cal.months[0].month)))
    clean = F.when(~F.col("is_faked"), money_cents(F.col("order_money"))).otherwise(0)
    sales = verdicts.groupBy("shop_id", F.col("order_date").alias("day")).agg(F.sum(clean).alias("cents"))
    days = sales.groupBy("shop_id").agg(F.min("day").alias("first")).where(F.col("first") <= end)
    days = days.select("shop_id", F.explode(F.sequence("first", end)).alias("day")).where(F.month("day") != 2)
    series = days.join(sales, ["shop_id", "day"], "left").select("shop_id", "day", F.coalesce("cents", F.lit(0)).cast("decimal(15,0)").alias("x"))

    shop = Window.partitionBy("shop_id")
    earlier = shop.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sums = {"n": F.lit(1), "s": F.col("x"), "q": F.col("x") * F.col("x")}
    series = series.withColumns({k: F.sum(v).over(shop) for k, v in sums.items()} | {f"{k}1": F.sum(v).over(earlier) for k, v in sums.items()})
    series = series.withColumns({f"{k}2": F.col(k) - F.col(f"{k}1") for k in sums}).where((F.col("n1") >= LEAST_DAYS) & (F.col("n2") >= LEAST_DAYS))

    n, n1, n2 = F.col("n"), F.col("n1"), F.col("n2")
    steady = _spread(n, F.col("s"), F.col("q")).cast("double") / n
    split = _spread(n1, F.col("s1"), F.col("q1")) * n2.cast("decimal(6,0)") + _spread(n2, F.col("s2"), F.col("q2")) * n1.cast("decimal(6,0)")
    split = split.cast("decimal(30,0)") / (n1 * n2).cast("decimal(8,0)")
    before, after = F.col("s1").cast("double") / (n1 * 100), F.col("s2").cast("double") / (n2 * 100)
    series = series.select("shop_id", "day", "n", steady.alias("steady"), split.alias("split"), before.alias("before"), after.alias("after"))
    better = F.col("n") * F.ln(F.col("steady") / F.nullif(F.col("split").cast("double"), F.lit(0.0))) > PENALTY * F.ln("n")
    found = series.where((F.col("after") < policy.warning_rate * F.col("before")) & ((F.col("split") == 0) | better))
    best = found.groupBy("shop_id").agg(F.min(F.struct("split", "day", "before", "after")).alias("best"))
    return best.select("shop_id", F.col("best.day").alias("collapsed_on"), "best.before", "best.after")
