"""Credit lines from forecast sales instead of the past average.

A shop's sales per day are forecast by exponential smoothing of its daily turnover: the weight of a day
halves every so many days, and days without orders since the shop's first one count as 0.  A young shop is
thus judged by the days it has traded, not by a whole year.  How fast weights halve is chosen by how well
each choice would have forecast the last weeks of the known history, added up over all shops.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.policy import DOCUMENTED, Policy
from lendwise.session import written

#: Days after which a day's weight has halved.
HALF_LIVES = (7, 14, 28, 56, 112, 224)
#: The choice is tried on this many stretches of so many days before the cut-off.
TRIALS, TRIAL_DAYS = 3, 30
HELD_OUT = (dt.date(2015, 8, 1), dt.date(2015, 9, 30))


def daily_series(orders: DataFrame, until: dt.date) -> DataFrame:
    """(shop_id, days): each shop's days with orders up to ``until`` and their turnover, oldest first.

    ``days`` holds at most one entry for each day of the history.
    """
    day = F.datediff(F.lit(until), "order_date").alias("ago")
    daily = orders.where(F.col("order_date") <= F.lit(until)).groupBy("shop_id", day).agg(F.sum("order_money").cast("double").alias("sales"))
    return daily.groupBy("shop_id").agg(F.sort_array(F.collect_list(F.struct("ago", "sales")), asc=False).alias("days"))


def smoothed(days: Column, at: int, half_life: int) -> Column:
    """The forecast per day that was due ``at`` days before the end; null for a shop that had no order yet."""
    keep = 0.5 ** (1 / half_life)
    known = F.filter(days, lambda d: d.ago >= at)
    total = F.aggregate(known, F.lit(0.0), lambda sum_, d: sum_ + d.sales * F.pow(F.lit(keep), d.ago - at))
    age = F.get(days, 0).ago - at + 1
    return F.when(age > 0, total * (1 - keep) / (1 - F.pow(F.lit(keep), age)))


def _actual(days: Column, at: int) -> Column:
    """Turnover per day of the ``TRIAL_DAYS`` days that followed the forecast due at ``at``."""
    after = F.filter(days, lambda d: (d.ago < at) & (d.ago >= at - TRIAL_DAYS))
    return F.aggregate(after, F.lit(0.0), lambda sum_, d: sum_ + d.sales) / TRIAL_DAYS


def best_half_life(series: DataFrame) -> int:
    """The half-life whose forecasts of the last ``TRIALS`` stretches were closest to the sales that followed."""
    errors = []
    for half_life in HALF_LIVES:
        terms = [
            F.coalesce(F.abs(smoothed(F.col("days"), at, half_life) - _actual(F.col("days"), at)), F.lit(0.0))
            for at in range(TRIAL_DAYS, TRIALS * TRIAL_DAYS + 1, TRIAL_DAYS)
        ]
        # Decimals add up to the same sum in any order.
        errors.append(F.sum(sum(terms[1:], terms[0]).cast("decimal(28,6)")).alias(str(half_life)))
    found = series.agg(*errors).first()
    return min(HALF_LIVES, key=lambda h: (found[str(h)] or 0, -h))


def forecast_sales(orders: DataFrame, until: dt.date) -> DataFrame:
    """(shop_id, forecast_sales): expected turnover per day after ``until``, from the orders up to that day only."""
    series = written(daily_series(orders, until), "daily-series")
    return series.select("shop_id", smoothed(F.col("days"), 0, best_half_life(series)).alias("forecast_sales"))


def forecast_credit_lines(orders: DataFrame, credit: DataFrame, as_of: dt.date, held_out=HELD_OUT, policy: Policy = DOCUMENTED) -> DataFrame:
    """The shops of a ``credit`` report with lines sized by forecast sales.

    ``held_out_forecast`` and ``held_out_actual`` show how well the same method forecast the days from
    ``held_out[0]`` to ``held_out[1]`` without knowing them; the forecast is null for shops without earlier orders.
    """
    first, last = held_out
    now = forecast_sales(orders, as_of)
    then = forecast_sales(orders, first - dt.timedelta(days=1)).withColumnRenamed("forecast_sales", "held_out_forecast")
    came = orders.where(F.col("order_date").between(F.lit(first), F.lit(last))).groupBy("shop_id").agg(F.sum("order_money").alias("came"))
    joined = credit.select("shop_id", "faked_rate", "beta").join(now, "shop_id", "left").join(then, "shop_id", "left").join(came, "shop_id", "left")
    line = F.col("forecast_sales") * (1 - F.col("faked_rate")) * policy.credit_days * F.col("beta")
    return joined.withColumn("forecast_sales", F.coalesce("forecast_sales", F.lit(0.0))).select(
        "shop_id",
        "forecast_sales",
        "faked_rate",
        "beta",
        F.least(line, F.lit(float(policy.credit_cap))).alias("credit_line"),
        "held_out_forecast",
        F.coalesce(F.col("came").cast("double") / ((last - first).days + 1), F.lit(0.0)).alias("held_out_actual"),
    )


def held_out_errors(lines: DataFrame, average: DataFrame) -> DataFrame:
    """(shops, forecast_error, average_error): mean absolute errors on the held-out days.

    ``average`` (shop_id, last_12_months_avg_sales) is the past average known before those days.
    """
    known = lines.where(F.col("held_out_forecast").isNotNull()).join(average, "shop_id", "left")
    past = F.coalesce("last_12_months_avg_sales", F.lit(0.0))
    return known.agg(
        F.count(F.lit(1)).alias("shops"),
        F.avg(F.abs(F.col("held_out_forecast") - F.col("held_out_actual"))).alias("forecast_error"),
        F.avg(F.abs(past - F.col("held_out_actual"))).alias("average_error"),
    )
