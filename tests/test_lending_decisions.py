"""Access, credit, warning and the sales figures behind them, at hand-worked values; all shops are made up.

Every run is dated 2015-10-20, so the newest business months are October (20 days so far), September (30),
August (31), July (31), June (30) and May (31).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lendwise.operators import access, credit, fraud, warning

AS_OF = dt.date(2015, 10, 20)
MONTHS = [(2015, 10, 20), (2015, 9, 30), (2015, 8, 31), (2015, 7, 31), (2015, 6, 30), (2015, 5, 31),
          (2015, 4, 30), (2015, 3, 31), (2015, 1, 31), (2014, 12, 31), (2014, 11, 30), (2014, 10, 31)]
ROW = "shop_id string, shop_name string, order_date date, order_money decimal(18,2), is_faked boolean"


def sales(spark, levels: dict[str, list[float]]):
    """One clean order a month for each shop, worth that month's daily level times its days; None for no order."""
    rows = []
    for shop, daily in levels.items():
        for (y, m, days), level in zip(MONTHS, daily, strict=False):
            if level is not None:
                rows.append((shop, shop.upper(), dt.date(y, m, 3), Decimal(str(level)) * days, False))
    return spark.createDataFrame(rows, ROW)


def test_access_at_each_threshold(spark):
    levels = {
        "just": [1000] * 6,
        "small": [999.99] * 6,
        "short": [1200] * 5,  # the average over six months is 1000 all the same
        "fell in three": [2000, 1800, 2000, 2000, 2000, 2000],
        "fell in one": [1900, 2100, 2000, 2000, 2000, 2000],
        "faked": [1000] * 6,
    }
    orders = sales(spark, levels)
    rates = [(s, s, 0.2 if s != "faked" else 0.2001) for s in levels] + [("unseen", "unseen", 0.0)]
    report = access.access_info(orders, orders, spark.createDataFrame(rates, "shop_id string, shop_name string, faked_rate double"), AS_OF)
    got = {r.shop_id: r for r in report.collect()}
    assert {s for s, r in got.items() if r.is_access} == {"just"}
    assert got["short"].shop_duration == 5 and got["short"].day_average_sales == pytest.approx(1000)
    assert got["fell in three"].sale_rate_in_three_months == pytest.approx((5800 / 3) / (11800 / 6))
    assert got["fell in one"].sale_rate_in_one_months == pytest.approx(0.95)
    assert tuple(got["unseen"])[2:] == (0, 0.0, 0.0, 0.0, 0.0, False)


def test_duration_counts_back_without_february(spark):
    days = {
        "steady": [(2015, 4, 2), (2015, 3, 31), (2015, 1, 1), (2014, 12, 5)],
        "gap": [(2015, 3, 1), (2014, 12, 5)],
        "only february": [(2015, 2, 5)],
        "stopped": [(2015, 1, 5), (2014, 12, 5)],
        "too late": [(2015, 4, 11)],
    }
    orders = spark.createDataFrame([(s, dt.date(*d)) for s, ds in days.items() for d in ds], "shop_id string, order_date date")
    got = {r.shop_id: r.shop_duration for r in access.shop_duration_report(orders, "2015-04-10").collect()}
    assert got == {"steady": 3, "gap": 1, "only february": 0, "stopped": 0}


def test_warning_at_its_threshold(spark):
    levels = {
        "at": [700, 1060, 1060, 1060, 1060, 1060],  # 700 of 1000
        "below": [699, 1060, 1060, 1060, 1060, 1060],
        "in three": [1000, 500, 500, 1400, 1300, 1300],
        "stopped": [None, None, None, 10, 10, 10],
        "long gone": [None] * 6 + [10],
    }
    report = warning.loan_warning(sales(spark, levels), sales(spark, levels), AS_OF)
    got = {r.shop_id: r for r in report.collect()}
    assert {s: r.is_warning for s, r in got.items()} == {"at": False, "below": True, "in three": True, "stopped": True}
    assert got["at"].sale_rate_in_one_months == 0.7 and got["at"].shop_name == "AT"
    assert (got["stopped"].sale_rate_in_three_months, got["stopped"].sale_rate_in_one_months) == (0.0, 0.0)


def test_credit_lines_and_their_cap(spark):
    levels = {"flat": [2000] * 12, "big": [60000] * 12, "refused": [6000] * 12, "new": [3000], "unknown": [2000] * 12}
    orders = sales(spark, levels)
    rates = spark.createDataFrame([(s, s, 0.1) for s in levels], "shop_id string, shop_name string, faked_rate double")
    known = [(s, float(daily[0]), s != "refused") for s, daily in levels.items() if s != "unknown"]
    allowed = spark.createDataFrame(known, "shop_id string, day_average_sales double, is_access boolean")
    got = {r.shop_id: r for r in credit.credit(orders, orders, rates, allowed, AS_OF).collect()}
    # A flat shop grows by 1, which pays 0.2 up to 2000 a day and 0.9 above 5000.
    assert got["flat"].sales_rate_weighting == pytest.approx(1) and got["flat"].credit_line == pytest.approx(2000 * 0.9 * 30 * 0.2)
    assert got["refused"].credit_line == pytest.approx(6000 * 0.9 * 30 * 0.9) and not got["refused"].is_access
    assert got["big"].credit_line == 500000  # 1,458,000 before the cap
    assert got["new"].sales_rate_weighting == 0 and got["new"].credit_line == pytest.approx(3000 / 12 * 0.9 * 30 * 0.2)
    assert (got["unknown"].day_average_sales, got["unknown"].credit_line, got["unknown"].is_access) == (0.0, 0.0, False)


@pytest.fixture(scope="module")
def shop(spark):
    """October 400 of which 100 faked, September 600, no August, July 310, and 50 after the run date."""
    rows = [("a", "n", dt.date(2015, m, d), Decimal(x), f) for m, d, x, f in [
        (10, 1, 300, False), (10, 2, 100, True), (9, 1, 600, False), (7, 31, 310, False), (2, 1, 7, False), (10, 21, 50, False)]]
    return spark.createDataFrame(rows, ROW)


def test_monthly_sales_and_growth(shop):
    verdicts = shop.where("order_date <= '2015-10-20'")

    def months(df) -> dict:
        return {(r.month.month): tuple(r)[2:] for r in df.collect()}

    assert months(credit.monthly_sales(shop, AS_OF)) == {10: (400, 2), 9: (600, 1), 7: (310, 1), 2: (7, 1)}
    assert months(credit.monthly_faked_sales(verdicts)) == {10: (100,)}
    assert months(credit.monthly_net_sales(shop, verdicts, AS_OF)) == {10: (300,), 9: (600,), 7: (310,), 2: (7,)}
    daily = {r.month_lag: r.daily_net_sales for r in credit.monthly_daily_net_sales(shop, verdicts, AS_OF).collect()}
    assert daily == {0: 15.0, 1: 20.0, 3: 10.0}
    ratios = {r.month_lag: r.ratio for r in credit.month_over_month(shop, verdicts, AS_OF).collect()}
    assert ratios == {1: 0.75, 3: 0.0}
    growth = credit.weighted_growth(shop, verdicts, AS_OF).first()
    assert growth.sales_rate_weighting == pytest.approx(0.3 * 0.75)


def test_usual_name_ties_go_to_the_greatest(spark):
    names = [("a", "x"), ("a", "x"), ("a", "b"), ("b", "店"), ("b", "z"), ("b", "z"), ("b", "店"), ("c", None), ("c", "old")]
    rows = [(s, n, dt.date(2015, 4 if n == "old" else 9, 1)) for s, n in names]
    orders = spark.createDataFrame(rows, "shop_id string, shop_name string, order_date date")
    got = {r.shop_id: r.shop_name for r in fraud.canonical_shop_name(orders, AS_OF, 6).collect()}
    assert got == {"a": "x", "b": "店", "c": None}
