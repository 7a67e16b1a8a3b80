"""Small order histories with results worked out by hand.  All orders are made up for the tests."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from lendwise.operators import access, backtest, credit, reports, shop_points
from lendwise.policy import AS_CODED
from lendwise.sources.delimited import register_delimited_files

AS_OF = dt.date(2015, 10, 20)
# Daily sales of each business month, newest first; October has 20 days so far.
MONTHS = ["2015-10-05", "2015-09-05", "2015-08-05", "2015-07-05", "2015-06-05", "2015-05-05"]
DAYS = [20, 30, 31, 31, 30, 31]


def _verdicts(spark, daily: dict[str, list[int]], faked: dict[tuple[str, int], int] = {}):
    rows = [(s, dt.date.fromisoformat(MONTHS[i]), d * DAYS[i], False) for s, ds in daily.items() for i, d in enumerate(ds) if d]
    rows += [(s, dt.date.fromisoformat(MONTHS[i]), d * DAYS[i], True) for (s, i), d in faked.items()]
    frame = spark.createDataFrame(rows, "shop_id string, order_date date, money long, is_faked boolean")
    return frame.select("shop_id", "order_date", F.col("money").cast("decimal(18,2)").alias("order_money"), "is_faked")


def _by_shop(df, column):
    return {r["shop_id"]: r[column] for r in df.collect()}


def test_growth_of_a_flat_a_doubling_and_a_young_shop(spark):
    v = _verdicts(spark, {"flat": [100] * 6, "double": [320, 160, 80, 40, 20, 10], "young": [100, 0, 0, 0, 0, 0]}, {("flat", 2): 900})
    got = _by_shop(credit.weighted_growth(v, v, AS_OF), "sales_rate_weighting")
    assert got == pytest.approx({"flat": 1.0, "double": 2.0, "young": 0.0})


def test_legacy_growth_compares_all_shops_with_one(spark):
    v = _verdicts(spark, {"a": [100] * 6, "b": [50] * 6})
    got = _by_shop(credit.weighted_growth(v, v, AS_OF, AS_CODED), "sales_rate_weighting")
    # The newest step counts nothing; the other weights add up to 0.7.
    assert got == pytest.approx({"a": 0.7 * 150 / 100, "b": 0.7 * 150 / 50})


def test_legacy_growth_has_no_step_from_january(spark):
    rows = [("a", dt.date(2015, m, 3), False) for m in (1, 3, 4, 5, 6)] + [("a", dt.date(2014, 12, 3), False)]
    v = spark.createDataFrame(rows, "shop_id string, order_date date, is_faked boolean")
    v = v.withColumn("order_money", (31 * F.lit(10)).cast("decimal(18,2)"))
    got = _by_shop(credit.weighted_growth(v, v, dt.date(2015, 6, 30), AS_CODED), "sales_rate_weighting")
    # Steps: 6/5 (left out), 5/4, 4/3, 3/January (left out), January/December.
    assert got["a"] == pytest.approx(0.2 * 30 / 31 + 0.2 * 31 / 30 + 0.15)


def test_run_month_counts_its_days_so_far_unless_legacy(spark):
    v = _verdicts(spark, {"a": [120, 0, 0, 0, 0, 0]})
    assert _by_shop(credit.yearly_day_average_sales(v, AS_OF), "last_12_months_avg_sales")["a"] == pytest.approx(10)
    legacy = credit.yearly_day_average_sales(v, AS_OF, AS_CODED)
    assert _by_shop(legacy, "last_12_months_avg_sales")["a"] == pytest.approx(2400 / 31 / 12)


def test_daily_averages_and_sale_rates(spark):
    v = _verdicts(spark, {"a": [60, 120, 120, 240, 240, 240], "gone": [0, 0, 0, 60, 0, 0]}, {("a", 0): 5000})
    rows = {r["shop_id"]: r for r in access.sale_rates(v, AS_OF).collect()}
    assert (rows["a"].avg1, rows["a"].avg3, rows["a"].avg6) == pytest.approx((60, 100, 170))
    assert rows["a"].sale_rate_in_three_months == pytest.approx(100 / 170)
    assert (rows["gone"].avg6, rows["gone"].sale_rate_in_three_months, rows["gone"].sale_rate_in_one_months) == pytest.approx((10, 0, 0))


def test_fraud_share_is_compared_with_the_month_before(spark):
    v = _verdicts(spark, {"a": [30, 0, 10, 10, 0, 0]}, {("a", 0): 10, ("a", 2): 10})
    got = {r["month_lag"]: (r["faked_share"], r["share_change"]) for r in reports.shop_month_fraud_trend(v, AS_OF).collect()}
    assert got == {0: (0.25, None), 2: (0.5, 0.5), 3: (0.0, None)}


def test_warnings_against_the_next_month(spark):
    august = dt.date(2015, 8, 20)
    month = backtest.next_month(august, AS_OF)
    assert (month.month, month.days) == (dt.date(2015, 9, 1), 30)
    assert backtest.next_month(dt.date(2015, 1, 20), AS_OF).month == dt.date(2015, 3, 1)
    assert backtest.next_month(AS_OF, AS_OF) is None
    report = spark.createDataFrame(
        [("low", True, 100.0), ("fine", True, 100.0), ("gone", False, 100.0), ("edge", False, 100.0)],
        "shop_id string, is_warning boolean, avg6 double",
    )
    v = _verdicts(spark, {"low": [0, 69], "fine": [0, 100], "edge": [0, 70]}, {("low", 1): 500})
    got = backtest.warning_backtest(backtest.with_months(report, august, [month]), v).first()
    assert (got.tp, got.fp, got.fn, got.tn, got.precision, got.recall) == (1, 1, 1, 1, 0.5, 0.5)


def test_credit_lines_against_later_sales(spark):
    line = spark.createDataFrame(
        [("a", 1.0, 1.0, 0.5, 600.0, True), ("none", 1.0, 1.0, 0.0, 0.0, False)],
        "shop_id string, sales_rate_weighting double, day_average_sales double, beta double, credit_line double, is_access boolean",
    )
    july = dt.date(2015, 7, 20)
    months = backtest.later_months(july, AS_OF)
    assert [m.month.month for m in months] == [10, 9, 8]
    net = spark.createDataFrame([("a", dt.date(2015, 10, 1), 800.0)], "shop_id string, month date, net_sales double")
    rows = backtest.credit_line_backtest(backtest.with_months(line, july, months), net).collect()
    got = {(r.shop_id, r.month.month): (r.daily_net_sales, r.coverage) for r in rows}
    assert got == {
        ("a", 10): (40.0, 2.0), ("a", 9): (0.0, 0.0), ("a", 8): (0.0, 0.0),
        ("none", 10): (0.0, None), ("none", 9): (0.0, None), ("none", 8): (0.0, None),
    }


def test_standing_changes_count_an_absent_report_as_a_change(spark):
    def standing(name, rows):
        shops = spark.createDataFrame(rows, "shop_id string, is_access boolean, credit_line double, is_warning boolean")
        return reports.standing(shops, shops, shops, name)

    old = standing("old", [("same", True, 1.0, False), ("left", True, 1.0, False), ("line", True, 1.0, False)])
    new = standing("new", [("same", True, 1.0, False), ("came", False, 0.0, False), ("line", True, 2.0, False)])
    assert _by_shop(reports.standing_changes(old, new), "decision_changed") == {"same": False, "left": True, "came": True, "line": False}


def test_medians_are_exact(spark):
    groups = {"odd": [3.0, -1.0, 2.0005], "even": [1.0, 1.0, 4.0, 9.0], "one": [7.0], "close": [5.00010, 5.00011, 5.00012, 5.00014]}
    df = spark.createDataFrame([(k, x) for k, xs in groups.items() for x in xs], "g string, value double")
    got = {r.g: (r.median, r.points) for r in shop_points.medians(df, ["g"]).collect()}
    assert got == {k: (statistics.median(xs), len(xs)) for k, xs in groups.items()}


def test_shop_location_ignores_unusable_points(spark):
    points = spark.createDataFrame([("a", 30.0, 120.0), ("a", 30.2, 120.2), ("a", 0.0, 0.0), ("a", 95.0, 1.0), ("b", None, 1.0)], "shop_id string, lat double, lng double")
    none = spark.createDataFrame([], "shop_id string, shop_lng double, shop_lat double")
    row, = shop_points.estimate_shop_locations(points, none).collect()
    assert (row.shop_id, row.points, row.offset_km) == ("a", 2, None)
    assert (row.est_lat, row.est_lng) == pytest.approx((30.1, 120.1))


def test_delimited_files_are_registered_once(spark, tmp_path):
    (tmp_path / "one.tsv").write_bytes(b"a\t b \r\nshort\nx\ty\t\t\n")
    (tmp_path / "two.tsv").write_bytes(b"\tz\ra\t b ")
    got = register_delimited_files(spark, "made_up_files", str(tmp_path / "*.tsv"), ["p", "q"])
    assert sorted(map(tuple, got.collect())) == [("", "z"), ("a", "b"), ("a", "b"), ("x", "y")]
    again = register_delimited_files(spark, "made_up_files", str(tmp_path / "one.tsv"), ["p", "q"])
    assert again.count() == 4
    assert spark.sql("select q from made_up_files where p = 'x'").first().q == "y"
