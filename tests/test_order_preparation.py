"""Calendar columns, month windows, points, moved months, filters and top-k at month ends and ties; all orders are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pyspark.sql import functions as F

from lendwise.functions.calendar import business_months_frame
from lendwise.operators.fraud import recent_orders
from lendwise.operators.prepare import order_calendar, order_coordinates, remap_order_months, select_where
from lendwise.operators.reports import order_limit
from lendwise.plans.store import ReportStore


def on(*days: str) -> list[dict]:
    return [{"order_date": d, "place_order_time": f"{d} 23:59"} for d in days]


def test_business_months_around_the_cutoff_and_february(spark):
    days = ["2015-03-14", "2015-03-15", "2015-02-20", "2015-01-10", "2015-01-10"]
    runs = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days] + [(None,)], "as_of date")
    got = sorted((str(r.as_of), r.month_lag, str(r.month), r.days) for r in business_months_frame(runs, 2).collect())
    assert got == [
        ("2015-01-10", 0, "2014-12-01", 31), ("2015-01-10", 1, "2014-11-01", 30),
        ("2015-02-20", 0, "2015-01-01", 31), ("2015-02-20", 1, "2014-12-01", 31),
        ("2015-03-14", 0, "2015-01-01", 31), ("2015-03-14", 1, "2014-12-01", 31),
        ("2015-03-15", 0, "2015-03-01", 15), ("2015-03-15", 1, "2015-01-01", 31),
    ]


def test_points_are_latitude_first(spark):
    points = ["[30.5,120.25]", '"[30.5, 120.25]"', "[0,0]", "[-1.5,-2]", "", "nowhere", None]
    rows = spark.createDataFrame([(str(i), "s", p) for i, p in enumerate(points)], "order_id string, shop_id string, lng_lat string")
    got = [(r.lat, r.lng) for r in order_coordinates(rows).orderBy("order_id").collect()]
    assert got == [(30.5, 120.25)] * 2 + [(0.0, 0.0), (-1.5, -2.0)] + [(None, None)] * 3


def test_saved_access_decisions_come_back_typed(spark, tmp_path):
    row = ("s1", "店 1", 7, 1234.5, 1.0, 0.25, 0.2, True)
    store = ReportStore(spark, str(tmp_path))
    columns = "shop_id string, shop_name string, shop_duration long, day_average_sales double, sale_rate_in_three_months double, "
    report = spark.createDataFrame([row], columns + "sale_rate_in_one_months double, faked_sales_rate double, is_access boolean")
    store.write(report.withColumn("more", F.lit(1)), "2015-10-20", "access_info")
    back = store.read("2015-10-20", "access_info")
    assert [tuple(r) for r in back.collect()] == [row] and back.dtypes == report.dtypes
