"""Stress test, forecast lines and the released history; all orders are made up for the test."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendwise.operators.access import access_info
from lendwise.operators.credit import credit
from lendwise.operators.forecast import forecast_credit_lines, forecast_sales, held_out_errors
from lendwise.operators.fraud import faked_rate, score_orders
from lendwise.operators.release import keyed_hash, without_personal_data
from lendwise.operators.stress import sales_shock_stress_test
from lendwise.operators.warning import loan_warning

AS_OF = dt.date(2015, 10, 20)


@pytest.fixture(scope="module")
def places(spark):
    return spark.createDataFrame([(f"s{i}", 120.01 + i / 300, 30.02) for i in range(5)], "shop_id string, shop_lng double, shop_lat double")


def _daily(spark, sales):
    rows = [(shop, day, Decimal(money)) for shop, day, money in sales]
    return spark.createDataFrame(rows, "shop_id string, order_date date, order_money decimal(18,2)")


def test_forecasts_follow_steady_young_and_growing_shops(spark):
    days = [dt.date(2014, 8, 1) + dt.timedelta(days=i) for i in range(446)]
    sales = [("steady", d, 100) for d in days] + [("grown", d, 100 if d < dt.date(2015, 4, 1) else 400) for d in days]
    sales += [("new", dt.date(2015, 10, 20), 50), ("closed", dt.date(2014, 8, 1), 7000), ("later", dt.date(2015, 10, 21), 50)]
    rows = _daily(spark, sales)
    got = {x.shop_id: x.forecast_sales for x in forecast_sales(rows, AS_OF).collect()}
    assert got["steady"] == pytest.approx(100) and got["new"] == pytest.approx(50)
    assert 390 < got["grown"] <= 400 and 0 <= got["closed"] < 1 and "later" not in got

    report = spark.createDataFrame([(s, 0.1, 0.5) for s in ("steady", "grown", "new", "closed")], "shop_id string, faked_rate double, beta double")
    lines = forecast_credit_lines(rows, report, AS_OF)
    found = {x.shop_id: x for x in lines.collect()}
    assert found["steady"].credit_line == pytest.approx(100 * 0.9 * 30 * 0.5)
    assert found["new"].held_out_forecast is None and found["new"].held_out_actual == 0
    assert found["grown"].held_out_actual == pytest.approx(400)
    # Later orders don't change what was forecast without them.
    changed = rows.where("order_date < '2015-08-01'")
    assert {x.shop_id: x.held_out_forecast for x in forecast_credit_lines(changed, report, AS_OF).collect()} == {s: x.held_out_forecast for s, x in found.items()}
    average = spark.createDataFrame([("steady", 100.0), ("grown", 200.0)], "shop_id string, last_12_months_avg_sales double")
    errors = held_out_errors(lines, average).first()
    assert errors.shops == 3 and errors.forecast_error < errors.average_error == pytest.approx(200 / 3)


@pytest.mark.parametrize("secret", ["k", "long" * 40])
def test_keyed_hash_is_hmac(spark, secret):
    got = spark.range(1).select(keyed_hash(secret, F.lit("顾客 1"))).first()[0]
    assert got == hmac.new(secret.encode(), "顾客 1".encode(), hashlib.sha256).hexdigest()
