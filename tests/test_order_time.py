"""Order-time indicators against a plain walk over earlier orders; all orders are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from lendwise.operators.order_time import order_time_scores

SCHEMA = "order_id string, shop_id string, order_date date, custom_id string, place_order_time timestamp_ntz, order_money decimal(18,2), fqz4 double"


def _orders() -> list[tuple]:
    """Three shops over some weeks, with ties, repeats, guests, free orders and orders placed around midnight."""
    r, rows = random.Random(5), []
    for i in range(700):
        day = dt.date(2015, 3, 28) + dt.timedelta(days=r.randrange(12) * r.choice((1, 7)))
        time = dt.datetime.combine(day + dt.timedelta(days=r.choice((0, 0, 0, 0, 1))), dt.time(r.choice((1, 2, 11, 12, 23)), r.randrange(3)))
        rows.append((f"o{i}", r.choice("aaab"), day, r.choice(("", "x", "y", "z")), time, r.choice((0, 0, 10, 12, 90)), r.choice((None, 0.01, 1.0, 9.0))))
    return rows + rows[:30] + [("first", "c", dt.date(2015, 4, 1), "x", dt.datetime(2015, 4, 1, 12), 5, 1.0)]


def _plain(rows: list[tuple], row: tuple) -> tuple:
    _, shop, day, customer, time, money, km = row
    earlier = [o for o in rows if o[1] == shop and o[4] < time]
    quarter = (day.year, (day.month - 1) // 3, day.weekday())
    groups = [
        [o[5] for o in earlier],
        [o[5] for o in earlier if (o[2].year, (o[2].month - 1) // 3, o[2].weekday()) == quarter],
        [o[5] for o in earlier if o[2] == day],
    ]
    fqz1, fqz2, fqz5 = (money * len(g) / sum(g) if g and sum(g) else None for g in groups)
    fqz3 = 1 + sum(o[2] == day and o[3] == customer for o in earlier)
    limit = 2.45 if time.hour in (10, 11, 12, 16, 17, 18, 19) else 2.55
    fires = (fqz1 or 0) > 2.5 or (fqz2 or 0) > 3 or fqz3 > 2 or (fqz5 or 0) >= limit or (km is not None and not 0.1 <= km <= 5)
    return fqz1, fqz2, fqz3, km, fqz5, fires


def _scores(spark, rows) -> dict:
    money = [(*r[:5], Decimal(r[5]), r[6]) for r in rows]
    found = order_time_scores(spark.createDataFrame(money, SCHEMA).repartition(4)).collect()
    assert len(found) == len(rows)
    return {r.order_id: tuple(r)[4:] for r in found}


def test_matches_a_walk_over_earlier_orders(spark):
    rows = _orders()
    got = _scores(spark, rows)
    for row in rows:
        want = _plain(rows, row)
        assert got[row[0]] == tuple(pytest.approx(x) if isinstance(x, float) else x for x in want), row
    assert got["first"] == (None, None, 1, 1.0, None, False)


def test_later_orders_change_nothing(spark):
    rows = _orders()
    cut = dt.datetime(2015, 4, 10)
    known = [r for r in rows if r[4] < cut]
    everything = _scores(spark, rows)
    assert _scores(spark, known) == {r[0]: everything[r[0]] for r in known}
