"""Sales that collapse, shops that reopen and turnover that is kept up to date; all orders are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendwise.operators.collapse import sales_collapse_dates
from lendwise.operators.reopened import reopened_shops
from lendwise.plans.turnover import TurnoverState, turnover_changes

AS_OF = dt.date(2015, 10, 20)


def _plain_break(series: list[tuple[dt.date, int]]) -> tuple | None:
    def spread(x: list[int]) -> float:
        return sum((v - sum(x) / len(x)) ** 2 for v in x)

    values, found = [v for _, v in series], []
    for k in range(28, len(values) - 27):
        before, after = sum(values[:k]) / k, sum(values[k:]) / (len(values) - k)
        split = spread(values[:k]) + spread(values[k:])
        if after < 0.7 * before and (split < 1e-9 or len(values) * math.log(spread(values) / split) > 3 * math.log(len(values))):
            found.append((round(split, 6), series[k][0], before, after))
    return min(found)[1:] if found else None


def test_collapse_dates_match_every_possible_break(spark):
    r, sales = random.Random(2), {}
    for shop, first, level in [
        ("fell", dt.date(2015, 1, 10), lambda d, i: 100 if d < dt.date(2015, 7, 3) else 20),
        ("noisy", dt.date(2015, 1, 10), lambda d, i: r.randrange(60, 140) * (1 if d < dt.date(2015, 8, 9) else 0.3)),
        ("flat", dt.date(2015, 3, 1), lambda d, i: r.randrange(60, 140)),
        ("weekly", dt.date(2015, 3, 1), lambda d, i: 200 if d.weekday() > 4 else 80),
        ("grew", dt.date(2015, 3, 1), lambda d, i: 1 + i),
        ("young", dt.date(2015, 9, 1), lambda d, i: 90 if i < 20 else 1),
        ("stopped", dt.date(2015, 5, 1), lambda d, i: 50 if i < 60 else 0),
    ]:
        days = [first + dt.timedelta(days=i) for i in range((AS_OF - first).days + 1)]
        sales[shop] = [(d, int(level(d, i))) for i, d in enumerate(days) if d.month != 2]
    rows = [(shop, d, Decimal(v), False) for shop, series in sales.items() for d, v in series if v]
    rows += [("fell", dt.date(2015, 9, 1), Decimal(9999), True), ("fell", dt.date(2015, 2, 5), Decimal(9999), False)]
    got = sales_collapse_dates(spark.createDataFrame(rows, "shop_id string, order_date date, order_money decimal(18,2), is_faked boolean"), AS_OF)
    got = {r.shop_id: tuple(r)[1:] for r in got.collect()}
    want = {shop: found for shop, series in sales.items() if (found := _plain_break(series))}
    assert {shop: found[0] for shop, found in got.items()} == {shop: found[0] for shop, found in want.items()}
    assert all(got[s] == (want[s][0], pytest.approx(want[s][1]), pytest.approx(want[s][2])) for s in want)
    assert got["fell"][0] == dt.date(2015, 7, 3) and set(got) == {"fell", "noisy", "stopped"}


@pytest.mark.parametrize("min_overlap", ["0.1", "0.3", "1"])
def test_reopened_shops_match_all_pairs(spark, min_overlap):
    r, rows = random.Random(8), []
    for s in range(40):
        first, town = r.randrange(200), r.randrange(4) * 25
        for _ in range(r.randrange(1, 40)):
            rows.append((f"s{s}", r.choice(["", "company", *(f"c{town + r.randrange(30)}" for _ in range(8))]), dt.date(2015, 1, 1) + dt.timedelta(days=first + r.randrange(40))))
    rows += [("x", f"n{i}", dt.date(2014, 1, 1)) for i in range(50)] + [("y", f"n{i}", dt.date(2014, 1, 2)) for i in range(41, 90)] + [("x", None, dt.date(2014, 1, 1))]
    rows += [("y", "n89", dt.date(2014, 1, 2))] * 3
    got = reopened_shops(spark.createDataFrame(rows, "shop_id string, custom_id string, order_date date"), min_overlap)
    shops = {s: ({c for t, c, _ in rows if t == s and c}, [d for t, _, d in rows if t == s]) for s, _, _ in rows}
    want = set()
    for old, (a, old_days) in shops.items():
        for new, (b, new_days) in shops.items():
            if max(old_days) < min(new_days) and a | b and Decimal(len(a & b)) >= Decimal(min_overlap) * len(a | b):
                want.add((old, new, max(old_days), min(new_days), len(a & b), len(a & b) / len(a | b)))
    assert {tuple(r) for r in got.collect()} == want
    assert (("x", "y") in {w[:2] for w in want}) == (min_overlap == "0.1")


FEED = "source_file string, line_no long, arrived_at timestamp_ntz, order_id string, shop_id string, order_date date, order_money decimal(18,2)"


def _feed(spark, rows):
    from lendwise.schemas import ORDER_COLUMNS

    feed = spark.createDataFrame([("f", i, dt.datetime(2015, 6, hour), o, s, d, Decimal(m)) for i, (hour, o, s, d, m) in enumerate(rows)], FEED)
    return feed.withColumns({c: F.lit("") for c in ORDER_COLUMNS if c not in feed.columns})


def _monthly(state: TurnoverState) -> dict:
    return {(r.shop_id, r.month): (float(r.sales), r.orders) for r in state.monthly().collect()}


def test_turnover_follows_the_feed_and_reads_changed_days_only(spark, tmp_path):
    day = [dt.date(2015, 4, 1) + dt.timedelta(days=i) for i in range(60)]
    history = [(f"{i:03}{k}", "ab"[k % 2], day[i], Decimal(10 + k)) for i in range(60) for k in range(4)] + [("0050", "a", day[5], Decimal(7))]
    orders = spark.createDataFrame(history, "order_id string, shop_id string, order_date date, order_money decimal(18,2)")
    lines = [
        (1, "0050", "a", day[5], 99),  # replaces both of its rows
        (2, "0101", "a", day[40], 5),  # moves to another shop and month
        (2, "9990", "c", dt.date(2015, 8, 1), 1),  # new shop, new day
        (3, "0101", "b", day[41], 6),  # corrected once more
    ]

    def started(name: str) -> TurnoverState:
        state = TurnoverState(spark, f"{tmp_path}/{name}")
        assert _monthly(state) == {}
        state.start(orders)
        return state

    state = started("once")
    before = state.monthly()
    read = state.apply(_feed(spark, lines))
    assert read == {day[5], day[10], day[41], dt.date(2015, 8, 1)}
    final = {o: (o, s, d, Decimal(m)) for _, o, s, d, m in lines}
    rows, want = [h for h in history if h[0] not in final] + list(final.values()), {}
    for _, shop, d, money in rows:
        total, n = want.get((shop, d.replace(day=1)), (0.0, 0))
        want[shop, d.replace(day=1)] = total + float(money), n + 1
    assert _monthly(state) == want
    state.apply(_feed(spark, lines))
    assert _monthly(state) == want

    by_day = started("by day")
    for hour in (1, 2, 3):
        by_day.apply(_feed(spark, [line for line in lines if line[0] == hour]))
    assert _monthly(by_day) == want

    changes = {(r.shop_id, r.month): tuple(map(float, r[2:])) for r in turnover_changes(before, state.monthly()).collect()}
    assert changes["c", dt.date(2015, 8, 1)] == (0.0, 1.0, 1.0)
    assert changes["a", dt.date(2015, 4, 1)] == (30 * 22 + 7, 30 * 22 - 10 + 99, 60.0)
