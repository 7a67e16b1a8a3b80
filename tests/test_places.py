"""Shops that move and shops that compete, against plain versions; all places are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from lendwise.operators.competition import delivery_area_competition, pairs_within
from lendwise.operators.shop_moves import as_of_join, order_distances
from lendwise.sources.locations import load_shop_locations, located_shops


def _day(n: int) -> dt.date:
    return dt.date(2015, 1, 1) + dt.timedelta(days=n)


def test_as_of_join_takes_the_state_of_that_day(spark):
    history = spark.createDataFrame(
        [("a", _day(10), 1, "x"), ("a", _day(20), 2, None), ("a", _day(20), 1, "z"), ("b", _day(5), 7, "y"), (None, _day(1), 9, "n")],
        "shop string, since date, place int, note string",
    )
    asked = [("a", 9), ("a", 10), ("a", 10), ("a", 19), ("a", 20), ("a", 99), ("b", 5), ("c", 50), (None, 50), ("a", None)]
    rows = spark.createDataFrame([(i, s, None if n is None else _day(n)) for i, (s, n) in enumerate(asked)], "id int, shop string, day date")
    got = {r.id: (r.since, r.place, r.note) for r in as_of_join(rows, history, "shop", "day", "since").collect()}
    old, new, none = (_day(10), 1, "x"), (_day(20), 2, None), (None, None, None)
    assert [got[i] for i in range(len(asked))] == [none, old, old, old, new, new, (_day(5), 7, "y"), none, none, none]


def test_a_later_move_keeps_earlier_distances(spark):
    orders = spark.createDataFrame(
        [("o1", "s", _day(0), "[30.01,120.0]"), ("o2", "s", _day(40), "[30.01,120.0]"), ("o3", "t", _day(40), "[30.0,120.0]"), ("o4", "s", _day(-9), "[30.0,120.0]")],
        "order_id string, shop_id string, order_date date, lng_lat string",
    )
    places = [("s", _day(0), 120.0, 30.0), ("s", _day(40), 120.0, 30.1)]
    schema = "shop_id string, valid_from date, shop_lng double, shop_lat double"
    both = {r.order_id: r for r in order_distances(orders, spark.createDataFrame(places, schema)).collect()}
    first = {r.order_id: r for r in order_distances(orders, spark.createDataFrame(places[:1], schema)).collect()}
    degree = math.pi * 6371.004 / 180
    assert both["o1"] == first["o1"] and both["o1"].distance_km == pytest.approx(0.01 * degree) and not both["o1"].is_odd_distance
    assert both["o2"].distance_km == pytest.approx(0.09 * degree) and both["o2"].is_odd_distance and not first["o2"].is_odd_distance
    assert [(both[o].valid_from, both[o].distance_km, both[o].is_odd_distance) for o in ("o3", "o4")] == [(None, None, False)] * 2


def _km(a, b) -> float:
    (lng1, lat1), (lng2, lat2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371.004 * math.asin(min(1, math.sqrt(h)))


def _shops() -> dict[str, tuple[float, float]]:
    """Around a town, the 180th meridian and a pole, with some shops at one point."""
    r, shops = random.Random(3), {}
    for i in range(240):
        lng, lat = r.choice([(120.0, 30.0), (180.0, 0.0), (40.0, 89.99)])
        lng = lng + r.uniform(-0.08, 0.08) * (1 if lat < 80 else 2000)
        shops[f"s{i}"] = ((lng + 180) % 360 - 180, min(90.0, lat + r.uniform(-0.08, 0.08)))
    return shops | {f"p{i}": (10.0, 50.0) for i in range(4)} | {"q": (10.0, 50.01), "alone": (-60.0, -30.0), "lone pole": (0.0, -90.0)}


def test_no_pair_is_lost_at_the_edges(spark):
    shops = _shops()
    points = spark.createDataFrame([(k, *p) for k, p in shops.items()], "point string, lng double, lat double")
    got = sorted((r.a, r.b) for r in pairs_within(points, 5.0, 6371.004).collect())
    assert got == sorted((a, b) for a in shops for b in shops if a != b and _km(shops[a], shops[b]) <= 5)


def test_competition_matches_all_pairs(spark):
    shops = _shops()
    sales = {k: 10.0 * i for i, k in enumerate(shops) if k != "s5"} | {"unplaced": 5.0, "alone": 0.0}
    got = delivery_area_competition(
        spark.createDataFrame(list(sales.items()), "shop_id string, last_12_months_avg_sales double"),
        spark.createDataFrame([(k, *p) for k, p in shops.items()], "shop_id string, shop_lng double, shop_lat double"),
    )
    got = {r.shop_id: r for r in got.collect()}
    assert set(got) == set(sales) - {"unplaced"}
    for shop, r in got.items():
        rivals = sorted((_km(shops[shop], shops[o]), o) for o in got if o != shop and _km(shops[shop], shops[o]) <= 5)
        area = sales[shop] + sum(sales[o] for _, o in rivals)
        assert r.rivals == len(rivals) and r.area_sales == pytest.approx(area)
        assert r.market_share == (pytest.approx(sales[shop] / area) if area else None)
        assert (r.nearest_km is None) == (not rivals)
        if rivals:
            assert r.nearest_km == pytest.approx(rivals[0][0], abs=1e-6)
            assert _km(shops[shop], shops[r.nearest_rival]) == pytest.approx(rivals[0][0], abs=1e-6)
    assert [got[f"p{i}"].nearest_rival for i in range(4)] == ["p1", "p0", "p0", "p0"] and got["q"].nearest_rival == "p0"


def test_scoring_asks_for_both_coordinates_only(spark):
    rows = [("a", 120.0, 30.0), ("far", 500.0, 30.0), ("half", None, 30.0), (None, 1.0, 1.0)]
    table = spark.createDataFrame(rows, "shop_id string, shop_lng double, shop_lat double")
    assert sorted(r.shop_id for r in located_shops(table).collect()) == ["a", "far"]
    assert [r.shop_id for r in load_shop_locations(table).collect()] == ["a"]
