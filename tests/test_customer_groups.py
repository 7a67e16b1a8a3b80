"""Customer groups against every possible group; all visits are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import re
from itertools import combinations

import pytest

from lendwise.operators import customer_groups as operator
from lendwise.operators.customer_groups import customer_groups


def _plain(rows, min_shops):
    baskets: dict = {}
    for shop, day, customer in rows:
        if customer:
            baskets.setdefault((shop, day), set()).add(customer)
    everyone, found = sorted({c for b in baskets.values() for c in b}), {}
    for size in range(2, len(everyone) + 1):
        for group in combinations(everyone, size):
            met = [k for k, b in baskets.items() if b.issuperset(group)]
            if len({shop for shop, _ in met}) >= min_shops:
                found[group] = (len({shop for shop, _ in met}), len(met))
    return {(*g, *n) for g, n in found.items() if not any(set(g) < set(h) for h in found)}


@pytest.mark.parametrize("min_shops", [2, 3, 4])
def test_groups_match_every_combination(spark, min_shops):
    r = random.Random(min_shops)
    rows = [(f"s{r.randrange(6)}", dt.date(2015, 5, r.randrange(1, 4)), r.choice(["", *"abcdefghi"])) for _ in range(110)]
    rows += [(f"s{s}", dt.date(2015, 6, 1), c) for s in range(5) for c in ("crew1", "crew2", "company")] + [(r0[0], r0[1], None) for r0 in rows[:5]]
    got = customer_groups(spark.createDataFrame(rows, "shop_id string, order_date date, custom_id string"), min_shops).collect()
    assert {(*x.customers, x.shops, x.meetings) for x in got} == _plain(rows, min_shops)
    assert len(got) == len({tuple(x.customers) for x in got}) and ("company", "crew1", "crew2") in {tuple(x.customers) for x in got}


def test_regulars_of_one_shop_are_no_group(spark):
    rows = [("s", dt.date(2015, 5, d), c) for d in range(1, 9) for c in "ab"] + [("t", dt.date(2015, 5, 1), "a"), ("t", dt.date(2015, 5, 2), "b")]
    orders = spark.createDataFrame(rows, "shop_id string, order_date date, custom_id string")
    assert customer_groups(orders).count() == 0 and customer_groups(orders.limit(0)).count() == 0
    with pytest.raises(ValueError):
        customer_groups(orders, 1)


def test_matched_baskets_are_not_listed_whole(spark, monkeypatch):
    """A busy shop's baskets match many others; each match costs one lookup, not a row for every customer."""
    plans, write = [], operator.written
    monkeypatch.setattr(operator, "written", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df, name))
    rows = [(s, dt.date(2015, 5, 1), c) for s in "st" for c in "abc"]
    got = customer_groups(spark.createDataFrame(rows, "shop_id string, order_date date, custom_id string"))
    assert [tuple(r) for r in got.collect()] == [(["a", "b", "c"], 2, 2)]
    joins = re.findall(r"Join \[([^\]]*)\]", "\n".join(plans))
    assert joins and not [keys for keys in joins if re.fullmatch(r"(set|basket)#\d+", keys)]
