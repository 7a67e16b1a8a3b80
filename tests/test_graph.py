"""Connected components of the shop-customer graph against a brute-force union-find."""

from __future__ import annotations

from lendwise.operators.components import connected_components
from lendwise.operators.graph import collusion_groups, connected_shop_groups

# A chain s1-c1-s2-c2-s3-c3-s4 (diameter needing several rounds), a pair, a lone shop
# with two customers, and a repeated edge.
EDGES = [
    ("s4", "c3"), ("s3", "c3"), ("s3", "c2"), ("s2", "c2"), ("s2", "c1"), ("s1", "c1"),
    ("s1", "c1"), ("t1", "d1"), ("t2", "d1"), ("t2", "d2"), ("u1", "e1"), ("u1", "e2"),
]


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for shop, cust in edges:
        a, b = find(("s", shop)), find(("c", cust))
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for shop, _ in edges:
        groups.setdefault(find(("s", shop)), set()).add(shop)
    return {shop: min(members) for members in groups.values() for shop in members}


def test_components_match_union_find(spark):
    df = spark.createDataFrame(EDGES, "shop_id string, custom_id string")
    got = {r["shop_id"]: r["group_id"] for r in connected_shop_groups(df).collect()}
    assert got == _union_find(EDGES)


def test_collusion_groups_keep_multi_shop_components(spark):
    df = spark.createDataFrame(EDGES, "shop_id string, custom_id string")
    got = {r["shop_id"]: (r["group_id"], r["shops"], r["customers"]) for r in collusion_groups(df).collect()}
    assert got == {
        "s1": ("s1", 4, 3), "s2": ("s1", 4, 3), "s3": ("s1", 4, 3), "s4": ("s1", 4, 3),
        "t1": ("t1", 2, 2), "t2": ("t1", 2, 2),
    }


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(7, i) for i in range(200, 260)]
    links = spark.createDataFrame([*chain, *hub, (5, 5), (None, 3), (160, 100), (200, 7)], "a int, b int")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 260)}


def test_no_links_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a int, b int")).count() == 0
