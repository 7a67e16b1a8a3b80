"""Spread suspicion against the solved equations; all orders are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lendwise.operators import suspicion


def _solved(rows: list[tuple]) -> dict:
    """All nodes' equations at once: x = own / 2 + mean of the other ends / 2."""
    nodes = sorted({("shop", s) for s, _, _ in rows} | {("customer", c) for _, c, _ in rows})
    at = {node: i for i, node in enumerate(nodes)}
    links, own = np.zeros((len(nodes), len(nodes))), np.zeros(len(nodes))
    for s, c, faked in rows:
        i, j = at["shop", s], at["customer", c]
        links[i, j] += 1
        links[j, i] += 1
        own[[i, j]] += faked
    orders = links.sum(axis=1)
    x = np.linalg.solve(np.eye(len(nodes)) - links / orders[:, None] / 2, own / orders / 2)
    return {node: (orders[i], own[i] / orders[i], x[i]) for node, i in at.items()}


@pytest.mark.parametrize("hub", [suspicion.HUB, 3])
def test_matches_the_solved_equations(spark, monkeypatch, hub):
    monkeypatch.setattr(suspicion, "HUB", hub)
    r = random.Random(6)
    rows = [(f"{r.randrange(12)}", f"{r.randrange(40)}", r.random() < 0.2) for _ in range(300)]
    rows += [("clean", "c1", False), ("clean", "c2", False), ("one", "same", True), ("same", "other", False)]
    guests = [("guests only", "", True), ("guests only", None, True), ("1", "", True)]
    verdicts = spark.createDataFrame(rows + guests, "shop_id string, custom_id string, is_faked boolean")
    found = suspicion.suspicion_spread(verdicts.repartition(5)).collect()
    want = _solved(rows)
    assert len(found) == len(want)
    for row in found:
        orders, own, value = want[row.kind, row.id]
        assert (row.orders, row.own_share) == (orders, pytest.approx(own)) and row.suspicion == pytest.approx(value, abs=1e-8)
    assert {row.suspicion for row in found if row.id in ("clean", "c1", "c2", "other")} == {0.0}
    if hub == 3:
        assert sorted(found) == sorted(suspicion.suspicion_spread(verdicts.repartition(2)).collect())
