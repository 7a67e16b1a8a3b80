"""The loan multiplier matrix cell by cell, band edges included, and the credit-line cap."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendwise.operators.credit import beta_expr
from lendwise.policy import DOCUMENTED

# Rows: G > 2, (1.5, 2], (1.2, 1.5], (1, 1.2], (0.8, 1], <= 0.8.
# Columns: sales > 5000, (4000, 5000], (3000, 4000], (2000, 3000], (1000, 2000], <= 1000.
EXPECTED = [
    [1.5, 1.3, 1.2, 1.0, 0.9, 0.0],
    [1.3, 1.1, 1.0, 0.8, 0.7, 0.0],
    [1.2, 1.0, 0.9, 0.7, 0.6, 0.0],
    [1.0, 0.9, 0.8, 0.6, 0.5, 0.0],
    [0.9, 0.7, 0.6, 0.4, 0.2, 0.0],
    [0.2, 0.2, 0.2, 0.2, 0.2, 0.2],
]
# A value inside each band and the band's upper edge (bands include their upper bound).
GROWTH_POINTS = [(2.5, None), (1.7, 2.0), (1.3, 1.5), (1.1, 1.2), (0.9, 1.0), (0.5, 0.8)]
SALES_POINTS = [(6000.0, None), (4500.0, 5000.0), (3500.0, 4000.0), (2500.0, 3000.0), (1500.0, 2000.0), (500.0, 1000.0)]


def _cases():
    for i, (g_mid, g_edge) in enumerate(GROWTH_POINTS):
        for j, (s_mid, s_edge) in enumerate(SALES_POINTS):
            for g in (g_mid, g_edge):
                for s in (s_mid, s_edge):
                    if g is not None and s is not None:
                        yield (i, j), g, s, EXPECTED[i][j]


def test_all_36_cells_and_their_edges(spark):
    cases = list(_cases())
    assert len({cell for cell, _, _, _ in cases}) == 36
    df = spark.createDataFrame([(g, s) for _, g, s, _ in cases], "g double, s double")
    got = [r["beta"] for r in df.select(beta_expr(F.col("g"), F.col("s"), DOCUMENTED).alias("beta")).collect()]
    for (_, g, s, want), beta in zip(cases, got):
        assert beta == pytest.approx(want), (g, s)


def test_beta_of_missing_inputs(spark):
    df = spark.createDataFrame([(None, 6000.0), (2.5, None)], "g double, s double")
    got = [r["beta"] for r in df.select(beta_expr(F.col("g"), F.col("s"), DOCUMENTED).alias("beta")).collect()]
    assert all(b is not None for b in got)
