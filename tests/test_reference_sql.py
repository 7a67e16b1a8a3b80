"""Each query with reference SQL returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

import decimal

import duckdb
import pytest

from lendwise.plans import jobs
from lendwise.reference_sql import reference_queries

TABLES = ("food_orders", "shop_locations", "order_reviews")

JOBS = {
    "read_orders": jobs.read_orders,
    "order_rejects": jobs.order_rejects,
    "fraud_model_run": jobs.fraud_model_run,
    "faked_rate": jobs.faked_rate,
    "canonical_shop_name": jobs.canonical_shop_name,
    "shops_missing_location": jobs.shops_missing_location,
    "shop_duration": jobs.shop_duration,
    "access_model_run": jobs.access_model_run,
    "warning_model_run": jobs.warning_model_run,
    "yearly_day_average_sales": jobs.yearly_day_average_sales,
    "monthly_sales": jobs.monthly_sales,
    "credit_model_run": jobs.credit_model_run,
    "fraud_indicator_summary": jobs.fraud_indicator_summary,
    "latest_review_verdicts": jobs.latest_review_verdicts,
    "duplicate_order_ids": jobs.duplicate_order_ids,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = str(data_root / request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    yield path, con
    con.close()


def test_every_reference_query_has_a_job():
    assert set(reference_queries()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, tables, name):
    path, con = tables
    expected = _rows(con.execute(reference_queries()[name]).fetchall())
    got = _rows(JOBS[name](spark, path).collect())
    assert len(got) == len(expected)
    assert got == expected
