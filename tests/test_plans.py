"""Physical plans stay JVM-side: no Python UDF, no cartesian product, pruned scans."""

from __future__ import annotations

import re

import pytest

from lendwise.operators import fraud as fraud_ops
from lendwise.plans import jobs

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _frames(spark, tables):
    orders = jobs.typed_orders(spark, tables)
    locations = jobs.shop_locations(spark, tables)
    verdicts = fraud_ops.faked_info(orders, locations, jobs.RUN_DATE)
    return {
        "faked_info": verdicts,
        "faked_rate": fraud_ops.faked_rate(verdicts, jobs.RUN_DATE),
        "canonical_shop_name": fraud_ops.canonical_shop_name(orders, jobs.RUN_DATE),
        "shop_duration": jobs.shop_duration(spark, tables),
        "monthly_sales": jobs.monthly_sales(spark, tables),
        "fraud_indicator_summary": jobs.fraud_indicator_summary(spark, tables),
        "order_quality_profile": jobs.order_quality_profile(spark, tables),
        "duplicate_order_ids": jobs.duplicate_order_ids(spark, tables),
    }


@pytest.mark.parametrize(
    "name",
    ["faked_info", "faked_rate", "canonical_shop_name", "shop_duration", "monthly_sales", "fraud_indicator_summary",
     "order_quality_profile", "duplicate_order_ids"],
)
def test_no_python_or_cartesian_operators(spark, small_tables, name):
    plan = _plan(_frames(spark, small_tables)[name])
    for op in BANNED:
        assert op not in plan, op


def test_scan_reads_only_needed_columns(spark, small_tables):
    plan = _plan(jobs.shops_missing_location(spark, small_tables))
    schemas = re.findall(r"typed-orders-.*?ReadSchema: (struct<[^>]*>)", plan, re.DOTALL)
    assert schemas
    for read_schema in schemas:
        for unused in ("custom_name", "custom_mobile", "delivery_address", "refund_status"):
            assert unused not in read_schema


def test_fraud_scoring_reads_the_orders_twice(spark, small_tables):
    """Once for the counts that are written first, and once for the rows that meet them in this plan."""
    plan = _plan(_frames(spark, small_tables)["faked_info"])
    scans = re.findall(r"FileScan parquet [^\n]*?(typed-orders|order-counts|shop_locations)", plan)
    assert scans.count("typed-orders") == 1
    assert set(scans) == {"typed-orders", "order-counts", "shop_locations"}


def test_fraud_scoring_writes_counts_by_shop_and_day_only(spark, small_tables):
    """Counts by customer are nearly as many as the orders."""
    plan = _plan(_frames(spark, small_tables)["faked_info"])
    schemas = re.findall(r"order-counts-.*?ReadSchema: (struct<[^>]*>)", plan, re.DOTALL)
    assert schemas and not any("custom_id" in s for s in schemas)


def test_distinct_orders_aggregates_after_the_shuffle(spark, small_tables):
    plan = _plan(jobs.distinct_orders(spark, small_tables))
    assert "Aggregate" not in plan[plan.rindex("Exchange") :]
