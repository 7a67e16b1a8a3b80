"""Global ranks over many partitions, repeatable review samples, and very large amounts."""

from __future__ import annotations

from pyspark.sql import functions as F

from lendwise.functions.parse import exact_ratio, money_cents
from lendwise.operators.reports import global_rank
from lendwise.operators.review import sample_orders_for_review


def test_ranks_are_one_to_n_over_many_partitions(spark):
    rows = spark.range(0, 60000, 1, 16).withColumn("v", F.xxhash64("id") % 1000)
    ranked = global_rank(rows, [F.desc("v"), F.asc("id")])
    assert ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first() == (60000, 1, 60000)


def test_samples_repeat_however_rows_are_partitioned(spark):
    rows = spark.range(5000).select((F.col("id") % 7).alias("shop_id"), (F.col("id") % 1500).alias("order_id"))
    first = sample_orders_for_review(rows, k=20, seed=3).collect()
    assert len(first) == 140
    assert sorted(first) == sorted(sample_orders_for_review(rows.repartition(13), k=20, seed=3).collect())
    assert sorted(first) != sorted(sample_orders_for_review(rows, k=20, seed=4).collect())


def test_ratio_of_the_largest_amount(spark):
    row = spark.sql("SELECT 99999999999999.99BD AS money, 2000L AS n")
    cents = money_cents(F.col("money").cast("decimal(18,2)"))
    assert row.select(exact_ratio(cents.cast("decimal(20,0)") * F.col("n"), cents)).first()[0] == 2000.0
