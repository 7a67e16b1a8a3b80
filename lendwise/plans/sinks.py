"""Table sinks: the typed order history partitioned by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.schemas import ORDER_COLUMNS


def write_orders_by_month(orders: DataFrame, path: str) -> None:
    """Write typed orders as Parquet partitioned by ``order_month``; a rerun replaces the table.

    Rows are clustered by month before the write, and months that are too
    large for one task are split, so each gets a few large files; date-bounded jobs then read only the months they need.
    """
    (
        orders.withColumn("order_month", F.trunc("order_date", "month"))
        .hint("rebalance", "order_month")
        .write.mode("overwrite")
        .partitionBy("order_month")
        .parquet(path)
    )


def read_orders_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Read the month-partitioned order table; a filter on ``order_month`` prunes partitions."""
    return spark.read.parquet(path).select(*ORDER_COLUMNS, F.col("order_month").cast("date").alias("order_month"))
