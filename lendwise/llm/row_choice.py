"""Which numbered rows to take, and how often, as bitmaps.

A decision about millions of texts is a few numbers for each of them.  As a list it would soon be too large
to send to every task, and the texts would be shuffled to meet it.  As bitmaps it takes one bit for each row
and copy, so the texts stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.session import written


def _bit(bitmap: str, position: Column) -> Column:
    byte = F.substring(F.col(bitmap), (F.floor(position / 8) + 1).cast("int"), F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), position % 8).cast("int")


def take_rows(rows: DataFrame, copies: DataFrame, most: int = 1) -> DataFrame:
    """``rows`` that ``copies`` (row, copies) takes, each with its number of ``copies``, at most ``most``.

    Both are matched by ``row``, a number from ``monotonically_increasing_id`` that no two rows share.
    """
    names = [f"copy_{k}" for k in range(1, most + 1)]
    position = F.bitmap_bit_position("row")
    bitmaps = copies.groupBy(F.bitmap_bucket_number("row").alias("bucket")).agg(
        *(F.bitmap_construct_agg(F.when(F.col("copies") >= k, position)).alias(name) for k, name in enumerate(names, 1))
    )
    # Once written, the bitmaps have a known size.
    bitmaps = written(bitmaps, "row-choice")
    marked = rows.withColumn("bucket", F.bitmap_bucket_number("row")).join(bitmaps, "bucket")
    return marked.select(*rows.columns, sum(_bit(name, position) for name in names).alias("copies")).where("copies > 0")
