"""The landing order feed: raw tab-separated lines with their file, line number and arrival time.

A feed line becomes an order when it has exactly 13 fields (after dropping
trailing empty ones) and its date, amount, time and point parse as in the
order export.  Every other line is quarantined with the first reason it fails,
so accepted plus rejected lines always equal the landed lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.sources.delimited import field_count, split_fields
from lendwise.sources.orders import type_order_fields
from lendwise.schemas import ORDER_COLUMNS

FEED_KEYS = ("source_file", "line_no")
FEED_META = ("source_file", "line_no", "arrived_at")


def _typed_feed(lines: DataFrame) -> DataFrame:
    """Every feed line with its typed order fields and ``reason`` (NULL when accepted)."""
    fields = split_fields(F.col("line"), "\t")
    split = lines.select(
        *FEED_META,
        F.col("arrived_at").cast("timestamp_ntz").alias("__arrived"),
        "line",
        (field_count(F.col("line"), "\t") == len(ORDER_COLUMNS)).alias("__count_ok"),
        *[F.get(fields, i).alias(c) for i, c in enumerate(ORDER_COLUMNS)],
    )
    typed = type_order_fields(split, keep=[*FEED_META, "__arrived", "line", "__count_ok"])
    reason = F.when(~F.col("__count_ok"), F.lit("field_count")).otherwise(F.col("reason"))
    return typed.withColumn("reason", reason)


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every feed line with ``arrived_at``, its text, its typed order fields and ``reason`` (NULL when accepted)."""
    return _typed_feed(lines).select("source_file", "line_no", F.col("__arrived").alias("arrived_at"), "line", *ORDER_COLUMNS, "reason")


def write_order_feed(lines: DataFrame, path: str) -> None:
    """Append every line to the table at ``path`` in one pass: orders under ``outcome=order``, the rest with reasons."""
    typed = _typed_feed(lines).withColumn("outcome", F.when(F.col("reason").isNull(), "order").otherwise("reject"))
    rejected = F.when(F.col("outcome") == "reject", F.col("line")).alias("line")
    typed.select("source_file", "line_no", F.col("__arrived").alias("arrived_at"), *ORDER_COLUMNS, rejected, "reason", "outcome").write.mode(
        "append"
    ).partitionBy("outcome").parquet(path)


def ingest_order_feed(lines: DataFrame) -> DataFrame:
    """Accepted feed lines typed as orders: source_file, line_no, then the order columns."""
    return _typed_feed(lines).where(F.col("reason").isNull()).select("source_file", "line_no", *ORDER_COLUMNS)


def ingest_with_arrival(lines: DataFrame) -> DataFrame:
    """Accepted feed lines typed as orders, keeping ``arrived_at`` and the raw ``line``."""
    return typed_lines(lines).where(F.col("reason").isNull()).drop("reason")


def feed_line_rejects(lines: DataFrame) -> DataFrame:
    """Rejected feed lines, unchanged, with the first failing check as ``reason``."""
    return (
        _typed_feed(lines)
        .where(F.col("reason").isNotNull())
        .select("source_file", "line_no", F.col("__arrived").alias("arrived_at"), "line", "reason")
    )


def feed_verdicts(lines: DataFrame) -> DataFrame:
    """source_file, line_no, arrived_at, line and reason (NULL when accepted) of every line."""
    return _typed_feed(lines).select(
        "source_file", "line_no", F.col("__arrived").alias("arrived_at"), "line", "reason"
    )


def first_copies(df: DataFrame) -> DataFrame:
    """Key (line, arrived_at, source_file, line_no) of the earliest-landed copy of each line text.

    Copies are ordered by arrival time, then source file, then line number.
    ``min`` over a struct is a partial aggregate, so a line redelivered many
    times is combined map-side and never gathered whole in one task.
    """
    first = df.groupBy("line").agg(F.min(F.struct("arrived_at", "source_file", "line_no")).alias("f"))
    return first.select("line", "f.arrived_at", "f.source_file", "f.line_no")


def mark_first_copies(df: DataFrame) -> DataFrame:
    """Adds ``first_copy``: true for the earliest-landed copy of each line text.

    The join uses the whole copy key, so the copies of one popular line hash
    to different tasks.
    """
    keys = ["line", "arrived_at", "source_file", "line_no"]
    firsts = first_copies(df).withColumn("first_copy", F.lit(True))
    return df.join(firsts, keys, "left").withColumn("first_copy", F.coalesce("first_copy", F.lit(False)))


def feed_file_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, accepted, rejected, redelivered copies and arrival span."""
    verdicts = mark_first_copies(feed_verdicts(lines))
    return verdicts.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_if(~F.col("first_copy")).alias("redelivered"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )


def late_feed_lines(lines: DataFrame, hours: float = 24.0) -> DataFrame:
    """Accepted feed orders that landed more than ``hours`` after they were placed."""
    accepted = ingest_with_arrival(lines)
    # The difference of zoneless times doesn't depend on the session's time zone or its clock changes.
    passed = F.col("arrived_at") - F.col("place_order_time")
    units = {"DAY": 24.0, "HOUR": 1.0, "MINUTE": 1 / 60, "SECOND": 1 / 3600}
    delay = sum((F.extract(F.lit(unit), passed).cast("double") * hours_of for unit, hours_of in units.items()), F.lit(0.0))
    return (
        accepted.withColumn("delay_hours", delay)
        .where(F.col("delay_hours") > hours)
        .select("source_file", "line_no", "order_id", "shop_id", "place_order_time", "arrived_at", "delay_hours")
    )


def latest_feed_versions(accepted: DataFrame) -> DataFrame:
    """One row per order_id: its feed version with the latest arrival.

    Ties go to the greatest source_file, then line_no.  ``max_by`` over a
    struct is a partial aggregate, so a much-corrected order id never gathers
    all its versions in one task.
    """
    order_cols = [c for c in ORDER_COLUMNS if c != "order_id"]
    packed = F.struct(F.col("arrived_at"), F.col("source_file"), F.col("line_no"))
    latest = accepted.groupBy("order_id").agg(
        F.max_by(F.struct(*order_cols), packed).alias("v")
    )
    return latest.select(*[F.col("order_id") if c == "order_id" else F.col(f"v.{c}").alias(c) for c in ORDER_COLUMNS])


def upsert_feed_orders(history: DataFrame, accepted: DataFrame) -> DataFrame:
    """Merge feed orders into typed history by order_id; a feed version replaces all history rows.

    Ids absent from the feed keep their history rows, repeats included.  The
    merge is idempotent: applying the same feed twice gives the same table.
    """
    latest = latest_feed_versions(accepted)
    kept = history.join(latest.select("order_id"), "order_id", "left_anti")
    return kept.select(*ORDER_COLUMNS).unionByName(latest.select(*ORDER_COLUMNS))
