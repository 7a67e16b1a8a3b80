"""Readers: order export, landing feed, delimited text, shop locations, saved reports."""

from lendwise.sources.delimited import read_delimited, read_delimited_files
from lendwise.sources.feed import feed_file_audit, feed_line_rejects, ingest_order_feed, late_feed_lines, upsert_feed_orders
from lendwise.sources.locations import load_shop_locations

__all__ = [
    "feed_file_audit",
    "feed_line_rejects",
    "ingest_order_feed",
    "late_feed_lines",
    "load_shop_locations",
    "read_delimited",
    "read_delimited_files",
    "upsert_feed_orders",
]
