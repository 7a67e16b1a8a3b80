"""Hand-built raw order rows for tests; every value is made up."""

from __future__ import annotations


def order_row(**fields) -> dict:
    """A raw 13-field export row with sensible defaults, overridden by ``fields``."""
    row = {
        "order_date": "2015-10-01",
        "order_id": "o1",
        "shop_id": "s1",
        "shop_name": "Shop",
        "custom_id": "c1",
        "custom_name": "Cust",
        "city_id": "1",
        "order_money": "10.00",
        "refund_status": "0",
        "place_order_time": "2015-10-01 12:00",
        "custom_mobile": "130",
        "delivery_address": "addr",
        "lng_lat": "[30.0,120.0]",
    }
    row.update(fields)
    return row


def raw_frame(spark, rows: list[dict]):
    from lendwise.schemas import ORDER_COLUMNS

    schema = ", ".join(f"{c} string" for c in ORDER_COLUMNS)
    return spark.createDataFrame([tuple(r[c] for c in ORDER_COLUMNS) for r in rows], schema)
