"""Column contracts of the order feed and of the five model reports."""

from __future__ import annotations

# The 13 fields of an exported order line, in file order.
ORDER_COLUMNS = (
    "order_date",
    "order_id",
    "shop_id",
    "shop_name",
    "custom_id",
    "custom_name",
    "city_id",
    "order_money",
    "refund_status",
    "place_order_time",
    "custom_mobile",
    "delivery_address",
    "lng_lat",
)

# Typed order table (after parsing).
ORDER_TYPES = {
    "order_date": "date",
    "order_money": "decimal(18,2)",
    "place_order_time": "timestamp_ntz",
}

# Parse rules in the order a quarantined row reports them.
ORDER_CHECKS = ("order_date", "order_money", "place_order_time", "lng_lat")

FAKED_INFO = (
    ("order_id", "string"),
    ("order_date", "date"),
    ("shop_id", "string"),
    ("shop_name", "string"),
    ("custom_id", "string"),
    ("place_order_time", "timestamp_ntz"),
    ("order_money", "decimal(18,2)"),
    ("fqz1", "double"),
    ("fqz2", "double"),
    ("fqz3", "bigint"),
    ("fqz4", "double"),
    ("fqz5", "double"),
    ("is_faked", "boolean"),
)

FAKED_RATE = (
    ("shop_id", "string"),
    ("shop_name", "string"),
    ("last_six_months_faked_sales", "decimal(28,2)"),
    ("last_six_months_total_sales", "decimal(28,2)"),
    ("faked_rate", "double"),
)

ACCESS_INFO = (
    ("shop_id", "string"),
    ("shop_name", "string"),
    ("shop_duration", "bigint"),
    ("day_average_sales", "double"),
    ("sale_rate_in_three_months", "double"),
    ("sale_rate_in_one_months", "double"),
    ("faked_sales_rate", "double"),
    ("is_access", "boolean"),
)

CREDIT = (
    ("shop_id", "string"),
    ("shop_name", "string"),
    ("sales_rate_weighting", "double"),
    ("day_average_sales", "double"),
    ("beta", "double"),
    ("last_12_months_avg_sales", "double"),
    ("faked_rate", "double"),
    ("credit_line", "double"),
    ("is_access", "boolean"),
)

LOAN_WARNING = (
    ("shop_id", "string"),
    ("shop_name", "string"),
    ("sale_rate_in_three_months", "double"),
    ("sale_rate_in_one_months", "double"),
    ("is_warning", "boolean"),
)

# Report name -> (folder under the run date, columns).
REPORTS = {
    "faked_info": ("fraud/fakedInfo", FAKED_INFO),
    "faked_rate": ("fraud/fakedRate", FAKED_RATE),
    "access_info": ("access", ACCESS_INFO),
    "credit": ("credit", CREDIT),
    "loan_warning": ("warning", LOAN_WARNING),
}


def ddl(columns) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns)


def names(columns) -> list[str]:
    return [name for name, _ in columns]
