"""Built-in column expressions: text cleaning and typing, distance, business calendar."""

from lendwise.functions.calendar import BusinessCalendar, business_calendar, business_months_frame, month_index_col
from lendwise.functions.geo import great_circle_km
from lendwise.functions.parse import (
    exact_ratio,
    money_cents,
    parse_date,
    parse_money,
    parse_timestamp,
    point_numbers,
    trim_blanks,
    valid_point,
)

__all__ = [
    "BusinessCalendar",
    "business_calendar",
    "business_months_frame",
    "exact_ratio",
    "great_circle_km",
    "money_cents",
    "month_index_col",
    "parse_date",
    "parse_money",
    "parse_timestamp",
    "point_numbers",
    "trim_blanks",
    "valid_point",
]
