"""Column expressions that clean and type the marketplace's text exports.

Everything here is a built-in Spark expression, so parsing runs inside
whole-stage code generation; nothing calls back into Python per row.
A value that does not parse becomes NULL (the ``try_`` functions), and the
callers route such rows to a quarantine table instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date: year, month and day joined by '/' or '-', zero-padded or not.
DATE_PATTERN = r"^([0-9]{4})[/-]([0-9]{1,2})[/-]([0-9]{1,2})$"
# Time: such a date, one space, then H:MM or H:MM:SS.
TIME_PATTERN = r"^([0-9]{4})[/-]([0-9]{1,2})[/-]([0-9]{1,2}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$"
# Amount: a plain decimal with at most two places.
MONEY_PATTERN = r"^[0-9]{1,16}(\.[0-9]{1,2})?$"
# Point: optional surrounding double quotes around [number,number].
_NUM = r"-?[0-9]+(\.[0-9]+)?"
_BRACKETED = r"\[ *" + _NUM + r" *, *" + _NUM + r" *\]"
POINT_PATTERN = "^(" + _BRACKETED + '|"' + _BRACKETED + '")$'


# The 33 characters trimmed from exported fields: codes 0 to 32.
_BLANK_CHARS = "".join(chr(code) for code in range(33))


def trim_blanks(col: Column | str) -> Column:
    """Trim characters with code <= 32 from both ends; NULL stays NULL."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(_BLANK_CHARS))


def parse_date(text: Column) -> Column:
    """Parse trimmed text into a DATE, or NULL when malformed or not a real day."""
    return F.when(text.rlike(DATE_PATTERN), F.translate(text, "/", "-").try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse trimmed text into a TIMESTAMP_NTZ (no time zone), or NULL."""
    return F.when(text.rlike(TIME_PATTERN), F.translate(text, "/", "-").try_cast("timestamp_ntz"))


def parse_money(text: Column) -> Column:
    """Parse trimmed text into DECIMAL(18,2), or NULL."""
    return F.when(text.rlike(MONEY_PATTERN), text.try_cast("decimal(18,2)"))


def valid_point(text: Column) -> Column:
    """True when trimmed text is a well-formed ``[lat,lng]`` point."""
    return F.coalesce(text.rlike(POINT_PATTERN), F.lit(False))


def point_numbers(text: Column) -> tuple[Column, Column]:
    """(first, second) number of a point text; the feed writes latitude first."""
    inner = F.regexp_replace(text, r'[\["\] ]', "")
    parts = F.split(inner, ",")
    return F.get(parts, 0).try_cast("double"), F.get(parts, 1).try_cast("double")


def money_cents(money: Column) -> Column:
    """Whole cents of a DECIMAL(18,2) amount as BIGINT, for exact ratio arithmetic."""
    return (money * 100).cast("bigint")


def exact_ratio(numerator_cents: Column, denominator_cents: Column) -> Column:
    """double(numerator) / double(denominator); NULL when the denominator is 0 or NULL.

    Both operands are exact integers below 2**53, so the quotient is the
    correctly rounded double, bit-identical to any other SQL engine.
    """
    return F.when(
        denominator_cents != 0,
        numerator_cents.cast("double") / denominator_cents.cast("double"),
    )
