"""Headerless delimited text: field-count check, trimming and naming.

Lines are split on a literal separator.  Trailing empty fields are dropped
before counting, so a line with extra trailing separators still has the right
field count while a line whose last field is empty does not.  Kept fields are
trimmed of characters with code <= 32 and stay text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.parse import trim_blanks


def _quoted(sep: str) -> str:
    if "\\E" in sep:
        raise ValueError("separator may not contain \\E")
    return "\\Q" + sep + "\\E"


def split_fields(line: Column, sep: str) -> Column:
    """Array of fields of ``line`` with trailing empty fields removed."""
    q = _quoted(sep)
    return F.split(F.regexp_replace(line, "(" + q + ")+\\z", ""), q, -1)


def field_count(line: Column, sep: str) -> Column:
    """Number of fields of ``line`` after dropping trailing empty ones (0 for an empty line)."""
    stripped = F.regexp_replace(line, "(" + _quoted(sep) + ")+\\z", "")
    return F.when(stripped == "", F.lit(0)).otherwise(F.size(split_fields(line, sep)))


def read_delimited(
    lines: DataFrame,
    columns: list[str] | tuple[str, ...],
    sep: str = "\t",
    line_col: str = "line",
    keep: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Name and trim the fields of lines that have exactly ``len(columns)`` fields.

    ``lines`` holds one text line per row in ``line_col``; ``keep`` columns pass
    through in front.  Lines with another field count are dropped.
    """
    fields = split_fields(F.col(line_col), sep)
    return (
        lines.where(field_count(F.col(line_col), sep) == len(columns))
        .select(*keep, fields.alias("__fields"))
        .select(*keep, *[trim_blanks(F.get(F.col("__fields"), i)).alias(c) for i, c in enumerate(columns)])
    )


def read_delimited_files(spark: SparkSession, path: str, columns, sep: str = "\t") -> DataFrame:
    """Read text files under ``path`` with :func:`read_delimited`."""
    return read_delimited(spark.read.text(path).select("value"), columns, sep, line_col="value")


def register_delimited_files(spark: SparkSession, name: str, pattern: str, columns, sep: str = "\t") -> DataFrame:
    """Make the files that match ``pattern`` queryable as table ``name``, and return that table.

    A table that exists under this name stays as it is, whatever the pattern.
    """
    if not spark.catalog.tableExists(name):
        read_delimited_files(spark, pattern, columns, sep).createOrReplaceTempView(name)
    return spark.table(name)
