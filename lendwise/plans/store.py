"""Tab-separated report files and the dated report store.

Reports are written as headerless tab-separated text, one line per row, by
parallel tasks (one file per task, never funnelled through one writer unless a
single file is asked for).  Each run date keeps its own snapshot under
``<root>/<yyyyMM>/<dd>/<report folder>``, so a rerun replaces only its own
date.  A report counts as complete only when Spark's job commit has written
its ``_SUCCESS`` marker; a stopped write leaves no marker and is redone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, TimestampNTZType, TimestampType

from lendwise.schemas import REPORTS, names

WRITE_MODES = {"replace": "overwrite", "error": "errorifexists"}


def _as_text(df: DataFrame, name: str):
    kind = df.schema[name].dataType
    col = F.col(name)
    if isinstance(kind, StringType):
        text = col
    elif isinstance(kind, BooleanType):
        text = F.when(col, F.lit("true")).when(~col, F.lit("false"))
    elif isinstance(kind, DateType):
        text = F.date_format(col, "yyyy-MM-dd")
    elif isinstance(kind, (TimestampNTZType, TimestampType)):
        text = col.cast("string")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def to_delimited_lines(df: DataFrame, sep: str = "\t") -> DataFrame:
    """One ``value`` line per row: fields in column order, NULL as an empty field."""
    return df.select(F.concat_ws(sep, *[_as_text(df, c) for c in df.columns]).alias("value"))


def write_delimited(
    df: DataFrame, path: str, mode: str = "replace", single_file: bool = False, sep: str = "\t", compression: str = "none"
) -> None:
    """Write ``df`` as headerless delimited text.

    ``mode`` 'replace' replaces whatever is at ``path``; 'error' fails when
    ``path`` exists and leaves it untouched.  ``single_file`` funnels the
    output through one task and is meant for small reports only.  ``compression``
    is 'none' or a codec of Spark's text files, such as 'gzip'.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {sorted(WRITE_MODES)}")
    lines = to_delimited_lines(df, sep)
    if single_file:
        lines = lines.repartition(1)
    lines.write.mode(WRITE_MODES[mode]).text(path, compression=compression)


def cast_text_columns(df: DataFrame, columns) -> DataFrame:
    """Cast text columns to ``columns`` types; an empty field is NULL except in text columns.

    Text columns keep an empty field as the empty string, since the exported
    order fields (an empty customer id, for one) use it as a value.
    """
    out = []
    for name, kind in columns:
        text = F.when(F.col(name) != "", F.col(name))
        if kind == "boolean":
            out.append(F.when(text == "true", True).when(text == "false", False).alias(name))
        elif kind == "string":
            out.append(F.coalesce(F.col(name), F.lit("")).alias(name))
        else:
            out.append(text.cast(kind).alias(name))
    return df.select(*out)


def read_typed_delimited(spark: SparkSession, path: str, columns, sep: str = "\t") -> DataFrame:
    """Read delimited text written by :func:`write_delimited` back with its column types.

    Such files hold exactly one unquoted field per column on every line, so
    Spark's CSV source splits them natively in the scan (quoting and escaping
    switched off); that is several times cheaper than splitting each line
    with string expressions, and column pruning reaches the parser.
    """
    schema = ", ".join(f"`{name}` string" for name in names(columns))
    text = spark.read.csv(
        path, schema=schema, sep=sep, header=False, quote="\u0000", escape="\u0000", nullValue="\u0000"
    )
    return cast_text_columns(text, columns)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as it knows it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def _as_date(as_of) -> dt.date:
    return dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of


class ReportStore:
    """Dated snapshots of the five model reports under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, as_of, report: str) -> str:
        d = _as_date(as_of)
        folder, _ = REPORTS[report]
        return f"{self.root}/{d:%Y%m}/{d:%d}/{folder}"

    def is_complete(self, as_of, report: str) -> bool:
        return path_exists(self.spark, self.path(as_of, report) + "/_SUCCESS")

    def write(self, df: DataFrame, as_of, report: str) -> None:
        """Replace ``report`` of ``as_of`` with ``df`` (other dates are untouched).

        The order verdicts have a line for each order of a year, so their files are compressed.
        """
        _, columns = REPORTS[report]
        compression = "gzip" if report == "faked_info" else "none"
        write_delimited(df.select(*names(columns)), self.path(as_of, report), mode="replace", compression=compression)

    def read(self, as_of, report: str) -> DataFrame:
        """A complete saved report with its column types; an error if there is none."""
        if not self.is_complete(as_of, report):
            raise FileNotFoundError(f"no complete {report} report for {as_of} under {self.root}")
        _, columns = REPORTS[report]
        return read_typed_delimited(self.spark, self.path(as_of, report), columns)

    def row_count(self, as_of, report: str) -> int:
        return self.read(as_of, report).count()

    def stored(self) -> list[tuple[dt.date, str]]:
        """(as_of, report) of every complete report in the store, from a folder listing."""
        out = []
        for ym in list_dirs(self.spark, self.root):
            if not (len(ym) == 6 and ym.isdigit()):
                continue
            for dd in list_dirs(self.spark, f"{self.root}/{ym}"):
                if not dd.isdigit():
                    continue
                as_of = dt.date(int(ym[:4]), int(ym[4:]), int(dd))
                for report in REPORTS:
                    if self.is_complete(as_of, report):
                        out.append((as_of, report))
        return out
