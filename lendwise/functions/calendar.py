"""The lending business calendar.

Two rules define every "last N months" window:

1. The run month counts only from the cut-off day (the 15th); before that the
   window starts one month earlier.
2. February is not a business month: it neither counts towards N nor breaks a
   run of months, so twelve business months span thirteen calendar months.

Business months are numbered ``11 * year + k`` with k = 0 for January and
``month - 2`` for March to December, which makes "the business month before"
simply "index - 1".  A window is at most a few dozen literal months, so it is
computed once from the run date and folded into the query as constants.
"""

from __future__ import annotations

import calendar as _cal
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.policy import DOCUMENTED, Policy


def month_index(year: int, month: int) -> int | None:
    """Business-month number of a calendar month, None for February."""
    if month == 2:
        return None
    return 11 * year + (0 if month == 1 else month - 2)


def month_of_index(idx: int) -> dt.date:
    year, rest = divmod(idx, 11)
    return dt.date(year, 1 if rest == 0 else rest + 2, 1)


def _newest_month(as_of: dt.date, policy: Policy) -> dt.date:
    first = as_of.replace(day=1)
    if as_of.day < policy.cutoff_day:
        first = (first - dt.timedelta(days=1)).replace(day=1)
    if first.month == 2:
        first = first.replace(month=1)
    return first


@dataclass(frozen=True)
class BusinessMonth:
    lag: int
    month: dt.date
    days: int


@dataclass(frozen=True)
class BusinessCalendar:
    """The business months M0..M(N-1) of one run date."""

    as_of: dt.date
    months: tuple[BusinessMonth, ...]

    @property
    def first_day(self) -> dt.date:
        return self.months[-1].month

    def window(self, n: int) -> "BusinessCalendar":
        return BusinessCalendar(self.as_of, self.months[:n])

    def with_full_months(self) -> "BusinessCalendar":
        """The same months, the run date's own counted with its full length."""
        months = [BusinessMonth(m.lag, m.month, _cal.monthrange(m.month.year, m.month.month)[1]) for m in self.months]
        return BusinessCalendar(self.as_of, tuple(months))

    def month_starts(self) -> list[dt.date]:
        return [m.month for m in self.months]

    def contains(self, month: Column) -> Column:
        """True when a DATE column's month (any day of it) is one of the window's months.

        A literal IN-list that references the column once, so a filter pushed
        down into a scan stays cheap and Parquet can use it.
        """
        return F.trunc(month, "month").isin(*self.month_starts())

    def lag_of(self, month: Column) -> Column:
        """Lag of a DATE column's month (any day of it), NULL outside the window.

        A lookup in a literal month-to-lag map, so the date expression is
        referenced once however long the window is (it may be a parse of
        text that would otherwise be repeated per reference).
        """
        pairs = []
        for m in self.months:
            pairs += [F.lit(m.month), F.lit(m.lag)]
        return F.try_element_at(F.create_map(*pairs), F.trunc(month, "month"))

    def days_of_lag(self, lag: Column) -> Column:
        expr = None
        for m in self.months:
            cond = lag == F.lit(m.lag)
            expr = F.when(cond, F.lit(m.days)) if expr is None else expr.when(cond, F.lit(m.days))
        return expr

    def days(self, lag: int) -> int:
        return self.months[lag].days


def business_calendar(as_of: dt.date | str, n: int, policy: Policy = DOCUMENTED) -> BusinessCalendar:
    """Business months of a run date, newest first, with each month's day count.

    ``days`` is the run date's day of month for the run date's own month and
    the month's length otherwise.  With ``policy.february_run_month`` a run
    from February 15 on starts at February itself (legacy behaviour).
    """
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    months: list[dt.date] = []
    if policy.february_run_month and as_of.month == 2 and as_of.day >= policy.cutoff_day:
        months.append(as_of.replace(day=1))
        start = month_index(as_of.year, 1)
    else:
        m0 = _newest_month(as_of, policy)
        start = month_index(m0.year, m0.month)
    idx = start
    while len(months) < n:
        months.append(month_of_index(idx))
        idx -= 1
    own = as_of.replace(day=1)
    out = tuple(
        BusinessMonth(lag, m, as_of.day if m == own else _cal.monthrange(m.year, m.month)[1])
        for lag, m in enumerate(months)
    )
    return BusinessCalendar(as_of, out)


def month_index_col(month: Column) -> Column:
    """Business-month number of a DATE column (any day of the month); NULL in February."""
    m = F.month(month)
    return F.when(m != 2, F.year(month) * 11 + F.when(m == 1, 0).otherwise(m - 2))


def _month_of_index_col(idx: Column) -> Column:
    rest = F.pmod(idx, F.lit(11))
    year = F.floor(idx / 11).cast("int")
    return F.make_date(year, F.when(rest == 0, 1).otherwise(rest + 2).cast("int"), F.lit(1))


def newest_index_col(as_of: Column, policy: Policy = DOCUMENTED) -> Column:
    """Business-month number of M0 for a run-date column (documented calendar)."""
    first = F.trunc(as_of, "month")
    start = F.when(F.dayofmonth(as_of) < policy.cutoff_day, F.add_months(first, -1)).otherwise(first)
    start = F.when(F.month(start) == 2, F.add_months(start, -1)).otherwise(start)
    return month_index_col(start)


def business_months_frame(runs: DataFrame, n: int, policy: Policy = DOCUMENTED) -> DataFrame:
    """(as_of, month_lag, month, days) for every distinct run date of ``runs``.

    Expressed with column arithmetic so it scales to any number of run dates.
    """
    dates = runs.select(F.col("as_of").cast("date").alias("as_of")).where(F.col("as_of").isNotNull()).distinct()
    lags = dates.select("as_of", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("month_lag"))
    feb_run = F.lit(False)
    if policy.february_run_month:
        feb_run = (F.month("as_of") == 2) & (F.dayofmonth("as_of") >= policy.cutoff_day)
    jan_idx = F.year("as_of") * 11
    idx = F.when(feb_run, jan_idx - (F.col("month_lag") - 1)).otherwise(newest_index_col(F.col("as_of"), policy) - F.col("month_lag"))
    month = F.when(feb_run & (F.col("month_lag") == 0), F.trunc("as_of", "month")).otherwise(_month_of_index_col(idx))
    days = F.when(month == F.trunc("as_of", "month"), F.dayofmonth("as_of")).otherwise(F.dayofmonth(F.last_day(month)))
    return lags.select(
        "as_of",
        F.col("month_lag").cast("int").alias("month_lag"),
        month.alias("month"),
        days.cast("int").alias("days"),
    )
