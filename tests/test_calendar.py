"""The business calendar: the day-15 cut-off and February's exclusion."""

from __future__ import annotations

import datetime as dt

from lendwise.functions.calendar import business_calendar
from lendwise.policy import AS_CODED


def _months(as_of, n, policy=None):
    cal = business_calendar(as_of, n) if policy is None else business_calendar(as_of, n, policy)
    return [(m.month, m.days) for m in cal.months]


def test_run_month_counts_from_the_fifteenth():
    assert _months("2015-10-15", 2) == [(dt.date(2015, 10, 1), 15), (dt.date(2015, 9, 1), 30)]
    assert _months("2015-10-14", 2) == [(dt.date(2015, 9, 1), 30), (dt.date(2015, 8, 1), 31)]


def test_february_is_skipped_and_does_not_break_the_run():
    got = [m for m, _ in _months("2015-04-20", 4)]
    assert got == [dt.date(2015, 4, 1), dt.date(2015, 3, 1), dt.date(2015, 1, 1), dt.date(2014, 12, 1)]


def test_twelve_business_months_span_thirteen_calendar_months():
    cal = business_calendar("2015-10-20", 12)
    assert cal.first_day == dt.date(2014, 10, 1)
    assert len(cal.months) == 12


def test_run_in_february():
    # From Feb 15 the documented calendar starts at January; the legacy one at February.
    assert _months("2015-02-20", 2) == [(dt.date(2015, 1, 1), 31), (dt.date(2014, 12, 1), 31)]
    assert _months("2015-02-20", 2, AS_CODED)[0] == (dt.date(2015, 2, 1), 20)
    assert _months("2015-02-10", 1) == [(dt.date(2015, 1, 1), 31)]


def test_lag_column_matches_the_month_list(spark):
    from pyspark.sql import functions as F

    cal = business_calendar("2015-10-20", 12)
    days = spark.createDataFrame([(dt.date(2014, 9, 1) + dt.timedelta(days=i),) for i in range(420)], "d date")
    got = {
        r["d"].replace(day=1): r["lag"]
        for r in days.select("d", cal.lag_of(F.trunc("d", "month")).alias("lag")).collect()
    }
    want = {m.month: m.lag for m in cal.months}
    for month, lag in got.items():
        assert lag == want.get(month), month
