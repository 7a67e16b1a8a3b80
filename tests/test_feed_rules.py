"""Field counts, arrival delays and the written tables of the order feed, on lines made up for the test."""

from __future__ import annotations

import datetime as dt

from lendwise.sources import feed
from lendwise.sources.delimited import read_delimited
from lendwise.sources.feed import late_feed_lines, write_order_feed
from lendwise.streaming.feed_stream import FeedStream, first_landed

GOOD = "2015/10/31\t20151031000000001\t7\t小馆\t1\t王\t2\t16.5\t0\t2015/10/31 20:00\t\t\t[30.1,120.1]"


def _lines(spark, *lines, arrived=dt.datetime(2015, 11, 1, 19, 30)):
    rows = [("f", i, arrived, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no long, arrived_at timestamp_ntz, line string")


def test_only_empty_trailing_fields_are_dropped(spark):
    lines = _lines(spark, "a\tb", "a\tb\t\t", "a\tb\t\r", "a\tb\r", "a\t")
    kept = read_delimited(lines, ["x", "y"], keep=("line_no",)).collect()
    assert [tuple(r) for r in kept] == [(0, "a", "b"), (1, "a", "b"), (3, "a", "b")]


def test_every_line_is_written_once_as_order_or_reject(spark, tmp_path):
    write_order_feed(_lines(spark, GOOD, GOOD + "\t\r", "", GOOD.replace("16.5", "12,5")), str(tmp_path / "feed"))
    written = spark.read.parquet(str(tmp_path / "feed")).orderBy("line_no").collect()
    assert [(r.outcome, r.reason) for r in written] == [
        ("order", None), ("reject", "field_count"), ("reject", "field_count"), ("reject", "order_money"),
    ]
    assert written[0].line is None and written[1].line == GOOD + "\t\r"


def test_delay_ignores_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 23.5 hours by the clock on the wall, while New York sets its clocks back.
        assert late_feed_lines(_lines(spark, GOOD)).count() == 0
        late = late_feed_lines(_lines(spark, GOOD, arrived=dt.datetime(2015, 11, 2, 8, 30))).first()
        assert late.delay_hours == 36.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_stream_parses_each_batch_once(spark, tmp_path, monkeypatch):
    parsed = []
    parse = feed.type_order_fields
    monkeypatch.setattr(feed, "type_order_fields", lambda *args, **kwargs: parsed.append(1) or parse(*args, **kwargs))
    _lines(spark, GOOD, "short").write.parquet(str(tmp_path / "landing"))
    stream = FeedStream(spark, str(tmp_path / "out"))
    stream.run_available(str(tmp_path / "landing"))
    assert (stream.read_orders().count(), stream.read_rejects().count(), len(parsed)) == (1, 1, 1)


def test_first_landed_copies_move_once(spark):
    rows = [("b", 1, 2, "x"), ("a", 9, 1, "x"), ("a", 9, 1, "x"), ("a", 3, 5, "y"), ("a", 2, 5, "y"), (None, 1, 1, "z"), ("a", 1, 2, "z")]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, arrived_at int, line string")
    kept = first_landed(lines)
    assert kept._jdf.queryExecution().executedPlan().toString().count("hashpartitioning") == 1
    assert sorted((r.source_file, r.line_no) for r in kept.collect()) == [("a", 2), ("a", 9), ("a", 9)]
