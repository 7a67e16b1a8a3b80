"""Delimited reports: round trips, the dated store's completeness marker, resumed runs."""

from __future__ import annotations

import datetime as dt
import decimal
from pathlib import Path

import pytest

from lendwise.plans import jobs
from lendwise.plans.risk_run import RiskRunner
from lendwise.plans.store import ReportStore, read_typed_delimited, write_delimited
from lendwise.schemas import FAKED_INFO

AS_OF = dt.date(2015, 10, 20)


def test_report_round_trip_keeps_types_and_empty_text(spark, tmp_path):
    # Made-up verdict rows: an empty customer id, a non-ASCII shop name, NULL ratios.
    rows = [
        ("o1", dt.date(2015, 10, 1), "s1", "Shop", "", dt.datetime(2015, 10, 1, 9, 5), decimal.Decimal("10.50"),
         1.25, None, 3, 0.05, 2.0, True),
        ("o2", dt.date(2015, 9, 30), "s2", "店铺", "c9", dt.datetime(2015, 9, 30, 23, 59, 59), decimal.Decimal("0.00"),
         None, 0.1, 1, 7.5, None, False),
    ]
    ddl = ", ".join(f"{n} {t}" for n, t in FAKED_INFO)
    df = spark.createDataFrame(rows, ddl)
    path = str(tmp_path / "faked_info")
    write_delimited(df, path)
    back = read_typed_delimited(spark, path, FAKED_INFO)
    assert sorted(back.collect()) == sorted(df.collect())


def test_error_mode_leaves_existing_output(spark, tmp_path):
    df = spark.createDataFrame([("a",)], "x string")
    path = str(tmp_path / "out")
    write_delimited(df, path)
    with pytest.raises(Exception):
        write_delimited(spark.createDataFrame([("b",)], "x string"), path, mode="error")
    assert [r.value for r in spark.read.text(path).collect()] == ["a"]


def test_single_file_output(spark, tmp_path):
    df = spark.range(50).repartition(5).selectExpr("cast(id as string) AS x")
    path = tmp_path / "one"
    write_delimited(df, str(path), single_file=True)
    assert len(list(path.glob("part-*"))) == 1


def _runner(spark, tables, root: Path) -> RiskRunner:
    return jobs.runner(spark, tables, "test", root=str(root))


def test_resume_redoes_an_incomplete_report(spark, small_tables, tmp_path):
    runner = _runner(spark, small_tables, tmp_path / "store")
    runner.run(AS_OF, (1,))
    store = runner.store
    assert store.is_complete(AS_OF, "faked_info") and store.is_complete(AS_OF, "faked_rate")
    # A made-up write that stopped part way: a file but no _SUCCESS marker.
    partial = Path(store.path(AS_OF, "access_info"))
    partial.mkdir(parents=True)
    (partial / "part-00000").write_text("half a line")
    assert not store.is_complete(AS_OF, "access_info")

    counts = runner.resume(AS_OF)
    assert [name for name, _, _ in counts] == ["faked_info", "faked_rate", "access_info", "credit", "loan_warning"]
    for report in ("access_info", "credit", "loan_warning"):
        assert store.is_complete(AS_OF, report)
    fresh = _runner(spark, small_tables, tmp_path / "fresh")
    assert counts == fresh.run(AS_OF)


def test_other_dates_are_untouched(spark, small_tables, tmp_path):
    runner = _runner(spark, small_tables, tmp_path / "store")
    runner.run(AS_OF, (1,))
    before = sorted(runner.store.read(AS_OF, "faked_rate").collect())
    runner.run(dt.date(2015, 9, 20), (1,))
    assert sorted(runner.store.read(AS_OF, "faked_rate").collect()) == before
    assert {(d, r) for d, r in runner.store.stored()} >= {(AS_OF, "faked_info"), (dt.date(2015, 9, 20), "faked_rate")}


def test_reading_a_missing_report_fails(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path / "empty"))
    with pytest.raises(FileNotFoundError):
        store.read(AS_OF, "credit")


def test_order_verdicts_are_stored_compressed(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    made_up = ["'o1'" if n == "order_id" else f"cast(null as {t})" for n, t in FAKED_INFO]
    store.write(spark.range(1).selectExpr(*[f"{value} as {n}" for value, (n, _) in zip(made_up, FAKED_INFO)]), AS_OF, "faked_info")
    assert list(Path(store.path(AS_OF, "faked_info")).glob("part-*.gz"))
    assert store.row_count(AS_OF, "faked_info") == 1


def test_scored_orders_of_other_run_dates_are_not_kept_beside_their_report(spark, small_tables):
    assert jobs.runner(spark, small_tables, "once").scored(dt.date(2015, 9, 20)) is None
