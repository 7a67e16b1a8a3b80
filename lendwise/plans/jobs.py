"""Ready-to-run jobs: each takes a SparkSession and the folder holding the Parquet tables.

A job reads the tables it needs (``<tables_dir>/<name>.parquet``), composes the
library's operators and returns the result as a lazy DataFrame.  Jobs that
write reports put them in a fresh folder under the session's shared
checkpoint folder and return what was written, read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.calendar import business_months_frame
from lendwise.operators import access as access_ops
from lendwise.operators import approx as approx_ops
from lendwise.operators import backtest as backtest_ops
from lendwise.operators import collapse as collapse_ops
from lendwise.operators import competition as competition_ops
from lendwise.operators import credit as credit_ops
from lendwise.operators import customer_groups as group_ops
from lendwise.operators import forecast as forecast_ops
from lendwise.operators import fraud as fraud_ops
from lendwise.operators import graph as graph_ops
from lendwise.operators import order_time as order_time_ops
from lendwise.operators import prepare as prepare_ops
from lendwise.operators import release as release_ops
from lendwise.operators import reopened as reopened_ops
from lendwise.operators import reports as report_ops
from lendwise.operators import review as review_ops
from lendwise.operators import shop_points as point_ops
from lendwise.operators import stress as stress_ops
from lendwise.operators import suspicion as suspicion_ops
from lendwise.plans import sinks as sink_ops
from lendwise.plans import store as store_ops
from lendwise.plans.risk_run import RiskRunner
from lendwise.plans.shared_tables import input_version, written_once
from lendwise.plans.store import ReportStore
from lendwise.plans.turnover import TurnoverState, turnover_changes
from lendwise.schemas import CREDIT, ORDER_COLUMNS, ddl
from lendwise.policy import AS_CODED, DOCUMENTED, Policy
from lendwise.session import new_work_dir
from lendwise.sources import delimited as delimited_src
from lendwise.sources import feed as feed_src
from lendwise.sources import orders as order_src
from lendwise.sources.locations import load_shop_locations, located_shops

RUN_DATE = dt.date(2015, 10, 20)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_src.read_food_orders(spark, f"{tables_dir.rstrip('/')}/food_orders.parquet")


def orders_version(spark: SparkSession, tables_dir: str) -> tuple:
    return input_version(spark, f"{tables_dir.rstrip('/')}/food_orders.parquet")


def typed_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order export with typed fields, parsed and written once for all jobs of the application."""
    return written_once(
        spark, "typed-orders", orders_version(spark, tables_dir), lambda: order_src.typed_export(raw_orders(spark, tables_dir))
    )


def typed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_src.accepted_orders(typed_export(spark, tables_dir))


def shop_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations of the shops that can be scored."""
    return located_shops(table(spark, tables_dir, "shop_locations"))


def runner(spark: SparkSession, tables_dir: str, name: str, policy: Policy = DOCUMENTED, root: str | None = None) -> RiskRunner:
    store = ReportStore(spark, root or new_work_dir(spark, name))
    return RiskRunner(
        spark,
        typed_export(spark, tables_dir),
        shop_locations(spark, tables_dir),
        store,
        policy,
        # Jobs share the standard run date's scored orders; those of other dates would be kept twice for one use.
        lambda as_of: scored_orders(spark, tables_dir, as_of, policy) if as_of == RUN_DATE else None,
    )


def run_reports(spark: SparkSession, tables_dir: str, as_of, models, name: str, policy: Policy = DOCUMENTED) -> RiskRunner:
    r = runner(spark, tables_dir, name, policy)
    r.run(as_of, models)
    return r


# ---------------------------------------------------------------- sources


def read_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order history; rows that do not parse are left out."""
    return typed_orders(spark, tables_dir)


def order_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows that do not parse, unchanged, with the first failing column."""
    return order_src.rejected_orders(typed_export(spark, tables_dir))


def order_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order column: nulls, blanks, unparsable and distinct values."""
    return order_src.order_quality_profile(raw_orders(spark, tables_dir))


def load_shop_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable shop coordinates (both present and in range)."""
    return load_shop_locations(table(spark, tables_dir, "shop_locations"))


# ---------------------------------------------------------------- fraud model


def fraud_model_run(spark: SparkSession, tables_dir: str, as_of=RUN_DATE, policy: Policy = DOCUMENTED) -> DataFrame:
    """Run the fraud model for ``as_of`` and return the saved order verdicts."""
    return run_reports(spark, tables_dir, as_of, (1,), "fraud", policy).store.read(as_of, "faked_info")


def fraud_model_as_coded(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Order verdicts with the legacy flag combination and February calendar."""
    return fraud_model_run(spark, tables_dir, as_of, AS_CODED)


def faked_rate(spark: SparkSession, tables_dir: str, as_of=RUN_DATE, policy: Policy = DOCUMENTED) -> DataFrame:
    """Run the fraud model for ``as_of`` and return the saved shop fraud rates."""
    return run_reports(spark, tables_dir, as_of, (1,), "fraud", policy).store.read(as_of, "faked_rate")


def shops_missing_location(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Shops with orders in the scoring window but no usable location."""
    return fraud_ops.shops_missing_location(typed_orders(spark, tables_dir), shop_locations(spark, tables_dir), as_of)


def canonical_shop_name(spark: SparkSession, tables_dir: str, as_of=RUN_DATE, n: int = 6) -> DataFrame:
    """Each shop's most frequent name over the last ``n`` business months."""
    return fraud_ops.canonical_shop_name(typed_orders(spark, tables_dir), as_of, n)


def verdicts(spark: SparkSession, tables_dir: str, as_of=RUN_DATE, policy: Policy = DOCUMENTED) -> DataFrame:
    """Order verdicts of the fraud model, from the shared table of scored orders."""
    return scored_orders(spark, tables_dir, as_of, policy).select(*fraud_ops.FAKED_INFO_COLUMNS)


def _indicator(spark: SparkSession, tables_dir: str, n: int, name: str, as_of) -> DataFrame:
    return scored_orders(spark, tables_dir, as_of).select(
        "order_id", "order_date", "shop_id", "custom_id", F.col(f"fqz{n}").alias(name), F.col(f"flag_{n}").alias("flagged")
    )


def fraud_yearly_ratio(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Per scored order: amount / the shop's mean amount over twelve business months (fqz1)."""
    return _indicator(spark, tables_dir, 1, "yearly_ratio", as_of)


def fraud_weekday_ratio(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Per scored order: amount / the shop's mean for the same quarter and weekday (fqz2)."""
    return _indicator(spark, tables_dir, 2, "weekday_ratio", as_of)


def fraud_repeat_buyer(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Per scored order: orders by the same customer at the shop that day (fqz3)."""
    return _indicator(spark, tables_dir, 3, "same_day_orders", as_of)


def fraud_distance(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Per scored order: great-circle km from the shop to the delivery point (fqz4)."""
    return _indicator(spark, tables_dir, 4, "distance_km", as_of)


def fraud_daily_ratio(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Per scored order: amount / the shop's mean that day (fqz5)."""
    return _indicator(spark, tables_dir, 5, "daily_ratio", as_of)


def read_faked_info(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Run the fraud model, then read its saved order verdicts back with their types."""
    return run_reports(spark, tables_dir, as_of, (1,), "read_faked_info").store.read(as_of, "faked_info")


def read_faked_rate(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Run the fraud model, then read its saved shop fraud rates back with their types."""
    return run_reports(spark, tables_dir, as_of, (1,), "read_faked_rate").store.read(as_of, "faked_rate")


def read_access_info(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Run fraud and access, then read the saved access decisions back with their types."""
    return run_reports(spark, tables_dir, as_of, (1, 2), "read_access_info").store.read(as_of, "access_info")


def sale_rate_three_months(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Per shop with clean six-month sales: avg(3) / avg(6) of daily clean sales."""
    rates = access_ops.sale_rates(verdicts(spark, tables_dir, as_of), as_of)
    return rates.select("shop_id", "avg3", "avg6", "sale_rate_in_three_months")


def sale_rate_one_month(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Per shop with clean six-month sales: avg(1) / avg(6) of daily clean sales."""
    rates = access_ops.sale_rates(verdicts(spark, tables_dir, as_of), as_of)
    return rates.select("shop_id", "avg1", "avg6", "sale_rate_in_one_months")


# ---------------------------------------------------------------- access, credit, warning


def access_model_run(spark: SparkSession, tables_dir: str, as_of=RUN_DATE, policy: Policy = DOCUMENTED) -> DataFrame:
    """Run fraud then access for ``as_of``; return the saved access report."""
    return run_reports(spark, tables_dir, as_of, (1, 2), "access", policy).store.read(as_of, "access_info")


def access_model_as_coded(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Access decisions built on the legacy verdicts and calendar."""
    return access_model_run(spark, tables_dir, as_of, AS_CODED)


def credit_model_as_coded(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Credit lines with the legacy growth formula, day counts, verdicts and calendar."""
    return credit_model_run(spark, tables_dir, as_of, AS_CODED)


def credit_model_run(spark: SparkSession, tables_dir: str, as_of=RUN_DATE, policy: Policy = DOCUMENTED) -> DataFrame:
    """Run fraud, access and credit for ``as_of``; return the saved credit report."""
    return run_reports(spark, tables_dir, as_of, (1, 2, 3), "credit", policy).store.read(as_of, "credit")


def warning_model_run(spark: SparkSession, tables_dir: str, as_of=RUN_DATE, policy: Policy = DOCUMENTED) -> DataFrame:
    """Run fraud and warning for ``as_of``; return the saved warning report."""
    return run_reports(spark, tables_dir, as_of, (1, 4), "warning", policy).store.read(as_of, "loan_warning")


def warning_as_coded(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Warning report with the legacy omission of shops without clean L(3) sales."""
    return warning_model_run(spark, tables_dir, as_of, DOCUMENTED.with_(drop_unsold_warnings=True))


def shop_duration(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Consecutive business months each shop has traded up to ``as_of``."""
    return access_ops.shop_duration_report(typed_orders(spark, tables_dir), as_of)


def day_average_net_sales(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Average daily clean sales over the last 1, 3, 6 and 12 business months."""
    return access_ops.day_average_net_sales(verdicts(spark, tables_dir, as_of), as_of)


def monthly_sales(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Gross turnover per shop and calendar month."""
    return credit_ops.monthly_sales(typed_orders(spark, tables_dir), as_of)


def monthly_faked_sales(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Faked turnover per shop and month."""
    return credit_ops.monthly_faked_sales(verdicts(spark, tables_dir, as_of))


def monthly_net_sales(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Gross minus faked turnover per shop and month."""
    return credit_ops.monthly_net_sales(typed_orders(spark, tables_dir), verdicts(spark, tables_dir, as_of), as_of)


def monthly_daily_net_sales(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Net sales per day in each of the six newest business months."""
    return credit_ops.monthly_daily_net_sales(typed_orders(spark, tables_dir), verdicts(spark, tables_dir, as_of), as_of)


def yearly_day_average_sales(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Average daily gross sales over the last twelve business months."""
    return credit_ops.yearly_day_average_sales(typed_orders(spark, tables_dir), as_of)


def month_over_month(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Month-over-month ratios of daily net sales, lags 1 to 5."""
    return credit_ops.month_over_month(typed_orders(spark, tables_dir), verdicts(spark, tables_dir, as_of), as_of)


def weighted_growth(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Weighted sales growth G per shop."""
    return credit_ops.weighted_growth(typed_orders(spark, tables_dir), verdicts(spark, tables_dir, as_of), as_of)


def loan_multiplier(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Beta per shop from growth and the access report's daily sales."""
    r = run_reports(spark, tables_dir, as_of, (1, 2), "beta")
    saved = r.store.read(as_of, "faked_info")
    growth = credit_ops.weighted_growth(r.orders(), saved, as_of)
    return credit_ops.loan_multiplier(growth, r.store.read(as_of, "access_info"))


def business_months(spark: SparkSession, tables_dir: str, n: int = 12) -> DataFrame:
    """Business calendar (as_of, month_lag, month, days) for every requested run date."""
    return business_months_frame(table(spark, tables_dir, "run_requests"), n)


def recent_orders(spark: SparkSession, tables_dir: str, as_of=RUN_DATE, n: int = 6) -> DataFrame:
    """Orders of the last ``n`` business months with their month lag."""
    return fraud_ops.recent_orders(typed_orders(spark, tables_dir), as_of, n)


def split_by_verdict(spark: SparkSession, tables_dir: str, as_of=RUN_DATE, faked: bool = False) -> DataFrame:
    """The clean (or faked) order verdicts of a fraud run."""
    return fraud_ops.split_by_verdict(fraud_model_run(spark, tables_dir, as_of), faked)


def order_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar attributes of every typed order."""
    return prepare_ops.order_calendar(typed_orders(spark, tables_dir))


def order_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric delivery point of every typed order."""
    return prepare_ops.order_coordinates(typed_orders(spark, tables_dir))


def select_where(
    spark: SparkSession,
    tables_dir: str,
    exprs=("order_id", "shop_id", "order_date", "cast(order_money * 100 as bigint) as cents"),
    where: str | None = "order_money > 100 and city_id = '3'",
) -> DataFrame:
    """Project expressions from the typed orders with an optional SQL filter."""
    return prepare_ops.select_where(typed_orders(spark, tables_dir), list(exprs) if exprs else None, where)


def order_limit(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` largest orders by amount."""
    return report_ops.order_limit(typed_orders(spark, tables_dir), k)


def remap_order_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed orders with the remapped date ranges moved to their target months."""
    return prepare_ops.remap_order_months(typed_orders(spark, tables_dir), table(spark, tables_dir, "month_remaps"))


def distinct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed orders without exact repeats."""
    return prepare_ops.distinct_orders(typed_orders(spark, tables_dir))


def duplicate_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids exported more than once, plain repeats vs amended orders."""
    return prepare_ops.duplicate_order_ids(raw_orders(spark, tables_dir))


def replay_remapped_fraud_run(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Fraud model over the order history with old months replayed as recent ones."""
    remapped = prepare_ops.remap_order_months(typed_orders(spark, tables_dir), table(spark, tables_dir, "month_remaps"))
    return fraud_ops.faked_info(remapped.drop("remap_id"), shop_locations(spark, tables_dir), as_of)


# ---------------------------------------------------------------- model runs and storage


def _count_rows(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def full_risk_run(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Run all four models for ``as_of`` and return the row count of each written report."""
    counts = runner(spark, tables_dir, "full").run(as_of)
    return _count_rows(spark, counts, "report string, as_of date, row_count bigint")


def backfill_risk_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every requested (run date, model) once and return the reports written with their row counts.

    The request table is a small control table; its distinct (as_of, model)
    pairs are read to schedule the runs.
    """
    requests = [
        (row.as_of, row.model)
        for row in table(spark, tables_dir, "run_requests").select("as_of", "model").distinct().collect()
    ]
    out = runner(spark, tables_dir, "backfill").backfill(requests)
    return _count_rows(spark, out, "as_of date, report string, row_count bigint")


def write_dated_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full runs for 2015-09-20 and 2015-10-20, then 2015-10-20 again; list what the store holds."""
    r = runner(spark, tables_dir, "dated")
    for as_of in (dt.date(2015, 9, 20), RUN_DATE, RUN_DATE):
        r.run(as_of)
    rows = [(as_of, report, r.store.row_count(as_of, report)) for as_of, report in r.store.stored()]
    return _count_rows(spark, rows, "as_of date, report string, row_count bigint")


def read_saved_reports(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Run fraud and access for ``as_of``, then read the saved fraud rates back with their types."""
    r = run_reports(spark, tables_dir, as_of, (1, 2), "saved")
    r.store.read(as_of, "faked_info")
    r.store.read(as_of, "access_info")
    return r.store.read(as_of, "faked_rate")


def write_delimited(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Write the credit report as tab-separated text (replace mode) and read it back typed."""
    r = run_reports(spark, tables_dir, as_of, (1, 2, 3), "delimited")
    target = r.store.root + "/export/credit"
    store_ops.write_delimited(r.store.read(as_of, "credit"), target, mode="replace")
    return store_ops.read_typed_delimited(spark, target, CREDIT)


def write_orders_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed orders partitioned by month and read the table back."""
    target = new_work_dir(spark, "orders_by_month")
    sink_ops.write_orders_by_month(typed_orders(spark, tables_dir), target)
    return sink_ops.read_orders_by_month(spark, target)


# ---------------------------------------------------------------- reports


def _three_reports(spark: SparkSession, tables_dir: str, as_of, name: str) -> RiskRunner:
    r = runner(spark, tables_dir, name)
    r.run(as_of)
    return r


def shop_risk_profile(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """One line per scored shop with fraud rate, access, credit line and warning."""
    r = _three_reports(spark, tables_dir, as_of, "profile")
    s = r.store
    return report_ops.shop_risk_profile(
        s.read(as_of, "faked_rate"), s.read(as_of, "access_info"), s.read(as_of, "credit"), s.read(as_of, "loan_warning")
    )


def admitted_watchlist(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Admitted shops that are also warned, with their credit lines."""
    s = _three_reports(spark, tables_dir, as_of, "watchlist").store
    return report_ops.admitted_watchlist(s.read(as_of, "access_info"), s.read(as_of, "loan_warning"), s.read(as_of, "credit"))


def access_failure_reasons(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Which access conditions each shop meets."""
    return access_ops.access_failure_reasons(access_model_run(spark, tables_dir, as_of))


def credit_portfolio_summary(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Credit lines rolled up by access and multiplier."""
    return report_ops.credit_portfolio_summary(credit_model_run(spark, tables_dir, as_of))


def top_credit_lines(spark: SparkSession, tables_dir: str, as_of=RUN_DATE, k: int = 20) -> DataFrame:
    """The ``k`` largest credit lines."""
    return report_ops.top_credit_lines(credit_model_run(spark, tables_dir, as_of), k)


def credit_line_changes(spark: SparkSession, tables_dir: str, old_as_of=dt.date(2015, 9, 20), new_as_of=RUN_DATE) -> DataFrame:
    """Credit changes per shop between two run dates."""
    r = runner(spark, tables_dir, "changes")
    r.run(old_as_of, (1, 2, 3))
    r.run(new_as_of, (1, 2, 3))
    return report_ops.credit_line_changes(r.store.read(old_as_of, "credit"), r.store.read(new_as_of, "credit"))


def scored_orders(spark: SparkSession, tables_dir: str, as_of=RUN_DATE, policy: Policy = DOCUMENTED) -> DataFrame:
    """Scored orders with their five flags and city, scored and written once for all jobs of the application."""
    locations = input_version(spark, f"{tables_dir.rstrip('/')}/shop_locations.parquet")
    return written_once(
        spark,
        "scored-orders",
        (orders_version(spark, tables_dir), locations, str(as_of), policy),
        lambda: fraud_ops.score_orders(
            typed_orders(spark, tables_dir), shop_locations(spark, tables_dir), as_of, policy, ("city_id",)
        ),
    )


def fraud_indicator_summary(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Per shop: orders flagged by each rule and faked orders."""
    return report_ops.fraud_indicator_summary(scored_orders(spark, tables_dir, as_of))


def mode_reconciliation(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Per shop: documented vs legacy verdict counts and how many differ."""
    return report_ops.mode_reconciliation(scored_orders(spark, tables_dir, as_of))


def city_month_fraud_rollup(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Faked and total turnover by city and month with subtotals."""
    return report_ops.city_month_fraud_rollup(scored_orders(spark, tables_dir, as_of))


def monthly_net_sales_wide(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Net sales of the twelve newest business months side by side."""
    return report_ops.monthly_net_sales_wide(typed_orders(spark, tables_dir), verdicts(spark, tables_dir, as_of), as_of)


def shop_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of each shop's usual name."""
    return report_ops.shop_name_history(typed_orders(spark, tables_dir))


def collusion_groups(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Shops linked through repeat buyers into possible fraud rings."""
    edges = fraud_ops.repeat_buyer_edges(typed_orders(spark, tables_dir), shop_locations(spark, tables_dir), as_of)
    return graph_ops.collusion_groups(edges)


def sample_orders_for_review(spark: SparkSession, tables_dir: str, as_of=RUN_DATE, k: int = 20, seed: int = 7) -> DataFrame:
    """A seeded random sample of up to ``k`` flagged orders per shop."""
    faked = fraud_ops.split_by_verdict(verdicts(spark, tables_dir, as_of), True)
    return review_ops.sample_orders_for_review(faked, k, seed)


def latest_review_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest analyst verdict per reviewed order."""
    return review_ops.latest_review_verdicts(table(spark, tables_dir, "order_reviews"))


def fraud_rule_agreement(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Agreement of each fraud rule with the analysts' verdicts."""
    return review_ops.fraud_rule_agreement(scored_orders(spark, tables_dir, as_of), latest_review_verdicts(spark, tables_dir))


def fraud_threshold_sweep(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Flag counts and precision of the ratio rules under other thresholds."""
    return review_ops.fraud_threshold_sweep(scored_orders(spark, tables_dir, as_of), latest_review_verdicts(spark, tables_dir))


def learned_fraud_scores(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Fraud score in [0, 1] for every scored order, learned from analysts' verdicts.

    The scores are saved together with their quality on held-out orders (``quality`` beside ``scores``).
    """
    scores, held_out = review_ops.learned_fraud_scores(scored_orders(spark, tables_dir, as_of), latest_review_verdicts(spark, tables_dir))
    folder = new_work_dir(spark, "learned-scores")
    scores.write.parquet(f"{folder}/scores")
    review_ops.held_out_quality(held_out.persist()).write.parquet(f"{folder}/quality")
    held_out.unpersist()
    return spark.read.parquet(f"{folder}/scores")


def learned_review_priority(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Shops ranked by expected faked orders under the learned score."""
    return review_ops.learned_review_priority(learned_fraud_scores(spark, tables_dir, as_of))


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per shop and month."""
    return approx_ops.approx_distinct_customers(typed_orders(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate amount quantiles per shop."""
    return approx_ops.approx_amount_quantiles(typed_orders(spark, tables_dir))


def approx_heavy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with a large share of a shop's orders."""
    return approx_ops.approx_heavy_customers(typed_orders(spark, tables_dir))


# ---------------------------------------------------------------- what followed past runs


def _requested_dates(spark: SparkSession, tables_dir: str, model: int) -> list[dt.date]:
    """Run dates at which ``model`` was requested, alone or with all others (a small control table)."""
    requests = table(spark, tables_dir, "run_requests").where(F.col("model").isin(model, 5) & F.col("as_of").isNotNull())
    return sorted(row.as_of for row in requests.select("as_of").distinct().collect())


def credit_line_backtest(spark: SparkSession, tables_dir: str, known_at=RUN_DATE) -> DataFrame:
    """Credit lines of the requested run dates against the shops' later net sales."""
    later = {d: backtest_ops.later_months(d, known_at) for d in _requested_dates(spark, tables_dir, 3)}
    later = {d: months for d, months in later.items() if months}
    r = runner(spark, tables_dir, "credit-backtest")
    r.backfill([(d, 3) for d in later])
    empty = spark.createDataFrame([], f"as_of date, {ddl(CREDIT)}, month date, days int")
    lines = [backtest_ops.with_months(r.store.read(d, "credit"), d, months) for d, months in later.items()]
    return backtest_ops.credit_line_backtest(reduce(DataFrame.unionByName, lines, empty), monthly_net_sales(spark, tables_dir, known_at))


def warning_backtest(spark: SparkSession, tables_dir: str, known_at=RUN_DATE) -> DataFrame:
    """Warnings of the requested run dates against the shops' clean sales in the next month."""
    following = {d: backtest_ops.next_month(d, known_at) for d in _requested_dates(spark, tables_dir, 4)}
    following = {d: month for d, month in following.items() if month}
    r = runner(spark, tables_dir, "warning-backtest")
    r.backfill([(d, 4) for d in following])
    warnings = spark.createDataFrame([], "as_of date, shop_id string, is_warning boolean, avg6 double, month date, days int")
    for d, month in following.items():
        level = access_ops.day_average_metrics(r.store.read(d, "faked_info"), d).select("shop_id", "avg6")
        report = r.store.read(d, "loan_warning").select("shop_id", "is_warning").join(level, "shop_id")
        warnings = warnings.unionByName(backtest_ops.with_months(report, d, [month]))
    return backtest_ops.warning_backtest(warnings, verdicts(spark, tables_dir, known_at))


def shop_month_fraud_trend(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Faked share of turnover per shop and business month, and its change."""
    return report_ops.shop_month_fraud_trend(verdicts(spark, tables_dir, as_of), as_of)


def estimate_shop_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates proposed for every shop from its delivery points."""
    return point_ops.estimate_shop_locations(order_coordinates(spark, tables_dir), load_shop_locations_job(spark, tables_dir))


def nightly_risk_refresh(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Merge the landed feed into the history, run all models before and after, and compare each shop's standing."""
    feed_src.write_order_feed(feed_lines(spark, tables_dir), new_work_dir(spark, "nightly-feed"))
    merged = order_src.as_typed_export(upsert_feed_orders(spark, tables_dir))
    before = runner(spark, tables_dir, "nightly-before")
    after = RiskRunner(spark, merged, before.locations, ReportStore(spark, new_work_dir(spark, "nightly-after")))
    standings = []
    for name, r in (("old", before), ("new", after)):
        r.run(as_of)
        standings.append(report_ops.standing(*(r.store.read(as_of, s) for s in ("access_info", "credit", "loan_warning")), name))
    return report_ops.standing_changes(*standings)


def order_time_fraud_run(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """The fraud indicators of every scored order by what was known when it was placed."""
    return order_time_ops.order_time_scores(verdicts(spark, tables_dir, as_of))


def delivery_area_competition(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Each shop's rivals within a delivery's reach and its share of their sales."""
    return competition_ops.delivery_area_competition(
        yearly_day_average_sales(spark, tables_dir, as_of), load_shop_locations_job(spark, tables_dir)
    )


def sales_collapse_dates(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """The day on which each collapsed shop's clean sales broke down."""
    return collapse_ops.sales_collapse_dates(verdicts(spark, tables_dir, as_of), as_of)


def suspicion_spread(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """How suspicious each shop and customer is, given those they deal with."""
    return suspicion_ops.suspicion_spread(verdicts(spark, tables_dir, as_of))


def reopened_shops(spark: SparkSession, tables_dir: str, min_overlap=reopened_ops.MIN_OVERLAP) -> DataFrame:
    """Closed shops whose customers came back to a shop that opened later."""
    return reopened_ops.reopened_shops(typed_orders(spark, tables_dir), min_overlap)


def customer_groups(spark: SparkSession, tables_dir: str, min_shops: int = group_ops.MIN_SHOPS) -> DataFrame:
    """Groups of customers who turn up together at several shops."""
    return group_ops.customer_groups(typed_orders(spark, tables_dir), min_shops)


def sales_shock_stress_test(spark: SparkSession, tables_dir: str, as_of=RUN_DATE, factors=stress_ops.FACTORS) -> DataFrame:
    """Access, credit line and warning of each shop if its sales of the last three business months had been lower."""
    judged = verdicts(spark, tables_dir, as_of)
    rates = fraud_ops.faked_rate(judged, as_of)
    return stress_ops.sales_shock_stress_test(typed_orders(spark, tables_dir), judged, rates, as_of, factors)


def forecast_credit_lines(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Credit lines sized by forecast sales, saved together with the forecast's errors on held-out days (``quality``)."""
    orders = typed_orders(spark, tables_dir)
    lines = forecast_ops.forecast_credit_lines(orders, credit_model_run(spark, tables_dir, as_of), as_of)
    folder = new_work_dir(spark, "forecast-lines")
    lines.write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    before = forecast_ops.HELD_OUT[0] - dt.timedelta(days=1)
    forecast_ops.held_out_errors(lines, credit_ops.yearly_day_average_sales(orders, before)).write.parquet(f"{folder}/quality")
    return lines


def orders_without_personal_data(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """The order history for outsiders, written and read back; without a ``secret``, one is drawn and forgotten."""
    released = release_ops.without_personal_data(typed_orders(spark, tables_dir), shop_locations(spark, tables_dir), secret or token_hex(32))
    folder = new_work_dir(spark, "released-orders")
    released.write.parquet(folder)
    return spark.read.parquet(folder)


def refresh_monthly_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the monthly turnover, bring it up to date with the landed feed, and show what changed."""
    state = TurnoverState(spark, new_work_dir(spark, "turnover"))
    state.start(typed_orders(spark, tables_dir))
    before = state.monthly()
    state.apply(feed_src.ingest_with_arrival(feed_lines(spark, tables_dir)))
    return turnover_changes(before, state.monthly())


# ---------------------------------------------------------------- feed (batch)


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "feed_lines")


def read_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines with 13 fields, named as order columns and trimmed."""
    return delimited_src.read_delimited(feed_lines(spark, tables_dir), ORDER_COLUMNS, "\t", keep=("source_file", "line_no"))


def ingest_order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write accepted feed lines as typed orders and rejected ones with reasons; returns the orders read back."""
    target = new_work_dir(spark, "feed_orders")
    feed_src.write_order_feed(feed_lines(spark, tables_dir), target)
    return spark.read.parquet(target).where("outcome = 'order'").select("source_file", "line_no", *ORDER_COLUMNS)


def feed_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected feed lines with the first failing check."""
    return feed_src.feed_line_rejects(feed_lines(spark, tables_dir))


def feed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed feed file: lines, accepted, rejected, redelivered and arrival span."""
    return feed_src.feed_file_audit(feed_lines(spark, tables_dir))


def late_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed orders that landed more than a day after they were placed."""
    return feed_src.late_feed_lines(feed_lines(spark, tables_dir))


def upsert_feed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order history with accepted feed orders merged in by order_id, written and read back."""
    merged = feed_src.upsert_feed_orders(
        typed_orders(spark, tables_dir), feed_src.ingest_with_arrival(feed_lines(spark, tables_dir))
    )
    target = new_work_dir(spark, "merged_orders")
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
