"""Running the four models for a run date: full runs, resumed runs and backfills.

Models hand results to each other only through the dated report store: the
fraud model writes order verdicts and fraud rates, and access, credit and
warning read that date's saved reports.  Each model is therefore a separate
Spark job with a short lineage, a failed model can be rerun alone, and a run
that stops part way can resume from the last complete report.

Model numbers: 1 fraud, 2 access, 3 credit, 4 warning; 5 means all four.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lendwise.operators.access import access_info
from lendwise.operators.credit import credit
from lendwise.operators.fraud import faked_rate, score_orders, shops_missing_location
from lendwise.operators.warning import loan_warning
from lendwise.plans.store import ReportStore, write_delimited
from lendwise.policy import DOCUMENTED, Policy
from lendwise.schemas import FAKED_INFO, names
from lendwise.session import brief_shuffles
from lendwise.sources.orders import accepted_orders, rejected_orders

MODEL_REPORTS = {
    1: ("faked_info", "faked_rate"),
    2: ("access_info",),
    3: ("credit",),
    4: ("loan_warning",),
}
MODEL_NEEDS = {1: (), 2: (1,), 3: (1, 2), 4: (1,)}
ALL_MODELS = (1, 2, 3, 4)
#: Run dates worked on at once; Spark shares its executors between their jobs.
PARALLEL_DATES = 4


def expand_models(model: int) -> tuple[int, ...]:
    if model == 5:
        return ALL_MODELS
    if model not in MODEL_REPORTS:
        raise ValueError(f"unknown model {model}")
    return (model,)


def _date(as_of) -> dt.date:
    return dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of


@dataclass
class RiskRunner:
    """Runs models for run dates over one order history and one location table.

    ``typed`` is the table written from ``sources.orders.typed_export``, ``locations``
    the usable shop coordinates; ``store`` keeps the reports.  Rejected order rows and
    shops without a location are written next to the reports under ``quarantine/``.
    ``scored`` may supply the scored orders of a run date if they are kept elsewhere (None if not).
    """

    spark: SparkSession
    typed: DataFrame
    locations: DataFrame
    store: ReportStore
    policy: Policy = DOCUMENTED
    scored: Callable[[dt.date], DataFrame | None] = lambda as_of: None

    def orders(self) -> DataFrame:
        return accepted_orders(self.typed)

    def _side_path(self, as_of, name: str) -> str:
        d = _date(as_of)
        return f"{self.store.root}/quarantine/{d:%Y%m}/{d:%d}/{name}"

    def run_fraud(self, as_of) -> None:
        orders = self.orders()
        verdicts = self.scored(_date(as_of))
        if verdicts is None:
            verdicts = score_orders(orders, self.locations, as_of, self.policy)
        self.store.write(verdicts.select(*names(FAKED_INFO)), as_of, "faked_info")
        saved = self.store.read(as_of, "faked_info")
        self.store.write(faked_rate(saved, as_of, self.policy), as_of, "faked_rate")
        rejected_orders(self.typed).write.mode("overwrite").parquet(self._side_path(as_of, "order_rejects"))
        write_delimited(shops_missing_location(orders, self.locations, as_of, self.policy), self._side_path(as_of, "no_location"))

    def run_access(self, as_of) -> None:
        verdicts = self.store.read(as_of, "faked_info")
        rates = self.store.read(as_of, "faked_rate")
        self.store.write(access_info(self.orders(), verdicts, rates, as_of, self.policy), as_of, "access_info")

    def run_credit(self, as_of) -> None:
        verdicts = self.store.read(as_of, "faked_info")
        rates = self.store.read(as_of, "faked_rate")
        access = self.store.read(as_of, "access_info")
        self.store.write(credit(self.orders(), verdicts, rates, access, as_of, self.policy), as_of, "credit")

    def run_warning(self, as_of) -> None:
        verdicts = self.store.read(as_of, "faked_info")
        self.store.write(loan_warning(self.orders(), verdicts, as_of, self.policy), as_of, "loan_warning")

    def run_model(self, as_of, model: int) -> None:
        {1: self.run_fraud, 2: self.run_access, 3: self.run_credit, 4: self.run_warning}[model](as_of)

    def model_complete(self, as_of, model: int) -> bool:
        return all(self.store.is_complete(as_of, r) for r in MODEL_REPORTS[model])

    def counts(self, as_of, models) -> list[tuple[str, dt.date, int]]:
        return [(r, _date(as_of), self.store.row_count(as_of, r)) for m in models for r in MODEL_REPORTS[m]]

    def run(self, as_of, models=ALL_MODELS) -> list[tuple[str, dt.date, int]]:
        """Run ``models`` in order for ``as_of``; any error stops the run and is raised."""
        for m in models:
            self.run_model(as_of, m)
        return self.counts(as_of, models)

    def resume(self, as_of) -> list[tuple[str, dt.date, int]]:
        """Finish a stopped run: skip leading models whose reports are complete, rerun the rest."""
        rerun = False
        for m in ALL_MODELS:
            if rerun or not self.model_complete(as_of, m):
                rerun = True
                self.run_model(as_of, m)
        return self.counts(as_of, ALL_MODELS)

    def backfill(self, requests: list[tuple[dt.date, int]]) -> list[tuple[dt.date, str, int]]:
        """Run each distinct (as_of, model) once; missing upstream reports of a date are produced first.

        Run dates don't depend on each other, so a few of them run at the same time.
        """
        wanted: dict[dt.date, set[int]] = {}
        for as_of, model in requests:
            wanted.setdefault(_date(as_of), set()).update(expand_models(int(model)))
        with brief_shuffles(self.spark), ThreadPoolExecutor(PARALLEL_DATES) as pool:
            written = pool.map(self._run_wanted, sorted(wanted), [wanted[d] for d in sorted(wanted)])
            return [row for rows in written for row in rows]

    def _run_wanted(self, as_of: dt.date, models: set[int]) -> list[tuple[dt.date, str, int]]:
        done: set[int] = set()

        def ensure(m: int) -> None:
            if m in done:
                return
            for need in MODEL_NEEDS[m]:
                if need in models or not self.model_complete(as_of, need):
                    ensure(need)
            self.run_model(as_of, m)
            done.add(m)

        for m in sorted(models):
            ensure(m)
        return [(as_of, r, self.store.row_count(as_of, r)) for m in sorted(done) for r in MODEL_REPORTS[m]]
