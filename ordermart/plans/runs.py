"""End-to-end runs: load, transform, validate, publish metrics and write the audit record."""

import logging
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame

from ordermart.dates import DateRange, today, utc_now
from ordermart.errors import (
    InvalidRequestError,
    MissingDaysError,
    OrderMartError,
    QualityGateError,
)
from ordermart.plans import audit, metrics, star
from ordermart.plans.audit import RunProgress, RunStage
from ordermart.plans.staging import load_backfill, load_incremental
from ordermart.quality.gate import enforce_gate
from ordermart.schemas import FACT_ORDERS
from ordermart.sources.lake import Lake
from ordermart.sources.scratch import scratch_scope
from ordermart.sources.table import new_load_id
from ordermart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_JOB = "daily_orders"
STOPPED = "stopped"


@dataclass(frozen=True)
class RunRequest:
    """An incremental run for `run_day`, or a backfill from `backfill_from` through `run_day`."""

    run_day: date
    backfill_from: date | None = None
    job: str = DEFAULT_JOB

    @classmethod
    def from_dates(
        cls, start: date | None = None, end: date | None = None, job: str = DEFAULT_JOB
    ) -> Self:
        """Request a backfill (both dates) or today's incremental run (neither); reject just one."""
        if start is None and end is None:
            return cls(today(), job=job)
        if start is None or end is None:
            raise InvalidRequestError("a backfill needs both a start and an end date")
        days = DateRange(start, end)
        return cls(days.end, days.start, job)

    @property
    def days(self) -> DateRange:
        return DateRange(self.backfill_from or self.run_day, self.run_day)


@dataclass(frozen=True)
class RunResult:
    """The outcome of a run. `run_id` is also the load id of every row the run wrote."""

    run_id: str
    status: str
    rows_processed: int
    failure: OrderMartError | None = None

    def raise_if_failed(self) -> None:
        if self.failure:
            raise self.failure


class WarehouseRun:
    """A single attempt at a pipeline run.

    If the warehouse's latest run had the same request and did not finish, this attempt resumes
    it, skipping completed stages and retrying the interrupted stage without duplicating rows.
    """

    def __init__(self, lake: Lake, warehouse: Warehouse, request: RunRequest):
        self.lake = lake
        self.warehouse = warehouse
        self.request = request

    def execute(self, stop_after: RunStage | None = None) -> RunResult:
        """Run to completion, or stop once the `stop_after` stage is committed.

        A rejected backfill or a quality gate failure ends the run as failed: loaded rows are kept
        and the previous metrics stay published. Any other error is logged as a failed attempt and
        re-raised, leaving the run open for the next attempt to resume.
        """
        self.progress = self._resume_or_begin()
        try:
            with scratch_scope(self.warehouse.spark):
                duplicate_ids = self.store_stages(through=stop_after or RunStage.FACT)
                if stop_after:
                    return RunResult(self.run_id, STOPPED, self.progress.rows_processed)
                self._publish(duplicate_ids)
        except (MissingDaysError, QualityGateError) as failure:
            return self._finish(audit.FAILED, failure)
        except Exception:
            attempt = replace(self.progress, run_id=new_load_id())
            audit.log_run(self.warehouse, attempt, audit.FAILED)
            raise
        return self._finish(audit.SUCCESS)

    @property
    def run_id(self) -> str:
        return self.progress.run_id

    def load_staging(self) -> int:
        """Load the staging table and return the number of rows loaded."""
        if self.request.backfill_from:
            return load_backfill(
                self.lake, self.warehouse, self.request.days, self.run_id
            ).rows
        return load_incremental(self.lake, self.warehouse, self.run_id).rows

    def gate_day(self, fact: DataFrame) -> date:
        """Return the date for which the quality gate expects fact rows."""
        return self.request.run_day

    def store_stages(self, through: RunStage) -> DataFrame | None:
        """Run and commit pending stages. Returns the fact table's duplicate ids, if computed."""

        def should_run(stage: RunStage) -> bool:
            return self.progress.stage < stage <= through

        if should_run(RunStage.STAGING):
            self.reach(RunStage.STAGING, rows_processed=self.load_staging())
        if not (should_run(RunStage.DIMENSIONS) or should_run(RunStage.FACT)):
            return None
        orders = star.validate_staging(self.warehouse, self.run_id)
        duplicate_ids = None
        if should_run(RunStage.DIMENSIONS):
            star.append_dimensions(self.warehouse, orders, self.run_id)
            self.reach(RunStage.DIMENSIONS)
        if should_run(RunStage.FACT):
            duplicate_ids = star.append_fact_and_find_repeats(
                self.warehouse, orders, self.run_id
            )
            self.reach(RunStage.FACT)
        return duplicate_ids

    def reach(self, stage: RunStage, **stats: int) -> None:
        """Record a stage as completed."""
        self.progress = replace(self.progress, stage=stage, **stats)
        audit.record_progress(self.warehouse, self.progress)

    def _resume_or_begin(self) -> RunProgress:
        request = self.request
        last = audit.get_unfinished_run(self.warehouse)
        if (
            last
            and RunRequest(last.run_day, last.backfill_from, last.dag_name) == request
        ):
            log.info(
                "resuming run %s after stage %s", last.run_id, RunStage(last.stage).name
            )
            return last
        progress = RunProgress(
            new_load_id(),
            request.job,
            request.run_day,
            request.backfill_from,
            utc_now(),
        )
        audit.record_progress(self.warehouse, progress)
        return progress

    def _publish(self, duplicate_ids: DataFrame | None) -> None:
        fact = self.warehouse.read(FACT_ORDERS)
        enforce_gate(fact, self.gate_day(fact), duplicate_ids)
        metrics.refresh_metrics(self.warehouse, fact)

    def _finish(self, status: str, failure: OrderMartError | None = None) -> RunResult:
        audit.log_run(self.warehouse, self.progress, status)
        log.info("run %s ended: %s", self.run_id, failure or status)
        return RunResult(self.run_id, status, self.progress.rows_processed, failure)
