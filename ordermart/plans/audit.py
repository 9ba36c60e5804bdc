"""Audit logging for runs, and progress checkpoints for resuming an interrupted run."""

import logging
from dataclasses import asdict, dataclass
from datetime import date, datetime
from enum import IntEnum
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.dates import utc_now
from ordermart.schemas import QUARANTINE_TABLES, RUN_LOG, RUN_PROGRESS, TableSpec
from ordermart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SUCCESS = "success"
FAILED = "failed"


class RunStage(IntEnum):
    """The last stage whose output a run has written."""

    NOTHING = 0
    STAGING = 1
    DIMENSIONS = 2
    FACT = 3


@dataclass(frozen=True)
class RunProgress:
    """A run and its last completed stage, stored as one row of `RUN_PROGRESS`."""

    run_id: str
    dag_name: str
    run_day: date
    backfill_from: date | None
    start_time: datetime
    stage: int = RunStage.NOTHING
    rows_processed: int = 0


def record_progress(warehouse: Warehouse, progress: RunProgress) -> None:
    """Record that a run has completed a stage."""
    progress_df = _create_single_row_df(warehouse.spark, RUN_PROGRESS, asdict(progress))
    warehouse.table(RUN_PROGRESS).append(
        progress_df, f"{progress.run_id}-{progress.stage}"
    )


def get_unfinished_run(warehouse: Warehouse) -> RunProgress | None:
    """Return the latest run if it ended before writing its audit row, otherwise None."""
    progress_df = warehouse.read(RUN_PROGRESS)
    latest = progress_df.orderBy(F.desc("start_time"), F.desc("stage")).first()
    if (
        latest
        and warehouse.read(RUN_LOG).filter(F.col("run_id") == latest.run_id).isEmpty()
    ):
        return RunProgress(**latest.asDict())
    return None


def log_run(warehouse: Warehouse, progress: RunProgress, status: str) -> None:
    """Append a run's audit row, using the current time as its end time.

    A row count that overflows the 32-bit column is written as null. The actual count is logged as
    a warning and remains in `RUN_PROGRESS`.
    """
    if progress.rows_processed >= 2**31:
        log.warning(
            "run %s processed %d rows", progress.run_id, progress.rows_processed
        )
    values = {**asdict(progress), "end_time": utc_now(), "status": status}
    warehouse.table(RUN_LOG).append(
        _create_single_row_df(warehouse.spark, RUN_LOG, values), progress.run_id
    )


def count_rejections(warehouse: Warehouse, load_id: str) -> dict[str, int]:
    """Count a load's quarantined rows by rejection reason."""
    rejected_dfs = (
        warehouse.table(spec).rows_of(load_id) for spec in QUARANTINE_TABLES
    )
    reasons = reduce(DataFrame.union, (df.select("reason") for df in rejected_dfs))
    return dict(sorted(reasons.groupBy("reason").count().collect()))


def _create_single_row_df(
    spark: SparkSession, spec: TableSpec, values: dict
) -> DataFrame:
    """Build a one-row DataFrame, passing values as strings to avoid time zone conversion."""
    str_values = {
        name: None if value is None else str(value) for name, value in values.items()
    }
    columns = [
        F.lit(str_values[name]).try_cast(dtype).alias(name)
        for name, dtype in spec.types.items()
    ]
    return spark.range(1, numPartitions=1).select(*columns)
