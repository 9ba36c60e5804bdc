"""Load lake partitions into staging, incrementally by watermark or as a date range backfill."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ordermart.dates import DateRange
from ordermart.errors import MissingDaysError
from ordermart.functions.times import parse_time
from ordermart.functions.validation import staging_rejection_reason
from ordermart.operators.orders import filter_loadable_orders, filter_rejected_orders
from ordermart.schemas import DATE, REJECTED_LAKE_ROWS, STAGING_ORDERS
from ordermart.session import run_concurrently
from ordermart.sources.lake import Lake
from ordermart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """The partition dates a load read and the number of rows it wrote to staging."""

    days: tuple[date, ...]
    rows: int


def watermark(staging: DataFrame) -> DataFrame:
    """Return one row with the latest order date in staging as `watermark` (null if none)."""
    return staging.agg(
        F.max(parse_time(F.col("order_timestamp"))).cast(DATE).alias("watermark")
    )


def load_incremental(lake: Lake, warehouse: Warehouse, load_id: str) -> LoadReport:
    """Append the lake partitions after the staging watermark, or all of them if it is null.

    Selection is by partition date, not order timestamp. Partitions at or before the watermark are
    skipped even if their files arrived late: backfill them, or use streaming ingestion.
    """
    watermark_date = (
        watermark(warehouse.table(STAGING_ORDERS).rows_without(load_id))
        .first()
        .watermark
    )
    days = lake.days(after=watermark_date)
    if not days:
        log.info("staging is up to date at %s", watermark_date)
        return LoadReport((), 0)
    return _build_load_report(days, stage_orders(warehouse, lake.read(days), load_id))


def load_backfill(
    lake: Lake, warehouse: Warehouse, date_range: DateRange, load_id: str
) -> LoadReport:
    """Overwrite staging with a range of lake partitions, which resets the watermark to that range.

    Raises `MissingDaysError` before writing anything if a partition in the range is missing.
    """
    missing_days = sorted(
        set(date_range.days()) - set(lake.held_among(date_range.days()))
    )
    if missing_days:
        raise MissingDaysError(
            f"the lake has no orders for {', '.join(map(str, missing_days))}"
        )
    row_count = stage_orders(
        warehouse, lake.read(date_range.days()), load_id, replace=True
    )
    return _build_load_report(date_range.days(), row_count)


def stage_orders(
    warehouse: Warehouse, raw: DataFrame, load_id: str, replace: bool = False
) -> int:
    """Write loadable lake rows to staging without deduplicating, and quarantine the rest.

    Returns the number of rows staged for this load, as observed during the write.
    """
    staging = warehouse.table(STAGING_ORDERS)
    observation = Observation()
    loadable = filter_loadable_orders(raw).observe(
        observation, F.count("*").alias("rows")
    )
    write = staging.replace if replace else staging.append
    rejected = filter_rejected_orders(raw, staging_rejection_reason())
    run_concurrently(
        warehouse.spark,
        lambda: write(loadable, load_id),
        lambda: warehouse.quarantine(REJECTED_LAKE_ROWS, rejected, load_id),
    )
    return observation.get.get("rows", 0)


def _build_load_report(days: list[date], row_count: int) -> LoadReport:
    log.info(
        "loaded %d rows from %d days, %s to %s", row_count, len(days), days[0], days[-1]
    )
    return LoadReport(tuple(days), row_count)
