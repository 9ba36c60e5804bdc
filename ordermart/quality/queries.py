"""Data quality queries over a snapshot. Each takes a Spark session and the snapshot path."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermart.quality import (
    constraints,
    deliveries,
    fact,
    gate,
    lake_content,
    published,
)
from ordermart.schemas import (
    DAILY_SALES_METRICS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_ORDERS,
    LAKE_OBJECTS,
    LAKE_ORDERS,
    ORDER_UPLOADS,
    RAW_ORDER,
    RUN_LOG,
    STAGING_ORDERS,
    STAR_TABLES,
)
from ordermart.sources.lake import check_schema
from ordermart.sources.snapshot import (
    get_live_lake,
    read_table,
    read_tables,
    create_scratch_warehouse,
    table_paths,
)

GATE_DAY = date(2026, 1, 12)


def quality_gate(
    spark: SparkSession, snapshot: str, run_day: date = GATE_DAY
) -> DataFrame:
    """Run the four fact table checks and report which would fail a run on `run_day`."""
    return gate.build_gate_report(read_table(spark, snapshot, FACT_ORDERS), run_day)


def duplicate_order_ids(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the order ids that appear more than once in the fact table."""
    return gate.duplicate_order_ids(read_table(spark, snapshot, FACT_ORDERS))


def fact_offending_rows(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the fact rows with a null id or date, or a non-positive or miscalculated total."""
    return fact.find_invalid_fact_rows(read_table(spark, snapshot, FACT_ORDERS))


def quality_by_day(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report which dates in the fact table need a backfill or a repair."""
    return fact.check_quality_by_day(read_table(spark, snapshot, FACT_ORDERS))


def primary_key_check(spark: SparkSession, snapshot: str) -> DataFrame:
    """Check that the primary keys of the star schema and the audit log are non-null and unique."""
    specs = (*STAR_TABLES, RUN_LOG)
    return constraints.primary_key_report(
        zip(specs, read_tables(spark, snapshot, *specs))
    )


def foreign_key_orphans(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the foreign keys missing from the dimensions, with the affected revenue."""
    return constraints.find_foreign_key_orphans(
        *read_tables(spark, snapshot, FACT_ORDERS, *DIMENSIONS)
    )


def misspelt_keys(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the fact ids whose case or whitespace splits a known customer's or product's sales."""
    tables = read_tables(spark, snapshot, FACT_ORDERS, DIM_CUSTOMER, DIM_PRODUCT)
    return constraints.misspelt_keys(*tables)


def metrics_reconciliation(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reconcile metrics with the fact table to find stale, missing, orphaned or duplicate dates."""
    tables = read_tables(spark, snapshot, DAILY_SALES_METRICS, FACT_ORDERS)
    return published.reconcile_metrics(*tables)


def lake_validation(spark: SparkSession, snapshot: str) -> DataFrame:
    """Validate the lake schema, then store and return the rows that fail fact validation."""
    check_schema(spark, table_paths(spark, snapshot, LAKE_ORDERS), RAW_ORDER)
    invalid = lake_content.find_invalid_lake_rows(
        read_table(spark, snapshot, LAKE_ORDERS)
    )
    return create_scratch_warehouse(spark).store(
        lake_content.INVALID_LAKE_ROWS, invalid
    )


def lake_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count null, distinct and out-of-domain values for each lake partition and column."""
    return lake_content.profile_columns(read_table(spark, snapshot, LAKE_ORDERS))


def double_submit_suspects(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the purchases resubmitted within a minute under a new order id."""
    return lake_content.find_double_submits(read_table(spark, snapshot, LAKE_ORDERS))


def lake_partition_listing(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the lake's partition folders in the object store and whether each can be loaded."""
    if lake := get_live_lake(spark, snapshot):
        return deliveries.list_partitions(lake.objects(), deliveries.DATA_FILE_PATTERN)
    return deliveries.list_partitions(read_table(spark, snapshot, LAKE_OBJECTS))


def lake_load_plan(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the watermark and which partitions are missing, pending or already passed."""
    return deliveries.build_load_plan(
        *read_tables(spark, snapshot, LAKE_ORDERS, STAGING_ORDERS)
    )


def lake_volume_check(spark: SparkSession, snapshot: str) -> DataFrame:
    """Flag lake partitions that are missing, or far smaller or larger than the trailing median."""
    return deliveries.check_daily_volume(read_table(spark, snapshot, LAKE_ORDERS))


def staging_load_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report whether each lake partition is complete, duplicated, partial or absent in staging."""
    return deliveries.audit_staging(
        *read_tables(spark, snapshot, LAKE_ORDERS, STAGING_ORDERS)
    )


def load_reconciliation(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count lake rows by partition date and load status, with the amount that was never loaded."""
    tables = read_tables(spark, snapshot, LAKE_ORDERS, STAGING_ORDERS, FACT_ORDERS)
    return deliveries.reconcile_loads(*tables)


def backfill_plan(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the backfill ranges needed to load the orders skipped by the watermark."""
    tables = read_tables(spark, snapshot, LAKE_ORDERS, STAGING_ORDERS, FACT_ORDERS)
    return deliveries.backfill_plan(*tables)


def late_orders(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize the lag between order dates and the dates the orders arrived in the lake."""
    return deliveries.summarize_late_orders(read_table(spark, snapshot, LAKE_ORDERS))


def upload_diff(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the changes that the pending uploads would make to the lake."""
    return deliveries.diff_uploads(
        *read_tables(spark, snapshot, LAKE_ORDERS, ORDER_UPLOADS)
    )
