"""Ingestion audits: lake partitions, pending loads, late-arriving rows and proposed uploads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.aggregates import sum_or_zero
from ordermart.functions.times import date_literal, is_in_dates, parse_date, parse_time
from ordermart.operators.calendar import distinct_days, fill_missing_dates
from ordermart.operators.orders import (
    filter_not_null,
    filter_loadable_orders,
    filter_valid_orders,
    with_validity,
)
from ordermart.plans.staging import watermark
from ordermart.plans.uploads import get_latest_uploads
from ordermart.schemas import DATE, LAKE_ORDERS, ORDER_COLUMNS, REVENUE

# Files that mark a partition as ready: the storefront's delivery, or any file that a load reads.
DELIVERED_FILE_PATTERN = r"orders\.parquet"
DATA_FILE_PATTERN = r"[^/]*\.parquet"
# Daily volume is anomalous if it differs from the lookback median by more than this factor.
VOLUME_ANOMALY_FACTOR = 2
VOLUME_LOOKBACK_DAYS = 14


def list_partitions(
    objects: DataFrame, file_pattern: str = DELIVERED_FILE_PATTERN
) -> DataFrame:
    """Classify the `orders/` folders in an object listing as 'ready', 'no_file' or 'malformed'."""
    key_parts = F.split("object_key", "/", 3)
    folders = (
        objects.filter(F.col("object_key").like("orders/%/%"))
        .groupBy(key_parts[1].alias("folder"))
        .agg(
            F.count("*").alias("objects"),
            F.max("last_modified").alias("last_modified"),
            F.bool_or(key_parts[2].rlike(rf"\A{file_pattern}\z")).alias("has_file"),
        )
    )
    partition_date = parse_date(F.regexp_extract("folder", r"(?s)\Adate=(.*)", 1))
    state = (
        F.when(partition_date.isNull(), "malformed")
        .when(F.col("has_file"), "ready")
        .otherwise("no_file")
    )
    return folders.select(
        "folder",
        partition_date.alias("partition_date"),
        "objects",
        "last_modified",
        state.alias("state"),
    )


def build_load_plan(raw: DataFrame, staging: DataFrame) -> DataFrame:
    """Classify each lake calendar day for the next load as 'missing', 'pending' or 'passed'."""
    daily_counts = _count_daily_rows(raw)
    state = (
        F.when(F.col("lake_rows") == 0, "missing")
        .when(F.col("partition_date") <= F.col("watermark"), "passed")
        .otherwise("pending")
    )
    return daily_counts.withColumn("watermark", watermark(staging).scalar()).withColumn(
        "state", state
    )


def check_daily_volume(raw: DataFrame) -> DataFrame:
    """Compare each day's row count with the median of the non-empty days in the prior two weeks.

    The quality gate only detects days with no orders; this also catches truncated or duplicated
    files. `state` is 'missing', 'low', 'high' or 'usual', or 'first' if there is no baseline.
    """
    day_offset = F.col("age")
    row_count = F.col("lake_rows")
    median_count = F.col("usual_rows")
    state = (
        F.when(row_count == 0, "missing")
        .when(median_count.isNull(), "first")
        .when(row_count * VOLUME_ANOMALY_FACTOR < median_count, "low")
        .when(row_count > median_count * VOLUME_ANOMALY_FACTOR, "high")
        .otherwise("usual")
    )
    daily_stats = (
        _count_daily_rows(raw)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(VOLUME_LOOKBACK_DAYS))))
        .groupBy(F.date_add("partition_date", day_offset).alias("partition_date"))
        .agg(
            F.max(F.when(day_offset == 0, row_count)).alias("lake_rows"),
            F.median(F.when((day_offset > 0) & (row_count > 0), row_count)).alias(
                "usual_rows"
            ),
        )
    )
    return filter_not_null(daily_stats, "lake_rows").withColumn("state", state)


def audit_staging(raw: DataFrame, staging: DataFrame) -> DataFrame:
    """Classify each lake partition as 'absent', 'partial', 'repeated' or 'complete' in staging.

    Staging does not store the partition date, so rows are matched on all order columns. Each of a
    partition's `lake_rows` is unloadable, compared, or *shared* (identical to a row in another
    partition). A shared row is missing if staging has no copy of it, and counts toward
    `uncertain_rows` if staging has some copies but fewer than the lake. A partition is 'uncertain'
    if all its loadable rows are uncertain, and 'unloadable' if it has no loadable rows.
    """
    combined = filter_loadable_orders(raw).unionByName(
        staging, allowMissingColumns=True
    )
    partition_date = F.col("partition_date")
    row_count = F.col("count")
    # After aggregation, each distinct record has at most one row per date plus one for staging.
    record_window = Window.partitionBy(*ORDER_COLUMNS)
    record_counts = combined.groupBy(*ORDER_COLUMNS, partition_date).count()
    record_counts = record_counts.select(
        partition_date,
        row_count,
        F.sum(F.when(partition_date.isNotNull(), row_count))
        .over(record_window)
        .alias("delivered"),
        F.sum(F.when(partition_date.isNull(), row_count).otherwise(0))
        .over(record_window)
        .alias("staged"),
    )
    is_shared = F.col("delivered") > row_count
    count_diff = F.col("staged") - F.col("delivered")
    missing_count = F.when(F.col("staged") == 0, row_count).when(
        ~is_shared & (count_diff < 0), -count_diff
    )
    count_exprs = {
        "lake_rows": F.col("lake_rows"),
        "unloadable_rows": F.coalesce("lake_rows", -row_count),
        "compared_rows": F.when(~is_shared, row_count),
        "shared_rows": F.when(is_shared, row_count),
        "uncertain_rows": F.when(
            is_shared & (F.col("staged") > 0) & (count_diff < 0), row_count
        ),
        "missing_rows": missing_count,
        "surplus_rows": F.when(count_diff > 0, count_diff),
    }
    unambiguous_count = (
        F.col("compared_rows") + F.col("shared_rows") - F.col("uncertain_rows")
    )
    state = (
        F.when(F.col("unloadable_rows") == F.col("lake_rows"), "unloadable")
        .when(unambiguous_count == 0, "uncertain")
        .when(F.col("missing_rows") == unambiguous_count, "absent")
        .when(F.col("missing_rows") > 0, "partial")
        .when(F.col("surplus_rows") > 0, "repeated")
        .otherwise("complete")
    )
    return (
        filter_not_null(record_counts, "partition_date")
        .unionByName(
            raw.select(partition_date, F.lit(1).alias("lake_rows")),
            allowMissingColumns=True,
        )
        .groupBy(partition_date)
        .agg(*(sum_or_zero(expr).alias(name) for name, expr in count_exprs.items()))
        .withColumn("state", state)
    )


def reconcile_loads(raw: DataFrame, staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Count each partition's rows by status: invalid, null id, in the fact, staged or unloaded."""
    # Pre-aggregating leaves at most two rows per id and date, however many duplicates there are.
    lake_counts = (
        with_validity(raw)
        .groupBy("order_id", "partition_date", "valid")
        .agg(F.count("*").alias("rows"), F.sum("total_amount").alias("amount"))
    )
    loaded_ids = fact.select("order_id", F.lit(True)).union(
        staging.select("order_id", F.lit(False))
    )
    loaded_by_id = filter_not_null(
        loaded_ids.toDF("order_id", "booked"), "order_id"
    ).groupBy("order_id")
    status = (
        F.when(~F.col("valid"), "invalid_rows")
        .when(F.isnull("order_id"), "null_id_rows")
        .when(F.col("booked"), "booked_rows")
        .when(~F.col("booked"), "staged_rows")
        .otherwise("unloaded_rows")
    )
    statuses = (
        "invalid_rows",
        "null_id_rows",
        "booked_rows",
        "staged_rows",
        "unloaded_rows",
    )
    unloaded_amount = sum_or_zero(F.when(status == "unloaded_rows", F.col("amount")))
    return (
        lake_counts.join(
            loaded_by_id.agg(F.bool_or("booked").alias("booked")), "order_id", "left"
        )
        .groupBy("partition_date")
        .agg(
            F.sum("rows").alias("lake_rows"),
            *(
                sum_or_zero(F.when(status == name, F.col("rows"))).alias(name)
                for name in statuses
            ),
            unloaded_amount.cast(REVENUE).alias("unloaded_amount"),
        )
    )


def backfill_plan(raw: DataFrame, staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the date ranges to backfill, in order, so that the next daily run misses no orders.

    The plan is empty unless a partition at or before the watermark has orders that were never
    loaded. It then covers all passed partitions with orders not in the fact table, even staged
    ones, because a backfill overwrites staging. A future-dated order in such a partition will
    advance the watermark, so partitions up to its date also count as passed. No range spans a
    missing partition, which would cause the backfill to be rejected.
    """
    partition_date = F.col("partition_date")
    watermark_date = date_literal(watermark(staging).first().watermark)
    order_date = parse_time(F.col("order_timestamp")).cast(DATE)
    max_order_dates = (
        filter_loadable_orders(raw)
        .groupBy(partition_date)
        .agg(F.max(order_date).alias("reach"))
    )
    incomplete_days = reconcile_loads(raw, staging, fact).filter(
        "unloaded_rows + staged_rows > 0"
    )

    # Unpartitioned windows are safe here: there is at most one row per calendar day.
    date_window = Window.orderBy(partition_date)
    prior_max_date = F.max("reach").over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_skipped = (partition_date <= watermark_date) & (F.col("unloaded_rows") > 0)
    any_skipped = F.bool_or(is_skipped).over(Window.partitionBy())
    needs_backfill = any_skipped & F.bool_and("is_passed").over(date_window)
    return (
        incomplete_days.join(max_order_dates, "partition_date")
        .withColumn(
            "is_passed", partition_date <= F.greatest(watermark_date, prior_max_date)
        )
        .withColumn("is_due", needs_backfill)
        .filter("is_due")
        .withColumn(
            "stretch", F.date_sub(partition_date, F.row_number().over(date_window))
        )
        .groupBy("stretch")
        .agg(
            F.min(partition_date).alias("start_date"),
            F.max(partition_date).alias("end_date"),
            F.sum("unloaded_rows").alias("unloaded_rows"),
            F.sum("unloaded_amount").cast(REVENUE).alias("unloaded_amount"),
            F.sum("staged_rows").alias("staged_rows"),
        )
        .drop("stretch")
        .orderBy("start_date")
    )


def summarize_late_orders(raw: DataFrame) -> DataFrame:
    """Summarize valid rows whose partition and order dates differ, with redelivery counts."""
    late_orders = (
        filter_valid_orders(raw)
        .filter(F.col("order_date") != F.col("partition_date"))
        .groupBy("order_id", "partition_date", "order_date")
        .agg(F.count("*").alias("rows"), F.sum("total_amount").alias("amount"))
    )
    by_order_id = filter_not_null(raw, "order_id").groupBy("order_id")
    first_deliveries = by_order_id.agg(F.min("partition_date").alias("first_delivery"))
    resent_count = F.when(
        F.col("first_delivery") < F.col("partition_date"), F.col("rows")
    )
    # Pre-aggregation limits join skew: rows per id are bounded by the number of date pairs.
    return (
        late_orders.join(first_deliveries, "order_id", "left")
        .groupBy("partition_date", "order_date")
        .agg(
            F.datediff("partition_date", "order_date").alias("days_late"),
            F.sum("rows").alias("row_count"),
            sum_or_zero(resent_count).alias("resent_rows"),
            F.sum("amount").cast(REVENUE).alias("revenue"),
        )
    )


def diff_uploads(raw: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the order ids that each lake partition's latest upload would add, remove or change."""
    existing = raw.filter(
        is_in_dates("partition_date", distinct_days(uploads, "partition_date"))
    )
    combined = existing.withColumn("uploaded", F.lit(False)).unionByName(
        get_latest_uploads(uploads).withColumn("uploaded", F.lit(True))
    )
    lake_rows = F.col("lake_rows")
    upload_rows = F.col("upload_rows")
    record_counts = combined.groupBy(*LAKE_ORDERS.columns).agg(
        F.count_if(~F.col("uploaded")).alias("lake_rows"),
        F.count_if("uploaded").alias("upload_rows"),
    )
    order_counts = record_counts.groupBy("partition_date", "order_id").agg(
        F.bool_or(lake_rows != upload_rows).alias("differs"),
        F.sum(lake_rows).alias("lake_rows"),
        F.sum(upload_rows).alias("upload_rows"),
    )
    change_type = (
        F.when(lake_rows == 0, "added")
        .when(upload_rows == 0, "removed")
        .otherwise("changed")
    )
    return order_counts.filter("differs").select(
        "partition_date",
        "order_id",
        change_type.alias("change_type"),
        lake_rows,
        upload_rows,
    )


def _count_daily_rows(raw: DataFrame) -> DataFrame:
    """Count `lake_rows` for every calendar day from the first partition date to the last."""
    daily_counts = raw.groupBy("partition_date").agg(F.count("*").alias("lake_rows"))
    return fill_missing_dates(daily_counts, "partition_date")
