"""Load jobs that each run on an isolated branch of a snapshot and return the stored result.

Every function takes a Spark session and a snapshot directory. The default dates cover one period
of the shop's history; override them to simulate a different run.
"""

from collections.abc import Iterable
from contextlib import suppress
from datetime import date
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.dates import DateRange
from ordermart.errors import MissingDaysError, ScriptError
from ordermart.functions.times import is_in_dates
from ordermart.operators.joins import join_lookups
from ordermart.operators.orders import filter_valid_orders
from ordermart.plans import (
    metrics,
    rebuilds,
    repairs,
    scripts,
    staging,
    star,
    upkeep,
    uploads,
)
from ordermart.plans.audit import FAILED, SUCCESS, RunStage
from ordermart.plans.erasure import erase_customers
from ordermart.plans.recovery import RecoveryRun
from ordermart.plans.runs import RunRequest, WarehouseRun
from ordermart.schemas import (
    BIGINT,
    DAILY_SALES_METRICS,
    DATE,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIMENSIONS,
    ERASURE_REQUESTS,
    FACT_ORDERS,
    GRAND_TOTAL,
    INT,
    LAKE_ORDERS,
    ORDER_UPLOADS,
    REJECTED_FACT_ROWS,
    RUN_LOG,
    STAGING_ORDERS,
    STAR_TABLES,
    WAREHOUSE_TABLES,
    TableSpec,
)
from ordermart.sources.scratch import materialize, new_scratch_path
from ordermart.sources.snapshot import (
    branch_warehouse,
    copy_lake,
    read_table,
    get_or_copy_lake,
    create_scratch_warehouse,
)
from ordermart.sources.table import LOAD_ID, new_load_id
from ordermart.sources.warehouse import Warehouse

RUN_DAY = date(2026, 3, 1)
RECOVERY_DAY = date(2026, 1, 12)
BACKFILL_DAYS = DateRange(date(2026, 1, 1), date(2026, 1, 5))
UPLOAD_BACKFILL_DAYS = DateRange(date(2026, 1, 1), date(2026, 1, 10))
REPLAY_OVERLAP = DateRange(date(2026, 1, 20), date(2026, 1, 31))
MONTH_END_SCRIPT = Path(__file__).with_name("month_end.sql")
ROLLBACK_DRILL = Path(__file__).with_name("rollback_drill")

_RUN_TABLES = (STAGING_ORDERS, *STAR_TABLES, RUN_LOG)


def daily_run(spark: SparkSession, snapshot: str, run_day: date = RUN_DAY) -> DataFrame:
    """Run the scheduled load and return daily metrics, published or not, with the run's outcome."""
    lake = get_or_copy_lake(spark, snapshot)
    warehouse = branch_warehouse(spark, snapshot, *_RUN_TABLES)
    result = WarehouseRun(lake, warehouse, RunRequest(run_day)).execute()
    return metrics.daily_metrics(warehouse.read(FACT_ORDERS)).select(
        "*",
        F.lit(result.rows_processed).cast(BIGINT).alias("rows_processed"),
        F.lit(result.status).alias("status"),
    )


def backfill_run(
    spark: SparkSession, snapshot: str, days: DateRange = BACKFILL_DAYS
) -> DataFrame:
    """Run a backfill and return the orders, revenue and inserted row count for each date."""
    lake = get_or_copy_lake(spark, snapshot, days)
    warehouse = branch_warehouse(spark, snapshot, *_RUN_TABLES)
    result = WarehouseRun(
        lake, warehouse, RunRequest.from_dates(days.start, days.end)
    ).execute()
    fact = warehouse.table(FACT_ORDERS).read_with_load_id()
    rows_inserted = F.count_if(F.col(LOAD_ID) == result.run_id).alias("rows_inserted")
    daily_metrics = metrics.daily_metrics(fact, rows_inserted).drop("avg_order_value")
    return daily_metrics.withColumn("status", F.lit(result.status))


def first_run(spark: SparkSession, snapshot: str, run_day: date = RUN_DAY) -> DataFrame:
    """Create the warehouse, load the entire lake and return each table's row count."""
    warehouse = Warehouse.create(spark, new_scratch_path(spark, "warehouse"), drop=True)
    WarehouseRun(
        get_or_copy_lake(spark, snapshot), warehouse, RunRequest(run_day)
    ).execute()
    return warehouse.summarize(WAREHOUSE_TABLES, F.count("*").alias("row_count"))


def daily_run_restart(
    spark: SparkSession, snapshot: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Stop and resume a run after every stage to exercise recovery, and return the fact table."""
    lake = get_or_copy_lake(spark, snapshot)
    warehouse = branch_warehouse(spark, snapshot, *_RUN_TABLES)
    for stop_after in (RunStage.STAGING, RunStage.DIMENSIONS, RunStage.FACT, None):
        WarehouseRun(lake, warehouse, RunRequest(run_day)).execute(stop_after)
    return warehouse.read(FACT_ORDERS)


def cleansed_run(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cleanse the lake data into a warehouse that passes the quality gate; return its metrics."""
    warehouse = Warehouse.create(spark, new_scratch_path(spark, "warehouse"))
    rebuilds.CleansedRun(get_or_copy_lake(spark, snapshot), warehouse).execute()
    return warehouse.read(DAILY_SALES_METRICS)


def history_rebuild(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rebuild the star schema; return fact rows with partition date and first dimension values."""
    warehouse = create_scratch_warehouse(spark)
    rebuilds.rebuild_history(warehouse, read_table(spark, snapshot, LAKE_ORDERS))
    fact = warehouse.table(FACT_ORDERS).read_with_load_id()
    products = warehouse.read(DIM_PRODUCT)
    customers = warehouse.read(DIM_CUSTOMER)
    return join_lookups(fact, product_id=products, customer_id=customers).select(
        *FACT_ORDERS.columns,
        F.col(LOAD_ID).cast(DATE).alias("partition_date"),
        "avg_price",
        F.col("country").alias("first_country"),
    )


def lake_publish(spark: SparkSession, snapshot: str) -> DataFrame:
    """Publish every daily partition, republish the latest and return the lake's contents."""
    lake = copy_lake(spark, snapshot)
    orders = read_table(spark, snapshot, LAKE_ORDERS)
    lake.publish(orders.filter(is_in_dates("partition_date", lake.days()[-1:])))
    return lake.read()


def lake_upload_replace(spark: SparkSession, snapshot: str) -> DataFrame:
    """Overwrite or create partitions from the uploaded files and return the lake's contents."""
    lake = copy_lake(spark, snapshot)
    uploads.apply_uploads(lake, read_table(spark, snapshot, ORDER_UPLOADS))
    return lake.read()


def staging_watermark(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the watermark date, after which the next incremental load begins."""
    return staging.watermark(read_table(spark, snapshot, STAGING_ORDERS))


def staging_incremental_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Append lake partitions newer than the watermark and return the staging table."""
    lake = get_or_copy_lake(spark, snapshot)
    warehouse = branch_warehouse(spark, snapshot, STAGING_ORDERS)
    staging.load_incremental(lake, warehouse, new_load_id())
    return warehouse.read(STAGING_ORDERS)


def staging_backfill_load(
    spark: SparkSession, snapshot: str, days: DateRange = BACKFILL_DAYS
) -> DataFrame:
    """Backfill and return the staging table, which is unchanged if the backfill is rejected."""
    lake = get_or_copy_lake(spark, snapshot, days)
    warehouse = branch_warehouse(spark, snapshot, STAGING_ORDERS)
    with suppress(MissingDaysError):
        staging.load_backfill(lake, warehouse, days, new_load_id())
    return warehouse.read(STAGING_ORDERS)


def incremental_after_backfill(
    spark: SparkSession, snapshot: str, days: DateRange = BACKFILL_DAYS
) -> DataFrame:
    """Return staging after a backfill rewinds its watermark and an incremental load catches up."""
    lake = get_or_copy_lake(spark, snapshot)
    warehouse = branch_warehouse(spark, snapshot, STAGING_ORDERS)
    with suppress(MissingDaysError):
        staging.load_backfill(lake, warehouse, days, new_load_id())
    staging.load_incremental(lake, warehouse, new_load_id())
    return warehouse.read(STAGING_ORDERS)


def backfill_after_upload(
    spark: SparkSession, snapshot: str, days: DateRange = UPLOAD_BACKFILL_DAYS
) -> DataFrame:
    """Apply late or corrected uploads, backfill their dates and return the inserted fact rows."""
    lake = copy_lake(spark, snapshot, days)
    warehouse = branch_warehouse(spark, snapshot, *STAR_TABLES)
    uploads.apply_uploads(lake, read_table(spark, snapshot, ORDER_UPLOADS))
    load_id = new_load_id()
    with suppress(MissingDaysError):
        staging.load_backfill(lake, warehouse, days, load_id)
        star.transform_staging(warehouse, load_id)
    return warehouse.table(FACT_ORDERS).rows_of(load_id)


def star_transform(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load staging into the star schema; return before, inserted and after row counts per table."""
    warehouse = branch_warehouse(spark, snapshot, STAGING_ORDERS, *STAR_TABLES)
    load_id = new_load_id()
    star.transform_staging(warehouse, load_id)
    return warehouse.summarize(
        STAR_TABLES,
        F.count_if(F.isnull(LOAD_ID)).alias("rows_before"),
        F.count_if(F.col(LOAD_ID) == load_id).alias("rows_inserted"),
        F.count("*").alias("rows_after"),
    )


def dim_customer_append(spark: SparkSession, snapshot: str) -> DataFrame:
    """Append new customers from staging and return the customer dimension."""
    return _load_dimension(spark, snapshot, DIM_CUSTOMER)


def dim_product_append(spark: SparkSession, snapshot: str) -> DataFrame:
    """Append new products from staging and return the product dimension."""
    return _load_dimension(spark, snapshot, DIM_PRODUCT)


def dim_date_append(spark: SparkSession, snapshot: str) -> DataFrame:
    """Append new order dates from staging and return the date dimension."""
    return _load_dimension(spark, snapshot, DIM_DATE)


def dim_customer_candidates(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return every staged country and date for customers missing from the dimension."""
    dim_customer = read_table(spark, snapshot, DIM_CUSTOMER)
    return star.find_customer_candidates(
        _read_valid_staged_orders(spark, snapshot), dim_customer
    )


def fact_orders_append(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load staging into the fact table and return the inserted rows."""
    warehouse = branch_warehouse(spark, snapshot, STAGING_ORDERS, FACT_ORDERS)
    load_id = new_load_id()
    star.append_fact(warehouse, star.validate_staging(warehouse, load_id), load_id)
    return warehouse.table(FACT_ORDERS).rows_of(load_id)


def fact_orders_replay(
    spark: SparkSession, snapshot: str, overlap: DateRange = REPLAY_OVERLAP
) -> DataFrame:
    """Build a fact table from two batches that share `overlap`, followed by a full lake replay."""
    warehouse = create_scratch_warehouse(spark)
    orders = filter_valid_orders(read_table(spark, snapshot, LAKE_ORDERS))
    orders = materialize(orders.select(*FACT_ORDERS.columns, "partition_date"))
    day = F.col("partition_date")
    batches = (
        orders.filter(day <= overlap.end),
        orders.filter(day >= overlap.start),
        orders,
    )
    for batch_no, batch in enumerate(batches, start=1):
        star.append_fact(warehouse, batch, load_id=str(batch_no))
    fact = warehouse.table(FACT_ORDERS).read_with_load_id()
    return fact.select(*FACT_ORDERS.columns, F.col(LOAD_ID).cast(INT).alias("batch_no"))


def fact_corrections_upsert(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert all uploads and return the fact rows, each marked 'updated', 'inserted' or 'kept'."""
    warehouse = branch_warehouse(spark, snapshot, FACT_ORDERS)
    corrections = read_table(spark, snapshot, ORDER_UPLOADS)
    load_id = new_load_id()
    outcomes = repairs.merge_corrections(warehouse, corrections, load_id)
    fact = warehouse.table(FACT_ORDERS)
    unchanged_rows = fact.rows_without(load_id).withColumn("outcome", F.lit("kept"))
    return unchanged_rows.unionByName(fact.rows_of(load_id).join(outcomes, "order_id"))


def fact_duplicate_repair(spark: SparkSession, snapshot: str) -> DataFrame:
    """Deduplicate the fact table by order id and return it with original row counts as `copies`."""
    warehouse = branch_warehouse(spark, snapshot, FACT_ORDERS)
    duplicate_ids = repairs.repair_fact(warehouse, new_load_id())
    return (
        warehouse.read(FACT_ORDERS)
        .join(duplicate_ids, "order_id", "left")
        .fillna({"copies": 1})
    )


def dim_customer_repair(spark: SparkSession, snapshot: str) -> DataFrame:
    """Repair the customer dimension and return one row per customer with its previous row count."""
    warehouse = branch_warehouse(spark, snapshot, DIM_CUSTOMER)
    repaired = repairs.repair_customers(
        warehouse, read_table(spark, snapshot, FACT_ORDERS)
    )
    rows_before = repaired.select("customer_id", "rows_before")
    return warehouse.read(DIM_CUSTOMER).join(rows_before, "customer_id")


def dim_product_repair(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the deduplicated product dimension, adding products found only in the fact table."""
    warehouse = branch_warehouse(spark, snapshot, DIM_PRODUCT)
    return repairs.repair_products(warehouse, read_table(spark, snapshot, FACT_ORDERS))


def dim_date_repair(spark: SparkSession, snapshot: str) -> DataFrame:
    """Add missing dates referenced by the fact table and return the date dimension."""
    warehouse = branch_warehouse(spark, snapshot, DIM_DATE)
    return repairs.repair_dates(
        warehouse, read_table(spark, snapshot, FACT_ORDERS), new_load_id()
    )


def staging_prune(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return staging after pruning rows the star schema does not need, preserving the watermark."""
    warehouse = branch_warehouse(spark, snapshot, STAGING_ORDERS, *STAR_TABLES)
    upkeep.prune_staging(warehouse)
    return warehouse.read(STAGING_ORDERS)


def fact_compaction(
    spark: SparkSession,
    snapshot: str,
    target_bytes: int = upkeep.TARGET_FILE_BYTES,
    loads: int = 2,
) -> DataFrame:
    """Write the fact table in batches and compact it; return daily revenue, row and file counts."""
    warehouse = create_scratch_warehouse(spark)
    orders = read_table(spark, snapshot, FACT_ORDERS)
    fact = warehouse.table(FACT_ORDERS)
    for load in range(loads):
        fact.append(
            orders.filter(F.pmod(F.xxhash64("order_id"), F.lit(loads)) == load),
            str(load),
        )

    def list_files(marker_column: str) -> DataFrame:
        return upkeep.list_data_files(fact).select(
            "order_date", F.lit(1).alias(marker_column)
        )

    files_before = materialize(list_files("before"))
    upkeep.compact_fact(warehouse, target_bytes)
    rows = fact.read().select("order_date", "total_amount", F.lit(1).alias("row"))
    return (
        _union_by_name([rows, files_before, list_files("after")])
        .groupBy("order_date")
        .agg(
            F.count("row").alias("row_count"),
            F.sum("total_amount").alias("revenue"),
            F.count("before").alias("files_before"),
            F.count("after").alias("files_after"),
        )
    )


def warehouse_recovery(
    spark: SparkSession, snapshot: str, run_day: date = RECOVERY_DAY
) -> DataFrame:
    """Repair the star schema, validate and publish; return stored metrics and the run's outcome."""
    warehouse = branch_warehouse(
        spark, snapshot, *STAR_TABLES, DAILY_SALES_METRICS, RUN_LOG
    )
    result = RecoveryRun(warehouse, run_day).execute()
    quarantined_row_count = (
        warehouse.table(REJECTED_FACT_ROWS).rows_of(result.run_id).count()
    )
    dimension_row_count = sum(warehouse.read(spec).count() for spec in DIMENSIONS)
    return warehouse.read(DAILY_SALES_METRICS).select(
        "*",
        F.lit(quarantined_row_count).cast(BIGINT).alias("quarantined_rows"),
        F.lit(dimension_row_count).cast(BIGINT).alias("dimension_rows"),
        F.lit(result.status).alias("status"),
    )


def customer_erasure(spark: SparkSession, snapshot: str) -> DataFrame:
    """Apply erasure requests and return remaining row counts and revenue by table and customer."""
    specs = (ORDER_UPLOADS, STAGING_ORDERS, FACT_ORDERS, DIM_CUSTOMER)
    lake = copy_lake(spark, snapshot)
    warehouse = branch_warehouse(spark, snapshot, *specs)
    erase_customers(lake, warehouse, read_table(spark, snapshot, ERASURE_REQUESTS))
    tables = {
        LAKE_ORDERS.name: lake.read(),
        **{spec.name: warehouse.read(spec) for spec in specs},
    }
    labeled_tables = (
        df.withColumn("table_name", F.lit(name)) for name, df in tables.items()
    )
    customers = _union_by_name(labeled_tables).groupBy("table_name", "customer_id")
    return customers.agg(
        F.count("*").alias("row_count"), F.sum("total_amount").alias("revenue")
    )


def daily_metrics_refresh(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the metrics table after a full refresh from the fact table."""
    fact = read_table(spark, snapshot, FACT_ORDERS)
    return metrics.refresh_metrics(create_scratch_warehouse(spark), fact)


def daily_metrics_merge(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load staging and return the merged metrics, with recomputed dates flagged as `touched`."""
    warehouse = branch_warehouse(spark, snapshot, STAGING_ORDERS, FACT_ORDERS)
    metrics.refresh_metrics(warehouse, warehouse.read(FACT_ORDERS))
    load_id = new_load_id()
    star.append_fact(warehouse, star.validate_staging(warehouse, load_id), load_id)
    affected_days = metrics.merge_metrics(warehouse, load_id)
    merged = warehouse.read(DAILY_SALES_METRICS)
    return merged.withColumn("touched", is_in_dates("metric_date", affected_days))


def sql_script_run(
    spark: SparkSession, snapshot: str, script: Path = MONTH_END_SCRIPT
) -> DataFrame:
    """Run a SQL script (the month-end summary by default) and return its last statement's rows."""
    return scripts.run_sql_file(
        branch_warehouse(spark, snapshot, *_RUN_TABLES), script, fetch=True
    )


def sql_script_transaction(
    spark: SparkSession, snapshot: str, folder: Path = ROLLBACK_DRILL
) -> DataFrame:
    """Run a folder's scripts in order, each as a transaction; summarize three tables after each.

    The default scripts exercise rollback: three fail partway through and one succeeds.
    """
    specs = (FACT_ORDERS, DIM_CUSTOMER, DAILY_SALES_METRICS)
    amounts = (F.col("total_amount"), F.lit(None).cast(GRAND_TOTAL), F.col("revenue"))
    warehouse = branch_warehouse(spark, snapshot, *specs)
    reports = []
    for script_no, script in enumerate(sorted(folder.glob("*.sql")), start=1):
        try:
            scripts.run_sql_file(warehouse, script)
            status = SUCCESS
        except ScriptError:
            status = FAILED
        summaries = (
            warehouse.read(spec).agg(
                F.lit(script_no).alias("script_no"),
                F.lit(spec.name).alias("table_name"),
                F.lit(status).alias("status"),
                F.count("*").alias("row_count"),
                F.sum(amount).cast(GRAND_TOTAL).alias("revenue"),
            )
            for spec, amount in zip(specs, amounts)
        )
        reports.append(materialize(_union_by_name(summaries)))
    return _union_by_name(reports)


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _read_valid_staged_orders(spark: SparkSession, snapshot: str) -> DataFrame:
    return filter_valid_orders(read_table(spark, snapshot, STAGING_ORDERS))


def _load_dimension(spark: SparkSession, snapshot: str, spec: TableSpec) -> DataFrame:
    warehouse = branch_warehouse(spark, snapshot, spec)
    star.append_dimension(
        warehouse, spec, _read_valid_staged_orders(spark, snapshot), new_load_id()
    )
    return warehouse.read(spec)
