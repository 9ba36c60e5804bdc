"""Customer erasure (right to be forgotten) that preserves all orders and revenue."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.times import is_in_dates
from ordermart.operators.calendar import distinct_days
from ordermart.operators.joins import join_lookup
from ordermart.operators.orders import filter_not_null
from ordermart.schemas import (
    DIM_CUSTOMER,
    FACT_ORDERS,
    LAKE_ORDERS,
    ORDER_UPLOADS,
    QUARANTINE_TABLES,
    STAGING_ORDERS,
    TableSpec,
)
from ordermart.session import run_concurrently
from ordermart.sources.lake import Lake
from ordermart.sources.scratch import materialize, scratch_scope
from ordermart.sources.table import Table, new_load_id
from ordermart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Redacted lake partitions, staged before the folder swaps and kept until all swaps complete.
PENDING_LAKE_DAYS = TableSpec("erasure_pending_lake_days", LAKE_ORDERS.types)

_LOAD_PREFIX = "erasure-"


def erase_customers(lake: Lake, warehouse: Warehouse, requests: DataFrame) -> None:
    """Set each requested `customer_id` to null in all order data and delete its dimension rows.

    This includes the quarantine tables, and the lake and uploads so that no backfill restores an
    ID. Only affected partitions and tables are rewritten. An interruption loses no orders, and a
    rerun completes the erasure. Superseded folders of a live warehouse keep their IDs until the
    storage retention policy removes them: see `Warehouse.obsolete_folders`.
    """
    with scratch_scope(warehouse.spark):
        ids = materialize(
            filter_not_null(requests, "customer_id").select("customer_id").distinct()
        )
        unpartitioned_tables = map(
            warehouse.table,
            (STAGING_ORDERS, ORDER_UPLOADS, DIM_CUSTOMER, *QUARANTINE_TABLES),
        )
        run_concurrently(
            warehouse.spark,
            partial(_erase_in_lake, lake, warehouse.table(PENDING_LAKE_DAYS), ids),
            partial(_erase_in_fact, warehouse.table(FACT_ORDERS), ids),
            *(
                partial(_erase_in_table, table, ids)
                for table in unpartitioned_tables
                if table.folder()
            ),
        )


def _erase_in_lake(lake: Lake, pending: Table, ids: DataFrame) -> None:
    def publish_pending() -> None:
        if not pending.read().isEmpty():
            lake.publish(pending.read())
            pending.clear()

    publish_pending()
    if days := distinct_days(
        _filter_requested_customers(lake.read(), ids, "partition_date"),
        "partition_date",
    ):
        pending.replace(_nullify_customer_ids(lake.read(days), ids))
        publish_pending()
    log.info("blanked customers in %d lake days", len(days))


def _erase_in_fact(fact: Table, ids: DataFrame) -> None:
    fact.finish_swaps(_LOAD_PREFIX)
    existing = fact.read_with_load_id()
    if days := distinct_days(
        _filter_requested_customers(existing, ids, "order_date"), "order_date"
    ):
        redacted = _nullify_customer_ids(
            existing.filter(is_in_dates("order_date", days)), ids
        )
        fact.replace_days(redacted, days, _LOAD_PREFIX + new_load_id())
    log.info("blanked customers in %d days of the fact", len(days))


def _erase_in_table(table: Table, ids: DataFrame) -> None:
    existing = table.read_with_load_id()
    if _filter_requested_customers(existing, ids).isEmpty():
        return
    if table.spec == DIM_CUSTOMER:
        table.replace(join_lookup(existing, ids, "customer_id", how="anti"))
    else:
        table.replace(_nullify_customer_ids(existing, ids))


def _filter_requested_customers(
    df: DataFrame, ids: DataFrame, *columns: str
) -> DataFrame:
    return join_lookup(
        df.select("customer_id", *columns), ids, "customer_id", how="semi"
    )


def _nullify_customer_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    flagged = join_lookup(df, ids.withColumn("erased", F.lit(True)), "customer_id")
    return flagged.withColumn(
        "customer_id", F.when(F.isnull("erased"), F.col("customer_id"))
    )
