"""Populate an empty warehouse from the entire lake in a single pass."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import mean_to_cents
from ordermart.functions.validation import (
    DUPLICATE_ORDER_ID,
    cast_to_staging_types,
    keyed_rejection_reason,
    fact_rejection_reason,
)
from ordermart.operators.dedup import deduplicate
from ordermart.operators.joins import join_lookup
from ordermart.operators.orders import (
    filter_not_null,
    filter_rejected_orders,
    filter_valid_orders,
)
from ordermart.plans import star
from ordermart.plans.runs import RunRequest, WarehouseRun
from ordermart.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_ORDERS,
    PRICE,
    REJECTED_LAKE_ROWS,
    STAGING_ORDERS,
    TEXT,
)
from ordermart.session import run_concurrently
from ordermart.sources.lake import Lake
from ordermart.sources.scratch import materialize
from ordermart.sources.table import LOAD_ID, new_load_id
from ordermart.sources.warehouse import Warehouse

CLEANSING_JOB = "cleansed_orders"

# Sort order for deduplicating order ids: earliest delivery first, ties broken by lowest values.
_FIRST_DELIVERY_ORDER = (
    "partition_date",
    "order_timestamp",
    "customer_id",
    "product_id",
    "staged_price",
    "quantity",
    "payment_method",
    "country",
)


def cleanse(raw_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lake rows into staging rows (one per order id) and rejected rows with a `reason`."""
    validated = materialize(raw_orders.withColumn("reason", keyed_rejection_reason()))
    valid_orders = validated.filter(F.isnull("reason")).withColumn(
        "staged_price", cast_to_staging_types()["price"]
    )
    deduplicated, duplicates, _ = deduplicate(
        valid_orders, "order_id", _FIRST_DELIVERY_ORDER
    )
    rejected_duplicates = duplicates.drop("staged_price").withColumn(
        "reason", F.lit(DUPLICATE_ORDER_ID)
    )
    staged_rows = deduplicated.withColumns(cast_to_staging_types()).select(
        *STAGING_ORDERS.columns
    )
    return staged_rows, filter_not_null(validated, "reason").unionByName(
        rejected_duplicates
    )


class CleansedRun(WarehouseRun):
    """A full load of the lake that quarantines rows that would fail the quality gate."""

    def __init__(self, lake: Lake, warehouse: Warehouse):
        super().__init__(lake, warehouse, RunRequest.from_dates(job=CLEANSING_JOB))

    def load_staging(self) -> int:
        staged_rows, rejected_rows = cleanse(self.lake.read())
        staging = self.warehouse.table(STAGING_ORDERS)
        run_concurrently(
            self.warehouse.spark,
            partial(staging.replace, staged_rows, self.run_id),
            partial(
                self.warehouse.quarantine,
                REJECTED_LAKE_ROWS,
                rejected_rows,
                self.run_id,
            ),
        )
        return staging.read().count()

    def gate_day(self, fact: DataFrame) -> date:
        """Return the latest loaded order date, since the lake may end before the run date."""
        return fact.agg(F.max("order_date")).first()[0] or self.request.run_day


def rebuild_history(warehouse: Warehouse, raw_orders: DataFrame) -> None:
    """Rebuild the star schema to match the result of loading the lake day by day.

    Instead of replaying the loads, each table uses the values from each key's earliest partition.
    A fact row's load id is its source partition date.
    """
    orders = materialize(filter_valid_orders(raw_orders).drop("order_timestamp"))
    customers = star.build_customer_rows(
        orders, ("partition_date", *star.FIRST_ORDER_SORT_KEYS)
    )
    rejected_rows = filter_rejected_orders(raw_orders, fact_rejection_reason())
    run_concurrently(
        warehouse.spark,
        partial(warehouse.table(DIM_CUSTOMER).replace, customers),
        partial(
            warehouse.table(DIM_PRODUCT).replace,
            _compute_initial_product_prices(orders),
        ),
        partial(warehouse.table(DIM_DATE).replace, star.build_date_rows(orders)),
        partial(warehouse.quarantine, REJECTED_LAKE_ROWS, rejected_rows, new_load_id()),
    )
    fact_rows = _filter_first_deliveries(orders).withColumn(
        LOAD_ID, F.col("partition_date").cast(TEXT)
    )
    warehouse.table(FACT_ORDERS).replace(fact_rows)


def _compute_initial_product_prices(orders: DataFrame) -> DataFrame:
    return (
        filter_not_null(orders, "product_id")
        .groupBy("product_id", "partition_date")
        .agg(mean_to_cents("price", PRICE).alias("avg_price"))
        .groupBy("product_id")
        .agg(F.min_by("avg_price", "partition_date").alias("avg_price"))
    )


def _filter_first_deliveries(orders: DataFrame) -> DataFrame:
    """Drop rows whose order id already appears in an earlier partition."""
    date_ranges = (
        filter_not_null(orders, "order_id")
        .groupBy("order_id")
        .agg(
            F.min("partition_date").alias("first_day"),
            F.max("partition_date").alias("last_day"),
        )
    )
    redelivered_ids = materialize(
        date_ranges.filter(F.col("first_day") < F.col("last_day"))
    )
    is_first_delivery = F.isnull("first_day") | (
        F.col("partition_date") == F.col("first_day")
    )
    return join_lookup(orders, redelivered_ids, "order_id").filter(is_first_delivery)
