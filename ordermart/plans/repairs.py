"""Jobs that modify existing rows: upserting corrections and repairing key violations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import mean_to_cents
from ordermart.functions.times import is_in_dates
from ordermart.functions.validation import (
    DUPLICATE_ORDER_ID,
    NULL_ORDER_ID,
    keyed_rejection_reason,
)
from ordermart.operators.calendar import distinct_days
from ordermart.operators.dedup import deduplicate, first_per_key
from ordermart.operators.dimensions import get_customer_attributes, get_product_prices
from ordermart.operators.joins import join_sparse
from ordermart.operators.orders import (
    filter_not_null,
    filter_rejected_orders,
    filter_valid_orders,
)
from ordermart.plans.star import append_dimension, new_dates
from ordermart.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_ORDERS,
    PRICE,
    REJECTED_FACT_ROWS,
    REJECTED_UPLOAD_ROWS,
    TIMESTAMP,
)
from ordermart.session import run_concurrently
from ordermart.sources.scratch import materialize
from ordermart.sources.table import LOAD_ID
from ordermart.sources.warehouse import Warehouse

# Sort orders that determine which row is kept when deduplicating by order id.
_CORRECTION_DEDUP_ORDER = (
    "upload_age",
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "price",
    "payment_method",
    "total_amount",
)
_FACT_DEDUP_ORDER = (
    "order_date",
    "customer_id",
    "product_id",
    "quantity",
    "price",
    "total_amount",
    "payment_method",
)


def get_latest_corrections(uploads: DataFrame) -> DataFrame:
    """Return the latest valid uploaded row for each order id, in the fact table's schema."""
    upload_age = F.lit("1970-01-01").cast(TIMESTAMP) - F.col("uploaded_at")
    corrections = filter_valid_orders(uploads).withColumn("upload_age", upload_age)
    return first_per_key(corrections, "order_id", _CORRECTION_DEDUP_ORDER).select(
        *FACT_ORDERS.columns
    )


def merge_corrections(
    warehouse: Warehouse, uploads: DataFrame, load_id: str
) -> DataFrame:
    """Upsert uploaded orders into the fact table, replacing all rows with matching order ids.

    Only partitions that gain or lose a row are rewritten. Returns each merged `order_id` with its
    `outcome`, 'updated' or 'inserted'.
    """
    rejected_rows = filter_rejected_orders(uploads, keyed_rejection_reason())
    corrections, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(get_latest_corrections(uploads)),
        lambda: warehouse.quarantine(REJECTED_UPLOAD_ROWS, rejected_rows, load_id),
    )
    order_ids = corrections.select("order_id")
    fact = warehouse.table(FACT_ORDERS)
    existing = fact.read_with_load_id()
    matched = join_sparse(
        existing.select("order_id", "order_date"), order_ids, "order_id", how="semi"
    )
    matched = materialize(matched.distinct())

    days = distinct_days(
        matched.unionByName(corrections.select(*matched.columns)), "order_date"
    )
    affected_rows = existing.filter(is_in_dates("order_date", days))
    unchanged_rows = join_sparse(
        affected_rows, matched.select("order_id"), "order_id", how="anti"
    )
    merged = unchanged_rows.unionByName(corrections.withColumn(LOAD_ID, F.lit(load_id)))
    fact.replace_days(merged, days, load_id)

    updated_ids = matched.select(
        "order_id", F.lit("updated").alias("outcome")
    ).distinct()
    return order_ids.join(updated_ids, "order_id", "left").fillna(
        {"outcome": "inserted"}
    )


def repair_fact(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Deduplicate the fact table by order id, quarantining duplicates and rows with a null id.

    The quarantine is written first and the fact table is replaced as a whole, so an interruption
    loses no data. Returns each duplicated `order_id` with its original row count as `copies`.
    """
    fact = warehouse.table(FACT_ORDERS)
    existing = fact.read_with_load_id()
    deduplicated, duplicates, duplicate_ids = deduplicate(
        filter_not_null(existing, "order_id"), "order_id", _FACT_DEDUP_ORDER
    )
    null_id_rows = existing.filter(F.isnull("order_id")).withColumn(
        "reason", F.lit(NULL_ORDER_ID)
    )
    rejected_rows = null_id_rows.unionByName(
        duplicates.withColumn("reason", F.lit(DUPLICATE_ORDER_ID))
    )
    warehouse.quarantine(REJECTED_FACT_ROWS, rejected_rows, load_id)
    fact.replace(deduplicated)
    return duplicate_ids


def build_repaired_customers(dim_customer: DataFrame, fact: DataFrame) -> DataFrame:
    """Return one row per customer found in the dimension or the fact table.

    `first_seen_date` is no later than the customer's earliest order. `rows_before` is the number
    of dimension rows the customer had before the repair.
    """
    existing_customers = get_customer_attributes(
        dim_customer, F.count("*").alias("rows_before")
    )
    orders_by_customer = filter_not_null(fact, "customer_id").groupBy("customer_id")
    first_orders = orders_by_customer.agg(F.min("order_date").alias("first_order_date"))
    return existing_customers.join(first_orders, "customer_id", "full").select(
        "customer_id",
        "country",
        F.least("first_seen_date", "first_order_date").alias("first_seen_date"),
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
    )


def repair_customers(warehouse: Warehouse, fact: DataFrame) -> DataFrame:
    """Overwrite the customer dimension with `build_repaired_customers` and return those rows."""
    dimension = warehouse.table(DIM_CUSTOMER)
    repaired = materialize(build_repaired_customers(dimension.read(), fact))
    dimension.replace(repaired)
    return repaired


def repair_products(warehouse: Warehouse, fact: DataFrame) -> DataFrame:
    """Store and return one row per product found in the dimension or the fact table.

    An existing price is preserved, using the lowest if there are several. A product without one
    gets its mean price from the fact table.
    """
    orders_by_product = filter_not_null(fact, "product_id").groupBy("product_id")
    mean_prices = orders_by_product.agg(
        mean_to_cents("price", PRICE).alias("mean_price")
    )
    products = get_product_prices(warehouse.read(DIM_PRODUCT)).join(
        mean_prices, "product_id", "full"
    )
    repaired = products.withColumn("avg_price", F.coalesce("avg_price", "mean_price"))
    return warehouse.store(DIM_PRODUCT, repaired)


def repair_dates(warehouse: Warehouse, fact: DataFrame, load_id: str) -> DataFrame:
    """Append missing dates referenced by the fact table and return the stored date dimension."""
    append_dimension(warehouse, DIM_DATE, fact, load_id)
    return warehouse.read(DIM_DATE)


def repair_star(warehouse: Warehouse, load_id: str) -> None:
    """Repair the fact table, then the dimensions, so that all declared key constraints hold."""
    repair_fact(warehouse, load_id)
    fact = warehouse.read(FACT_ORDERS)
    run_concurrently(
        warehouse.spark,
        lambda: repair_customers(warehouse, fact),
        lambda: repair_products(warehouse, fact),
        lambda: _rebuild_dim_date(warehouse, fact),
    )


def _rebuild_dim_date(warehouse: Warehouse, fact: DataFrame) -> None:
    """Deduplicate the date dimension and add missing dates referenced by the fact table."""
    existing_dates = first_per_key(
        warehouse.read(DIM_DATE), "date_key", DIM_DATE.columns[1:]
    )
    warehouse.table(DIM_DATE).replace(
        existing_dates.unionByName(new_dates(fact, existing_dates))
    )
