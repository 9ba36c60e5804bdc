"""Load valid orders into the star schema, inserting only new keys.

Existing rows are never updated: dimensions keep their first-seen attributes (SCD type 0), and the
fact table keeps the first delivery of each order.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import mean_to_cents
from ordermart.functions.times import calendar_attributes
from ordermart.functions.validation import fact_rejection_reason
from ordermart.operators.dedup import first_per_key
from ordermart.operators.joins import find_common_keys, join_lookup
from ordermart.operators.orders import (
    filter_not_null,
    filter_rejected_orders,
    filter_valid_orders,
)
from ordermart.schemas import (
    DATE,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_ORDERS,
    PRICE,
    REJECTED_STAGING_ROWS,
    STAGING_ORDERS,
    TableSpec,
)
from ordermart.session import run_concurrently
from ordermart.sources.scratch import materialize, scratch_scope
from ordermart.sources.warehouse import Warehouse

# Sort keys that determine a customer's first order.
FIRST_ORDER_SORT_KEYS = ("order_time", "order_id", "country")


def new_customers(orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Return one row per new customer, with the country and date of their first order."""
    return _unknown(build_customer_rows(orders), dim_customer, "customer_id")


def build_customer_rows(
    orders: DataFrame, sort_keys: tuple[str, ...] = FIRST_ORDER_SORT_KEYS
) -> DataFrame:
    """Build one dimension row per customer from their first order, as sorted by `sort_keys`."""
    return first_per_key(orders, "customer_id", sort_keys).select(
        "customer_id",
        "country",
        F.col("order_time").cast(DATE).alias("first_seen_date"),
    )


def find_customer_candidates(orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Return the distinct country and order date pairs for each new or null customer id."""
    candidates = orders.select(
        "customer_id", "country", F.col("order_date").alias("first_seen_date")
    )
    return _unknown(candidates.distinct(), dim_customer, "customer_id")


def new_products(orders: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Return one row per new product, with its average price in `orders`."""
    by_product = filter_not_null(orders, "product_id").groupBy("product_id")
    products = by_product.agg(mean_to_cents("price", PRICE).alias("avg_price"))
    return _unknown(products, dim_product, "product_id")


def new_dates(orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return one date dimension row per order date not yet in `dim_date`."""
    return build_date_rows(orders).join(dim_date, "date_key", "anti")


def build_date_rows(orders: DataFrame) -> DataFrame:
    """Build one date dimension row per distinct order date."""
    dates = (
        filter_not_null(orders, "order_date")
        .select(F.col("order_date").alias("date_key"))
        .distinct()
    )
    return dates.withColumns(calendar_attributes("date_key"))


def filter_new_orders(orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the orders whose id is null or not in the fact table.

    Duplicates within the batch are kept for the quality gate to detect. Only the fact table's id
    column is read, and a batch small enough to broadcast filters it without a shuffle.
    """
    existing_ids = materialize(find_common_keys(fact, orders, "order_id"))
    return join_lookup(orders, existing_ids, "order_id", how="anti")


_NEW_ROW_BUILDERS = {
    DIM_CUSTOMER.name: new_customers,
    DIM_PRODUCT.name: new_products,
    DIM_DATE.name: new_dates,
}


def validate_staging(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Validate staging once: quarantine rows invalid for the fact table and return the rest."""
    staged = warehouse.read(STAGING_ORDERS)
    rejected = filter_rejected_orders(staged, fact_rejection_reason())
    valid_orders, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(filter_valid_orders(staged).drop("order_timestamp")),
        lambda: warehouse.quarantine(REJECTED_STAGING_ROWS, rejected, load_id),
    )
    return valid_orders


def append_dimension(
    warehouse: Warehouse, spec: TableSpec, orders: DataFrame, load_id: str
) -> None:
    """Append a row to one dimension for each new key in the validated `orders`."""
    dimension = warehouse.table(spec)
    dimension.append(
        _NEW_ROW_BUILDERS[spec.name](orders, dimension.rows_without(load_id)), load_id
    )


def append_dimensions(warehouse: Warehouse, orders: DataFrame, load_id: str) -> None:
    """Append new rows to all three dimensions concurrently."""
    tasks = (
        partial(append_dimension, warehouse, spec, orders, load_id)
        for spec in DIMENSIONS
    )
    run_concurrently(warehouse.spark, *tasks)


def append_fact(warehouse: Warehouse, orders: DataFrame, load_id: str) -> None:
    """Append the validated `orders` that are not yet in the fact table."""
    fact = warehouse.table(FACT_ORDERS)
    fact.append(filter_new_orders(orders, fact.rows_without(load_id)), load_id)


def append_fact_and_find_repeats(
    warehouse: Warehouse, orders: DataFrame, load_id: str
) -> DataFrame:
    """Append like `append_fact`, then return duplicate ids and their `occurrences` for the gate.

    Both steps group by order id, so a single shuffle finds the existing ids that are duplicated or
    redelivered. Any other duplicates must be within this load's rows, which are read back.
    """
    fact = warehouse.table(FACT_ORDERS)
    existing_ids = fact.rows_without(load_id).select(
        "order_id", F.lit(1).alias("occurrences")
    )
    id_counts = existing_ids.union(orders.select("order_id", F.lit(0))).groupBy(
        "order_id"
    )
    occurrences = F.sum("occurrences").alias("occurrences")
    id_counts = id_counts.agg(occurrences, F.count("*").alias("rows"))
    conflicting_ids = materialize(
        id_counts.filter("occurrences > 0 AND rows > 1").drop("rows")
    )
    fact.append(join_lookup(orders, conflicting_ids, "order_id", how="anti"), load_id)
    candidate_ids = conflicting_ids.union(
        fact.rows_of(load_id).select("order_id", F.lit(1))
    )
    return candidate_ids.groupBy("order_id").agg(occurrences).filter("occurrences > 1")


def transform_staging(warehouse: Warehouse, load_id: str) -> None:
    """Load staging into the dimensions before the fact table, to preserve referential integrity."""
    with scratch_scope(warehouse.spark):
        orders = validate_staging(warehouse, load_id)
        append_dimensions(warehouse, orders, load_id)
        append_fact(warehouse, orders, load_id)


def _unknown(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    return df.join(filter_not_null(dimension, key).select(key).distinct(), key, "anti")
