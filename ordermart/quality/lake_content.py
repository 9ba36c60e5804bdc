"""Lake content checks: invalid rows, column profiles and double-submitted purchases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.aggregates import sum_or_zero
from ordermart.functions.times import parse_time, seconds_between
from ordermart.functions.validation import (
    staging_rejection_reason,
    fact_rejection_reason,
)
from ordermart.operators.ordered import with_previous_row
from ordermart.operators.orders import (
    filter_not_null,
    filter_rejected_orders,
    filter_valid_orders,
)
from ordermart.schemas import (
    COUNTRIES,
    DOUBLE,
    BOOLEAN,
    INT,
    ORDER_COLUMNS,
    PAYMENT_METHODS,
    PRICE_RANGE,
    QUANTITY_RANGE,
    REJECTED_LAKE_ROWS,
    TEXT,
    TableSpec,
)

INVALID_LAKE_ROWS = TableSpec(
    "invalid_lake_rows", {**REJECTED_LAKE_ROWS.types, "loadable": BOOLEAN}
)
DOUBLE_SUBMIT_SECONDS = 60


def find_invalid_lake_rows(raw: DataFrame) -> DataFrame:
    """Return the rows that fail fact validation, with the reason and whether they can be staged."""
    return filter_rejected_orders(raw, fact_rejection_reason()).withColumn(
        "loadable", staging_rejection_reason().isNull()
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Count rows, nulls, distinct values and out-of-domain values per partition and order column.

    Rows are pre-aggregated by value, so each value is validated only once per partition date.
    """
    # Adding zero normalizes -0.0 to 0.0; otherwise they would be distinct once cast to string.
    normalized = raw.withColumn("price", F.col("price") + 0.0)
    stringified = normalized.withColumns(
        {name: F.col(name).cast(TEXT) for name in ORDER_COLUMNS}
    )
    unpivoted = stringified.unpivot(
        "partition_date", ORDER_COLUMNS, "column_name", "value"
    )
    value, row_count = F.col("value"), F.col("count")
    return (
        unpivoted.groupBy("partition_date", "column_name", "value")
        .count()
        .groupBy("partition_date", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            sum_or_zero(F.when(value.isNull(), row_count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            sum_or_zero(
                F.when(value.isNotNull() & ~_in_domain(value), row_count)
            ).alias("off_domain"),
        )
    )


def _in_domain(value: Column) -> Column:
    """Check whether a string is in the documented domain of the column named in `column_name`."""
    column_name = F.col("column_name")
    uuid_pattern = r"\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
    return (
        F.when(column_name == "order_id", value.rlike(uuid_pattern))
        .when(column_name == "customer_id", value.rlike(r"\Acust_[0-9]{5,}\z"))
        .when(column_name == "product_id", value.rlike(r"\Aprod_[0-9]{4,}\z"))
        .when(column_name == "order_timestamp", parse_time(value).isNotNull())
        .when(column_name == "price", value.try_cast(DOUBLE).between(*PRICE_RANGE))
        .when(
            column_name == "quantity", value.try_cast(DOUBLE).between(*QUANTITY_RANGE)
        )
        .when(column_name == "payment_method", value.isin(*PAYMENT_METHODS))
        .when(column_name == "country", value.isin(*COUNTRIES))
    )


def find_double_submits(
    raw: DataFrame, within_seconds: int = DOUBLE_SUBMIT_SECONDS
) -> DataFrame:
    """Find orders that duplicate a customer's purchase under another id within `within_seconds`."""
    purchase_keys = ["customer_id", "product_id", "price", "quantity"]
    columns = ["order_id", *purchase_keys, "order_time"]
    orders = filter_not_null(
        filter_valid_orders(raw).select(*columns), *columns
    ).distinct()
    sort_keys = ["order_time", "order_id"]
    gap_seconds = seconds_between(F.col("previous.order_time"), F.col("order_time"))
    is_suspect = (F.col("previous.order_id") != F.col("order_id")) & (
        gap_seconds <= within_seconds
    )
    return with_previous_row(
        orders, purchase_keys, sort_keys, sort_keys, where=is_suspect
    ).select(
        *columns,
        F.col("previous.order_id").alias("previous_order_id"),
        gap_seconds.cast(INT).alias("gap_seconds"),
    )
