"""Validation rules for the staging and fact tables, as expressions over the eight order columns.

An order is *loadable* if it fits the staging schema, and *valid* if it also fits the fact schema.
Each validator returns the first rule a row violates, or null if it passes. Null values pass the
type checks.

These run on every input row, so each expensive check is guarded by a cheap one.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.times import parse_time
from ordermart.schemas import AMOUNT, DOUBLE, INT, PRICE, TEXT_LIMITS

NULL_ORDER_ID = "null_order_id"
DUPLICATE_ORDER_ID = "duplicate_order_id"

# The smallest price that overflows its decimal type after rounding.
_PRICE_OVERFLOW_THRESHOLD = 99_999_999.995
# Amounts below this magnitude cannot overflow, regardless of how the price is rounded.
_MAX_SAFE_AMOUNT = 9e9


def cast_to_staging_types() -> dict[str, Column]:
    """Cast price (rounded to cents) and quantity to staging types, or null if they do not fit."""
    return {
        "price": F.col("price").try_cast(PRICE),
        "quantity": F.col("quantity").try_cast(INT),
    }


def staging_rejection_reason() -> Column:
    """Return the reason a row is rejected from staging, or null if it is loadable."""
    too_long = reduce(
        or_, (_exceeds_length(name, limit) for name, limit in TEXT_LIMITS.items())
    )
    # Spark orders NaN above every number, so NaN fails the overflow check.
    return (
        F.when(too_long, "text_too_long")
        .when(
            F.abs(F.col("price").cast(DOUBLE)) >= _PRICE_OVERFLOW_THRESHOLD, "bad_price"
        )
        .when(~F.col("quantity").between(-(2**31), 2**31 - 1), "bad_quantity")
    )


def fact_rejection_reason(order_time: Column | None = None) -> Column:
    """Return a row's staging or fact rejection reason. `order_time` is parsed if not provided."""
    staging_columns = cast_to_staging_types()
    timestamp = F.col("order_timestamp")
    order_time = parse_time(timestamp) if order_time is None else order_time
    amount = (staging_columns["price"] * staging_columns["quantity"]).try_cast(AMOUNT)
    may_overflow = (
        F.abs(F.col("price").cast(DOUBLE) * F.col("quantity")) > _MAX_SAFE_AMOUNT
    )
    return (
        staging_rejection_reason()
        .when(timestamp.isNotNull() & order_time.isNull(), "bad_timestamp")
        .when(may_overflow & amount.isNull(), "amount_overflow")
    )


def keyed_rejection_reason() -> Column:
    """Extend `fact_rejection_reason` to reject null ids, for jobs that match on `order_id`."""
    return fact_rejection_reason().when(F.isnull("order_id"), NULL_ORDER_ID)


def _exceeds_length(column: str, limit: int) -> Column:
    return (F.octet_length(column) > limit) & (F.length(column) > limit)
