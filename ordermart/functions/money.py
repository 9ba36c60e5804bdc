"""Exact decimal arithmetic for prices and amounts. Rounds to cents, half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ordermart.schemas import AMOUNT

PRICE_OUTLIER_FACTOR = 3


def divide_to_cents(total: Column, count: Column, dtype: DecimalType) -> Column:
    """Divide a decimal total by a count, returning null on division by zero or overflow."""
    return F.try_divide(total, count).try_cast(dtype)


def mean_to_cents(column: Column | str, dtype: DecimalType) -> Column:
    """Average a group's non-null values, returning null if there are none or on overflow.

    `avg` rounds to six decimal places first, so double rounding could put a large group's mean
    off by a cent.
    """
    return divide_to_cents(F.sum(column), F.count(column), dtype)


def price_bounds(reference_price: Column) -> dict[str, Column]:
    """Return `lowest` and `highest` bounds: 1/3 and 3x the reference, rounded inward to cents.

    Computing the bounds once per product leaves only two simple comparisons per order.
    """
    return {
        "lowest": F.ceil(reference_price / PRICE_OUTLIER_FACTOR, 2).cast(AMOUNT),
        "highest": F.floor(reference_price * PRICE_OUTLIER_FACTOR, 2).cast(AMOUNT),
    }


def is_price_outlier(price: Column) -> Column:
    """Check whether a price is outside the `lowest` and `highest` columns from `price_bounds`."""
    return (price < F.col("lowest")) | (price > F.col("highest"))
