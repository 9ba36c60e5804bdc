"""Aggregates shared by loads, reports and streams. All support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_orders() -> Column:
    """Count rows with a non-null order id, including duplicates."""
    return F.count("order_id").alias("total_orders")


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def first_by(*columns: str) -> Column:
    """Return a struct of `columns` for each group's first row, sorted ascending with nulls last.

    Unlike a ranking window, this keeps one row per group in each task regardless of group size.
    """
    fields = []
    for name in columns:
        fields += [F.isnull(name).alias(f"{name}_is_null"), F.col(name)]
    return F.min(F.struct(*fields))


def customer_totals() -> list[Column]:
    """Aggregate a customer's order count, lifetime value, first/last dates and repeat status."""
    return [
        total_orders(),
        F.sum("total_amount").alias("lifetime_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.when(F.count("order_id") > 1, "repeat")
        .otherwise("one-time")
        .alias("customer_type"),
    ]
