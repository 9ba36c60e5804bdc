"""Filters that split raw or staged orders into valid and rejected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.times import parse_time
from ordermart.functions.validation import (
    cast_to_staging_types,
    staging_rejection_reason,
    fact_rejection_reason,
)
from ordermart.schemas import AMOUNT, DATE


def filter_loadable_orders(df: DataFrame) -> DataFrame:
    """Return the rows that pass staging validation, cast to the staging types."""
    return df.filter(staging_rejection_reason().isNull()).withColumns(
        cast_to_staging_types()
    )


def filter_valid_orders(df: DataFrame) -> DataFrame:
    """Return the rows that pass fact table validation, converted by `with_validity`."""
    return with_validity(df).filter("valid").drop("valid")


def with_validity(df: DataFrame) -> DataFrame:
    """Cast to the staging types and add `order_time`, `order_date`, `total_amount` and `valid`."""
    # Wrap in explode so that Spark does not repeat the parsing in every filter on the column.
    parsed_time = F.explode(F.array(parse_time(F.col("order_timestamp"))))
    order_time = F.col("order_time")
    amount = F.col("price") * F.col("quantity")
    return (
        df.withColumn("order_time", parsed_time)
        .withColumn("valid", fact_rejection_reason(order_time).isNull())
        .withColumns(cast_to_staging_types())
        .withColumns(
            {
                "order_date": order_time.cast(DATE),
                "total_amount": amount.try_cast(AMOUNT),
            }
        )
    )


def filter_rejected_orders(df: DataFrame, reason: Column) -> DataFrame:
    """Return the original rows that have a non-null rejection `reason`, adding it as a column."""
    return df.withColumn("reason", reason).filter(F.isnotnull("reason"))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, allows predicate pushdown."""
    for name in columns:
        df = df.filter(F.isnotnull(name))
    return df
