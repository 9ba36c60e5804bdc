"""Deduplicate dimension tables on read, since their keys are declared but not enforced."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.dedup import first_per_key
from ordermart.operators.orders import filter_not_null


def get_customer_attributes(dim_customer: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each customer's `first_seen_date` and `country` from their earliest dimension row."""
    return first_per_key(
        dim_customer, "customer_id", ("first_seen_date", "country"), *aggregates
    )


def get_product_prices(
    dim_product: DataFrame, output_col: str = "avg_price"
) -> DataFrame:
    """Return each product's stored price as `output_col`, using the minimum for duplicate keys."""
    products = filter_not_null(dim_product, "product_id").groupBy("product_id")
    return products.agg(F.min("avg_price").alias(output_col))
