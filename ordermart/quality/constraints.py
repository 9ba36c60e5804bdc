"""Checks for primary and foreign key constraints, which Parquet cannot enforce."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.aggregates import sum_or_zero
from ordermart.operators.orders import filter_not_null
from ordermart.schemas import TEXT, TableSpec


def primary_key_report(tables: Iterable[tuple[TableSpec, DataFrame]]) -> DataFrame:
    """Count null keys, duplicate keys and surplus rows per table. Keys must be single-column."""
    return reduce(
        DataFrame.union, (_check_primary_key(spec, df) for spec, df in tables)
    )


def _check_primary_key(spec: TableSpec, df: DataFrame) -> DataFrame:
    (key,) = spec.key
    occurrences = F.col("count")
    key_counts = df.groupBy(key).count()
    return key_counts.agg(
        F.lit(spec.name).alias("table_name"),
        sum_or_zero(occurrences).alias("row_count"),
        sum_or_zero(F.when(F.isnull(key), occurrences)).alias("null_keys"),
        F.count_if(F.isnotnull(key) & (occurrences > 1)).alias("repeated_keys"),
        sum_or_zero(F.when(F.isnotnull(key), occurrences - 1)).alias("surplus_rows"),
    ).withColumn("passed", (F.col("null_keys") == 0) & (F.col("repeated_keys") == 0))


def find_foreign_key_orphans(
    fact: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Return the fact table's customer, product and date keys with no matching dimension row."""
    return (
        _find_orphans(fact, "customer_id", dim_customer.select("customer_id"))
        .union(_find_orphans(fact, "product_id", dim_product.select("product_id")))
        .union(_find_orphans(fact, "order_date", dim_date.select("date_key")))
    )


def misspelt_keys(
    fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Find orphaned fact ids that match a dimension key, ignoring case and surrounding whitespace.

    Reports count each such id as a separate customer or product. If several keys match,
    `likely_key` prefers the shortest, then a lowercase one, then the first in sort order.
    """
    customer_matches = _find_near_matches(fact, dim_customer, "customer_id")
    return customer_matches.union(_find_near_matches(fact, dim_product, "product_id"))


def _find_near_matches(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    trimmed_key = F.regexp_replace(key, r"(?U)\A\s+|(?<!\s)\s+\z", "")
    normalized_key = F.lower(trimmed_key).alias("tidied")
    canonical_key = F.min(F.struct(F.length(key), F.col(key) != F.lower(key), key))[key]
    dim_keys = filter_not_null(dimension, key).select(key).distinct()
    return (
        fact.groupBy(key)
        .agg(F.count("*").alias("fact_rows"), F.sum("total_amount").alias("revenue"))
        .join(dim_keys, key, "anti")
        .select(F.col(key).alias("written_key"), normalized_key, "fact_rows", "revenue")
        .join(
            dim_keys.groupBy(normalized_key).agg(canonical_key.alias("likely_key")),
            "tidied",
        )
        .withColumn("column_name", F.lit(key))
        .select("column_name", "written_key", "likely_key", "fact_rows", "revenue")
    )


def _find_orphans(fact: DataFrame, key: str, dim_keys: DataFrame) -> DataFrame:
    return (
        filter_not_null(fact, key)
        .groupBy(key)
        .agg(F.count("*").alias("fact_rows"), F.sum("total_amount").alias("revenue"))
        .join(dim_keys.toDF(key).distinct(), key, "anti")
        .select(
            F.lit(key).alias("column_name"),
            F.col(key).cast(TEXT).alias("missing_key"),
            "fact_rows",
            "revenue",
        )
    )
