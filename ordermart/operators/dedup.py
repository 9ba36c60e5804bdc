"""Deduplicate rows by key using an explicit sort order."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.aggregates import first_by
from ordermart.operators.joins import join_lookup
from ordermart.sources.scratch import materialize


class DeduplicationResult(NamedTuple):
    """The input split into retained rows (`kept`) and dropped duplicates (`surplus`).

    `repeated` holds each duplicate key and its row count (`copies`).
    """

    kept: DataFrame
    surplus: DataFrame
    repeated: DataFrame


def first_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the `order_by` columns of the first row per non-null key (ascending, nulls last).

    Any additional `aggregates` are computed over all of the key's rows in the same pass.
    """
    grouped = df.filter(F.isnotnull(key)).groupBy(key)
    first_rows = grouped.agg(first_by(*order_by).alias("_first"), *aggregates)
    return first_rows.withColumns(
        {name: F.col("_first")[name] for name in order_by}
    ).drop("_first")


def find_duplicate_keys(
    df: DataFrame, key: str, count_col: str = "copies"
) -> DataFrame:
    """Return duplicate `key` values, including null, with their row counts in `count_col`."""
    return (
        df.groupBy(key).agg(F.count("*").alias(count_col)).filter(F.col(count_col) > 1)
    )


def deduplicate(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DeduplicationResult:
    """Split rows with non-null keys into each key's first row by `order_by` and its duplicates.

    Keys are counted first so that only rows with duplicate keys need to be compared.
    """
    duplicate_keys = materialize(find_duplicate_keys(df, key))
    with_counts = join_lookup(df, duplicate_keys, key)
    # The row ID breaks ties between identical rows; materializing keeps it stable across retries.
    with_row_ids = with_counts.withColumn("_row", F.monotonically_increasing_id())
    duplicate_rows = materialize(with_row_ids.filter(F.isnotnull("copies")))
    first_ids = materialize(
        first_per_key(duplicate_rows, key, [*order_by, "_row"]).select("_row")
    )
    unique_rows = with_counts.filter(F.isnull("copies")).select(*df.columns)
    return DeduplicationResult(
        kept=unique_rows.union(
            duplicate_rows.join(first_ids, "_row", "semi").select(*df.columns)
        ),
        surplus=duplicate_rows.join(first_ids, "_row", "anti").select(*df.columns),
        repeated=duplicate_keys,
    )
