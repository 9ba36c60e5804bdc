"""Find the fact rows and dates that cause quality gate failures."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.calendar import fill_missing_dates
from ordermart.operators.dedup import find_duplicate_keys
from ordermart.operators.joins import join_lookup
from ordermart.operators.orders import filter_not_null
from ordermart.sources.scratch import materialize


def find_invalid_fact_rows(fact: DataFrame) -> DataFrame:
    """Return the fact rows that violate at least one rule, with a boolean flag per rule."""
    amount = F.col("total_amount")
    violations = {
        "null_id": F.isnull("order_id"),
        "null_date": F.isnull("order_date"),
        "non_positive": amount.isNotNull() & (amount <= 0),
        "wrong_total": ~amount.eqNullSafe(F.col("price") * F.col("quantity")),
    }
    return fact.filter(reduce(or_, violations.values())).withColumns(violations)


def check_quality_by_day(fact: DataFrame) -> DataFrame:
    """Return the quality gate's counts and pass status for each calendar day in the fact table.

    A row is a duplicate if its id appears on any other fact row, regardless of date.
    """
    duplicates = materialize(
        find_duplicate_keys(filter_not_null(fact, "order_id"), "order_id")
    )
    daily_counts = (
        join_lookup(filter_not_null(fact, "order_date"), duplicates, "order_id")
        .groupBy("order_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("order_id")).alias("null_ids"),
            F.count("copies").alias("duplicate_rows"),
            F.count_if(F.col("total_amount") <= 0).alias("non_positive"),
        )
    )
    passed = (
        (F.col("row_count") > 0)
        & (F.col("null_ids") == 0)
        & (F.col("duplicate_rows") == 0)
    )
    return fill_missing_dates(daily_counts, "order_date").withColumn("passed", passed)
