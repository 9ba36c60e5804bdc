"""Sketch-based approximations for queries whose exact result requires a large shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.orders import filter_not_null
from ordermart.operators.sketches import (
    build_bloom_filter,
    approx_frequent_values,
    probe_bloom_filter,
)
from ordermart.schemas import AMOUNT, BIGINT, BINARY, DATE, TableSpec

CUSTOMER_SKETCHES = TableSpec(
    "daily_customer_sketches",
    {"order_date": DATE, "row_count": BIGINT, "customers": BINARY},
    key=("order_date",),
)
ORDER_ID_FILTER = TableSpec(
    "order_id_filter", {"word": BIGINT, "bits": BIGINT, "words": BIGINT}, key=("word",)
)

# 2^14 registers: at most 16 kB per day, with a standard error of 0.8%.
_SKETCH_BITS = 14
# KLL sketch size that gives a rank error of about 1 in 5,000.
_QUANTILE_SKETCH_SIZE = 16_384
_QUANTILE_MERGE_GROUPS = 256
# The count error is at most 0.03% of all rows, so a 0.45% threshold separates 0.5% from 0.4%.
_TRACKED_VALUES = 10_000
HEAVY_HITTER_SHARE = 0.0045


def build_customer_sketches(fact: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of customer ids per day."""
    # Hash the id first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _SKETCH_BITS).alias(
        "customers"
    )
    by_day = filter_not_null(fact, "customer_id", "order_date").groupBy("order_date")
    return by_day.agg(F.count("*").alias("row_count"), sketch)


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per day, per month and overall by merging the daily sketches."""
    grain = F.get(F.lit(["day", "month", "total"]), F.bit_count(F.grouping_id()))
    periods = (
        sketches.withColumn("month", F.trunc("order_date", "month"))
        .rollup("month", "order_date")
        .agg(
            grain.alias("grain"),
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
        )
    )
    period_start = F.coalesce("order_date", "month").alias("period_start")
    return periods.select("grain", period_start, "row_count", "customers")


def estimate_order_value_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile order value per month and payment method.

    Sketches are merged in two stages, so that no task receives one from every upstream task.
    """
    month = F.trunc("order_date", "month").alias("month_start")
    size = _QUANTILE_SKETCH_SIZE
    cents = (F.col("total_amount") * 100).cast(BIGINT)
    sketches = (
        filter_not_null(fact, "order_date", "total_amount")
        .withColumn("group", F.spark_partition_id() % _QUANTILE_MERGE_GROUPS)
        .groupBy(month, "payment_method", "group")
        .agg(
            F.count("*").alias("rows"),
            F.kll_sketch_agg_bigint(cents, size).alias("sketch"),
        )
        .groupBy("month_start", "payment_method")
        .agg(
            F.sum("rows").alias("row_count"),
            F.kll_merge_agg_bigint("sketch", size).alias("all"),
        )
    )

    def get_quantile(probability: float) -> Column:
        quantile_cents = F.kll_sketch_get_quantile_bigint("all", F.lit(probability))
        return (quantile_cents.cast("decimal(14,0)") / 100).cast(AMOUNT)

    quantile_cols = {
        "p50": get_quantile(0.5),
        "p90": get_quantile(0.9),
        "p99": get_quantile(0.99),
    }
    return sketches.withColumns(quantile_cols).drop("all")


def find_heavy_hitters(
    fact: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find customers and products whose estimated row share reaches `min_share`, in one scan."""
    keys = fact.unpivot([], ["customer_id", "product_id"], "column_name", "key_value")
    frequent_keys = approx_frequent_values(
        filter_not_null(keys, "key_value"),
        "key_value",
        _TRACKED_VALUES,
        _TRACKED_VALUES,
        ("column_name",),
    )
    return frequent_keys.filter(
        F.col("estimated_rows") >= F.col("total_rows") * min_share
    )


def build_order_id_filter(fact: DataFrame) -> DataFrame:
    """Build a Bloom filter of the fact table's order ids, storing about three bytes per id."""
    return build_bloom_filter(fact, "order_id")


def screen_order_ids(raw: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return distinct incoming order ids with a `maybe_known` flag. False means definitely new."""
    order_ids = filter_not_null(raw, "order_id").select("order_id").distinct()
    return probe_bloom_filter(order_ids, "order_id", bloom_filter, "maybe_known")
