"""Streaming data quality checks on orders. Failures are recorded and never stop the stream."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.functions.aggregates import sum_or_zero
from ordermart.functions.money import is_price_outlier, price_bounds
from ordermart.operators.dimensions import get_product_prices
from ordermart.operators.joins import join_lookup
from ordermart.operators.orders import filter_not_null, with_validity
from ordermart.schemas import BIGINT, DATE, DIM_PRODUCT, BOOLEAN, PRICE, TEXT, TableSpec
from ordermart.session import run_concurrently
from ordermart.sources.buckets import BucketedTable
from ordermart.sources.scratch import materialize
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming.feed import Feed

PRICE_ALERTS = TableSpec(
    "live_price_alerts",
    {
        "order_id": TEXT,
        "product_id": TEXT,
        "order_timestamp": TEXT,
        "price": PRICE,
        "reference_price": PRICE,
    },
)
DAILY_QUALITY_RESULTS = TableSpec(
    "live_day_verdicts",
    {
        "partition_date": DATE,
        "row_count": BIGINT,
        "invalid_rows": BIGINT,
        "null_ids": BIGINT,
        "repeated_rows": BIGINT,
        "non_positive": BIGINT,
        "passed": BOOLEAN,
    },
    key=("partition_date",),
)

# Quality monitor state: daily counts for each batch, and the first-seen date of each order ID.
_COUNT_COLUMNS = (
    "row_count",
    "invalid_rows",
    "null_ids",
    "repeated_rows",
    "non_positive",
)
DAILY_QUALITY_COUNTS = TableSpec(
    "live_day_tallies",
    {"partition_date": DATE, **dict.fromkeys(_COUNT_COLUMNS, BIGINT)},
)
SEEN_IDS = TableSpec(
    "live_seen_order_ids", {"order_id": TEXT, "first_day": DATE}, ("order_id",)
)


def alert_on_prices(feed: Feed) -> StreamingQuery:
    """Write an alert for each order whose price is an outlier against the product dimension.

    The dimension is reloaded for every micro-batch, so new products are covered as they are added.
    """
    warehouse = feed.warehouse
    ref_price = F.col("reference_price")

    def write_alerts(orders: DataFrame, load_id: str) -> None:
        prices = get_product_prices(
            warehouse.read(DIM_PRODUCT), "reference_price"
        ).filter(ref_price > 0)
        bounds = prices.withColumns(price_bounds(ref_price))
        orders_with_bounds = join_lookup(orders, bounds, "product_id", how="inner")
        alerts = orders_with_bounds.filter(is_price_outlier(F.col("price")))
        warehouse.table(PRICE_ALERTS).append(alerts, load_id)

    orders = feed.orders().select("order_id", "product_id", "order_timestamp", "price")
    return feed.start(PRICE_ALERTS.name, orders, write_alerts, [PRICE_ALERTS])


def monitor_quality(feed: Feed) -> StreamingQuery:
    """Update the quality result for each daily lake partition as its files arrive."""
    process_batch = partial(check_batch, feed.warehouse)
    tables = [DAILY_QUALITY_RESULTS, DAILY_QUALITY_COUNTS, SEEN_IDS]

    def compact(load_id: str) -> None:
        _get_seen_ids_table(feed.warehouse).compact(
            load_id, F.min("first_day").alias("first_day")
        )

    return feed.start(
        DAILY_QUALITY_RESULTS.name, feed.raw(), process_batch, tables, compact
    )


def check_batch(warehouse: Warehouse, raw: DataFrame, load_id: str) -> None:
    """Process one micro-batch for `monitor_quality`.

    Every valid row with an ID is first counted as a duplicate, then one is subtracted on each ID's
    first-seen date. If a late file contains an earlier occurrence, the adjustment moves to that
    date, so the results do not depend on file arrival order or batching.
    """
    non_positive = (F.col("total_amount") <= 0).alias("non_positive")
    validated = with_validity(raw).select(
        "partition_date", "order_id", "valid", non_positive
    )
    batch_df = materialize(validated)
    is_valid = F.col("valid")
    has_id = F.isnotnull("order_id")
    counts = batch_df.groupBy("partition_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(~is_valid).alias("invalid_rows"),
        F.count_if(is_valid & ~has_id).alias("null_ids"),
        F.count_if(is_valid & has_id).alias("repeated_rows"),
        F.count_if(is_valid & F.col("non_positive")).alias("non_positive"),
    )
    seen_ids = _get_seen_ids_table(warehouse)
    counts_table = warehouse.table(DAILY_QUALITY_COUNTS)
    first_seen = materialize(
        _get_first_seen_updates(batch_df.filter(is_valid & has_id), seen_ids, load_id)
    )
    adjustments = first_seen.select("first_day", F.lit(-1)).union(
        first_seen.select("former_day", F.lit(1))
    )
    adjustments = filter_not_null(
        adjustments.toDF("partition_date", "repeated_rows"), "partition_date"
    )
    adjusted_counts = _sum_daily_counts(
        counts.unionByName(adjustments, allowMissingColumns=True)
    )
    run_concurrently(
        warehouse.spark,
        partial(seen_ids.append, seen_ids.in_buckets(first_seen), load_id),
        partial(counts_table.append, adjusted_counts, load_id),
    )
    violations = F.col("invalid_rows") + F.col("null_ids") + F.col("repeated_rows")
    warehouse.store(
        DAILY_QUALITY_RESULTS,
        _sum_daily_counts(counts_table.read()).withColumn("passed", violations == 0),
    )


def _get_seen_ids_table(warehouse: Warehouse) -> BucketedTable:
    return BucketedTable(warehouse.spark, warehouse.root, SEEN_IDS)


def _get_first_seen_updates(
    orders: DataFrame, seen_ids: BucketedTable, load_id: str
) -> DataFrame:
    """Return IDs that are new or whose `first_day` precedes the stored date (`former_day`)."""
    batch_ids = materialize(
        orders.groupBy("order_id").agg(F.min("partition_date").alias("first_day"))
    )
    matches_by_id = seen_ids.look_up(batch_ids, load_id).groupBy("order_id")
    existing_ids = matches_by_id.agg(F.min("first_day").alias("former_day"))
    is_earliest = F.isnull("former_day") | (F.col("first_day") < F.col("former_day"))
    return batch_ids.join(existing_ids, "order_id", "left").filter(is_earliest)


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("partition_date").agg(
        *(sum_or_zero(c).alias(c) for c in _COUNT_COLUMNS)
    )
