"""Streaming ingestion. Progress is tracked by file, not date, so late files are never skipped."""

from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.functions.validation import keyed_rejection_reason
from ordermart.operators.dedup import first_per_key
from ordermart.operators.orders import (
    filter_not_null,
    filter_rejected_orders,
    filter_valid_orders,
)
from ordermart.plans import star
from ordermart.plans.staging import stage_orders
from ordermart.schemas import (
    BIGINT,
    FACT_ORDERS,
    REJECTED_LAKE_ROWS,
    STAGING_ORDERS,
    TEXT,
    TableSpec,
)
from ordermart.session import run_concurrently
from ordermart.sources.buckets import BucketedTable
from ordermart.sources.scratch import materialize
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming.feed import Feed

# Index of the order IDs in the fact table, with the row count for each.
LOADED_ORDER_IDS = TableSpec(
    "live_booked_ids", {"order_id": TEXT, "fact_rows": BIGINT}, ("order_id",)
)

# Deduplication order: keep the earliest record per order ID, breaking ties by lowest values.
_FIRST_DELIVERY_ORDER = (
    "partition_date",
    "order_time",
    "customer_id",
    "product_id",
    "price",
    "quantity",
    "payment_method",
    "country",
    "order_date",
    "total_amount",
)


def ingest_staging(feed: Feed) -> StreamingQuery:
    """Append the loadable rows of each new file to staging exactly once."""
    write_fn = partial(stage_orders, feed.warehouse)
    tables = [STAGING_ORDERS, REJECTED_LAKE_ROWS]
    return feed.start("staging_ingest", feed.raw(), write_fn, tables)


def load_star(feed: Feed) -> StreamingQuery:
    """Insert the first record for each order ID into the fact table, loading dimensions first.

    Duplicates are ignored however late they arrive, including those in an overwritten partition.
    """
    loader = StarLoader(feed.warehouse)
    raw_df, tables = feed.raw(), [REJECTED_LAKE_ROWS]
    return feed.start(
        "star_load", raw_df, loader.load, tables, loader.compact, ignores_resends=True
    )


class StarLoader:
    """Micro-batch loader for a single run of `load_star`.

    The fact table's order IDs are kept in a bucketed index, so batches are deduplicated without
    shuffling historical data. The first batch compares checksums of the table and the index, and
    rebuilds the index if another job has modified the fact table since the stream last ran.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._fact = warehouse.table(FACT_ORDERS)
        self._ids = BucketedTable(warehouse.spark, warehouse.root, LOADED_ORDER_IDS)
        self._is_in_step = False

    def load(self, raw_df: DataFrame, load_id: str) -> None:
        """Load one micro-batch idempotently."""
        rejected_df = filter_rejected_orders(raw_df, keyed_rejection_reason())
        deduped_df = first_per_key(
            filter_valid_orders(raw_df), "order_id", _FIRST_DELIVERY_ORDER
        )
        incoming_df, *_ = run_concurrently(
            self._warehouse.spark,
            lambda: materialize(deduped_df),
            lambda: self._warehouse.quarantine(
                REJECTED_LAKE_ROWS, rejected_df, load_id
            ),
            lambda: self._catch_up(load_id),
        )
        new_orders_df = materialize(
            incoming_df.join(
                self._ids.look_up(incoming_df, load_id), "order_id", "anti"
            )
        )
        star.append_dimensions(self._warehouse, new_orders_df, load_id)
        run_concurrently(
            self._warehouse.spark,
            lambda: self._fact.append(new_orders_df, load_id),
            lambda: self._ids.append(
                self._ids.in_buckets(_to_id_counts(new_orders_df)), load_id
            ),
        )

    def compact(self, load_id: str) -> None:
        """Compact the order ID index files written by batches before `load_id`."""
        self._ids.compact(load_id, F.sum("fact_rows").alias("fact_rows"))

    def _catch_up(self, load_id: str) -> None:
        if self._is_in_step:
            return
        fact_ids_df = _to_id_counts(self._fact.rows_without(load_id))
        if _checksum(fact_ids_df) != _checksum(self._ids.rows_without(load_id)):
            counts_df = fact_ids_df.groupBy("order_id").agg(
                F.count("*").alias("fact_rows")
            )
            self._ids.replace(self._ids.in_buckets(counts_df))
        self._is_in_step = True


def _to_id_counts(orders_df: DataFrame) -> DataFrame:
    return filter_not_null(orders_df, "order_id").select(
        "order_id", F.lit(1).alias("fact_rows")
    )


def _checksum(ids_df: DataFrame) -> Row:
    return ids_df.agg(
        F.sum(F.xxhash64("order_id").cast("decimal(19,0)") * F.col("fact_rows"))
    ).first()
