"""Sessionize each customer's orders, with a maximum gap of 30 minutes between consecutive orders.

Spark's session windows either drop late rows or re-emit every session with each batch, and they
sort all of a customer's rows in one task. Instead, each micro-batch is pre-aggregated into
30-minute windows and merged with the stored sessions it could affect. Only changes are appended.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.functions.aggregates import total_orders
from ordermart.operators.orders import filter_not_null
from ordermart.schemas import BIGINT, DATE, REVENUE, TEXT, TIMESTAMP, TableSpec
from ordermart.sources.scratch import materialize
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming.feed import Feed

GAP_SECONDS = 1800

_SESSION_COLUMNS = {
    "customer_id": TEXT,
    "session_start": TIMESTAMP,
    "session_end": TIMESTAMP,
    "total_orders": BIGINT,
    "revenue": REVENUE,
}
# `change` is 1 to insert a session and -1 to retract one that was extended or merged.
SESSION_CHANGES = TableSpec(
    "live_session_changes",
    {**_SESSION_COLUMNS, "change": BIGINT, "end_date": DATE},
    partition_by="end_date",
)


def track_sessions(feed: Feed) -> StreamingQuery:
    """Write a changelog of new, extended and merged sessions. See `current_sessions`."""
    changelog = feed.warehouse.table(SESSION_CHANGES)

    def append_changes(orders: DataFrame, load_id: str) -> None:
        changelog.append(
            compute_session_changes(orders, changelog.rows_without(load_id)), load_id
        )

    def compact(load_id: str) -> None:
        changelog.replace(_compute_net_changes(changelog.rows_without(load_id)))

    orders = filter_not_null(feed.orders(), "customer_id", "order_time")
    order_events = orders.select(
        "customer_id", "order_time", "order_id", "total_amount"
    )
    return feed.start(
        SESSION_CHANGES.name, order_events, append_changes, [SESSION_CHANGES], compact
    )


def current_sessions(warehouse: Warehouse) -> DataFrame:
    """Return the sessions after applying the full changelog, including those still open."""
    return _compute_net_changes(warehouse.read(SESSION_CHANGES)).select(
        *_SESSION_COLUMNS
    )


def compute_session_changes(orders: DataFrame, prior_changes: DataFrame) -> DataFrame:
    """Return the session inserts and retractions caused by new `orders`.

    Prior changes are pruned to partitions from the batch's earliest order, minus the gap, onward.
    """
    intervals = materialize(_preaggregate_orders(orders))
    cutoff_day = intervals.agg(
        F.unix_date((F.min("session_start") - _gap_interval()).cast(DATE))
    ).first()[0]
    recent_changes = prior_changes.filter(
        F.col("end_date") >= F.date_from_unix_date(F.lit(cutoff_day))
    )
    existing = _compute_net_changes(
        recent_changes.join(intervals, "customer_id", "semi")
    ).select(*_SESSION_COLUMNS)
    merged = _merge_intervals(existing.unionByName(intervals))
    return _compute_net_changes(
        merged.withColumn("change", F.lit(1)).union(
            existing.withColumn("change", F.lit(-1))
        )
    )


def _gap_interval() -> Column:
    return F.make_dt_interval(secs=F.lit(GAP_SECONDS))


def _preaggregate_orders(orders: DataFrame) -> DataFrame:
    """Aggregate by customer and 30-minute tumbling window; such orders always share a session."""
    windowed = orders.groupBy(
        "customer_id", F.window("order_time", f"{GAP_SECONDS} seconds")
    )
    return windowed.agg(
        F.min("order_time").alias("session_start"),
        F.max("order_time").alias("session_end"),
        total_orders(),
        F.sum("total_amount").alias("revenue"),
    ).select(*_SESSION_COLUMNS)


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge intervals that overlap or are within the gap. Each customer has under 100 per day."""
    window = Window.partitionBy("customer_id").orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens", F.col("session_start") > max_prior_end + _gap_interval()
        )
        .withColumn("session_no", F.count_if("opens").over(window))
        .groupBy("customer_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("total_orders").alias("total_orders"),
            F.sum("revenue").cast(REVENUE).alias("revenue"),
        )
        .select(*_SESSION_COLUMNS)
    )


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    net_changes = changes.groupBy(*_SESSION_COLUMNS).agg(
        F.sum("change").alias("change")
    )
    return net_changes.filter("change != 0").withColumn(
        "end_date", F.col("session_end").cast(DATE)
    )
