"""Replay a snapshot's lake through a streaming job to inspect the job's output."""

from pyspark.sql import SparkSession

from ordermart.functions.times import is_in_dates
from ordermart.operators.calendar import distinct_days
from ordermart.schemas import LAKE_ORDERS, TableSpec
from ordermart.sources.snapshot import branch_warehouse, read_table, create_scratch_lake
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming.feed import Feed, StreamJob


def replay_stream(
    spark: SparkSession,
    snapshot: str,
    job: StreamJob,
    *tables: TableSpec,
    late_half: bool = False
) -> Warehouse:
    """Replay the lake through a streaming job on an isolated branch of the snapshot's `tables`.

    Daily partitions are published in two batches. Between them, the stream stops and restarts from
    its checkpoint. With `late_half`, the older partitions arrive after the newer ones.
    """
    feed = Feed(create_scratch_lake(spark), branch_warehouse(spark, snapshot, *tables))
    orders = read_table(spark, snapshot, LAKE_ORDERS)
    dates = sorted(distinct_days(orders, "partition_date"), reverse=late_half)
    midpoint = len(dates) // 2
    for batch_dates in (dates[:midpoint], dates[midpoint:]):
        feed.lake.publish(orders.filter(is_in_dates("partition_date", batch_dates)))
        job(feed).awaitTermination()
    return feed.warehouse
