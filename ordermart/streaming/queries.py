"""Queries that replay a snapshot's lake through a streaming job and return its output table.

Every function takes a Spark session and a snapshot directory.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.orders import filter_not_null
from ordermart.schemas import DIM_PRODUCT, FACT_ORDERS, STAGING_ORDERS, STAR_TABLES
from ordermart.sources.table import LOAD_ID
from ordermart.streaming import loads, monitors, sessions, totals
from ordermart.streaming.replay import replay_stream


def stream_staging_ingest(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the staging table after streaming ingestion with half of the days arriving late."""
    return replay_stream(spark, snapshot, loads.ingest_staging, late_half=True).read(
        STAGING_ORDERS
    )


def stream_star_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the fact rows inserted by the streaming load, one per new order ID."""
    warehouse = replay_stream(spark, snapshot, loads.load_star, *STAR_TABLES)
    return filter_not_null(
        warehouse.table(FACT_ORDERS).read_with_load_id(), LOAD_ID
    ).drop(LOAD_ID)


def stream_daily_metrics(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return daily sales metrics, updated incrementally as orders arrive."""
    return totals.current_daily_metrics(
        replay_stream(spark, snapshot, totals.track_daily_metrics)
    )


def stream_hourly_revenue(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return order counts and revenue per country over a one-hour sliding window."""
    return totals.sliding_hours(
        replay_stream(spark, snapshot, totals.track_quarter_hours)
    )


def stream_customer_profiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each customer's running totals, first country and repeat status."""
    return totals.current_customers(
        replay_stream(spark, snapshot, totals.track_customers)
    )


def stream_top_products(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each day's top ten products by revenue, re-ranked as orders arrive."""
    return totals.current_top_products(
        replay_stream(spark, snapshot, totals.track_top_products)
    )


def stream_order_sessions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each customer's shopping sessions."""
    return sessions.current_sessions(
        replay_stream(spark, snapshot, sessions.track_sessions)
    )


def stream_quality_monitor(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return quality results per lake partition; IDs seen on earlier days count as duplicates."""
    return replay_stream(spark, snapshot, monitors.monitor_quality).read(
        monitors.DAILY_QUALITY_RESULTS
    )


def stream_price_alerts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return incoming orders whose price is an outlier against the product's reference price."""
    warehouse = replay_stream(spark, snapshot, monitors.alert_on_prices, DIM_PRODUCT)
    return warehouse.read(monitors.PRICE_ALERTS)
