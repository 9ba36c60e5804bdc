"""Stateful streaming aggregations. Each micro-batch upserts only the keys that changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.functions.aggregates import customer_totals, first_by, total_orders
from ordermart.functions.times import is_in_dates
from ordermart.operators.calendar import distinct_days
from ordermart.operators.ordered import top_n_per_group
from ordermart.operators.orders import filter_not_null
from ordermart.plans.metrics import daily_metrics
from ordermart.plans.star import FIRST_ORDER_SORT_KEYS
from ordermart.reports.products import DASHBOARD_TOP_N, product_ranking_order
from ordermart.schemas import (
    BIGINT,
    DAILY_SALES_METRICS,
    DATE,
    INT,
    REVENUE,
    TEXT,
    TIMESTAMP,
    TableSpec,
)
from ordermart.sources.scratch import materialize
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming.feed import Feed
from ordermart.streaming.live import LiveTable

LIVE_DAILY_METRICS = TableSpec(
    "live_daily_metrics", DAILY_SALES_METRICS.types, DAILY_SALES_METRICS.key
)
QUARTER_HOUR_TOTALS = TableSpec(
    "live_quarter_hours",
    {
        "quarter_start": TIMESTAMP,
        "country": TEXT,
        "total_orders": BIGINT,
        "revenue": REVENUE,
    },
    key=("quarter_start", "country"),
)
CUSTOMER_PROFILES = TableSpec(
    "live_customer_profiles",
    {
        "customer_id": TEXT,
        "total_orders": BIGINT,
        "lifetime_value": REVENUE,
        "first_order_date": DATE,
        "last_order_date": DATE,
        "first_country": TEXT,
        "customer_type": TEXT,
    },
    key=("customer_id",),
)
PRODUCT_REVENUE = TableSpec(
    "live_product_revenue",
    {"order_date": DATE, "product_id": TEXT, "total_revenue": REVENUE},
    key=("order_date", "product_id"),
    partition_by="order_date",
)
TOP_PRODUCTS = TableSpec(
    "live_top_products",
    {
        "order_date": DATE,
        "revenue_rank": INT,
        "product_id": TEXT,
        "total_revenue": REVENUE,
    },
    key=("order_date", "revenue_rank"),
)
_QUARTER_HOUR = "15 minutes"


def track_daily_metrics(feed: Feed) -> StreamingQuery:
    """Maintain daily metrics over all valid incoming rows; a late order restates its order date.

    These have not passed the quality gate, so they are stored separately from published metrics.
    """
    return _start_upsert_stream(feed, LIVE_DAILY_METRICS, daily_metrics(feed.orders()))


def current_daily_metrics(warehouse: Warehouse) -> DataFrame:
    """Return the latest metrics written by `track_daily_metrics`."""
    return LiveTable(warehouse, LIVE_DAILY_METRICS).read()


def track_quarter_hours(feed: Feed) -> StreamingQuery:
    """Total orders and revenue per country and 15-minute event-time window. See `sliding_hours`."""
    window_totals = (
        feed.orders()
        .select("*", F.window("order_time", _QUARTER_HOUR))
        .groupBy(F.col("window.start").alias("quarter_start"), "country")
        .agg(total_orders(), F.sum("total_amount").alias("revenue"))
    )
    return _start_upsert_stream(feed, QUARTER_HOUR_TOTALS, window_totals)


def sliding_hours(warehouse: Warehouse) -> DataFrame:
    """Roll up `QUARTER_HOUR_TOTALS` into one-hour windows that slide every 15 minutes.

    Windowing the pre-aggregated totals avoids counting every order four times in the stream.
    """
    return (
        LiveTable(warehouse, QUARTER_HOUR_TOTALS)
        .read()
        .select("*", F.window("quarter_start", "1 hour", _QUARTER_HOUR))
        .groupBy(F.col("window.start").alias("window_start"), "country")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            F.sum("revenue").cast(REVENUE).alias("revenue"),
        )
    )


def track_customers(feed: Feed) -> StreamingQuery:
    """Maintain each customer's totals and earliest order's country, even if that order is late."""
    first_country = first_by(*FIRST_ORDER_SORT_KEYS)["country"].alias("first_country")
    customers = filter_not_null(feed.orders(), "customer_id").groupBy("customer_id")
    return _start_upsert_stream(
        feed, CUSTOMER_PROFILES, customers.agg(*customer_totals(), first_country)
    )


def current_customers(warehouse: Warehouse) -> DataFrame:
    """Return the latest profiles written by `track_customers`."""
    return LiveTable(warehouse, CUSTOMER_PROFILES).read()


def track_top_products(feed: Feed, count: int = DASHBOARD_TOP_N) -> StreamingQuery:
    """Maintain daily top products. All totals are kept, so a product can re-enter the ranking."""
    sales = filter_not_null(feed.orders(), "product_id", "order_date", "total_amount")
    revenue = sales.groupBy(*PRODUCT_REVENUE.key).agg(
        F.sum("total_amount").alias("total_revenue")
    )
    revenue_table = LiveTable(feed.warehouse, PRODUCT_REVENUE)
    ranking_table = LiveTable(feed.warehouse, TOP_PRODUCTS)

    def update_rankings(updates: DataFrame, load_id: str) -> None:
        # A stateful stream's Spark session cannot rebalance, so it would write a file per task and day.
        updates = materialize(updates, feed.warehouse.spark)
        revenue_table.upsert(updates, load_id)
        affected_totals = revenue_table.read().filter(
            is_in_dates("order_date", distinct_days(updates, "order_date"))
        )
        sort_keys = product_ranking_order("total_revenue")
        top_products = top_n_per_group(
            affected_totals, ["order_date"], sort_keys, count, "revenue_rank"
        )
        ranking_table.upsert(top_products, load_id)

    def compact(load_id: str) -> None:
        revenue_table.compact(load_id)
        ranking_table.compact(load_id)

    tables = [PRODUCT_REVENUE, TOP_PRODUCTS]
    return feed.start(TOP_PRODUCTS.name, revenue, update_rankings, tables, compact)


def current_top_products(warehouse: Warehouse) -> DataFrame:
    """Return the latest ranking written by `track_top_products`."""
    return LiveTable(warehouse, TOP_PRODUCTS).read()


def _start_upsert_stream(
    feed: Feed, spec: TableSpec, totals: DataFrame
) -> StreamingQuery:
    table = LiveTable(feed.warehouse, spec)
    return feed.start(spec.name, totals, table.upsert, [spec], table.compact)
