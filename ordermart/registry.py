"""Registry of named queries, training jobs and streams.

A query is a public function of (spark, snapshot) in a package's `queries` module.
"""

import inspect
from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ordermart.models import jobs
from ordermart.models import queries as model_queries
from ordermart.plans import queries as plan_queries
from ordermart.quality import queries as quality_queries
from ordermart.reports import queries as report_queries
from ordermart.schemas import FACT_ORDERS, STAGING_ORDERS
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming import loads, monitors, sessions, totals
from ordermart.streaming import queries as stream_queries
from ordermart.streaming.feed import StreamJob

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        plan_queries,
        quality_queries,
        report_queries,
        stream_queries,
        model_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

TRAININGS: dict[str, Callable[[Warehouse, DataFrame, date], DataFrame]] = {
    "segments": jobs.segment_customers,
    "repeat_purchases": jobs.predict_repeat_purchases,
    "spend": jobs.predict_spend,
    "recommendations": jobs.recommend_products,
    "daily_revenue": jobs.forecast_daily_revenue,
}


class Stream(NamedTuple):
    """Callables that start a streaming job and read its current output."""

    start: StreamJob
    read: Callable[[Warehouse], DataFrame]


STREAMS: dict[str, Stream] = {
    "staging_ingest": Stream(
        loads.ingest_staging, partial(Warehouse.read, spec=STAGING_ORDERS)
    ),
    "star_load": Stream(loads.load_star, partial(Warehouse.read, spec=FACT_ORDERS)),
    "daily_metrics": Stream(totals.track_daily_metrics, totals.current_daily_metrics),
    "hourly_revenue": Stream(totals.track_quarter_hours, totals.sliding_hours),
    "customer_profiles": Stream(totals.track_customers, totals.current_customers),
    "top_products": Stream(totals.track_top_products, totals.current_top_products),
    "order_sessions": Stream(sessions.track_sessions, sessions.current_sessions),
    "quality_monitor": Stream(
        monitors.monitor_quality,
        partial(Warehouse.read, spec=monitors.DAILY_QUALITY_RESULTS),
    ),
    "price_alerts": Stream(
        monitors.alert_on_prices, partial(Warehouse.read, spec=monitors.PRICE_ALERTS)
    ),
}
