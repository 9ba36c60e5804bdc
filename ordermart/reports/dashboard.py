"""Build and publish the three summary datasets for the sales dashboard."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.aggregates import sum_or_zero
from ordermart.functions.money import divide_to_cents, mean_to_cents
from ordermart.reports.products import (
    DASHBOARD_TOP_N,
    product_ranking_order,
    top_by_revenue,
)
from ordermart.schemas import GRAND_TOTAL, PRICE, TableSpec
from ordermart.session import run_concurrently
from ordermart.sources.warehouse import Warehouse


class Dashboard(NamedTuple):
    """Dashboard datasets: a single KPI row, a daily time series and the top products."""

    headline: DataFrame
    daily_series: DataFrame
    top_products: DataFrame


def compute_kpis(metrics: DataFrame) -> DataFrame:
    """Aggregate the daily metrics table into a single row of KPIs.

    `avg_order_value` weights each day equally; `revenue_per_order` weights each order equally.
    """
    revenue = sum_or_zero("revenue")
    order_count = sum_or_zero("total_orders")
    return metrics.agg(
        revenue.alias("total_revenue"),
        order_count.alias("total_orders"),
        mean_to_cents("avg_order_value", PRICE).alias("avg_order_value"),
        F.count("*").alias("days_of_data"),
        divide_to_cents(revenue, order_count, GRAND_TOTAL).alias("revenue_per_order"),
    )


def daily_series(metrics: DataFrame) -> DataFrame:
    """Return revenue, order count and average order value sorted by date, null dates last."""
    return metrics.orderBy(F.asc_nulls_last("metric_date"))


def dashboard(
    metrics: DataFrame, fact: DataFrame, top_n: int = DASHBOARD_TOP_N
) -> Dashboard:
    """Build the dashboard datasets. Only the product ranking reads the fact table."""
    top_products = top_by_revenue(fact, top_n)
    return Dashboard(compute_kpis(metrics), daily_series(metrics), top_products)


def publish_dashboard(warehouse: Warehouse, datasets: Dashboard) -> Dashboard:
    """Write the datasets to `dashboard_*` tables, so that reads do not trigger expensive jobs."""

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return warehouse.store(TableSpec.for_rows(f"dashboard_{name}", df), df)

    writes = (partial(write_table, name, df) for name, df in datasets._asdict().items())
    kpis, series, products = run_concurrently(warehouse.spark, *writes)
    return Dashboard(
        kpis,
        daily_series(series),
        products.orderBy(*product_ranking_order("total_revenue")),
    )
