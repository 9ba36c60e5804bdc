"""Report queries. Every function takes a SparkSession and a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.plans.metrics import refresh_metrics
from ordermart.reports import (
    activity,
    baskets,
    customers,
    dashboard,
    estimates,
    products,
    runs,
    sales,
)
from ordermart.schemas import (
    DAILY_SALES_METRICS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_ORDERS,
    LAKE_ORDERS,
    RUN_LOG,
)
from ordermart.sources.snapshot import read_table, read_tables, create_scratch_warehouse


def dashboard_refresh(spark: SparkSession, snapshot: str) -> DataFrame:
    """Refresh the metrics, write the three dashboard datasets and return the KPI row."""
    warehouse = create_scratch_warehouse(spark)
    fact = read_table(spark, snapshot, FACT_ORDERS)
    datasets = dashboard.dashboard(refresh_metrics(warehouse, fact), fact)
    return dashboard.publish_dashboard(warehouse, datasets).headline


def daily_sales_series(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the last published metrics by date. They exclude data the quality gate rejected."""
    return dashboard.daily_series(read_table(spark, snapshot, DAILY_SALES_METRICS))


def daily_sales_trend(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute moving average, cumulative and week-over-week revenue for every calendar day."""
    return sales.sales_trend(read_table(spark, snapshot, FACT_ORDERS))


def country_payment_cube(spark: SparkSession, snapshot: str) -> DataFrame:
    """Aggregate sales by customer country and payment method, with subtotals and a grand total."""
    return sales.country_payment_cube(
        *read_tables(spark, snapshot, FACT_ORDERS, DIM_CUSTOMER)
    )


def calendar_rollup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Roll up sales by month, quarter and year."""
    return sales.calendar_rollup(*read_tables(spark, snapshot, FACT_ORDERS, DIM_DATE))


def wide_orders_export(spark: SparkSession, snapshot: str) -> DataFrame:
    """Denormalize the star schema for reporting tools, write it and return the stored table."""
    denormalized = sales.wide_orders(
        *read_tables(spark, snapshot, FACT_ORDERS, *DIMENSIONS)
    )
    return create_scratch_warehouse(spark).store(sales.WIDE_ORDERS, denormalized)


def top_products_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the top 20 products by revenue."""
    return products.top_products(read_table(spark, snapshot, FACT_ORDERS))


def top_products_by_revenue(
    spark: SparkSession, snapshot: str, count: int = products.DASHBOARD_TOP_N
) -> DataFrame:
    """Return the top `count` products by revenue for the dashboard."""
    return products.top_by_revenue(read_table(spark, snapshot, FACT_ORDERS), count)


def top_products_per_country(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the top 10 products by revenue for each customer country and month."""
    return products.top_per_country(
        *read_tables(spark, snapshot, FACT_ORDERS, DIM_CUSTOMER)
    )


def product_revenue_classes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes."""
    return products.revenue_classes(read_table(spark, snapshot, FACT_ORDERS))


def product_avg_price(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute average prices over all orders and their drift from the product dimension."""
    return products.price_drift(*read_tables(spark, snapshot, FACT_ORDERS, DIM_PRODUCT))


def price_outliers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find order prices that look like data entry errors, such as a misplaced decimal point."""
    return products.price_outliers(read_table(spark, snapshot, FACT_ORDERS))


def product_affinity(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find product pairs bought by the same customers."""
    return baskets.product_affinity(read_table(spark, snapshot, FACT_ORDERS))


def frequent_product_sets(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find bundle candidates: products often ordered by the same customer on the same day."""
    return baskets.frequent_product_sets(read_table(spark, snapshot, FACT_ORDERS))


def customer_analytics(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute each customer's lifetime value and repeat-buyer status."""
    return customers.customer_analytics(read_table(spark, snapshot, FACT_ORDERS))


def repeat_customers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return customers with more than one fact row."""
    return customers.repeat_customers(read_table(spark, snapshot, FACT_ORDERS))


def rfm_scores(spark: SparkSession, snapshot: str) -> DataFrame:
    """Score each customer on recency, frequency and monetary value."""
    return customers.rfm_scores(read_table(spark, snapshot, FACT_ORDERS))


def customer_country_history(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write the SCD Type 2 history of customer countries and return the stored table."""
    history = customers.country_history(read_table(spark, snapshot, LAKE_ORDERS))
    return create_scratch_warehouse(spark).store(customers.COUNTRY_HISTORY, history)


def purchase_timeline(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each customer's order dates, with the days between them and cumulative revenue."""
    return activity.purchase_timeline(read_table(spark, snapshot, FACT_ORDERS))


def new_and_returning_daily(spark: SparkSession, snapshot: str) -> DataFrame:
    """Split daily customer counts and revenue into new and returning."""
    return activity.new_and_returning(read_table(spark, snapshot, FACT_ORDERS))


def cohort_retention(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute retention for each monthly cohort of new customers."""
    return activity.cohort_retention(read_table(spark, snapshot, FACT_ORDERS))


def rolling_active_customers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute exact 1-day, 7-day and 28-day active customer counts."""
    return activity.rolling_active_customers(read_table(spark, snapshot, FACT_ORDERS))


def run_history(
    spark: SparkSession, snapshot: str, count: int = runs.RUN_HISTORY_LIMIT
) -> DataFrame:
    """Return the latest runs in the audit log."""
    return runs.run_history(read_table(spark, snapshot, RUN_LOG), count)


def run_reliability(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute reliability metrics for each scheduled job."""
    return runs.run_reliability(read_table(spark, snapshot, RUN_LOG))


def missed_run_days(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find backfill candidates: days on which a scheduled job was skipped or never succeeded."""
    return runs.find_missed_days(read_table(spark, snapshot, RUN_LOG))


def overlapping_runs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find runs that started before an earlier run of the same job had ended."""
    return runs.overlapping_runs(read_table(spark, snapshot, RUN_LOG))


def approx_active_customers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write daily sketches and use them to estimate daily, monthly and total active customers."""
    sketches = estimates.build_customer_sketches(
        read_table(spark, snapshot, FACT_ORDERS)
    )
    stored_sketches = create_scratch_warehouse(spark).store(
        estimates.CUSTOMER_SKETCHES, sketches
    )
    return estimates.estimate_active_customers(stored_sketches)


def approx_order_value_quantiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate p50, p90 and p99 order values per month and payment method."""
    return estimates.estimate_order_value_quantiles(
        read_table(spark, snapshot, FACT_ORDERS)
    )


def approx_heavy_hitters(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the customers and products that dominate order volume, using approximate counts."""
    return estimates.find_heavy_hitters(read_table(spark, snapshot, FACT_ORDERS))


def approx_known_order_screen(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write a Bloom filter of the fact table's order ids and probe it with the lake's ids."""
    fact, raw = read_tables(spark, snapshot, FACT_ORDERS, LAKE_ORDERS)
    bloom_filter = estimates.build_order_id_filter(fact)
    stored_filter = create_scratch_warehouse(spark).store(
        estimates.ORDER_ID_FILTER, bloom_filter
    )
    return estimates.screen_order_ids(raw, stored_filter)
