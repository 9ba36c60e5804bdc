"""Entry points that fit models to a snapshot. Each takes a Spark session and the snapshot path."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermart.models import anomalies, catalogue, demand, jobs
from ordermart.schemas import DIM_CUSTOMER, FACT_ORDERS, LAKE_ORDERS
from ordermart.sources.snapshot import read_table, read_tables, create_scratch_warehouse

CUTOFF = date(2025, 12, 13)


def product_rank(spark: SparkSession, snapshot: str) -> DataFrame:
    """Score products by PageRank over customers' purchase sequences."""
    return catalogue.product_rank(read_table(spark, snapshot, LAKE_ORDERS))


def product_families(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group products into families by shared buyers, as the product dimension has no categories."""
    return catalogue.build_product_families(read_table(spark, snapshot, FACT_ORDERS))


def product_demand_smoothing(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute weekly units and smoothed demand for each product."""
    return demand.compute_smoothed_demand(read_table(spark, snapshot, FACT_ORDERS))


def price_elasticity(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the price elasticity of order quantity for each product."""
    return demand.estimate_price_elasticity(read_table(spark, snapshot, FACT_ORDERS))


def customer_segments(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    fact = read_table(spark, snapshot, FACT_ORDERS)
    return jobs.segment_customers(create_scratch_warehouse(spark), fact)


def repeat_purchase_model(
    spark: SparkSession, snapshot: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict which customers will order again in the 30 days after `cutoff`."""
    fact = read_table(spark, snapshot, FACT_ORDERS)
    return jobs.predict_repeat_purchases(create_scratch_warehouse(spark), fact, cutoff)


def customer_spend_forecast(
    spark: SparkSession, snapshot: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each customer's spend in the 30 days after `cutoff`."""
    fact = read_table(spark, snapshot, FACT_ORDERS)
    return jobs.predict_spend(create_scratch_warehouse(spark), fact, cutoff)


def product_recommendations(
    spark: SparkSession, snapshot: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten new products to each customer based on purchases up to `cutoff`."""
    fact = read_table(spark, snapshot, FACT_ORDERS)
    return jobs.recommend_products(create_scratch_warehouse(spark), fact, cutoff)


def daily_revenue_forecast(
    spark: SparkSession, snapshot: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast daily revenue per payment method for the two weeks after `cutoff`."""
    fact = read_table(spark, snapshot, FACT_ORDERS)
    return jobs.forecast_daily_revenue(create_scratch_warehouse(spark), fact, cutoff)


def order_anomaly_scores(spark: SparkSession, snapshot: str) -> DataFrame:
    """Score each lake order for anomalies in price, quantity, time, country and payment method."""
    tables = read_tables(spark, snapshot, LAKE_ORDERS, FACT_ORDERS, DIM_CUSTOMER)
    return anomalies.score_anomalies(*tables)
