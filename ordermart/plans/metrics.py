"""Full refresh and incremental merge of the daily sales metrics table."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import mean_to_cents
from ordermart.functions.times import is_in_dates
from ordermart.operators.calendar import distinct_days
from ordermart.schemas import DAILY_SALES_METRICS, DAY_REVENUE, FACT_ORDERS, INT, PRICE
from ordermart.sources.warehouse import Warehouse


def daily_metrics(fact: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute order count, revenue and average order value per date, with null on overflow.

    Rows with a null date form their own group, so that revenue reconciles with the fact table.
    """
    return fact.groupBy(F.col("order_date").alias("metric_date")).agg(
        F.count("order_id").try_cast(INT).alias("total_orders"),
        F.sum("total_amount").try_cast(DAY_REVENUE).alias("revenue"),
        mean_to_cents("total_amount", PRICE).alias("avg_order_value"),
        *extra_aggs,
    )


def refresh_metrics(warehouse: Warehouse, fact: DataFrame) -> DataFrame:
    """Overwrite the metrics table with metrics computed from `fact` and return the stored table."""
    return warehouse.store(DAILY_SALES_METRICS, daily_metrics(fact))


def merge_metrics(warehouse: Warehouse, load_id: str) -> list[date | None]:
    """Recompute metrics only for the dates where a load added fact rows, and return those dates."""
    affected_days = distinct_days(
        warehouse.table(FACT_ORDERS).rows_of(load_id), "order_date"
    )
    recompute_metrics(warehouse, affected_days)
    return affected_days


def recompute_metrics(warehouse: Warehouse, days: Collection[date | None]) -> None:
    """Recompute metrics for `days` from their fact table partitions, so reruns are idempotent."""
    recomputed = daily_metrics(
        warehouse.read(FACT_ORDERS).filter(is_in_dates("order_date", days))
    )
    unchanged = warehouse.read(DAILY_SALES_METRICS).filter(
        ~is_in_dates("metric_date", days)
    )
    warehouse.table(DAILY_SALES_METRICS).replace(unchanged.unionByName(recomputed))
