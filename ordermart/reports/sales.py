"""Sales reports over time and by dimension."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.aggregates import sum_or_zero, total_orders
from ordermart.functions.money import divide_to_cents
from ordermart.operators.calendar import fill_missing_dates
from ordermart.operators.dimensions import get_customer_attributes, get_product_prices
from ordermart.operators.joins import join_lookup, join_lookups
from ordermart.operators.orders import filter_not_null
from ordermart.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_ORDERS,
    GRAND_TOTAL,
    REVENUE,
    TableSpec,
)

WIDE_ORDERS = TableSpec(
    "wide_orders",
    {
        name: dtype
        for spec in (FACT_ORDERS, DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE)
        for name, dtype in spec.types.items()
        if name != "date_key"
    },
)
_DAYS_PER_WEEK = 7


def sales_trend(fact: DataFrame) -> DataFrame:
    """Build gap-free daily revenue with a 7-day mean, running total and week-over-week change."""
    by_day = filter_not_null(fact, "order_date").groupBy(
        F.col("order_date").alias("day")
    )
    daily = by_day.agg(total_orders(), sum_or_zero("total_amount").alias("revenue"))
    # The unpartitioned window holds only one row per calendar day, regardless of order volume.
    window = Window.orderBy("day")
    revenue = F.col("revenue")
    window_7d = window.rowsBetween(1 - _DAYS_PER_WEEK, Window.currentRow)
    avg_7d = divide_to_cents(
        F.sum(revenue).over(window_7d), F.count("*").over(window_7d), REVENUE
    )
    series = fill_missing_dates(daily, "day").select(
        F.col("day").alias("metric_date"),
        "total_orders",
        revenue,
        avg_7d.alias("revenue_7d_avg"),
        F.sum(revenue).over(window).cast(GRAND_TOTAL).alias("revenue_to_date"),
        (revenue - F.lag(revenue, _DAYS_PER_WEEK).over(window))
        .cast(GRAND_TOTAL)
        .alias("week_change"),
    )
    return series.orderBy("metric_date")


def country_payment_cube(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Cube orders, customers and revenue by customer country and payment method, with subtotals."""
    customer_sales = fact.groupBy("customer_id", "payment_method").agg(
        total_orders(), F.sum("total_amount").alias("revenue")
    )
    grains = F.lit(["country_payment", "country", "payment", "total"])
    return (
        join_lookup(
            customer_sales, get_customer_attributes(dim_customer), "customer_id"
        )
        .cube("country", "payment_method")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("total_orders").alias("total_orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("revenue").cast(REVENUE).alias("revenue"),
        )
        .select(
            "grain", "country", "payment_method", "total_orders", "customers", "revenue"
        )
    )


def calendar_rollup(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Roll up orders, revenue and weekend revenue by month, quarter, year and grand total.

    Rows with no match in `dim_date` are grouped under a null year, so that all grains reconcile.
    """
    by_day = fact.groupBy(F.col("order_date").alias("date_key"))
    daily = by_day.agg(total_orders(), F.sum("total_amount").alias("revenue"))
    rollup_cols = ["year", "quarter", "month"]
    grain = F.get(
        F.lit(["month", "quarter", "year", "total"]), F.bit_count(F.grouping_id())
    )
    weekend_revenue = F.when(F.col("is_weekend"), F.col("revenue"))
    return (
        daily.join(dim_date, "date_key", "left")
        .rollup(*rollup_cols)
        .agg(
            grain.alias("grain"),
            F.sum("total_orders").alias("total_orders"),
            sum_or_zero("revenue").cast(REVENUE).alias("revenue"),
            sum_or_zero(weekend_revenue).cast(REVENUE).alias("weekend_revenue"),
        )
        .select("grain", *rollup_cols, "total_orders", "revenue", "weekend_revenue")
    )


def wide_orders(
    fact: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Join customer, product and date attributes to the fact table, keeping its row count."""
    denormalized = join_lookups(
        fact,
        order_date=dim_date.withColumnRenamed("date_key", "order_date"),
        product_id=get_product_prices(dim_product),
        customer_id=get_customer_attributes(dim_customer),
    )
    return denormalized.select(*WIDE_ORDERS.columns)
