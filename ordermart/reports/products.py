"""Product rankings and prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.aggregates import total_orders
from ordermart.functions.money import is_price_outlier, mean_to_cents, price_bounds
from ordermart.operators.dimensions import get_customer_attributes, get_product_prices
from ordermart.operators.joins import join_lookup
from ordermart.operators.ordered import top_n_per_group, with_running_totals
from ordermart.operators.orders import filter_not_null
from ordermart.schemas import AMOUNT, DOUBLE, PRICE
from ordermart.sources.scratch import materialize

REPORT_TOP_N = 20
DASHBOARD_TOP_N = 10
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def product_ranking_order(revenue_col: str) -> list[Column]:
    """Return the sort order for all product rankings: revenue descending, then id, nulls last."""
    return [F.desc_nulls_last(revenue_col), F.asc_nulls_last("product_id")]


def top_products(fact: DataFrame, top_n: int = REPORT_TOP_N) -> DataFrame:
    """Return the top products by revenue, with order count, average order value and units sold."""
    sales = fact.groupBy("product_id").agg(
        total_orders(),
        F.sum("total_amount").alias("total_revenue"),
        mean_to_cents("total_amount", AMOUNT).alias("avg_order_value"),
        F.sum("quantity").alias("units_sold"),
    )
    return sales.orderBy(*product_ranking_order("total_revenue")).limit(top_n)


def top_by_revenue(fact: DataFrame, top_n: int = DASHBOARD_TOP_N) -> DataFrame:
    """Return only the id and revenue of the top products."""
    return top_products(fact, top_n).select("product_id", "total_revenue")


def top_per_country(
    fact: DataFrame, dim_customer: DataFrame, top_n: int = DASHBOARD_TOP_N
) -> DataFrame:
    """Return the top products by revenue for each customer country and month."""
    sales = filter_not_null(fact, "product_id", "order_date", "total_amount")
    revenue = (
        join_lookup(sales, get_customer_attributes(dim_customer), "customer_id")
        .groupBy(
            "country", F.trunc("order_date", "month").alias("month_start"), "product_id"
        )
        .agg(F.sum("total_amount").alias("revenue"))
    )
    group_cols = ["country", "month_start"]
    ranked = top_n_per_group(
        revenue, group_cols, product_ranking_order("revenue"), top_n, "revenue_rank"
    )
    return ranked.select(*group_cols, "revenue_rank", "product_id", "revenue")


def revenue_classes(fact: DataFrame) -> DataFrame:
    """Rank products with positive revenue into ABC classes: A (80% of revenue), B (15%) and C."""
    revenue = F.col("revenue")
    by_product = filter_not_null(fact, "product_id").groupBy("product_id")
    sales = materialize(
        by_product.agg(F.sum("total_amount").alias("revenue")).filter(revenue > 0)
    )
    ranked = with_running_totals(
        sales,
        [],
        product_ranking_order("revenue"),
        revenue_rank=F.lit(1),
        so_far=revenue,
    ).withColumn("total", sales.agg(F.sum(revenue)).scalar())
    total = F.col("total")
    scaled_preceding_revenue = (F.col("so_far") - revenue) * 100
    revenue_class = (
        F.when(scaled_preceding_revenue < total * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_revenue < total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "revenue",
        "revenue_rank",
        (F.col("so_far").cast(DOUBLE) / total.cast(DOUBLE)).alias("cumulative_share"),
        revenue_class.alias("revenue_class"),
    )


def price_drift(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Compare each product's overall average price with its dimension price, set at first load."""
    avg_price = mean_to_cents("price", PRICE).alias("avg_price")
    return (
        filter_not_null(fact, "product_id")
        .groupBy("product_id")
        .agg(F.count("price").alias("priced_rows"), avg_price)
        .join(get_product_prices(dim_product, "frozen_price"), "product_id", "left")
        .withColumn("drift", F.col("avg_price") - F.col("frozen_price"))
    )


def median_prices(priced_orders: DataFrame) -> DataFrame:
    """Compute each product's exact `median_price` from its row counts per distinct price."""
    counts = materialize(priced_orders.groupBy("product_id", "price").count())
    total_counts = counts.groupBy("product_id").agg(F.sum("count").alias("size"))
    cumulative = with_running_totals(
        counts, ["product_id"], ["price"], at_most=F.col("count")
    )
    running_count = F.col("at_most")
    total = F.col("size")
    is_middle = (2 * running_count >= total) & (
        2 * (running_count - F.col("count")) <= total
    )
    middle_prices = join_lookup(cumulative, total_counts, "product_id").filter(
        is_middle
    )
    median = F.avg("price").cast("decimal(11,3)").alias("median_price")
    return middle_prices.groupBy("product_id").agg(median)


def price_outliers(fact: DataFrame) -> DataFrame:
    """Return fact rows whose positive price is an outlier relative to the product's median."""
    priced_orders = filter_not_null(fact, "product_id").filter(F.col("price") > 0)
    medians = median_prices(priced_orders).withColumns(
        price_bounds(F.col("median_price"))
    )
    return (
        join_lookup(priced_orders, materialize(medians), "product_id", how="inner")
        .filter(is_price_outlier(F.col("price")))
        .select("order_id", "product_id", "order_date", "price", "median_price")
    )
