"""Market basket analysis: products that are bought together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import join_lookups
from ordermart.operators.orders import filter_not_null
from ordermart.operators.pairs import find_frequent_pairs
from ordermart.operators.triples import find_frequent_itemsets
from ordermart.session import run_concurrently
from ordermart.sources.scratch import materialize

MIN_SUPPORT = 5


def get_distinct_purchases(fact: DataFrame) -> DataFrame:
    """Return the distinct (`customer_id`, `product_id`) pairs, materialized for reuse."""
    purchases = filter_not_null(fact, "customer_id", "product_id")
    return materialize(purchases.select("customer_id", "product_id").distinct())


def count_shared_buyers(
    purchases: DataFrame, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Count shared and per-product buyers for pairs with at least `min_support` shared buyers.

    Expects the output of `get_distinct_purchases`.
    """
    pair_counts, buyer_counts = run_concurrently(
        purchases.sparkSession,
        lambda: materialize(
            find_frequent_pairs(purchases.toDF("basket", "item"), min_support).counts
        ),
        lambda: materialize(purchases.groupBy("product_id").count()),
    )
    return join_lookups(
        pair_counts.toDF("product_a", "product_b", "shared_buyers"),
        product_a=buyer_counts.toDF("product_a", "buyers_a"),
        product_b=buyer_counts.toDF("product_b", "buyers_b"),
    ).select("product_a", "product_b", "shared_buyers", "buyers_a", "buyers_b")


def product_affinity(fact: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Compute confidence and lift of the association rule a -> b for frequent product pairs."""
    purchases = get_distinct_purchases(fact)
    customer_count = purchases.agg(F.count_distinct("customer_id")).scalar()
    confidence = F.col("shared_buyers") / F.col("buyers_a")
    lift = confidence * customer_count / F.col("buyers_b")
    return count_shared_buyers(purchases, min_support).withColumns(
        {"confidence": confidence, "lift": lift}
    )


def frequent_product_sets(fact: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Find frequent itemsets of two or three products, with one basket per customer and day."""
    basket_items = filter_not_null(
        fact, "customer_id", "order_date", "product_id"
    ).select(
        F.struct("customer_id", "order_date").alias("basket"),
        F.col("product_id").alias("item"),
    )
    itemsets = find_frequent_itemsets(materialize(basket_items.distinct()), min_support)
    return itemsets.toDF("product_a", "product_b", "product_c", "baskets")
