"""Product recommendations using cluster-based collaborative filtering.

Customers and products are co-clustered by label propagation (Raghavan, Albert and Kumara, 2007).
Each product starts with its own cluster label (the `taste` column), then customers and products
alternately adopt the label with the highest weight among their orders. A product's score for a
customer is the fraction of their cluster who bought it, plus a small global popularity term.

For a customer who has bought n products, the exact top 10 lies within their cluster's top n + 10
and the top n + 10 best sellers. All purchases are used, and the cost is linear in their number.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.expand import repeat_rows
from ordermart.operators.joins import join_lookup, join_lookups
from ordermart.operators.ordered import top_n_per_group, with_running_totals
from ordermart.operators.orders import filter_not_null
from ordermart.session import run_concurrently
from ordermart.sources.scratch import materialize

TOP_K = 10
# Rounds of propagation from customers to products and back. More rounds give coarser clusters.
_PROPAGATION_ITERATIONS = 2
# Added to the cluster size to avoid overconfident scores for small clusters.
_SHRINKAGE = 5
_POPULARITY_WEIGHT = 0.1
_CUSTOMER_PRODUCT_KEYS = ["customer_id", "product_id"]


def recommend(fact: DataFrame, cutoff: date, top_k: int = TOP_K) -> DataFrame:
    """Return the `top_k` highest-scoring unpurchased products for each customer as of `cutoff`."""
    history = filter_not_null(fact, *_CUSTOMER_PRODUCT_KEYS).filter(
        F.col("order_date") <= cutoff
    )
    purchases = materialize(
        history.groupBy(*_CUSTOMER_PRODUCT_KEYS).agg(F.count("*").alias("orders"))
    )
    products = materialize(
        purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    )
    customers = _cluster_customers(purchases, products)

    popularity = _POPULARITY_WEIGHT * F.col("buyers") / max(customers.count(), 1)
    affinity = F.col("fans") / (F.col("members") + _SHRINKAGE)
    cluster_rankings, global_rankings = run_concurrently(
        fact.sparkSession,
        lambda: _rank_by_score(
            _count_cluster_buyers(purchases, products, customers),
            affinity + popularity,
            "taste",
        ),
        lambda: _rank_by_score(products, popularity),
    )
    rank_slots = materialize(
        repeat_rows(customers.withColumn("n", F.col("links") + top_k), "n", "place")
    )
    cluster_candidates = join_lookup(
        rank_slots, cluster_rankings, "taste", "place", how="inner"
    )
    global_candidates = join_lookup(rank_slots, global_rankings, "place", how="inner")
    all_candidates = cluster_candidates.select(*_CUSTOMER_PRODUCT_KEYS, "score").union(
        global_candidates.select(*_CUSTOMER_PRODUCT_KEYS, "score")
    )
    candidates = (
        all_candidates.unionByName(purchases, allowMissingColumns=True)
        .groupBy(*_CUSTOMER_PRODUCT_KEYS)
        .agg(F.max("score").alias("score"), F.max("orders").alias("orders"))
        .filter(F.isnull("orders"))
    )
    ranked = top_n_per_group(
        candidates, ["customer_id"], _ranking_order(), top_k, "list_rank"
    )
    return ranked.select("customer_id", "list_rank", "product_id", "score")


def evaluate_recommendations(
    predictions: DataFrame, fact: DataFrame, cutoff: date
) -> dict[str, int]:
    """Count customers with recommendations who bought a product new to them after `cutoff`.

    `hits` is the number of those customers who bought a recommended product.
    """
    first_purchases = (
        filter_not_null(fact, *_CUSTOMER_PRODUCT_KEYS)
        .groupBy(*_CUSTOMER_PRODUCT_KEYS)
        .agg(F.min("order_date").alias("first_order"))
    )
    holdout = first_purchases.filter(F.col("first_order") > cutoff).join(
        predictions, _CUSTOMER_PRODUCT_KEYS, "left"
    )
    customers = holdout.groupBy("customer_id").agg(
        (F.count("list_rank") > 0).alias("hit")
    )
    evaluated = customers.join(
        predictions.filter(F.col("list_rank") == 1), "customer_id", "semi"
    )
    counts = evaluated.agg(
        F.count("*").alias("tested_customers"), F.count_if("hit").alias("hits")
    )
    return counts.first().asDict()


def _cluster_customers(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return each customer's cluster label (`taste`) and distinct product count (`links`)."""
    # Down-weight popular products, which reveal little about a customer's preferences.
    weight = F.col("orders") / F.sqrt("buyers")
    edges = materialize(join_lookup(purchases, products, "product_id"))
    customers = _propagate_labels(
        edges.withColumn("taste", F.col("product_id")), "customer_id", weight
    )
    for _ in range(_PROPAGATION_ITERATIONS):
        product_labels = _propagate_labels(
            join_lookup(edges, customers, "customer_id"), "product_id", F.col("orders")
        )
        customers = _propagate_labels(
            join_lookup(edges, product_labels, "product_id"), "customer_id", weight
        )
    return customers


def _propagate_labels(edges: DataFrame, key: str, weight: Column) -> DataFrame:
    """Assign each `key` the label with the highest total weight, taking the smallest on a tie.

    Weights are summed as decimals so that the result does not depend on summation order.
    """
    votes = edges.groupBy(key, "taste").agg(
        (-F.sum(weight.cast("decimal(24,9)"))).alias("against"),
        F.count("*").alias("links"),
    )
    best_label = F.min(F.struct("against", "taste"))["taste"].alias("taste")
    return materialize(
        votes.groupBy(key).agg(best_label, F.sum("links").alias("links"))
    )


def _count_cluster_buyers(
    purchases: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count buyers per cluster and product (`fans`), with cluster `members` and total `buyers`."""
    grouped = join_lookup(purchases, customers, "customer_id").groupBy(
        "taste", "product_id"
    )
    buyer_counts = materialize(grouped.agg(F.count("*").alias("fans")))
    cluster_sizes = materialize(
        customers.groupBy("taste").agg(F.count("*").alias("members"))
    )
    return join_lookups(buyer_counts, taste=cluster_sizes, product_id=products)


def _rank_by_score(products: DataFrame, score: Column, *keys: str) -> DataFrame:
    scored = products.select(*keys, "product_id", score.alias("score"))
    return materialize(
        with_running_totals(scored, keys, _ranking_order(), place=F.lit(1))
    )


def _ranking_order() -> list[Column]:
    return [F.desc("score"), F.asc("product_id")]
