"""Product rankings and product families derived from purchase history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.aggregates import sum_or_zero
from ordermart.operators.graph import connected_components, page_rank
from ordermart.operators.joins import join_lookup
from ordermart.operators.ordered import with_previous_row
from ordermart.operators.orders import filter_not_null, filter_valid_orders
from ordermart.operators.pairs import find_frequent_pairs
from ordermart.reports.baskets import MIN_SUPPORT, get_distinct_purchases
from ordermart.sources.scratch import materialize

# Two products are similar if the Jaccard similarity of their buyers is at least 1 / this value.
INVERSE_JACCARD_THRESHOLD = 5


def product_rank(raw: DataFrame) -> DataFrame:
    """Run PageRank on the graph of transitions between each customer's consecutive purchases.

    `in_weight` is the number of transitions into the product from other products.
    """
    columns = ["customer_id", "order_time", "product_id"]
    purchases = (
        filter_not_null(filter_valid_orders(raw), *columns).select(*columns).distinct()
    )
    lagged = with_previous_row(
        purchases, ["customer_id"], ["order_time", "product_id"], ["product_id"]
    )
    transitions = lagged.select("previous.product_id", "product_id").toDF("src", "dst")
    edges = materialize(
        transitions.groupBy("src", "dst").agg(F.count("*").alias("weight"))
    )
    is_product_change = F.col("src") != F.col("dst")
    products = edges.groupBy(F.col("dst").alias("node")).agg(
        sum_or_zero(F.when(is_product_change, F.col("weight"))).alias("in_weight")
    )
    scores = page_rank(products.select("node"), edges.filter(is_product_change))
    return products.join(scores, "node").withColumnRenamed("node", "product_id")


def build_product_families(fact: DataFrame) -> DataFrame:
    """Group similar products into connected components, each keyed by its smallest product ID."""
    components = connected_components(
        _find_similar_product_pairs(get_distinct_purchases(fact))
    )
    members = components.toDF("product_id", "family_id")
    sizes = members.groupBy("family_id").agg(F.count("*").alias("family_size"))
    products = filter_not_null(fact, "product_id").select("product_id").distinct()
    return products.join(
        join_lookup(members, sizes, "family_id"), "product_id", "left"
    ).select(
        "product_id",
        F.coalesce("family_id", "product_id").alias("family_id"),
        F.coalesce("family_size", F.lit(1)).alias("family_size"),
    )


def _find_similar_product_pairs(purchases: DataFrame) -> DataFrame:
    """Return similar product pairs (`a`, `b`) using an exact Jaccard similarity join on buyers.

    Each item includes its buyer count to allow size filtering. If one product has over five times
    the buyers of another, the pair cannot meet the threshold and is never generated. The remaining
    pairs are checked against the threshold as they are counted.
    """

    def passes_size_filter(smaller: Column, larger: Column) -> Column:
        return smaller["buyers"] * INVERSE_JACCARD_THRESHOLD >= larger["buyers"]

    buyer_counts = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    buyer_counts = materialize(buyer_counts.filter(F.col("buyers") >= MIN_SUPPORT))
    items = join_lookup(purchases, buyer_counts, "product_id", how="inner")
    items = items.select("customer_id", F.struct("buyers", "product_id")).toDF(
        "basket", "item"
    )
    pairs = find_frequent_pairs(
        materialize(items), MIN_SUPPORT, wanted=passes_size_filter
    ).counts
    union_size = F.col("item_a.buyers") + F.col("item_b.buyers") - F.col("baskets")
    similar_pairs = pairs.filter(
        F.col("baskets") * INVERSE_JACCARD_THRESHOLD >= union_size
    )
    return similar_pairs.select("item_a.product_id", "item_b.product_id").toDF("a", "b")
