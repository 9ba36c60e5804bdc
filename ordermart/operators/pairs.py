"""Exact counts of frequent item pairs, for baskets of any size.

Pairs are enumerated directly only within blocks of about `ITEMS_PER_BLOCK` items. Baskets above
that size are *large* and use prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): for a support
of s, each item is *deferred* (left out of enumeration) in its s - 1 largest baskets. A pair misses
at most s - 1 baskets that way, so every frequent pair is still generated at least once, and its
count is completed by probing the deferred baskets. A reseller who buys the whole catalogue thus
adds one lookup per candidate instead of a row for every pair of products.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import join_lookup, join_lookups, get_shuffle_partitions
from ordermart.operators.ordered import top_n_per_group
from ordermart.sources.scratch import materialize

ITEMS_PER_BLOCK = 128
# A lookup costs several enumerated pairs, so defer items only if it prunes this fraction of pairs.
_WORTH_HOLDING = 0.5
_PAIR_COLUMNS = ["item_a", "item_b"]


class FrequentPairs(NamedTuple):
    """Frequent pair counts and the baskets in which the pairs occur.

    `counts` has (`item_a`, `item_b`, `baskets`), with the smaller item first. `sightings` has
    (`basket`, `item_a`, `item_b`) for all occurrences of those pairs, and some of infrequent pairs.
    """

    counts: DataFrame
    sightings: DataFrame


def find_frequent_pairs(
    items: DataFrame,
    support: int,
    block: int = ITEMS_PER_BLOCK,
    wanted: Callable[[Column, Column], Column] | None = None,
) -> FrequentPairs:
    """Find the pairs in at least `support` baskets that satisfy `wanted(smaller, larger)`.

    `items` must have distinct non-null (`basket`, `item`) rows and is read several times. The
    `wanted` predicate is applied as pairs are generated, before they are shuffled.
    """
    pair_filter = wanted(F.col("item_a"), F.col("item_b")) if wanted else F.lit(True)
    size = F.col("size")
    basket_sizes = items.groupBy("basket").agg(F.count("*").alias("size"))
    # Keep one row per large basket, and aggregate small baskets into one row per size.
    large_basket_id = F.when(size > block, F.col("basket")).alias("basket")
    size_counts = materialize(basket_sizes.groupBy(large_basket_id, size).count())
    num_large_baskets, total_pairs = size_counts.agg(
        F.count("basket"), F.sum(size**2 * F.col("count"))
    ).first()
    if num_large_baskets == 0:
        return _frequent_pairs_from_occurrences(
            _generate_small_basket_pairs(items).filter(pair_filter), support
        )

    items_with_size = join_lookup(
        items, size_counts.filter(size > block).drop("count"), "basket"
    )
    small_basket_pairs = _generate_small_basket_pairs(
        items_with_size.filter(size.isNull())
    )
    large_baskets = materialize(items_with_size.filter(size.isNotNull()))
    deferred = materialize(
        top_n_per_group(
            large_baskets, ["item"], [size.desc(), "basket"], support - 1, "place"
        )
    )
    if _estimate_pruned_pairs(deferred) < _WORTH_HOLDING * total_pairs:
        occurrences = small_basket_pairs.union(
            _generate_large_basket_pairs(large_baskets, block)
        )
        return _frequent_pairs_from_occurrences(
            occurrences.filter(pair_filter), support
        )

    occurrences = small_basket_pairs.union(
        _generate_large_basket_pairs(
            large_baskets.join(deferred, ["basket", "item"], "anti"), block
        )
    )
    occurrences = occurrences.filter(pair_filter)
    max_undercount = min(num_large_baskets, support - 1)
    candidates = materialize(
        _count_pairs(occurrences).filter(F.col("baskets") + max_undercount >= support)
    )
    deferred_occurrences = _find_deferred_occurrences(
        candidates, deferred, large_baskets, support
    )
    counts = candidates.union(_count_pairs(deferred_occurrences)).groupBy(
        *_PAIR_COLUMNS
    )
    frequent = counts.agg(F.sum("baskets").alias("baskets")).filter(
        F.col("baskets") >= support
    )
    return FrequentPairs(frequent, occurrences.union(deferred_occurrences))


def _frequent_pairs_from_occurrences(
    occurrences: DataFrame, support: int
) -> FrequentPairs:
    return FrequentPairs(
        _count_pairs(occurrences).filter(F.col("baskets") >= support), occurrences
    )


def _estimate_pruned_pairs(deferred: DataFrame) -> float:
    """Return the total reduction in squared basket sizes from excluding the deferred items."""
    size = F.col("size")
    reduction = F.sum(size**2 - (size - F.col("count")) ** 2)
    return deferred.groupBy("basket", size).count().agg(reduction).first()[0] or 0.0


def _count_pairs(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("baskets"))


def _repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count, so AQE cannot coalesce small partitions before an explode."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _explode_block_pairs(
    blocks: DataFrame, left_col: str, right_col: str, is_cross_block: Column
) -> DataFrame:
    """Generate each pair once: across two blocks if `is_cross_block`, otherwise within a block."""
    pair = (
        F.least("one", "other").alias("item_a"),
        F.greatest("one", "other").alias("item_b"),
    )
    return (
        blocks.select(
            "basket",
            is_cross_block.alias("apart"),
            right_col,
            F.explode(left_col).alias("one"),
        )
        .select("basket", "apart", "one", F.explode(right_col).alias("other"))
        .filter(F.col("apart") | (F.col("one") < F.col("other")))
        .select("basket", *pair)
    )


def _generate_small_basket_pairs(items: DataFrame) -> DataFrame:
    blocks = (
        _repartition_by_keys(items, "basket")
        .groupBy("basket")
        .agg(F.collect_list("item").alias("items"))
    )
    return _explode_block_pairs(
        blocks.filter(F.size("items") > 1), "items", "items", F.lit(False)
    )


def _generate_large_basket_pairs(items: DataFrame, block: int) -> DataFrame:
    """Generate pairs from the remaining items of large baskets, using a join key per block pair."""
    block_counts = items.groupBy("basket").agg(
        F.ceil(F.count("*") / block).alias("blocks")
    )
    blocks = (
        join_lookup(items, materialize(block_counts), "basket")
        .groupBy(
            "basket", "blocks", F.pmod(F.xxhash64("item"), F.col("blocks")).alias("own")
        )
        .agg(F.collect_list("item").alias("items"))
        .select(
            "basket",
            "own",
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
            "items",
        )
    )
    join_keys = ["basket", "block_a", "block_b"]
    is_ordered = F.col("block_a") <= F.col("block_b")
    left = _repartition_by_keys(
        blocks.toDF("basket", "block_a", "block_b", "items_a").filter(is_ordered),
        *join_keys
    )
    right = _repartition_by_keys(
        blocks.toDF("basket", "block_b", "block_a", "items_b").filter(is_ordered),
        *join_keys
    )
    block_pairs = left.join(right.hint("merge"), join_keys)
    return _explode_block_pairs(
        block_pairs, "items_a", "items_b", F.col("block_a") < F.col("block_b")
    )


def _find_deferred_occurrences(
    candidates: DataFrame, deferred: DataFrame, large_baskets: DataFrame, support: int
) -> DataFrame:
    """Find occurrences of candidate pairs in the baskets where either item was deferred."""
    deferred_by_item = deferred.groupBy("item").agg(F.collect_list("basket"))
    candidates = join_lookups(
        candidates,
        item_a=deferred_by_item.toDF("item_a", "held_a"),
        item_b=deferred_by_item.toDF("item_b", "held_b"),
    )
    deferred_a, deferred_b = (
        F.coalesce(name, F.array()) for name in ("held_a", "held_b")
    )
    baskets_to_probe = F.array_union(deferred_a, deferred_b)
    other_item = F.when(F.array_contains(deferred_a, F.col("basket")), F.col("item_b"))
    probes = (
        candidates.filter(F.col("baskets") + F.size(baskets_to_probe) >= support)
        .withColumn("basket", F.explode(baskets_to_probe))
        .select(
            "basket",
            *_PAIR_COLUMNS,
            other_item.otherwise(F.col("item_a")).alias("item")
        )
    )
    return join_lookup(probes, large_baskets, "basket", "item", how="semi").select(
        "basket", *_PAIR_COLUMNS
    )
