"""Exact counts of frequent item triples, using the frequent pair graph and basket bitmaps.

Each frequent pair is assigned to an *anchor* (the `owner` column): its item with the lower degree.
With m pairs, no item anchors more than sqrt(2m) of them (Schank and Wagner, 2005), and best
sellers anchor almost none. A frequent triple is a triangle of frequent pairs, exactly two of which
share an anchor, and it occurs in the baskets that contain both of those pairs.

Baskets are numbered by descending size and grouped into *shards* of 64: one bitmap word per pair.
An anchor's pairs are co-located in one task, which intersects their bitmaps and drops infrequent
triples, so candidates are not shuffled. An anchor in very many baskets is split across tasks by
shard.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import join_lookup, join_lookups, get_shuffle_partitions
from ordermart.operators.ordered import with_running_totals
from ordermart.operators.pairs import ITEMS_PER_BLOCK, find_frequent_pairs
from ordermart.sources.scratch import materialize

# Target number of pair occurrences per task for a single anchor.
OCCURRENCES_PER_PARTITION = 250_000


def find_frequent_itemsets(
    items: DataFrame,
    support: int,
    block: int = ITEMS_PER_BLOCK,
    part: int = OCCURRENCES_PER_PARTITION,
) -> DataFrame:
    """Find the pairs and triples that occur in at least `support` baskets.

    Returns (`item_a`, `item_b`, `item_c`, `baskets`). `items` must have distinct non-null
    (`basket`, `item`) rows and is read several times.
    """
    frequent_pairs = find_frequent_pairs(_number_baskets_by_size(items), support, block)
    pairs = _assign_pair_anchors(materialize(frequent_pairs.counts), part)
    occurrences = join_lookup(
        frequent_pairs.sightings, pairs, "item_a", "item_b", how="inner"
    )
    triples = join_lookups(
        materialize(_count_pair_cooccurrences(occurrences, support)),
        one=pairs.select("pair", "owner", "partner").toDF("one", "owner", "second"),
        other=pairs.select("pair", "partner").toDF("other", "third"),
    )
    sorted_items = F.sort_array(F.array("owner", "second", "third"))
    triples = triples.select(
        sorted_items[0], sorted_items[1], sorted_items[2], "baskets"
    )
    itemsets = triples.union(pairs.select("item_a", "item_b", F.lit(None), "baskets"))
    return itemsets.toDF("item_a", "item_b", "item_c", "baskets")


def _number_baskets_by_size(items: DataFrame) -> DataFrame:
    basket_sizes = materialize(items.groupBy("basket").count().filter("count > 1"))
    basket_numbers = with_running_totals(
        basket_sizes, [], [F.desc("count"), "basket"], number=F.lit(1)
    )
    numbered = join_lookup(items, materialize(basket_numbers), "basket", how="inner")
    return materialize(numbered.select(F.col("number").alias("basket"), "item"))


def _assign_pair_anchors(pairs: DataFrame, part: int) -> DataFrame:
    """Add a `pair` ID, the anchor (`owner`), its `partner` and its partition count (`parts`)."""
    endpoints = pairs.select(F.explode(F.array("item_a", "item_b")).alias("item"))
    degrees = materialize(endpoints.groupBy("item").count())
    pairs = join_lookups(
        pairs, item_a=degrees.toDF("item_a", "a"), item_b=degrees.toDF("item_b", "b")
    )
    anchor = F.expr("if(a <= b, item_a, item_b)")
    partner = F.expr("if(a <= b, item_b, item_a)")
    pairs = materialize(
        pairs.withColumns(
            {
                "pair": F.monotonically_increasing_id(),
                "owner": anchor,
                "partner": partner,
            }
        )
    )
    anchors = pairs.groupBy("owner").agg(
        F.min("pair").alias("owner_no"), F.ceil(F.sum("baskets") / part).alias("parts")
    )
    return materialize(join_lookup(pairs.drop("a", "b"), materialize(anchors), "owner"))


def _count_pair_cooccurrences(occurrences: DataFrame, support: int) -> DataFrame:
    """Return (`one`, `other`, `baskets`) for same-anchor pairs that jointly meet `support`."""
    group_keys = ("owner_no", "part", "parts")
    shard = F.shiftright("basket", 6)
    bit = F.expr("shiftleft(1L, CAST(basket & 63 AS INT))")
    sharded = occurrences.withColumns(
        {"shard": shard, "part": shard % F.col("parts"), "bit": bit}
    )
    bitmaps = (
        sharded.repartition(
            get_shuffle_partitions(occurrences.sparkSession), "owner_no", "part"
        )
        .groupBy(*group_keys, "shard", "pair")
        .agg(F.bit_or("bit").alias("word"))
        .groupBy(*group_keys, "shard")
        .agg(F.collect_list(F.struct("pair", "word")).alias("words"))
    )
    intersection = F.col("one_word").bitwiseAND(F.col("other_word"))
    return (
        bitmaps.select(*group_keys, "words", F.inline("words").alias("one", "one_word"))
        .select(
            *group_keys,
            "one",
            "one_word",
            F.inline("words").alias("other", "other_word"),
        )
        .filter((F.col("one") < F.col("other")) & (intersection != 0))
        .groupBy(*group_keys, "one", "other")
        .agg(F.sum(F.bit_count(intersection)).alias("baskets"))
        .filter((F.col("baskets") >= support) | (F.col("parts") > 1))
        .groupBy("one", "other")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(F.col("baskets") >= support)
    )
