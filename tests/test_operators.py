"""Test skew-safe operators against brute force, exercising range partitions, blocks and salting."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.operators.calendar import fill_missing_dates
from ordermart.operators.dedup import deduplicate, first_per_key
from ordermart.operators.expand import repeat_rows
from ordermart.operators.graph import connected_components, page_rank
from ordermart.operators.joins import (
    find_common_keys,
    join_lookup,
    join_lookups,
    join_sparse,
)
from ordermart.operators.ordered import with_previous_row, with_running_totals
from ordermart.operators.pairs import find_frequent_pairs
from ordermart.operators.sketches import (
    build_bloom_filter,
    approx_frequent_values,
    probe_bloom_filter,
)
from ordermart.operators.triples import find_frequent_itemsets
from ordermart.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.rows import make_df, jan, values


@pytest.fixture(params=["spark", "spread_spark"])
def session(request):
    """Run the test with both join strategies: broadcast and shuffle."""
    return request.getfixturevalue(request.param)


def make_skewed_rows(num_rows: int = 600) -> list[tuple]:
    """Return (key, number) rows: about half on a hot key, a quarter null, the rest on rare keys."""
    rng = random.Random(0)
    return [
        (rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"]), n)
        for n in range(num_rows)
    ]


def get_largest_partition_share(df) -> float:
    sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return sizes[-1] / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_plain_join(session, how):
    df = make_df(session, "key string, number int", make_skewed_rows())
    lookup_df = make_df(
        session, "key string, label int", [("hot", 1), ("k3", 2), (None, 3), ("x", 4)]
    )
    expected_df = df.join(lookup_df, "key", how)
    assert_same_rows(
        join_lookup(df, lookup_df, "key", how=how).collect(), expected_df.collect()
    )


@pytest.mark.parametrize("how", ["semi", "anti"])
@pytest.mark.parametrize("keys", [["hot", "k3", "k3", None, "x"], []])
def test_sparse_join_matches_plain_join(session, how, keys):
    df = make_df(session, "key string, number int", make_skewed_rows())
    keys_df = make_df(session, "key string", zip(keys))
    expected_df = df.join(keys_df, "key", how)
    assert_same_rows(
        join_sparse(df, keys_df, "key", how).collect(), expected_df.collect()
    )


def test_sparse_join_is_exact_with_saturated_bloom_filter(spread_spark, monkeypatch):
    monkeypatch.setattr("ordermart.operators.joins._MOST_FILTER_WORDS", 40)
    df = spread_spark.range(3000)
    keys_df = spread_spark.range(1000)
    assert build_bloom_filter(keys_df, "id", most_words=40).count() == 40
    assert values(join_sparse(df, keys_df, "id", "semi"), "id") == list(range(1000))
    assert values(join_sparse(df, keys_df, "id", "anti"), "id") == list(
        range(1000, 3000)
    )


def test_lookup_joins_distribute_identical_rows_across_partitions(spread_spark):
    skewed_key = F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id"))
    df = spread_spark.range(20_000, numPartitions=10).select(
        skewed_key.alias("a"), skewed_key.alias("b")
    )
    lookup_df = spread_spark.range(20_000).select("id", "id")
    joined_df = join_lookups(df, a=lookup_df.toDF("a", "x"), b=lookup_df.toDF("b", "y"))
    assert joined_df.filter("a = x AND b = y").count() == 20_000
    assert get_largest_partition_share(joined_df.filter(F.isnotnull("y"))) < 0.3


def test_lookup_join_distributes_hot_key_from_single_input_partition(spread_spark):
    skewed_key = F.when(F.col("id") < 10_000, -1).otherwise(F.col("id")).alias("key")
    df = spread_spark.range(30_000, numPartitions=3).select("id", skewed_key)
    joined_df = join_lookup(
        df, spread_spark.range(-1, 30_000).selectExpr("id key", "1 x"), "key"
    )
    sizes = values(
        joined_df.groupBy(F.spark_partition_id()).agg(F.sum("x").alias("rows")), "rows"
    )
    assert sum(sizes) == 30_000 and max(sizes) <= 1.2 * np.median(sizes)


def test_lookup_join_handles_empty_input(spread_spark):
    empty_df = make_df(spread_spark, "key string", [])
    assert join_lookup(empty_df, empty_df, "key").count() == 0


def test_common_keys_are_distinct_and_never_null(session):
    large_df = make_df(session, "key string, number int", make_skewed_rows())
    small_df = make_df(
        session, "key string", [("hot",), ("hot",), (None,), ("k3",), ("new",)]
    )
    assert values(find_common_keys(large_df, small_df, "key"), "key") == ["hot", "k3"]


@pytest.mark.parametrize("count", [0, 1, 7, 600])
def test_previous_row_crosses_range_partition_boundaries(spread_spark, count):
    rows = make_skewed_rows(count)
    last_by_key = {}
    expected = []
    for key, number in rows:
        expected.append((key, number, last_by_key.get(key)))
        last_by_key[key] = number
    df = make_df(spread_spark, "key string, number int", rows)
    result_df = with_previous_row(df, ["key"], ["number"], ["number"])
    assert_same_rows(
        result_df.select("key", "number", "previous.number").collect(), expected
    )

    is_close = F.col("number") - F.col("previous.number") < 3
    filtered_df = with_previous_row(df, ["key"], ["number"], ["number"], where=is_close)
    assert values(filtered_df, "number") == [
        n for _, n, p in expected if p is not None and n - p < 3
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_cross_range_partition_boundaries(spread_spark, keys):
    rows = make_skewed_rows()
    sums = Counter()
    counts = Counter()
    expected = []
    for key, number in reversed(rows):
        group = key if keys else "all"
        sums[group] += number
        counts[group] += 1
        expected.append((key, number, sums[group], counts[group]))
    df = make_df(spread_spark, "key string, number int", rows)
    result_df = with_running_totals(
        df, keys, [F.desc("number")], total=F.col("number"), n=F.lit(1)
    )
    assert_same_rows(result_df.collect(), expected)


def test_running_totals_split_large_group_across_tasks(spread_spark):
    df = spread_spark.range(20_000).withColumn("key", F.lit("only"))
    totals_df = with_running_totals(df, ["key"], ["id"], place=F.lit(1))
    assert totals_df.filter("place = id + 1").count() == 20_000
    assert len(totals_df.inputFiles()) == 5


def test_first_per_key_sorts_by_code_point_with_nulls_last(spark):
    rows = [("a", None, 1), ("a", "\U0001f600", 2), ("a", "～", None), ("a", "～", 4)]
    df = make_df(spark, "key string, text string, number int", [*rows, (None, "x", 5)])
    assert values(first_per_key(df, "key", ["text", "number"])) == [("a", "～", 4)]


def test_deduplicate_accounts_for_every_row(session):
    rows = [("a", 2), ("a", 1), ("a", 1), ("a", None), ("b", None), ("", 3), ("", 3)]
    deduped_df, duplicates_df, counts_df = deduplicate(
        make_df(session, "key string, n int", rows), "key", ["n"]
    )
    assert values(deduped_df, "key", "n") == [("", 3), ("a", 1), ("b", None)]
    assert values(duplicates_df, "key", "n") == [
        ("", 3),
        ("a", 1),
        ("a", 2),
        ("a", None),
    ]
    assert values(counts_df) == [("", 2), ("a", 4)]


@pytest.fixture(params=[0, 2], ids=["held_back", "all_listed"])
def either_way_with_wide_baskets(request, monkeypatch):
    monkeypatch.setattr("ordermart.operators.pairs._WORTH_HOLDING", request.param)


def make_random_baskets(seed: int, wide: int) -> list[set[int]]:
    rng = random.Random(seed)
    sizes = [rng.randint(1, 4) for _ in range(120)] + [
        rng.randint(5, 14) for _ in range(wide)
    ]
    return [set(rng.sample(range(14), size)) for size in sizes]


def make_basket_items_df(session, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return make_df(session, "basket int, item int", rows)


def brute_force_itemsets(baskets, size: int, min_support: int) -> list[tuple]:
    counts = Counter(
        itemset for basket in baskets for itemset in combinations(sorted(basket), size)
    )
    return [
        (*itemset, count) for itemset, count in counts.items() if count >= min_support
    ]


@pytest.mark.usefixtures("either_way_with_wide_baskets")
@pytest.mark.parametrize(
    ("wide", "support"), [(0, 5), (1, 5), (3, 6), (12, 9), (12, 1)]
)
def test_frequent_pairs_are_exact_for_any_number_of_wide_baskets(spark, wide, support):
    baskets = make_random_baskets(seed=wide, wide=wide)
    result_df = find_frequent_pairs(
        make_basket_items_df(spark, baskets), support, block=4
    ).counts
    expected = brute_force_itemsets(baskets, 2, support)
    assert 0 < len(expected) <= 91
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.usefixtures("either_way_with_wide_baskets")
def test_frequent_itemsets_are_exact_with_wide_baskets(session):
    baskets = make_random_baskets(seed=1, wide=9)
    pairs = [(a, b, None, count) for a, b, count in brute_force_itemsets(baskets, 2, 5)]
    triples = brute_force_itemsets(baskets, 3, 5)
    assert triples
    result_df = find_frequent_itemsets(
        make_basket_items_df(session, baskets), 5, block=4, part=60
    )
    assert_same_rows(result_df.collect(), pairs + triples)


def test_full_catalogue_basket_is_not_exploded_into_pairs(spark):
    baskets = [set(range(3000))] + [{1, 2}] * 4 + [{3, 4}] * 3
    pairs = find_frequent_pairs(make_basket_items_df(spark, baskets), support=5)
    assert values(pairs.counts) == [(1, 2, 5)]
    assert pairs.sightings.count() == 8


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = list(range(100, 140))
    random.Random(0).shuffle(chain)
    edges = [*zip(chain, chain[1:]), *((50, leaf) for leaf in range(10, 30))]
    edges += [(1, 2), (2, 3), (3, 1), (1, 2)]
    expected = {node: 100 for node in chain} | {
        node: 10 for node in (50, *range(10, 30))
    }
    components_df = connected_components(make_df(spark, "a int, b int", edges))
    assert values(components_df) == sorted((expected | {1: 1, 2: 1, 3: 1}).items())


@pytest.mark.parametrize("hub_links", [0, 40])
def test_page_rank_matches_linear_system_solution(spark, hub_links):
    rng, num_nodes, weights = random.Random(0), 44, defaultdict(int)
    for _ in range(60):
        weights[tuple(rng.sample(range(40), 2))] += 1
    weights |= {(5, 41): 1, (41, 42): 2, (42, 41): 1}
    weights |= {(0, target): 1 for target in range(1, hub_links + 1)}
    transitions = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in weights.items():
        transitions[target, source] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    transitions /= transitions.sum(axis=0)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions, np.full(num_nodes, 0.15 / num_nodes)
    )

    nodes_df = make_df(spark, "node int", [(node,) for node in range(num_nodes)])
    edges_df = make_df(
        spark, "src int, dst int, weight long", [(*k, w) for k, w in weights.items()]
    )
    scores = [score for _, score in values(page_rank(nodes_df, edges_df))]
    assert scores == pytest.approx(expected, rel=1e-7)


def test_repeat_rows_splits_large_count_into_blocks(spread_spark):
    counts_df = make_df(
        spread_spark, "key string, n int", [("none", 0), ("one", 1), ("many", 250_001)]
    )
    expanded_df = repeat_rows(counts_df, "n", "number")
    totals_df = expanded_df.groupBy("key").agg(
        F.count("*"), F.count_distinct("number"), F.max("number")
    )
    assert values(totals_df) == [("many", 250_001, 250_001, 250_001), ("one", 1, 1, 1)]
    assert get_largest_partition_share(expanded_df) < 0.5


def test_missing_dates_are_filled_with_zeros(spark):
    daily_df = make_df(spark, "day date, n long", [(jan(1), 4), (jan(4), 2)])
    assert values(fill_missing_dates(daily_df, "day"), "n") == [0, 0, 2, 4]


def test_frequent_values_stay_within_error_bound(spread_spark):
    value = F.when(F.col("id") % 10 < 3, F.col("id") % 2).otherwise(F.col("id") + 2)
    df = spread_spark.range(100_000, numPartitions=7).select(value.alias("value"))
    top = values(approx_frequent_values(df, "value", top=2, tracked=300))
    assert [(value, total) for value, _, total in top] == [(0, 100_000), (1, 100_000)]
    assert [estimate for _, estimate, _ in top] == pytest.approx(
        [20_000, 10_000], abs=1000
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).select("id", F.col("id").cast("string").alias("key"))
    bloom_df = materialize(build_bloom_filter(keys_df.filter("id < 30000"), "key"))
    matched_df = probe_bloom_filter(keys_df, "key", bloom_df, "passes").filter("passes")
    assert matched_df.filter("id < 30000").count() == 30_000
    assert matched_df.filter("id >= 30000").count() < 200
