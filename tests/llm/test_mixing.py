"""Tests for source mixing: budget accuracy against brute force, and document sampling."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermart.llm.mixing import sample_to_budget, mix_sources
from tests.rows import make_df, values


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 400), st.integers(1, 5), max_size=4), st.floats(0, 1)
)
def test_small_budget_error_matches_optimal_subset(counts_by_length, fraction):
    lengths, counts = np.array(sorted(counts_by_length.items()), int).reshape(-1, 2).T
    budget = int(fraction * (lengths @ counts))
    sampled_counts = sample_to_budget(lengths, counts, budget, np.random.default_rng(0))
    subsets = product(*(range(count + 1) for count in counts))
    assert ((0 <= sampled_counts) & (sampled_counts <= counts)).all()
    assert abs(lengths @ sampled_counts - budget) == min(
        abs(lengths @ subset - budget) for subset in subsets
    )


def test_large_budget_is_met_exactly_and_stratified_by_length():
    rng = np.random.default_rng(0)
    lengths = np.arange(7, 20_000)
    counts = rng.integers(10**4, 10**6, 19_993)
    budget = int(lengths @ counts) // 3
    sampled_counts = sample_to_budget(lengths, counts, budget, rng)
    assert lengths @ sampled_counts == budget
    assert sampled_counts / counts == pytest.approx(1 / 3, abs=0.01)


def test_sampling_equal_length_documents_depends_only_on_seed(spark, spread_spark):
    rows = [(n, "four words of text", "abc"[n % 3]) for n in range(300)] + [
        (300, None, "a")
    ]

    def run_mix(session, seed: int) -> list[tuple]:
        random.shuffle(rows)
        docs_df = make_df(session, "doc_id long, text string, source string", rows)
        weights_df = make_df(
            session, "source string, weight int", [("a", 4), ("b", 1), ("absent", 9)]
        )
        mixed_df = mix_sources(docs_df, weights_df, share=0.5, seed=seed)
        return values(
            mixed_df.groupBy("source", "copies").agg(
                F.sort_array(F.collect_list("doc_id")).alias("ids")
            )
        )

    baseline = run_mix(spark, 1)
    assert [(source, copies, len(ids)) for source, copies, ids in baseline] == [
        ("a", 0, 1),
        ("a", 1, 80),
        ("a", 2, 20),
        ("b", 0, 70),
        ("b", 1, 30),
        ("c", 0, 100),
    ]
    assert baseline == run_mix(spread_spark, 1) != run_mix(spark, 2)
