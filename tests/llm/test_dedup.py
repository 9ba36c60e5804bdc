"""Tests for exact and near deduplication: deep merge trees, pigeonhole guarantee, large clusters."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordermart.llm import near_dedup
from ordermart.llm.exact_dedup import find_exact_duplicates
from ordermart.llm.minhash import SYMBOL_DTYPE, MinHash
from ordermart.llm.near_dedup import near_duplicates
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, replace_random_words, generate_text
from tests.rows import values


@pytest.mark.parametrize("fan_in", [2, 3])
def test_deep_merge_tree_keeps_smallest_id(spark, fan_in):
    rng = random.Random(0)
    texts = [rng.choice(["hot", f"text {rng.randrange(150)}"]) for _ in range(600)]
    result = find_exact_duplicates(
        make_documents_df(spark, texts).repartition(11), fan_in=fan_in, shard_rows=50
    )
    expected = [
        (doc_id, texts.index(text), texts.count(text))
        for doc_id, text in enumerate(texts)
    ]
    assert values(result, "doc_id", "keep_id", "group_size") == expected


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr("pyspark.sql.functions.sha2", lambda *_: F.lit("ab" * 32))
    result = find_exact_duplicates(make_documents_df(spark, ["a", "b", "a", "c", "b"]))
    assert values(result, "doc_id", "keep_id") == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 3),
        (4, 1),
    ]


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_signatures_within_max_distance_always_share_a_key(errors):
    minhash = MinHash(chunk_errors=errors)
    rng = np.random.default_rng(errors)
    signatures = rng.integers(2**16, size=(500, minhash.symbols), dtype=SYMBOL_DTYPE)
    # Worst case: every chunk but one exceeds the error limit by one.
    error_mask = (
        rng.random((500, minhash.chunks, minhash.chunk_symbols)).argsort() <= errors
    )
    over_limit = signatures ^ error_mask.reshape(signatures.shape)
    at_limit = over_limit.copy()
    for row, (original, modified) in enumerate(zip(signatures, at_limit)):
        index = rng.choice(np.flatnonzero(error_mask[row]))
        modified[index] = original[index]
    assert (
        minhash.are_close(signatures, at_limit).all()
        and not minhash.are_close(signatures, over_limit).any()
    )
    assert (minhash.keys(signatures) == minhash.keys(at_limit)).any(axis=1).all()
    assert not (minhash.keys(signatures) == minhash.keys(over_limit)).any()


def test_signature_distances_are_binomial_and_false_negatives_are_bounded():
    minhash, distances = MinHash(shingle_words=1), []
    for pair in range(2000):
        words = [f"{pair}-{i}" for i in range(100)]
        shingles = minhash.shingle_sets(
            pa.array([" ".join(words[:90]), " ".join(words[10:])])
        )
        left, right = minhash.unpack(pa.array(map(minhash.signature, shingles)))
        distances.append((left != right).sum())
    assert (np.mean(distances), np.std(distances)) == pytest.approx((20, 4), abs=0.3)
    assert (
        max(distances) <= minhash.max_distance and minhash.miss_probability(0.8) < 4e-6
    )


def test_unrelated_single_shingle_texts_share_no_key():
    minhash = MinHash()
    shingles = minhash.shingle_sets(pa.array([f"page {i}" for i in range(5000)]))
    keys = minhash.keys(minhash.unpack(pa.array(map(minhash.signature, shingles))))
    assert len(np.unique(keys)) == keys.size


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    texts = [
        make_text("a", 100),
        make_text("A", 80),
        make_text("b", 100),
        make_text("b", 79),
        "",
        None,
    ]
    assert values(near_duplicates(make_documents_df(spark, texts)), "component_id") == [
        0,
        0,
        2,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize("block_rows", [2, 16])
def test_large_sparse_cluster_and_chain_match_brute_force_across_blocks(
    spark, block_rows
):
    rng = random.Random(block_rows)
    base = generate_text(rng, 200)
    chain = [generate_text(rng, 300)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], rng.randint(3, 7)))
    texts = [
        *(replace_random_words(rng, base, rng.randint(1, 6)) for _ in range(150)),
        *chain,
    ]
    texts += [base + generate_text(rng, rng.randint(20, 90)) for _ in range(20)]
    rng.shuffle(texts)
    expected = brute_force.near_copies(list(enumerate(texts)), length=5)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 120
    assert_same_rows(
        near_duplicates(
            make_documents_df(spark, texts), block_rows=block_rows
        ).collect(),
        expected,
    )


def test_shared_passage_alone_does_not_trigger_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(0)
    captured_dfs = []
    original_tiles = near_dedup._tiles
    monkeypatch.setattr(
        near_dedup, "_tiles", lambda df: captured_dfs.append(df) or original_tiles(df)
    )
    passage = generate_text(rng, 100)
    result = near_duplicates(
        make_documents_df(
            spark, [passage + generate_text(rng, 30) for _ in range(400)]
        ),
        block_rows=8,
    )
    assert (
        all(values(result, "kept"))
        and captured_dfs[0].filter("stray_parts > 1").isEmpty()
    )
