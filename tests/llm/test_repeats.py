"""Tests for suffix arrays and for substring deduplication across bucket sizes."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermart.llm.arrays import lengths_to_offsets
from ordermart.llm.repeats import remove_duplicate_substrings
from ordermart.llm.suffix_array import build_suffix_arrays
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df
from tests.rows import values

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 97, 98, 255]), max_size=60).map(
    bytes
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        SMALL_ALPHABET_BYTES
        | st.builds(bytes.__mul__, SMALL_ALPHABET_BYTES, st.integers(2, 5)),
        max_size=5,
    )
)
def test_suffix_arrays_match_naive_suffix_sort(texts):
    offsets = lengths_to_offsets(np.array([len(text) for text in texts], int))
    expected = [
        offset + start
        for offset, text in zip(offsets, texts)
        for _, start in sorted((text[start:], start) for start in range(len(text)))
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("window", "bucket_segments"), [(1, 64), (12, 0), (12, 10**6), (30, 3)]
)
def test_deduplication_matches_brute_force_across_window_and_bucket_sizes(
    spark, window, bucket_segments
):
    rng = random.Random(window)
    fragments = ["a", "b", "ab" * 9, "é", "a" * 25, "the same few words"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(80)]
    actual_df = remove_duplicate_substrings(
        make_documents_df(spark, texts), window, bucket_segments
    )
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    actual_df = actual_df.select(
        "doc_id", "n_bytes", n_removed, F.size("removed"), F.sha2("kept", 256)
    )
    assert_same_rows(
        actual_df.collect(),
        brute_force.repeated_passages(list(enumerate(texts)), window),
    )


def test_matches_respect_document_boundaries_and_use_original_text(spark):
    texts = ["abcd", "efgh", "cdef", "xabcdy", "bcdyz", "aaaaa"]
    assert values(
        remove_duplicate_substrings(make_documents_df(spark, texts), window=4),
        "doc_id",
        "removed",
        "kept",
    ) == [
        (0, [], b"abcd"),
        (1, [], b"efgh"),
        (2, [], b"cdef"),
        (3, [(1, 5)], b"xy"),
        (4, [(0, 4)], b"z"),
        (5, [(1, 5)], b"a"),
    ]


def test_whole_characters_option_preserves_partially_matched_characters(spark):
    # In UTF-8, à and è share their first byte, and é and © share their last byte.
    docs_df = make_documents_df(spark, ["éabà", "©abè", "日", "旦", "", None, "éabà"])
    assert values(remove_duplicate_substrings(docs_df, window=2), "doc_id", "kept")[
        1
    ] == (1, b"\xc2\xa8")
    actual_df = remove_duplicate_substrings(docs_df, window=2, whole_characters=True)
    assert values(
        actual_df.select("doc_id", "removed", F.col("kept").cast("string"))
    ) == [
        (0, [], "éabà"),
        (1, [(2, 4)], "©è"),
        (2, [], "日"),
        (3, [], "旦"),
        (4, [], ""),
        (5, [], ""),
        (6, [(0, 6)], ""),
    ]
