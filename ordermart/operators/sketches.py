"""Sketches of large columns: approximate frequent values and set membership."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.schemas import BIGINT, INT

_MERGE_GROUPS = 256
_MERGE_TASKS = 16
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6


def approx_frequent_values(
    df: DataFrame, value_col: str, top: int, tracked: int, by: tuple[str, ...] = ()
) -> DataFrame:
    """Return the `top` most frequent values per `by` group, with `estimated_rows` and `total_rows`.

    Each task keeps a Misra-Gries sketch of about `tracked` counters, so the estimation error is
    at most 3 / `tracked` of the total. Sketches are merged in two stages, so that no single task
    receives one from every other task.
    """
    bucketed = df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
    sketches = bucketed.groupBy(*by, "_group").agg(
        F.call_function(
            "approx_top_k_accumulate", F.col(value_col), F.lit(tracked)
        ).alias("summary"),
        F.count("*").alias("total_rows"),
    )
    # Without `by` there are few groups, so most partitions of a large shuffle would be empty.
    sketches = sketches if by else sketches.coalesce(_MERGE_TASKS)
    # Group by a constant in case `by` is empty: an ungrouped merge fails on an empty partition.
    merged = sketches.groupBy(F.lit(True), *by).agg(
        F.call_function("approx_top_k_combine", F.col("summary"), F.lit(tracked)).alias(
            "summary"
        ),
        F.sum("total_rows").alias("total_rows"),
    )
    merged = merged if by else merged.coalesce(1)
    estimates = F.call_function("approx_top_k_estimate", F.col("summary"), F.lit(top))
    return merged.select(
        *by, F.inline(estimates).alias(value_col, "estimated_rows"), "total_rows"
    )


def build_bloom_filter(
    df: DataFrame, key: str, most_words: int | None = None
) -> DataFrame:
    """Build a blocked Bloom filter of the non-null keys, as a table (`word`, `bits`, `words`).

    Each key sets six bits in one of `words` 64-bit words (Putze, Sanders and Singler, 2007).
    At 16 bits per key the false positive rate is about 0.4%. As a table, the filter is built and
    probed in parallel and never has to fit on one machine. Capping its size with `most_words`
    raises the false positive rate but never causes false negatives.
    """
    required_words = df.count() // _KEYS_PER_WORD + 1
    num_words = F.lit(min(required_words, most_words or required_words)).cast(BIGINT)
    return (
        df.filter(F.isnotnull(key))
        .groupBy(_bloom_word_index(key, num_words).alias("word"))
        .agg(F.bit_or(_bloom_bit_mask(key)).alias("bits"))
        .withColumn("words", num_words)
    )


def probe_bloom_filter(
    df: DataFrame, key: str, bloom: DataFrame, flag_col: str, broadcast: bool = False
) -> DataFrame:
    """Add `flag_col`, which is true for every key in the filter and for a few false positives.

    Keys should be distinct unless `broadcast` is set, which avoids shuffling them but requires a
    filter of bounded size.
    """
    first_row = bloom.select("words").first()
    num_words = F.lit(first_row.words if first_row else 1).cast(BIGINT)
    bloom = F.broadcast(bloom) if broadcast else bloom
    probed = df.join(bloom, _bloom_word_index(key, num_words) == bloom.word, "left")
    all_bits_set = (
        F.col("bits").bitwiseAND(_bloom_bit_mask(key)).eqNullSafe(_bloom_bit_mask(key))
    )
    return probed.select(*df.columns, all_bits_set.alias(flag_col))


def _bloom_word_index(key: str, num_words: Column) -> Column:
    return F.pmod(F.xxhash64(key), num_words)


def _bloom_bit_mask(key: str) -> Column:
    digest = F.xxhash64(F.lit("bits"), key)
    positions = (
        F.shiftright(digest, 6 * n).bitwiseAND(63).cast(INT)
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast(BIGINT), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
