"""Skew-tolerant joins between large tables and lookups with few rows per key.

A side is broadcast only if Spark's size estimate, which for a stored table comes from its files,
is within the session's broadcast threshold. Above that, every join falls back to a shuffle.
The Bloom filter in `join_sparse` is broadcast under its own fixed size limit.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.sketches import (
    build_bloom_filter,
    approx_frequent_values,
    probe_bloom_filter,
)
from ordermart.schemas import BIGINT, INT
from ordermart.sources.scratch import materialize

_SALT = "_salt"
_MAY_MATCH = "_may_match"
# Sketch counters per partition for hot key detection, and the maximum that Spark allows.
_COUNTERS_PER_PARTITION = 30
_MAX_COUNTERS = 1_000_000
# Caps the Bloom filter at 16 MB. Past eight million keys, more false positives reach the shuffle.
_MOST_FILTER_WORDS = 2**21


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for `df` without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def join_lookup(
    df: DataFrame, lookup: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join `df` to a `lookup` with few rows per key, using a left, inner, semi or anti join.

    A small lookup is broadcast. Otherwise both sides are shuffled, with the rows of each hot key
    (including null) salted across all partitions and its lookup rows replicated to each.
    """
    return _join(df, lookup, list(keys), how, skew_of=df)


def join_lookups(df: DataFrame, **lookups: DataFrame) -> DataFrame:
    """Left-join several lookups, using each keyword name as the join key.

    Hot keys are detected on the original `df`, so that no join has to be computed twice.
    """
    joined = df
    for key, lookup in lookups.items():
        joined = _join(joined, lookup, [key], "left", skew_of=df)
    return joined


def join_sparse(df: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    """Run a semi or anti `join_lookup` against a possibly large lookup that few rows of `df` match.

    If the lookup is too large to broadcast, a Bloom filter rules out most rows without a shuffle,
    and only the rest are shuffled for the exact match. `key` must have the same type on both sides.
    """
    if _fits_broadcast(lookup):
        return join_lookup(df, lookup, key, how=how)
    bloom = materialize(build_bloom_filter(lookup, key, _MOST_FILTER_WORDS))
    probed = probe_bloom_filter(df, key, bloom, _MAY_MATCH, broadcast=True)
    joined = join_lookup(
        probed.filter(_MAY_MATCH).drop(_MAY_MATCH), lookup, key, how=how
    )
    if how == "semi":
        return joined
    return joined.unionByName(probed.filter(~F.col(_MAY_MATCH)).drop(_MAY_MATCH))


def prefilter_by_keys(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is not in `lookup` with a broadcast semi join, to shrink a later shuffle.

    The caller must still match the keys: `df` is unchanged if there are too many to broadcast.
    """
    keys = lookup.select(key).distinct()
    return df.join(F.broadcast(keys), key, "semi") if _fits_broadcast(keys) else df


def find_common_keys(large_df: DataFrame, small_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of `key` present in both tables.

    Uses an aggregation instead of a join, so duplicates are combined before the shuffle.
    """
    tagged = prefilter_by_keys(large_df.select(key), small_df, key).withColumn(
        "is_large", F.lit(True)
    )
    tagged = tagged.union(small_df.select(key, F.lit(False))).filter(F.isnotnull(key))
    in_both = (F.bool_or("is_large") & ~F.bool_and("is_large")).alias("in_both")
    return tagged.groupBy(key).agg(in_both).filter("in_both").select(key)


class SaltedJoin:
    """Detects the hot keys of `df` in one pass and salts them when joining.

    A key is hot if it would fill a shuffle partition alone, so there are fewer hot keys than
    partitions, and all of them are salted. The salt is used directly as the partition ID, because
    hashed salts collide and would send several salt buckets of a hot key to the same task.
    """

    def __init__(self, df: DataFrame, *keys: str):
        self._keys = list(keys)
        self._width = get_shuffle_partitions(df.sparkSession)
        num_counters = min(_COUNTERS_PER_PARTITION * self._width, _MAX_COUNTERS)
        digests = df.select(F.xxhash64(*keys).alias("digest"))
        frequent_keys = approx_frequent_values(
            digests, "digest", self._width, num_counters
        )
        hot_keys = frequent_keys.filter(
            F.col("estimated_rows") * self._width > F.col("total_rows")
        )
        self.hot_digests = [row.digest for row in hot_keys.collect()]

    def join(self, df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Shuffle both sides and join them. A `df` returned by `place` is not reshuffled."""
        if not self.hot_digests:
            return df.join(lookup, self._keys, how)
        is_hot, hash_partition = self._hot_or_home()
        all_salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(self._width - 1)))
        replicated = self._placed(
            lookup, F.explode(all_salts.otherwise(F.array(hash_partition)))
        )
        salted = df if _SALT in df.columns else self.place(df)
        return salted.join(replicated, [*self._keys, _SALT], how).drop(_SALT)

    def place(self, df: DataFrame) -> DataFrame:
        """Pre-partition `df` for `join`, so that callers can cache it and reuse it across joins."""
        if not self.hot_digests:
            return df.repartition(self._width, *self._keys)
        is_hot, hash_partition = self._hot_or_home()
        # The row hash spreads the rows of one input partition, and the partition ID spreads
        # duplicates. Neither depends on row order, which may differ when a task is retried.
        deterministic_cols = [
            df[i]
            for i, (_, dtype) in enumerate(df.dtypes)
            if _is_deterministic_type(dtype)
        ]
        row_hash = F.hash(hash_partition, *deterministic_cols).cast(BIGINT)
        salt = F.pmod(row_hash + F.spark_partition_id(), F.lit(self._width))
        return self._placed(
            df, F.when(is_hot, salt.cast(INT)).otherwise(hash_partition)
        )

    def _hot_or_home(self) -> tuple[Column, Column]:
        digest = F.xxhash64(*self._keys)
        return digest.isin(self.hot_digests), F.pmod(digest, F.lit(self._width)).cast(
            INT
        )

    def _placed(self, df: DataFrame, salt: Column) -> DataFrame:
        return df.withColumn(_SALT, salt).repartitionById(self._width, _SALT)


def _join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str, skew_of: DataFrame
) -> DataFrame:
    if _fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, how)
    return SaltedJoin(skew_of, *keys).join(df, lookup, how)


def _is_deterministic_type(type_name: str) -> bool:
    """Return False for floats and collections, whose rounding or order may change on recompute."""
    return not re.search(r"(^|:)(array<|map<|variant|double|float)", type_name)


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold
