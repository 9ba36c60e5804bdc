"""Exact duplicate detection using a binomial tree merge of sorted digest runs.

Each input partition sorts its digests into runs. In round k, a partition whose rank has bit k set
sends its runs to the rank with that bit cleared. One shuffle covers several rounds, so a receiver
merges many runs at once and keeps one record per distinct text. This avoids skew: a text that
appears in a third of all rows is still only one record per run. Digests are sharded, with a
separate tree per shard, so no root holds more than one shard. Texts are read once and never
shuffled.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm import arrays
from ordermart.llm.frames import (
    Batches,
    map_batches,
    deduplicate_by_doc_id,
    store,
    select_text_columns,
    align_batches_by_key,
)
from ordermart.operators.joins import join_lookup, get_shuffle_partitions

# Big-endian and unsigned, so a bytewise sort groups by text hash with the preferred row first.
_RECORD_DTYPE = np.dtype(
    [
        ("digest", "V32"),
        ("witness", ">u8"),
        ("demerit", ">u8"),
        ("id", ">u8"),
        ("copies", ">u8"),
    ]
)
_SIGN_BIT = np.uint64(1 << 63)

_RUNS_SCHEMA = "shard long, rank long, run binary"
_GROUPS_SCHEMA = "digest binary, witness long, keep_id long, group_size long"


def find_exact_duplicates(
    docs: DataFrame,
    normalised: Column | None = None,
    merit: Column | None = None,
    fan_in: int = 8,
    shard_rows: int = 250_000,
) -> DataFrame:
    """Group documents (`doc_id`, `text`) that have identical `normalised` text.

    `normalised` (default: the raw text) and the integer score `merit` are expressions over `text`.
    Each group keeps its highest-scoring row, breaking ties by lowest id. Returns one row per
    document with `doc_id`, `keep_id`, `group_size`, `kept` and the SHA-256 `digest` of the
    normalised text. To guard against collisions, every merge level also requires a match on a
    second, independent hash of the text and its length (`witness`).

    Null and empty texts compare equal. Null and duplicate ids are handled by
    `deduplicate_by_doc_id`. Each receiver merges runs from `fan_in` partitions at once, and
    `shard_rows` is the approximate maximum number of rows per shard.
    """
    if fan_in < 2:
        raise ValueError("a merge takes the runs of at least two partitions")
    digests = store(
        _compute_digests(
            deduplicate_by_doc_id(select_text_columns(docs)), normalised, merit
        )
    )
    row_count, max_rank = digests.agg(F.count("*"), F.max("rank")).first()
    shards = max(get_shuffle_partitions(docs.sparkSession), -(-row_count // shard_rows))

    runs = map_batches(digests, partial(_sort_into_runs, shards=shards), _RUNS_SCHEMA)
    stride = fan_in
    while stride <= (max_rank or 0):
        runs = map_batches(
            _shuffle_runs(runs, stride), _merge_shuffled_runs, _RUNS_SCHEMA
        )
        stride *= fan_in
    groups = store(
        map_batches(
            _shuffle_runs(runs, stride), _merge_into_duplicate_groups, _GROUPS_SCHEMA
        )
    )

    keep_id = F.coalesce("keep_id", "doc_id")
    return join_lookup(
        digests.drop("merit", "rank"), groups, "digest", "witness"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "digest",
    )


def _compute_digests(
    docs: DataFrame, normalised: Column | None, merit: Column | None
) -> DataFrame:
    content = F.col("text") if normalised is None else F.coalesce(normalised, F.lit(""))
    merit = F.lit(0) if merit is None else F.coalesce(merit, F.lit(0))
    return docs.select("doc_id", content.alias("content"), merit.alias("merit")).select(
        "doc_id",
        F.unhex(F.sha2("content", 256)).alias("digest"),
        F.xxhash64(F.octet_length("content"), "content").alias("witness"),
        F.col("merit").cast("long"),
        F.spark_partition_id().cast("long").alias("rank"),
    )


def _shuffle_runs(runs: DataFrame, stride: int) -> DataFrame:
    """Repartition to co-locate each shard's runs from every `stride` adjacent partitions."""
    keyed_runs = runs.withColumn("rank", F.col("rank") - F.col("rank") % stride)
    keyed_runs = keyed_runs.withColumn(
        "receiver", F.shiftleft("shard", 32) + F.col("rank")
    )
    return keyed_runs.repartition("receiver").sortWithinPartitions("receiver")


def _sort_into_runs(batches: Batches, shards: int) -> Batches:
    for batch in batches:
        digests = arrays.flatten_bytes(batch["digest"])[0]
        records = np.empty(batch.num_rows, _RECORD_DTYPE)
        records["digest"] = digests.view("V32")
        records["witness"] = _to_unsigned(batch["witness"])
        records["demerit"] = ~_to_unsigned(batch["merit"])
        records["id"] = _to_unsigned(batch["doc_id"])
        records["copies"] = 1
        shard_ids = (digests.view("<u8")[::4] % shards).astype(np.int64)
        run_keys = shard_ids << 32 | batch["rank"].to_numpy()
        order = np.argsort(run_keys)
        starts, _ = arrays.runs(run_keys[order])
        runs = [
            _merge_records(records[order[a:b]])
            for a, b in pairwise([*starts, batch.num_rows])
        ]
        yield _build_run_batch(run_keys[order[starts]], runs)


def _merge_shuffled_runs(batches: Batches) -> Batches:
    for batch in align_batches_by_key(batches, "receiver"):
        data, offsets = arrays.flatten_bytes(batch["run"])
        receivers = batch["receiver"].to_numpy()
        starts, _ = arrays.runs(receivers)
        bounds = pairwise([*offsets[starts], len(data)])
        yield _build_run_batch(
            receivers[starts],
            [_merge_records(data[a:b].view(_RECORD_DTYPE)) for a, b in bounds],
        )


def _merge_into_duplicate_groups(batches: Batches) -> Batches:
    """Run the final merge and emit one row for each text that has duplicates."""
    for batch in _merge_shuffled_runs(batches):
        records = arrays.flatten_bytes(batch["run"])[0].view(_RECORD_DTYPE)
        records = records[records["copies"] > 1]
        yield pa.record_batch(
            {
                "digest": arrays.to_binary_array(
                    records["digest"].copy(), np.arange(len(records) + 1)
                ),
                "witness": _to_signed(records["witness"]),
                "keep_id": _to_signed(records["id"]),
                "group_size": records["copies"].astype(np.int64),
            }
        )


def _merge_records(records: np.ndarray) -> bytes:
    """Merge into one sorted run, keeping the preferred record per text and summing `copies`.

    NumPy's stable sort detects the concatenated sorted runs, so it only has to merge them.
    """
    records = np.sort(records.view(f"S{_RECORD_DTYPE.itemsize}"), kind="stable").view(
        _RECORD_DTYPE
    )
    starts, _ = arrays.runs(records[["digest", "witness"]])
    deduplicated = records[starts]
    deduplicated["copies"] = np.add.reduceat(records["copies"], starts)
    return deduplicated.tobytes()


def _build_run_batch(run_keys: np.ndarray, runs: list[bytes]) -> pa.RecordBatch:
    columns = {
        "shard": run_keys >> 32,
        "rank": run_keys & 0xFFFFFFFF,
        "run": pa.array(runs, pa.binary()),
    }
    return pa.record_batch(columns)


def _to_unsigned(column: pa.Array) -> np.ndarray:
    """Convert signed integers to unsigned, preserving sort order."""
    return column.to_numpy().view(np.uint64) ^ _SIGN_BIT


def _to_signed(values: np.ndarray) -> np.ndarray:
    return (values ^ _SIGN_BIT).view(np.int64)
