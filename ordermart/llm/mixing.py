"""Weighted source mixing, using subset sum to meet each source's word budget.

Documents with the same source and length are interchangeable, so sampling is planned from each
source's length histogram, which grows only with the square root of its word count. Neither the
documents nor the list of sources is ever collected on a single node.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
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
from ordermart.operators.joins import join_lookup
from ordermart.operators.ordered import with_running_totals

_WORD_COUNT_BATCH_BYTES = 1 << 20
# Words reserved for the knapsack solver; the rest of a budget is split proportionally by length.
_KNAPSACK_WORDS = 1 << 14

_SIZES_SCHEMA = "doc_id long, source string, size long"
_PLAN_SCHEMA = (
    "source string, size long, source_size long, target double, epochs long, extra long"
)


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return (`source`, `weight`), assigning weights round-robin in code point order, null last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    order_by = [F.col("source").asc_nulls_last()]
    ranked_sources = with_running_totals(sources, [], order_by, number=F.lit(1))
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    weight_index = ((F.col("number") - 1) % len(weight_cycle)).cast("int")
    return ranked_sources.select("source", weights[weight_index].alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each document (`doc_id`, `text`, `source`) to sample.

    The total budget is `share` times the corpus word count, allocated by `weights` (`source`,
    `weight`). Each source's `target` is capped at `max_epochs` times its size, and the excess is
    redistributed. A source is repeated for as many full epochs as fit, then sampled to meet the
    remainder as closely as its document lengths allow. Returns `doc_id`, `source`, `size` (words),
    `source_size`, `target`, `copies` and `taken` (words).

    A null source is treated like any other source. Sources without a positive weight contribute
    nothing, nor do texts that are null or have no words. Sampling among documents of equal length
    is determined by `seed`, regardless of partitioning. `deduplicate_by_doc_id` handles null and
    duplicate IDs.
    """
    texts = select_text_columns(docs, "source").withColumn(
        "source", F.col("source").cast("string")
    )
    doc_sizes = _with_null_safe_key(
        store(map_batches(deduplicate_by_doc_id(texts), _count_words, _SIZES_SCHEMA))
    )
    lengths = store(
        doc_sizes.groupBy("origin", "size").agg(F.count("*").alias("documents"))
    )
    targets = _compute_source_targets(
        lengths, _with_null_safe_key(weights), share, max_epochs
    )

    lengths = join_lookup(lengths, targets, "origin").withColumn(
        "source", F.col("origin.source")
    )
    lengths = (
        lengths.drop("origin")
        .repartition("number")
        .sortWithinPartitions("number", "size")
    )
    plan = _with_null_safe_key(
        store(map_batches(lengths, partial(_plan_sampling, seed=seed), _PLAN_SCHEMA))
    )

    hashed_docs = doc_sizes.withColumn("lot", F.xxhash64(F.lit(seed), "doc_id"))
    ranked_docs = with_running_totals(
        hashed_docs, ["origin", "size"], ["lot", "doc_id"], draw=F.lit(1)
    )
    copies = F.col("epochs") + (F.col("draw") <= F.col("extra")).cast("long")
    return join_lookup(ranked_docs, plan, "origin", "size").select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def sample_to_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each length to sample for a word count close to `budget`.

    `lengths` must be positive and ascending. Every length is first sampled at the same rate to
    preserve the source's length distribution. A bounded knapsack then fills the remaining budget.
    """
    sample_counts = np.zeros_like(counts)
    word_deficit = 0.0
    fraction = max(budget - _KNAPSACK_WORDS, 0) / max(int(lengths @ counts), 1)
    for i in reversed(range(len(lengths))):
        word_deficit += fraction * lengths[i] * counts[i]
        sample_counts[i] = min(word_deficit // lengths[i], counts[i])
        word_deficit -= sample_counts[i] * lengths[i]
    for released_counts in (np.zeros_like(sample_counts), np.minimum(sample_counts, 1)):
        fixed_counts = sample_counts - released_counts
        solution = fixed_counts + _solve_knapsack(
            lengths, counts - fixed_counts, budget - int(lengths @ fixed_counts), rng
        )
        # A few long documents may not fit the gap. If so, release one per length and retry.
        if abs(budget - lengths @ solution) * _KNAPSACK_WORDS <= budget:
            break
    return solution


def _solve_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the counts whose total length is closest to `budget`; ties go to the lower total."""
    items = []
    for i in rng.permutation(len(lengths)):
        # Binary splitting: items of 1, 2, 4, ... documents can sum to any count.
        remaining = min(counts[i], 2 * budget // lengths[i])
        item_size = 1
        while remaining > 0:
            items.append((i, min(item_size, remaining)))
            remaining = remaining - item_size
            item_size = 2 * item_size

    is_reachable = np.zeros(2 * budget + 1, bool)
    backpointers = np.zeros(len(is_reachable), np.int32)
    is_reachable[0] = True
    for item_index, (i, doc_count) in enumerate(items):
        if is_reachable[budget]:
            break
        word_count = lengths[i] * doc_count
        totals = (
            np.flatnonzero(is_reachable[:-word_count] & ~is_reachable[word_count:])
            + word_count
        )
        is_reachable[totals], backpointers[totals] = True, item_index

    totals = np.flatnonzero(is_reachable)
    total = totals[np.abs(totals - budget).argmin()]
    sample_counts = np.zeros_like(counts)
    while total:
        i, doc_count = items[backpointers[total]]
        sample_counts[i] += doc_count
        total -= lengths[i] * doc_count
    return sample_counts


def _with_null_safe_key(df: DataFrame) -> DataFrame:
    """Wrap `source` in an `origin` struct to use as a null-safe join key."""
    join_key = F.struct(F.col("source").cast("string").alias("source"))
    return df.withColumn("origin", join_key).drop("source")


def _compute_source_targets(
    lengths: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return each source's `source_size`, `target` word count and unique ID (`number`)."""
    word_count = F.sum(F.col("size") * F.col("documents")).alias("source_size")
    weights = weights.groupBy("origin").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = lengths.groupBy("origin").agg(word_count).join(weights, "origin", "left")
    sources = store(sources.withColumn("number", F.monotonically_increasing_id()))
    weight = F.greatest("weight", F.lit(0.0))
    max_words = max_epochs * F.col("source_size")

    # Water-filling: raise the allocation per unit of weight until no more sources hit their cap.
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > max_words
        word_count, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (share * word_count - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            target = F.least(weight * words_per_weight, max_words.cast("double")).alias(
                "target"
            )
            return sources.select("origin", "number", "source_size", target)
        words_per_weight = next_words_per_weight


def _count_words(batches: Batches) -> Batches:
    for batch in arrays.split_batches_by_bytes(
        batches, "text", _WORD_COUNT_BATCH_BYTES
    ):
        _, _, word_offsets = arrays.word_spans(*arrays.flatten_bytes(batch["text"]))
        word_counts = pa.array(np.diff(word_offsets))
        yield batch.select(["doc_id", "source"]).append_column("size", word_counts)


def _plan_sampling(batches: Batches, seed: int) -> Batches:
    """Compute full `epochs` and how many documents get an `extra` copy, per source and length."""
    for batch in align_batches_by_key(batches, "number"):
        lengths = batch["size"].to_numpy()
        counts = batch["documents"].to_numpy()
        epochs, extra = np.zeros((2, batch.num_rows), np.int64)
        for start, count in zip(*arrays.runs(batch["number"].to_numpy())):
            rows = slice(start + (lengths[start] == 0), start + count)
            source_size = batch["source_size"][start].as_py()
            target = batch["target"][start].as_py()
            epochs[rows], remainder = divmod(round(target), max(source_size, 1))
            rng = np.random.default_rng([seed % 2**64, source_size])
            extra[rows] = sample_to_budget(lengths[rows], counts[rows], remainder, rng)
        plan_columns = {
            name: batch[name] for name in ("source", "size", "source_size", "target")
        }
        yield pa.record_batch({**plan_columns, "epochs": epochs, "extra": extra})
