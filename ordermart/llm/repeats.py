"""Exact substring deduplication across a corpus, using suffix arrays.

A *window* is a fixed-length byte substring. A corpus-wide suffix array would not fit on one
machine, so windows are partitioned into buckets such that equal windows always share a bucket:

1. A window's *anchor* (minimizer) is the minimum hash of its short substrings (Schleimer, Wilkerson
   and Aiken, 2003). Consecutive windows with the same anchor form a *segment*. A segment whose
   anchor occurs only once cannot contain duplicates, so its bytes are never sent to a bucket.
2. The remaining *candidate* segments are extracted from the texts. Identical segments are combined
   map-side, so even a passage found in a third of all documents is shuffled only once per task.
3. A suffix array is built over each anchor's segments, making equal windows adjacent. The first
   occurrence in the corpus is the *original*.
4. Every window from step 2 that is not an original is a duplicate, and its bytes are removed.

Hashes are only used for partitioning. Window equality is always checked on the actual bytes.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm import arrays
from ordermart.llm.frames import (
    Batches,
    map_batches,
    deduplicate_by_doc_id,
    store,
    materialize_step,
    select_text_columns,
    align_batches_by_key,
)
from ordermart.llm.suffix_array import build_suffix_arrays
from ordermart.operators.joins import join_lookup

# Per-task batch sizes in bytes for hashing, suffix sorting and copying.
_HASH_BATCH_BYTES = 1 << 16
_SORT_BATCH_BYTES = 1 << 18
_COPY_BATCH_BYTES = 1 << 20

_ANCHORS_SCHEMA = (
    "anchor long, doc_id long, start int, windows int, anchors_again boolean"
)
_SEGMENTS_SCHEMA = "anchor long, content binary, doc_id long, start int"
_RANGES_SCHEMA = "doc_id long, start int, windows int"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 100,
    bucket_segments: int = 64,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove from each (`doc_id`, `text`) row the bytes of every window that also occurs earlier.

    Occurrences are ordered by `doc_id`, then by byte offset. Windows may overlap, never span
    documents, and are compared on the unmodified input. Returns `doc_id`, `n_bytes`, the maximal
    `removed` UTF-8 byte ranges (end exclusive), and the `kept` bytes, which may contain partial
    characters. With `whole_characters`, partially covered characters are retained so that `kept`
    can be cast to a string.

    Null text is treated as empty, and text shorter than a window is unchanged. Null and duplicate
    ids are handled by `deduplicate_by_doc_id`. Skewed buckets (over `bucket_segments` distinct
    segments) are exploded into single windows instead of sorted in one task, with the same result.
    """
    if window < 1:
        raise ValueError("a window has at least one byte")
    texts = deduplicate_by_doc_id(select_text_columns(docs))
    candidates_df = materialize_step(_find_candidate_segments, texts, window)
    originals_df = materialize_step(
        _find_original_ranges,
        texts.join(candidates_df, "doc_id"),
        window,
        bucket_segments,
    )
    joined_df = texts.join(candidates_df, "doc_id", "left").join(
        originals_df, "doc_id", "left"
    )
    remove_fn = partial(
        _remove_duplicate_ranges, window=window, whole_characters=whole_characters
    )
    return map_batches(joined_df, remove_fn, _RESULT_SCHEMA)


def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Collect as `suspects` each document's segments whose anchor is not unique in the corpus."""
    anchors_df = store(
        map_batches(
            texts, partial(_compute_anchor_segments, window=window), _ANCHORS_SCHEMA
        )
    )
    occurrences = F.sum(1 + F.col("anchors_again").cast("int")).alias("places")
    repeated_df = store(
        anchors_df.groupBy("anchor")
        .agg(occurrences)
        .filter("places > 1")
        .select("anchor")
    )
    candidates = F.collect_list(F.struct("start", "windows", "anchor")).alias(
        "suspects"
    )
    return (
        join_lookup(anchors_df, repeated_df, "anchor", how="semi")
        .groupBy("doc_id")
        .agg(candidates)
    )


def _get_first_occurrences(df: DataFrame, *keys: str) -> DataFrame:
    first_occurrence = F.min(F.struct("doc_id", "start")).alias("place")
    return df.groupBy(*keys).agg(first_occurrence).select(*keys, "place.*")


def _find_original_ranges(
    suspected: DataFrame, window: int, bucket_segments: int
) -> DataFrame:
    """Collect as `originals` each document's ranges of first-occurrence candidate windows."""
    extracted_df = map_batches(
        suspected, partial(_extract_segments, window=window), _SEGMENTS_SCHEMA
    )
    segments_df = store(_get_first_occurrences(extracted_df, "anchor", "content"))
    bucket_sizes_df = segments_df.groupBy("anchor").count()
    skewed_anchors_df = store(
        bucket_sizes_df.filter(F.col("count") > bucket_segments).select("anchor")
    )

    buckets_df = join_lookup(segments_df, skewed_anchors_df, "anchor", how="anti")
    # Buckets are suffix-sorted in batches, which is most efficient when their sizes are similar.
    buckets_df = buckets_df.withColumn(
        "size", F.count("*").over(Window.partitionBy("anchor"))
    )
    buckets_df = buckets_df.sortWithinPartitions("size", "anchor", "doc_id", "start")
    suffix_ranges_df = map_batches(
        buckets_df, partial(_sort_buckets, window=window), _RANGES_SCHEMA
    )

    window_offsets = F.explode(
        F.sequence(F.lit(0), F.length("content") - window)
    ).alias("shift")
    windows_df = join_lookup(
        segments_df, skewed_anchors_df, "anchor", how="semi"
    ).select("*", window_offsets)
    windows_df = windows_df.select(
        F.substring("content", F.col("shift") + 1, window).alias("content"),
        "doc_id",
        (F.col("start") + F.col("shift")).alias("start"),
    )
    windows_df = _get_first_occurrences(
        windows_df.withColumn("digest", F.xxhash64("content")), "digest", "content"
    )
    ranges_by_doc = suffix_ranges_df.union(
        windows_df.select("doc_id", "start", F.lit(1))
    ).groupBy("doc_id")
    return ranges_by_doc.agg(
        F.collect_list(F.struct("start", "windows")).alias("originals")
    )


def _compute_anchor_segments(batches: Batches, window: int) -> Batches:
    """Split each text into segments by anchor. Segment boundaries depend only on that text."""
    for batch in arrays.split_batches_by_bytes(batches, "text", _HASH_BATCH_BYTES):
        data, offsets = arrays.flatten_bytes(batch["text"])
        for base in range(0, len(data) - window + 1, _HASH_BATCH_BYTES):
            anchors, positions = _compute_minimizers(
                data[base : base + _HASH_BATCH_BYTES + window - 1], window
            )
            rows, starts, window_counts = _segment_by_anchor(
                anchors, offsets - base, window
            )
            yield pa.record_batch(
                {
                    "anchor": anchors[starts],
                    "doc_id": batch["doc_id"].to_numpy()[rows],
                    "start": (base + starts - offsets[rows]).astype(np.int32),
                    "windows": window_counts.astype(np.int32),
                    "anchors_again": positions[starts]
                    != positions[starts + window_counts - 1],
                }
            )


def _compute_minimizers(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and its first position, using k-grams up to a third of a window."""
    hashes, kgram_size = data.astype(np.uint64), 1
    while 2 * kgram_size <= window // 3:
        shifted = hashes[:-kgram_size] * np.uint64(
            pow(int(arrays.GOLDEN_RATIO), kgram_size, 1 << 64)
        )
        shifted += hashes[kgram_size:]
        hashes, kgram_size = shifted, 2 * kgram_size
    hashes = arrays.mix64(hashes).view(np.int64)

    position_mask = (1 << (_HASH_BATCH_BYTES + window).bit_length()) - 1
    minima = hashes & ~position_mask | np.arange(len(hashes))
    n_covered = 1
    kgrams_per_window = window - kgram_size + 1
    while n_covered < kgrams_per_window:
        step = min(n_covered, kgrams_per_window - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered = n_covered + step
    positions = minima & position_mask
    return hashes[positions], positions


def _segment_by_anchor(
    anchors: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and window count of each run of equal anchors within a text."""
    start_limits = offsets[1:] - window + 1
    is_break = anchors[1:] != anchors[:-1]
    boundaries = np.concatenate([offsets, start_limits])
    is_break[boundaries[(boundaries > 0) & (boundaries < len(anchors))] - 1] = True
    starts, lengths = arrays.runs_from_breaks(is_break, len(anchors))
    # Periodic text can keep the same anchor indefinitely, so split long runs into bounded chunks.
    chunk_counts = -(-lengths // window)
    ends = np.repeat(starts + lengths, chunk_counts)
    starts = np.repeat(starts, chunk_counts) + window * arrays.ragged_range(
        0, chunk_counts
    )
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts < start_limits[rows]
    return (
        rows[in_bounds],
        starts[in_bounds],
        np.minimum(ends - starts, window)[in_bounds],
    )


def _flatten_ranges(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a list column of ranges into row indices, start offsets and window counts."""
    ranges, offsets = arrays.flatten_list(column)
    rows = np.repeat(np.arange(len(column)), np.diff(offsets))
    return rows, ranges.field("start").to_numpy(), ranges.field("windows").to_numpy()


def _extract_segments(batches: Batches, window: int) -> Batches:
    """Extract the bytes of each candidate segment."""
    for batch in batches:
        data, offsets = arrays.flatten_bytes(batch["text"])
        rows, starts, window_counts = _flatten_ranges(batch["suspects"])
        anchors = batch["suspects"].flatten().field("anchor")
        positions = offsets[rows] + starts
        lengths = window_counts + (window - 1)
        for first, end in arrays.chunk_ranges(
            arrays.lengths_to_offsets(lengths), _COPY_BATCH_BYTES
        ):
            content = data[
                arrays.ragged_range(positions[first:end], lengths[first:end])
            ]
            yield pa.record_batch(
                {
                    "anchor": anchors[first:end],
                    "content": arrays.to_binary_array(
                        content, arrays.lengths_to_offsets(lengths[first:end])
                    ),
                    "doc_id": batch["doc_id"].take(rows[first:end]),
                    "start": starts[first:end],
                }
            )


def _sort_buckets(batches: Batches, window: int) -> Batches:
    for batch in align_batches_by_key(batches, "anchor"):
        row_offsets = np.append(
            arrays.runs(batch["anchor"].to_numpy())[0], batch.num_rows
        )
        byte_offsets = arrays.flatten_bytes(batch["content"])[1][row_offsets]
        for first, end in arrays.chunk_ranges(byte_offsets, _SORT_BATCH_BYTES):
            segments = batch[row_offsets[first] : row_offsets[end]]
            yield _find_first_windows(
                segments, byte_offsets[first : end + 1] - byte_offsets[first], window
            )


def _find_first_windows(
    segments: pa.RecordBatch, bucket_offsets: np.ndarray, window: int
) -> pa.RecordBatch:
    """Return first-occurrence window ranges. Requires complete buckets with segments in corpus order."""
    data, offsets = arrays.flatten_bytes(segments["content"])
    is_window_start = np.zeros(len(data), bool)
    is_window_start[
        arrays.ragged_range(offsets[:-1], np.diff(offsets) - window + 1)
    ] = True
    suffixes = build_suffix_arrays(data, bucket_offsets)
    suffixes = suffixes[is_window_start[suffixes]]

    window_view = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=(1,))
    originals = np.sort(
        np.minimum.reduceat(suffixes, arrays.runs(window_view[suffixes])[0])
    )
    rows = np.searchsorted(offsets, originals, "right") - 1
    run_starts, run_lengths = arrays.runs_from_breaks(
        np.diff(originals + rows) > 1, len(originals)
    )
    rows = rows[run_starts]
    starts = segments["start"].to_numpy()[rows] + originals[run_starts] - offsets[rows]
    return pa.record_batch(
        {
            "doc_id": segments["doc_id"].take(rows),
            "start": starts.astype(np.int32),
            "windows": run_lengths.astype(np.int32),
        }
    )


def _remove_duplicate_ranges(
    batches: Batches, window: int, whole_characters: bool
) -> Batches:
    for batch in arrays.split_batches_by_bytes(batches, "text", _COPY_BATCH_BYTES):
        data, offsets = arrays.flatten_bytes(batch["text"])
        rows, starts, ends = _find_duplicate_ranges(batch, offsets, window)
        if whole_characters:
            rows, starts, ends = _trim_to_utf8_boundaries(data, rows, starts, ends)
        removed_ranges = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        removed_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        skip_ranges = [
            (0, 0),
            *zip(starts.tolist(), ends.tolist()),
            (len(data), len(data)),
        ]
        output_bytes = np.concatenate(
            [data[end:start] for (_, end), (start, _) in pairwise(skip_ranges)]
        )
        output_offsets = (
            offsets - arrays.lengths_to_offsets(ends - starts)[removed_offsets]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": arrays.to_list_array(removed_ranges, removed_offsets),
                "kept": arrays.to_binary_array(output_bytes, output_offsets),
            }
        )


def _trim_to_utf8_boundaries(
    data: np.ndarray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shrink each range to UTF-8 character boundaries, dropping ranges that become empty."""
    boundaries = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    starts = boundaries[np.searchsorted(boundaries, starts)]
    ends = boundaries[np.searchsorted(boundaries, ends, "right") - 1]
    is_nonempty = starts < ends
    return rows[is_nonempty], starts[is_nonempty], ends[is_nonempty]


def _find_duplicate_ranges(
    batch: pa.RecordBatch, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of each maximal range covered by duplicate windows."""
    # Pad each text by one position so that its ranges cannot merge with those of the next text.
    endpoints = []
    padded_offsets = offsets + np.arange(len(offsets))
    for rows, starts, window_counts in (
        _flatten_ranges(batch["suspects"]),
        _flatten_ranges(batch["originals"]),
    ):
        endpoints += [
            padded_offsets[rows] + starts,
            padded_offsets[rows] + starts + window_counts,
        ]
    # Originals lie within candidates, so each endpoint toggles duplicate status; equal pairs cancel.
    positions, counts = np.unique(np.concatenate(endpoints), return_counts=True)
    starts, ends = positions[counts % 2 == 1].reshape(-1, 2).T
    ends = ends + window - 1
    run_starts, run_lengths = arrays.runs_from_breaks(
        starts[1:] > ends[:-1], len(starts)
    )
    rows = np.searchsorted(padded_offsets, starts[run_starts], "right") - 1
    return rows, starts[run_starts] - rows, ends[run_starts + run_lengths - 1] - rows
