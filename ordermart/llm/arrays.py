"""Ragged NumPy arrays backed by Arrow buffers, represented as flat values and row offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\x0b\x0c\r"
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def ragged_range(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ranges of `lengths[i]` consecutive integers beginning at `starts[i]`."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(len(values))
    return values


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    return runs_from_breaks(values[1:] != values[:-1], len(values))


def runs_from_breaks(is_break: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return run starts and lengths for `count` items, given a mask of the breaks between them."""
    is_boundary = np.ones(count + 1, bool)
    is_boundary[1:-1] = is_break
    bounds = is_boundary.nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def chunk_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges of at most `limit` values. Oversized rows get their own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most `max_bytes` bytes in `column`, or a single row."""
    for batch in batches:
        for start, end in chunk_ranges(flatten_bytes(batch[column])[1], max_bytes):
            yield batch.slice(start, end - start)


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary column's bytes, and its row offsets."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    is_large = column.type in (pa.large_string(), pa.large_binary())
    _, offsets_buf, data_buf = column.buffers()
    count = column.offset + len(column) + 1
    offsets = np.frombuffer(offsets_buf, np.int64 if is_large else np.int32, count)[
        column.offset :
    ]
    data = np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from `data` of any item size. Offsets count items, not bytes."""
    offsets_buf = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buf, pa.py_buffer(data)]
    )


def flatten_list(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return a list column's flattened values and row offsets. Null lists are treated as empty."""
    return column.flatten(), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in `byte_set`."""
    lookup_table = np.zeros(256, bool)
    lookup_table[np.frombuffer(byte_set, np.uint8)] = True
    return np.frombuffer(data.tobytes().translate(lookup_table.tobytes()), bool)


def word_spans(
    data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITESPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split on `separators` and return word starts, byte lengths and per-row word offsets."""
    in_word = ~is_in_byte_set(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return starts, lengths, np.searchsorted(starts, offsets)


def without(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return `data` with all bytes in `byte_set` removed."""
    return np.frombuffer(data.tobytes().translate(None, byte_set), np.uint8)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving other bytes unchanged."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    block_counts = (lengths + 7) >> 3
    block_offsets = ragged_range(0, block_counts) << 3
    remaining = np.repeat(lengths, block_counts) - block_offsets
    blocks = (
        u64_view[np.repeat(starts, block_counts) + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    blocks = mix64(mix64(blocks) + remaining.view(np.uint64) * GOLDEN_RATIO)
    return np.add.reduceat(blocks, lengths_to_offsets(block_counts)[:-1])
