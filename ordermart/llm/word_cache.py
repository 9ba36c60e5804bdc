"""Cache token ids by word to avoid re-tokenizing repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermart.llm import arrays

# Takes words and returns their concatenated token ids and the token count of each word.
WordEncoder = Callable[[pa.BinaryArray], tuple[np.ndarray, np.ndarray]]

_ID_DTYPE = np.dtype(np.int32)


class WordCache:
    """Per-worker cache of token ids, holding up to `capacity` bytes of words.

    Words are looked up by hash and then compared, so a collision only causes re-encoding. When the
    cache is full, the newer half is evicted, since frequent words tend to be seen first.
    """

    def __init__(self, encode: WordEncoder, capacity: int = 5 << 20):
        self._encode, self._capacity = encode, capacity
        # In insertion order. The empty word is a sentinel whose maximum hash bounds every search.
        self._words = self._ids = pa.array([b""], pa.binary())
        # Hashes in ascending order, each paired with the index of its word.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)

    def encode(
        self, words: pa.BinaryArray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts pre-split into non-empty words, returning token ids and per-text offsets."""
        dict_encoded = words.dictionary_encode()
        indices = self._find_or_add(dict_encoded.dictionary)
        data, offsets = arrays.flatten_bytes(
            self._ids.take(indices).take(dict_encoded.indices)
        )
        self._forget()
        # Arrow would otherwise hold on to the memory of the arrays that were replaced.
        pa.default_memory_pool().release_unused()
        return data.view(_ID_DTYPE), offsets[text_offsets] // _ID_DTYPE.itemsize

    def _find_or_add(self, distinct_words: pa.BinaryArray) -> np.ndarray:
        data, offsets = arrays.flatten_bytes(distinct_words)
        hashes = arrays.hash_spans(data, offsets[:-1], np.diff(offsets))
        slots = np.searchsorted(self._hashes, hashes)
        indices = self._places[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(indices), distinct_words))
        indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = distinct_words.take(misses)
        ids, counts = self._encode(new_words)
        ids = arrays.to_binary_array(
            ids.astype(_ID_DTYPE), arrays.lengths_to_offsets(counts)
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, ids])

        misses = misses[np.argsort(hashes[misses])]
        self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
        self._places = np.insert(self._places, slots[misses], indices[misses])
        return indices

    def _forget(self) -> None:
        if self._words.total_values_length > self._capacity:
            count = np.searchsorted(
                arrays.flatten_bytes(self._words)[1], self._capacity // 2, "right"
            )
            self._words, self._ids = self._words[: count - 1], self._ids[: count - 1]
            keep_mask = self._places < len(self._words)
            self._hashes, self._places = (
                self._hashes[keep_mask],
                self._places[keep_mask],
            )
