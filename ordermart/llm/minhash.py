"""Shingling, b-bit MinHash signatures and locality-sensitive hashing (LSH) bucket keys."""

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa

from ordermart.llm import arrays

SYMBOL_DTYPE = np.dtype("<u2")

_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash signature scheme for near-duplicate detection.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `percent` percent. A signature stores each minimum hash as a 16-bit
    symbol (Li and König, 2010). Signatures are compared by Hamming distance over these symbols.

    Each signature is split into `chunks` chunks. If two signatures are within `max_distance`, the
    pigeonhole principle guarantees a chunk with at most `chunk_errors` mismatches (Norouzi, Punjani
    and Fleet, 2012). Each chunk is indexed once for every way of masking that many symbols, so
    such a pair always shares a bucket key. The defaults leave 64 bits per key, which keeps random
    collisions rare across tens of billions of documents.
    """

    shingle_words: int = 5
    percent: int = 80
    chunks: int = 20
    chunk_symbols: int = 5
    chunk_errors: int = 1
    seed: int = 1

    def __post_init__(self):
        if min(self.shingle_words, self.chunks) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words and chunks must be positive, and percent 1 to 100"
            )
        if not 0 <= self.chunk_errors < self.chunk_symbols:
            raise ValueError("a chunk must have more symbols than errors")

    @property
    def symbols(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that a pair with this `similarity` exceeds `max_distance`."""
        return sum(
            comb(self.symbols, distance)
            * (1 - similarity) ** distance
            * similarity ** (self.symbols - distance)
            for distance in range(self.max_distance + 1, self.symbols + 1)
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than
        `shingle_words` produces one shingle, and a text with no words produces none.
        """
        data, offsets = arrays.flatten_bytes(texts)
        starts, lengths, word_offsets = arrays.word_spans(data, offsets)
        word_counts = np.diff(word_offsets)
        padding = self.shingle_words - 1
        # Pad each text with zeros so that shingles do not cross document boundaries.
        padded_offsets = arrays.lengths_to_offsets(word_counts + padding)
        padded_hashes = np.zeros(padded_offsets[-1] + padding, np.uint64)
        word_hashes = arrays.hash_spans(arrays.lower_ascii(data), starts, lengths)
        padded_hashes[arrays.ragged_range(padded_offsets[:-1], word_counts)] = (
            word_hashes
        )
        shingles = np.zeros(padded_offsets[-1], np.uint64)
        for shift in range(self.shingle_words):
            shingles *= arrays.GOLDEN_RATIO
            shingles += padded_hashes[shift : shift + len(shingles)]
        shingles = arrays.mix64(shingles)
        ends = padded_offsets[:-1] + np.maximum(word_counts - padding, word_counts > 0)
        return [
            _distinct(shingles[start:end]) for start, end in zip(padded_offsets, ends)
        ]

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return the minimum hash under each of `symbols` permutations, reduced to 16 bits."""
        values = shingles.astype(np.uint32)
        min_hashes = np.full(self.symbols, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = self._multipliers * values[start : start + _SHINGLE_BATCH_SIZE]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        # XOR in the high bits: a product's low 16 bits depend only on the shingle's low 16 bits,
        # which can collide between short texts.
        return (min_hashes ^ min_hashes >> 16).astype(SYMBOL_DTYPE).tobytes()

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Decode a column of binary signatures into a matrix of symbols."""
        return (
            arrays.flatten_bytes(signatures)[0]
            .view(SYMBOL_DTYPE)
            .reshape(-1, self.symbols)
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's bucket keys: one hash per chunk and set of masked symbols."""
        symbol_subsets = list(
            combinations(
                range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
            )
        )
        chunk_starts = range(0, self.symbols, self.chunk_symbols)
        unmasked_indices = np.concatenate(
            [np.array(symbol_subsets) + start for start in chunk_starts]
        )
        keys = np.arange(len(unmasked_indices), dtype=np.uint64) * arrays.GOLDEN_RATIO
        for indices in unmasked_indices.T:
            keys = arrays.mix64(keys + signatures[:, indices])
        return keys.view(np.int64)

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the signature pairs with Hamming distance at most `max_distance`."""
        return (left != right).sum(axis=-1, dtype=np.uint16) <= self.max_distance

    def sizes_allow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs whose set sizes allow them to meet the Jaccard threshold."""
        return 100 * np.minimum(left, right) >= self.percent * np.maximum(left, right)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        counters = np.arange(self.symbols, dtype=np.uint64) + np.uint64(
            self.seed % 2**32 << 32
        )
        return (
            arrays.mix64((counters + 1) * arrays.GOLDEN_RATIO).astype(np.uint32) | 1
        )[:, None]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
