"""Vectorised Viterbi segmentation of words into subword pieces.

Words of equal length are batched and processed one character at a time. At each position, the
hashes of the substrings ending there are looked up in the sorted piece keys, and the best-scoring
candidate becomes the word's backpointer.

For a unigram vocabulary, the best path has the highest total score. BPE scores only rank merges,
so summing them would give different ids from those a model was trained on. However, the BPE
encoding is the only path on which every pair of adjacent pieces, encoded in isolation, yields the
same two pieces. BPE therefore uses the same search with all other transitions disallowed.
"""

from collections.abc import Mapping
from functools import lru_cache

import numpy as np

from ordermart.llm import arrays

NO_PIECE = -1

_UNKNOWN_PENALTY = 10.0
_TABLE_BITS = 20
_WORD_BATCH_SIZE = 4096
# A numpy step costs dozens of pure Python steps, so small batches of long words are not vectorised.
_FEW_WORDS, _LONG_WORD = 16, 128


class Lattice:
    """Viterbi search over one vocabulary, given the id of each piece and the score of each id."""

    def __init__(
        self, ids: Mapping[str, int], scores: np.ndarray, unk_id: int, is_bpe: bool
    ):
        self._unknown = unk_id
        self._longest = max(map(len, ids))
        # Append a sentinel entry, which NO_PIECE (-1) indexes.
        self._scores = np.append(scores.astype(np.float64), -np.inf)
        self._scores[unk_id] = scores[list(ids.values())].min() - _UNKNOWN_PENALTY
        self._lengths = np.ones(len(self._scores), np.int64)
        self._lengths[list(ids.values())] = [len(piece) for piece in ids]

        self._merges = _BpeMerges(ids, self._scores) if is_bpe else None
        usable = {
            piece: id_
            for piece, id_ in ids.items()
            if not is_bpe or self._merges.forms[id_]
        }
        self._usable = usable
        self._pieces = _SortedKeyIndex(
            [_hash(piece) for piece in usable], list(usable.values())
        )
        bigrams = {piece[i : i + 2] for piece in usable for i in range(len(piece) - 1)}
        self._inner_pairs = _SortedKeyIndex(
            [_hash(pair) for pair in bigrams], [0] * len(bigrams)
        )

    def segment(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the piece starting at each code point of the words, or NO_PIECE."""
        symbols = code_points.astype(np.uint64) + 1
        # A bigram that occurs in no piece is always a piece boundary, so split words there.
        bigram_hashes = (
            symbols[:-1] * arrays.GOLDEN_RATIO + symbols[1:]
        ) * arrays.GOLDEN_RATIO
        is_boundary = ~self._inner_pairs.may_hold(bigram_hashes)
        is_boundary[offsets[1:-1] - 1] = True
        starts, lengths = arrays.runs_from_breaks(is_boundary, len(symbols))

        pieces = np.full(len(symbols), NO_PIECE, np.int32)
        by_length = np.argsort(lengths, kind="stable")
        for run_start, count in zip(*arrays.runs(lengths[by_length])):
            length_bucket = by_length[run_start : run_start + count]
            for batch in np.array_split(length_bucket, -(-count // _WORD_BATCH_SIZE)):
                positions = np.arange(lengths[batch[0]])[:, None] + starts[batch]
                if len(batch) < _FEW_WORDS and len(positions) > _LONG_WORD:
                    for word_positions in positions.T:
                        pieces[word_positions] = self._segment_alone(
                            code_points[word_positions]
                        )
                else:
                    pieces[positions] = self._trace(
                        self._backpointers(symbols[positions])
                    )
        return pieces

    def _backpointers(self, words: np.ndarray) -> np.ndarray:
        """Return the last piece of the best path to each end position, with one column per word."""
        length, count = words.shape
        best = np.zeros((length + 1, count))
        backptrs = np.full((length + 1, count), self._unknown)
        hashes = np.zeros((length, count), np.uint64)
        columns = np.arange(count)
        for end in range(1, length + 1):
            starts = slice(max(end - self._longest, 0), end)
            hashes[starts] += words[end - 1]
            hashes[starts] *= arrays.GOLDEN_RATIO
            pieces = self._pieces.find(hashes[starts])
            pieces[-1, pieces[-1] == NO_PIECE] = self._unknown
            if self._merges:
                found = np.flatnonzero(pieces != NO_PIECE)
                merging = self._merges.would_merge(
                    backptrs[starts].take(found), pieces.take(found)
                )
                pieces.put(found[merging], NO_PIECE)
            totals = best[starts] + self._scores[pieces]
            best_idx = totals.argmax(axis=0)
            best[end], backptrs[end] = (
                totals[best_idx, columns],
                pieces[best_idx, columns],
            )
        return backptrs

    def _trace(self, backptrs: np.ndarray) -> np.ndarray:
        pieces = np.full(backptrs[1:].shape, NO_PIECE, np.int32)
        columns = np.arange(backptrs.shape[1])
        ends = np.full(len(columns), len(pieces))
        while len(columns):
            piece = backptrs[ends, columns]
            ends = ends - self._lengths[piece]
            pieces[ends, columns] = piece
            columns, ends = columns[ends > 0], ends[ends > 0]
        return pieces

    def _segment_alone(self, code_points: np.ndarray) -> np.ndarray:
        """Run the Viterbi search on a single word, without vectorisation."""
        word = code_points.tobytes().decode("utf-32-le")
        scores = self._scores.tolist()
        best = [0.0] + [-np.inf] * len(word)
        backptrs = [self._unknown] * (len(word) + 1)
        for end in range(1, len(word) + 1):
            for start in range(max(end - self._longest, 0), end):
                fallback = self._unknown if start == end - 1 else NO_PIECE
                piece = self._usable.get(word[start:end], fallback)
                if piece == NO_PIECE:
                    continue
                if self._merges and self._merges.would_merge_one(
                    backptrs[start], piece
                ):
                    continue
                if best[start] + scores[piece] > best[end]:
                    best[end], backptrs[end] = best[start] + scores[piece], piece
        pieces = np.full(len(word), NO_PIECE, np.int32)
        end = len(word)
        while end:
            start = end - self._lengths[backptrs[end]]
            pieces[start], end = backptrs[end], start
        return pieces


class _SortedKeyIndex:
    """Maps well-mixed 64-bit keys to ids. A top-bits bitmap lets most misses skip binary search."""

    def __init__(self, keys: list[int] | np.ndarray, ids: list[int]):
        keys = np.array(keys, np.uint64)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._ids = np.array(ids, np.int64)[order]
        self._has_top = np.zeros(1 << _TABLE_BITS, bool)
        self._has_top[_top_bits(keys)] = True

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership, with occasional false positives but no false negatives."""
        return self._has_top[_top_bits(keys)]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the id for each key, or NO_PIECE if it is missing."""
        ids = np.full(keys.shape, NO_PIECE)
        candidates = np.flatnonzero(self.may_hold(keys))
        probe_keys = keys.take(candidates)
        slots = np.minimum(np.searchsorted(self._keys, probe_keys), len(self._keys) - 1)
        ids.put(
            candidates,
            np.where(self._keys[slots] == probe_keys, self._ids[slots], NO_PIECE),
        )
        return ids


class _BpeMerges:
    """Records each piece's BPE merge sequence to check whether adjacent pieces stay separate."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        self._scores = scores
        shape = (len(scores), max(map(len, ids)))
        # Per piece and merge step: the first and last part before the merge, and the merge's score.
        self._first, self._last = np.full((2, *shape), len(scores) - 1, np.int32)
        self._next_score = np.full(shape, -np.inf, np.float32)
        self.forms = np.zeros(len(scores), bool)
        piece_scores = {piece: float(scores[id_]) for piece, id_ in ids.items()}
        for piece in ids:
            self._record(piece, ids, piece_scores)

        merge_rules = [
            (ids[piece[:i]], ids[piece[i:]], id_)
            for piece, id_ in ids.items()
            for i in range(1, len(piece))
            if piece[:i] in ids and piece[i:] in ids
        ]
        left_ids, right_ids, merged_ids = (
            np.array(merge_rules, np.int64).reshape(-1, 3).T
        )
        self._joined = _SortedKeyIndex(self._key(left_ids, right_ids), merged_ids)
        # Direct-mapped cache: each slot holds its most recent pair as `2 * pair + result`.
        self._verdicts = np.full(1 << _TABLE_BITS, -1)
        self.would_merge_one = lru_cache(1 << 16)(self._replay_one)

    def would_merge(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Check whether BPE, run on the text of each piece pair, would merge across its boundary."""
        pairs = left_ids * len(self._scores) + right_ids
        slots = _top_bits(self._key(left_ids, right_ids))
        entries = self._verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            entries[misses] = 2 * pairs[misses] + self._replay(
                left_ids[misses], right_ids[misses]
            )
            self._verdicts[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _replay_one(self, left_id: int, right_id: int) -> bool:
        return bool(self._replay(np.array([left_id]), np.array([right_id]))[0])

    def _replay(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in BPE order: highest score first, leftmost on ties."""
        crosses = np.zeros(len(left_ids), bool)
        pairs = np.arange(len(left_ids))
        left_step, right_step = np.zeros((2, len(left_ids)), np.int64)
        while len(pairs):
            left = (left_ids[pairs], left_step[pairs])
            right = (right_ids[pairs], right_step[pairs])
            boundary_key = self._key(self._last[left], self._first[right])
            boundary_score = self._scores[self._joined.find(boundary_key)]
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            crosses[pairs] = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            left_step[pairs] += left_score >= right_score
            right_step[pairs] += left_score < right_score
            pairs = pairs[
                ~crosses[pairs] & (np.maximum(left_score, right_score) > -np.inf)
            ]
        return crosses

    def _record(
        self, piece: str, ids: Mapping[str, int], piece_scores: Mapping[str, float]
    ) -> None:
        parts, id_ = list(piece), ids[piece]
        if not all(part in ids for part in parts):
            return
        for step in range(len(piece)):
            self._first[id_, step], self._last[id_, step] = (
                ids[parts[0]],
                ids[parts[-1]],
            )
            scores = [
                piece_scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])
            ]
            best = self._next_score[id_, step] = max(scores, default=-np.inf)
            if best == -np.inf:
                break
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        self.forms[id_] = len(parts) == 1

    def _key(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pairs = left_ids.astype(np.int64) * len(self._scores) + right_ids
        return pairs.view(np.uint64) * arrays.GOLDEN_RATIO


def _hash(text: str) -> int:
    value = 0
    for character in text:
        value = (value + ord(character) + 1) * int(arrays.GOLDEN_RATIO) % 2**64
    return value


def _top_bits(keys: np.ndarray) -> np.ndarray:
    return (keys >> (64 - _TABLE_BITS)).view(np.int64)
