"""Non-recursive suffix array construction (Baier, 2016; Bertram, Ellert and Fischer, 2021).

Suffixes are first grouped by their leading byte. Groups are then closed (finalised) in descending
order. When a group is closed, it holds exactly the suffixes that share a longest Lyndon prefix.
Each member's prefix is appended to that of its previous smaller suffix, which therefore moves to a
new group just above its old one. A second pass, in ascending order, sorts each group by the
suffixes that follow the shared prefix, whose ranks are already known.

The groups of one text must be processed sequentially, so the work is vectorised across many short
texts: each numpy step closes the highest open group of every text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ordermart.llm.arrays import ragged_range, runs, runs_from_breaks


class _ClosedGroups(NamedTuple):
    """Groups closed in one step. Each member is a repeated prefix followed by a smaller suffix."""

    groups: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    further_repeats: np.ndarray
    followers: np.ndarray


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's suffix array as positions in `data`, concatenated at the same offsets."""
    count = len(data)
    # Ranks are 1-based; the last entry is a sentinel for the empty suffix that ends every text.
    rank = np.zeros(count + 1, np.int64)
    for step in reversed(list(_LyndonGroups(data, offsets).close_descending())):
        prefix_keys = np.repeat(step.groups, step.sizes) + step.further_repeats
        order = np.argsort(
            prefix_keys * (count + 1) + rank[step.followers], kind="stable"
        )
        rank[step.members[order]] = ragged_range(step.groups + 1, step.sizes)
    positions = np.empty(count, np.int64)
    positions[rank[:-1] - 1] = np.arange(count)
    return positions


class _LyndonGroups:
    """Tracks open groups. A group is a range of suffix array slots, keyed by its first slot."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        count = self._nowhere = len(data)
        lengths = np.diff(offsets)
        self._floors = offsets[:-1][lengths > 0]
        self._tops = offsets[1:][lengths > 0]

        # Positions in open groups form a doubly linked list. Their suffixes are all smaller than
        # the group being closed, so the backward link points to the previous smaller suffix.
        self._previous = np.arange(-1, count)
        self._next = np.arange(1, count + 2)
        self._previous[self._floors] = self._next[self._tops - 1] = self._nowhere

        # Member lists are append-only. Suffixes that have changed group are skipped on read.
        self._lists = np.empty(2 * count, np.int64)
        self._listed = 0
        self._list_start, self._list_length = np.empty((2, count), np.int64)
        self._group_of, self._size, self._ending_at = np.empty((3, count), np.int64)

        text_and_byte = np.repeat(np.arange(len(lengths)) << 8, lengths) | data
        sorted_keys = np.sort(text_and_byte << 32 | np.arange(count))
        self._open(sorted_keys & 0xFFFFFFFF, sorted_keys >> 32, np.arange(count))

    def close_descending(self) -> Iterator[_ClosedGroups]:
        """Close and yield the highest open group of every text until none remain."""
        starts, ends = self._floors, self._tops
        while len(ends):
            groups = self._ending_at[ends - 1]
            yield self._close(groups, ends - groups)
            has_more = groups > starts
            starts, ends = starts[has_more], groups[has_more]

    def _close(self, groups: np.ndarray, sizes: np.ndarray) -> _ClosedGroups:
        list_lengths = self._list_length[groups]
        members = self._lists[ragged_range(self._list_start[groups], list_lengths)]
        members = members[self._group_of[members] == np.repeat(groups, list_lengths)]

        # Adjacent members share the same previous smaller suffix.
        previous = self._previous[members]
        run_starts, repeats = runs_from_breaks(
            previous[1:] != members[:-1], len(members)
        )
        run_ends = run_starts + repeats - 1
        prev_smaller = previous[run_starts]
        followers = self._next[members[run_ends]]
        self._next[prev_smaller], self._previous[followers] = followers, prev_smaller

        has_prev_smaller = prev_smaller != self._nowhere
        self._promote(prev_smaller[has_prev_smaller], repeats[has_prev_smaller])
        further_repeats = np.repeat(run_ends, repeats) - np.arange(len(members))
        return _ClosedGroups(
            groups, sizes, members, further_repeats, np.repeat(followers, repeats)
        )

    def _promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes to new groups at the top of their old ones, by ascending repeat count."""
        old_groups = self._group_of[suffixes]
        keys = old_groups << 32 | repeats
        order = np.argsort(keys, kind="stable")
        old_groups = old_groups[order]
        run_starts, moved_counts = runs(old_groups)
        groups = old_groups[run_starts]
        remaining_counts = self._size[groups] = self._size[groups] - moved_counts
        ends = groups + remaining_counts
        is_nonempty = remaining_counts > 0
        self._ending_at[ends[is_nonempty] - 1] = groups[is_nonempty]
        self._open(suffixes[order], keys[order], ragged_range(ends, moved_counts))

    def _open(self, suffixes: np.ndarray, keys: np.ndarray, slots: np.ndarray) -> None:
        """Create a group for each run of equal keys."""
        run_starts, sizes = runs(keys)
        groups = slots[run_starts]
        self._size[groups] = self._list_length[groups] = sizes
        self._list_start[groups] = self._listed + run_starts
        self._ending_at[groups + sizes - 1] = groups
        self._group_of[suffixes] = np.repeat(groups, sizes)
        self._lists[self._listed : self._listed + len(suffixes)] = suffixes
        self._listed += len(suffixes)
