"""Suffix mergesort that compares hashes instead of bytes.

The longest common prefix (LCP) of two suffixes is found by binary search over their polynomial prefix hashes, and the
next byte determines their order, so each comparison takes logarithmic time. All merges of the same width are
vectorized. A hash collision could misplace a suffix, so the result is verified byte by byte and the sort is retried
with a different hash base if verification fails.
"""

from __future__ import annotations

import numpy as np

from waytally.llm.arrays import is_run_start, concat_ranges

MODULUS = (1 << 31) - 1


def sort_suffixes(
    suffixes: np.ndarray, groups: np.ndarray, modulus: int = MODULUS
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a byte matrix, each a truncated suffix, within each run of equal `groups` values.

    Return the suffix array and the LCP array (common prefix length with the previous entry, 0 at each group start).
    """
    is_group_start = is_run_start(groups)
    rng = np.random.default_rng(0)
    while True:
        order = _mergesort(
            _HashedSuffixes(suffixes, int(rng.integers(2, modulus)), modulus),
            is_group_start,
        )
        lcp = _verify_lcp_array(suffixes[order], is_group_start)
        if lcp is not None:
            return order, lcp


class _HashedSuffixes:
    def __init__(self, suffixes: np.ndarray, base: int, modulus: int) -> None:
        self._suffixes = suffixes
        self._depth = suffixes.shape[1]
        hashes = np.zeros((self._depth + 1, len(suffixes)), np.uint32)
        for length, column in enumerate(np.ascontiguousarray(suffixes.T)):
            hashes[length + 1] = (hashes[length] * np.uint64(base) + column) % modulus
        self._prefix_hashes = hashes.T.ravel()

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length of each suffix pair, based on their prefix hashes."""
        a, b, lcp = (
            a * (self._depth + 1),
            b * (self._depth + 1),
            np.zeros(len(a), np.int64),
        )
        for bit in reversed(range(self._depth.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), self._depth)
            lcp = np.where(
                self._prefix_hashes[a + candidate]
                == self._prefix_hashes[b + candidate],
                candidate,
                lcp,
            )
        return lcp

    def in_order(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return whether suffix `a` is lexicographically less than or equal to suffix `b`, for each pair."""
        mismatch_pos = np.minimum(self.common_extension(a, b), self._depth - 1)
        return self._suffixes[a, mismatch_pos] <= self._suffixes[b, mismatch_pos]


def _mergesort(suffixes: _HashedSuffixes, opens: np.ndarray) -> np.ndarray:
    order = np.arange(len(opens))
    group_starts = np.flatnonzero(opens)
    group_sizes = np.diff(group_starts, append=len(opens))
    width = 1
    while (is_unsorted := group_sizes > width).any():
        group_starts = group_starts[is_unsorted]
        group_sizes = group_sizes[is_unsorted]
        merge_counts = (group_sizes + width - 1) // (2 * width)
        mids = (
            np.repeat(group_starts, merge_counts)
            + (2 * concat_ranges(0, merge_counts) + 1) * width
        )
        ends = np.minimum(
            mids + width, np.repeat(group_starts + group_sizes, merge_counts)
        )
        needs_merge = ~suffixes.in_order(order[mids - 1], order[mids])
        _merge(suffixes, order, mids[needs_merge], ends[needs_merge], width)
        width *= 2
    return order


def _merge(
    suffixes: _HashedSuffixes,
    order: np.ndarray,
    mids: np.ndarray,
    ends: np.ndarray,
    width: int,
) -> None:
    """Merge runs `[mid - width, mid)` and `[mid, end)` in place, positioning right-run entries by binary search."""
    right = concat_ranges(mids, ends - mids)
    right_starts = np.repeat(mids, ends - mids)
    low = right_starts - width
    high = right_starts.copy()
    while len(active := np.flatnonzero(low < high)):
        probe = (low[active] + high[active]) // 2
        is_after_probe = suffixes.in_order(order[probe], order[right[active]])
        low[active[is_after_probe]] = probe[is_after_probe] + 1
        high[active[~is_after_probe]] = probe[~is_after_probe]
    # The running maximum is a no-op unless hashes collide, in which case it ensures `order` remains a permutation.
    right_dest = np.maximum.accumulate(low) + right - right_starts
    slots = concat_ranges(mids - width, ends - mids + width)
    left_dest = np.delete(slots, np.searchsorted(slots, right_dest))
    order[right_dest], order[left_dest] = (
        order[right],
        order[concat_ranges(mids - width, np.full(len(mids), width))],
    )


def _verify_lcp_array(
    sorted_suffixes: np.ndarray, opens: np.ndarray
) -> np.ndarray | None:
    """Return the exact LCP array, or None if any adjacent suffixes in a group are out of order."""
    rows = np.flatnonzero(~opens)
    mismatch_pos = (sorted_suffixes[1:] != sorted_suffixes[:-1]).argmax(axis=1)[
        rows - 1
    ]
    previous_bytes = sorted_suffixes[rows - 1, mismatch_pos]
    current_bytes = sorted_suffixes[rows, mismatch_pos]
    if (previous_bytes > current_bytes).any():
        return None
    lcp = np.zeros(len(sorted_suffixes), np.int32)
    lcp[rows] = np.where(
        previous_bytes == current_bytes, sorted_suffixes.shape[1], mismatch_pos
    )
    return lcp
