"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from waytally.llm.arrays import isin_sorted, lengths_to_offsets
from waytally.llm.words import RollingHash


class Tile(NamedTuple):
    """A match of `length` elements, with its start offsets in the pattern and the text."""

    in_pattern: int
    in_text: int
    length: int


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_length: int) -> list[Tile]:
    """Return non-overlapping common substrings of at least `min_length` elements, chosen greedily, longest first.

    Ties are broken by earliest position in the pattern, then in the text. Candidates are found by hash and verified
    element by element before being marked.
    """
    pattern = _TilingSequence(pattern)
    text = _TilingSequence(text)
    tiles = []
    length = min(len(pattern.values), len(text.values))
    while length := _longest_match(pattern, text, min_length, length):
        (pattern_starts, pattern_hashes), (text_starts, text_hashes) = pattern.unmarked(
            length
        ), text.unmarked(length)
        is_shared = isin_sorted(pattern_hashes, np.sort(text_hashes))
        for pattern_start, pattern_hash in zip(
            pattern_starts[is_shared].tolist(), pattern_hashes[is_shared]
        ):
            pattern_span = slice(pattern_start, pattern_start + length)
            if pattern.marked[pattern_span].any():
                continue
            for text_start in text_starts[text_hashes == pattern_hash].tolist():
                text_span = slice(text_start, text_start + length)
                if not text.marked[text_span].any() and np.array_equal(
                    pattern.values[pattern_span], text.values[text_span]
                ):
                    pattern.marked[pattern_span] = text.marked[text_span] = True
                    tiles.append(Tile(pattern_start, text_start, length))
                    break
        length = min(length - 1, np.count_nonzero(~pattern.marked))
    return tiles


class _TilingSequence:
    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        self.marked = np.zeros(len(values), bool)
        self._hash = RollingHash(values)

    def unmarked(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of all windows of `length` elements that do not overlap a tile."""
        marked_cumsum = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return starts, self._hash.between(starts, starts + length)


def _longest_match(
    pattern: _TilingSequence, text: _TilingSequence, min_length: int, max_length: int
) -> int:
    """Binary search `[min_length, max_length]` for the length of the longest unmarked hash match, or return 0."""
    longest, length = 0, max_length
    while min_length <= max_length:
        if isin_sorted(
            text.unmarked(length)[1], np.sort(pattern.unmarked(length)[1])
        ).any():
            longest, min_length = length, length + 1
        else:
            max_length = length - 1
        length = (min_length + max_length) // 2
    return int(longest)
