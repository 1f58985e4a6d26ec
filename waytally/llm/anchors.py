"""Anchor selection: sample the text positions whose suffixes are sufficient to find all duplicate windows.

The anchor of a `length`-byte window is a substring just over half as long, determined only by the window's content.
Identical windows therefore have identical anchors at the same offset, and adjacent windows usually share an anchor
position (about 16 windows per anchor at 50 bytes). Selection uses the mod-minimizer of Groot Koerkamp and Pibiri
(WABI 2024).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from waytally.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_to_bytes,
    is_run_start,
    concat_ranges,
    mix64,
)

# A run is `windows` consecutive windows from `start` that share an anchor, located `lead` bytes into the first window.
RUN_DTYPE = np.dtype([("start", "i8"), ("windows", "i2"), ("lead", "i2")])

WINDOWS_PER_STEP = 1 << 15
RUNS_PER_SLICE = 1 << 20


def count_anchor_offsets(length: int) -> int:
    """Return the number of possible anchor start offsets within a window."""
    return (length - 4) // 2


class Shard:
    """A batch of documents concatenated into one byte buffer, sorted by ID and text for a deterministic order."""

    def __init__(self, documents: pa.Table, length: int) -> None:
        self.documents = documents.sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        self.length = length
        self._reach = count_anchor_offsets(length)
        data, self.offsets = flatten_to_bytes(self.documents["text"])
        self._padded = np.pad(data, (self._reach - 1, length))
        self.data = self._padded[self._reach - 1 : self._reach - 1 + len(data)]
        self._eight_bytes = np.ndarray(
            len(data), "<u8", self._padded, self._reach - 1, (1,)
        )

    def runs(self) -> Iterator[np.ndarray]:
        """Yield bounded batches of runs covering every window that does not cross a document boundary."""
        is_valid = np.ones(len(self.data), bool)
        tail_lengths = np.minimum(np.diff(self.offsets), self.length - 1)
        is_valid[concat_ranges(self.offsets[1:] - tail_lengths, tail_lengths)] = False
        window_count = len(self.data) - self.length + 1
        pending = []
        run_count = 0
        for start in range(0, window_count, WINDOWS_PER_STEP):
            end = min(start + WINDOWS_PER_STEP, window_count)
            pending.append(self._runs_from(start, is_valid[start:end]))
            run_count += len(pending[-1])
            if run_count >= RUNS_PER_SLICE or end == window_count:
                yield np.concatenate(pending)
                pending, run_count = [], 0

    def anchor_hashes(self, runs: np.ndarray) -> np.ndarray:
        """Hash the anchor of each run."""
        return self._hashes(runs["start"] + runs["lead"], self.length - self._reach + 1)

    def window_hashes(self, starts: np.ndarray) -> np.ndarray:
        """Hash the window at each offset in `starts`."""
        return self._hashes(starts, self.length)

    def contexts(self, runs: np.ndarray) -> np.ndarray:
        """Return the bytes covered by each run as zero-padded rows aligned on their anchors."""
        width = self._reach - 1 + self.length
        rows = sliding_window_view(self._padded, width)[runs["start"] + runs["lead"]]
        columns = np.arange(width, dtype=np.int16)
        starts = self._reach - 1 - runs["lead"]
        rows *= (starts[:, None] <= columns) & (
            columns < (starts + runs["windows"] - 1 + self.length)[:, None]
        )
        return rows

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Map each byte position to its row index in `documents`."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def _runs_from(self, offset: int, is_valid: np.ndarray) -> np.ndarray:
        # Each window contains 2 * `_reach` seeds of five or six bytes. The low bits of a seed hash store its position.
        seed_count = 2 * self._reach
        multiplier = np.uint64(
            (GOLDEN_RATIO_64 << (64 - 8 * (self.length + 1 - seed_count))) % (1 << 64)
        )
        min_hashes = (
            self._eight_bytes[offset : offset + len(is_valid) + seed_count - 1]
            * multiplier
        )
        min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
        span = 1
        while span < seed_count:
            step = min(span, seed_count - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step

        positions = min_hashes.astype(np.uint16).astype(np.int32)
        positions -= (
            positions - np.arange(len(is_valid), dtype=np.int32) >= self._reach
        ) * np.int32(self._reach)
        positions[~is_valid] = -1
        starts = np.flatnonzero(is_run_start(positions))
        runs = np.empty(len(starts), RUN_DTYPE)
        runs["start"], runs["lead"] = offset + starts, positions[starts] - starts
        runs["windows"] = np.diff(starts, append=len(is_valid))
        return runs.compress(is_valid[starts])

    def _hashes(self, starts: np.ndarray, size: int) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in (*range(0, size - 8, 8), size - 8):
            hashes = (
                hashes ^ (hashes >> 29) ^ self._eight_bytes[starts + offset]
            ) * np.uint64(GOLDEN_RATIO_64)
        return mix64(hashes)
