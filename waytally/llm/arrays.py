"""NumPy and Arrow helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio: the usual odd multiplier of multiplicative hashing.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

# Arrays with an element per character of this much text stay in the processor's cache.
CHUNK_BYTES = 1 << 18


def iter_chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut a column into slices of whole texts with about `size` bytes. A row counts for a few, even if it is empty."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + 32
    return (
        slice(first, end)
        for first, end in runs(lengths_to_offsets(lengths)[:-1] // size)
    )


def flatten_to_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after the other, and the offsets between them. A null text has no bytes."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`. The offsets count bytes, whatever the type of `data`."""
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """One list for each stretch of `values` between two offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Zero, followed by the running sum of `lengths`."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first of a run of equal ones."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    return opens


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """The first index and the end of each run of equal values."""
    edges = [*np.flatnonzero(is_run_start(values)).tolist(), len(values)]
    return zip(edges, edges[1:])


def find_true_runs(
    flags: np.ndarray, borders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the runs of true flags. No run crosses one of the `borders`."""
    joined = np.zeros(len(flags) + 1, bool)
    np.logical_and(flags[1:], flags[:-1], out=joined[1:-1])
    joined[borders] = False
    return np.flatnonzero(flags & ~joined[:-1]), np.flatnonzero(flags & ~joined[1:]) + 1


def isin_sorted(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each value occurs in the sorted array `ordered`."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered.take(np.searchsorted(ordered, values), mode="clip") == values


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values after which every bit depends on all others."""
    for _ in range(2):
        values = (values ^ (values >> 32)) * np.uint64(GOLDEN_RATIO_64)
    return values ^ (values >> 32)
