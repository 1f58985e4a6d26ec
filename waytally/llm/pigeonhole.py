"""Subspace pigeonhole similarity join for a single batch or pair of tiles.

Unit vectors with cosine similarity of at least c have a squared distance of at most 2 - 2c. When they are split into m
blocks, at least one block is within 1/m of that bound. A random rotation first spreads differences across all blocks.
Each block is then range-joined on a grid: a vector is replicated to all cells within half the block's radius, so any
two vectors in range share a cell. Candidate pairs are verified by cosine similarity in double precision.

There are two grids. The outer grid partitions a large label across tasks. It is as coarse as task memory allows,
because a vector is shuffled once per assigned cell. The inner grid subdivides a task's vectors after the shuffle.

A pair is counted only in the first block and cell where it is found, which deduplicates candidates across blocks
without shuffling any pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa

from waytally.llm.arrays import to_list_array, concat_ranges, runs
from waytally.operators.components import union_find_roots

BLOCK_DIMENSIONS = 8

# Narrower bins would mostly hold vectors replicated from neighbouring bins.
MAX_SPLITS_PER_AXIS = 2
MAX_SPLITS = MAX_SPLITS_PER_AXIS * BLOCK_DIMENSIONS

# A split reduces a cell's load by less than 2x, because vectors near the new boundary are replicated to both sides.
LOAD_REDUCTION_PER_SPLIT = 1.6

# A split that replicates more than this fraction of the vectors increases the number of comparisons.
MAX_OVERLAP_FRACTION = math.sqrt(2) - 1

ROWS_PER_STEP = 256
NO_CORE = 0
ALL_BLOCKS = -1

CELLS_SCHEMA = "array<struct<block: long, cell: long, guest_axes: long>>"
_CELL_TYPE = pa.struct(
    {"block": pa.int64(), "cell": pa.int64(), "guest_axes": pa.int64()}
)

# Vectors are quantized to integers of this magnitude before rotation. Their squared distances are exact as doubles,
# so all tasks agree on where a pair is counted.
_SCALE = 1 << 24


@dataclass(frozen=True)
class PigeonholeJoin:
    """Per-task join logic: assigns vectors to grid cells and compares the vectors within a cell."""

    min_cosine: float
    seed: int

    def cells(self, embeddings: pa.Array, loads: pa.Array) -> pa.Array:
        """Return each vector's outer cells in all blocks, with their replica masks (see `_assign_grid_cells`).

        A vector's load is the number of cells its label would fill. Loads up to 1 use a single cell for all blocks.
        """
        split_counts = np.ceil(
            np.log(loads.to_numpy()) / math.log(LOAD_REDUCTION_PER_SPLIT)
        )
        split_counts = split_counts.clip(0, MAX_SPLITS).astype(np.int64)
        group_keys = (
            embeddings.value_lengths().to_numpy().astype(np.int64) << 8 | split_counts
        )
        order, chunks = np.argsort(group_keys), []
        for start, end in runs(group_keys[order]):
            rotated = self._rotated(
                _rescale_embeddings(embeddings.take(order[start:end]))
            )
            chunks.append(self._cells_of(rotated, split_counts[order[start]]))
        return pa.concat_arrays(chunks).take(np.argsort(order))

    def compare(self, tiles: pa.Table) -> pa.Table:
        """Range-join two tiles of a cell, or self-join one, and verify the candidate pairs that don't share a `core`.

        Returns each matched `node` with its degree (`links`, weighted by neighbours' `copies`) and union-find `root`.
        """
        tiles = tiles.sort_by(
            [(name, "ascending") for name in ("tile", "core", "node")]
        )
        vectors = _rescale_embeddings(tiles["embedding"].combine_chunks())
        copies = tiles["copies"].to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        degrees = np.zeros(len(tiles), np.int64)
        roots = np.arange(len(tiles))
        for a, b, mask in self._candidates(tiles, self._rotated(vectors)):
            mask &= (
                vectors[a] @ vectors[b].T / np.outer(norms[a], norms[b])
                >= self.min_cosine
            )
            degrees[a] += mask @ copies[b]
            degrees[b] += copies[a] @ mask
            src, dst = np.nonzero(mask & (roots[a, None] != roots[b]))
            if len(src):
                roots = union_find_roots(roots[a[src]], roots[b[dst]], len(tiles))[
                    roots
                ]
        matched = np.flatnonzero(degrees)
        nodes = tiles["node"]
        return pa.table(
            {
                "node": nodes.take(matched),
                "links": degrees[matched],
                "root": nodes.take(roots[matched]),
            }
        )

    def _candidates(
        self, tiles: pa.Table, rotated: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield two row index arrays and a mask of their in-range pairs not found in an earlier block or cell."""
        assigned_block, low_tile, high_tile = (
            tiles[name][0].as_py() for name in ("block", "low_tile", "high_tile")
        )
        tile, cores, outer_masks = (
            tiles[name].to_numpy() for name in ("tile", "core", "guest_axes")
        )
        max_sq_dist = self._budget(rotated)
        replica_masks = np.zeros(len(tiles), np.uint16)
        for block in (
            range(len(rotated)) if assigned_block == ALL_BLOCKS else [assigned_block]
        ):
            for members, inner_masks in _split_into_subcells(
                rotated[block], _reach(max_sq_dist)
            ):
                replica_masks[members] = (
                    outer_masks[members] << BLOCK_DIMENSIONS | inner_masks
                )
                for a, b in _iter_comparison_batches(
                    members[tile[members] == low_tile],
                    members[tile[members] == high_tile],
                    cores,
                ):
                    mask = _within_distance(
                        rotated[block, a], rotated[block, b], max_sq_dist
                    ) & (a[:, None] < b)
                    a, b, mask = _prune_to_candidates(
                        a, b, mask & (replica_masks[a, None] & replica_masks[b] == 0)
                    )
                    a, b, mask = _prune_to_candidates(
                        a,
                        b,
                        mask & ((cores[a, None] != cores[b]) | (cores[b] == NO_CORE)),
                    )
                    for prev_block in rotated[:block]:
                        if len(a):
                            a, b, mask = _prune_to_candidates(
                                a,
                                b,
                                mask
                                & ~_within_distance(
                                    prev_block[a], prev_block[b], max_sq_dist
                                ),
                            )
                    if len(a):
                        yield a, b, mask

    def _rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Apply a randomized Walsh-Hadamard transform and return integer coordinates shaped (block, vector, axis)."""
        num_vectors, dim = vectors.shape
        padded_dim = max(BLOCK_DIMENSIONS, 1 << (dim - 1).bit_length())
        # cumsum has a fixed summation order regardless of batch shape, which keeps rounding deterministic.
        norms = np.sqrt(np.cumsum(vectors * vectors, axis=1)[:, -1:])
        values = np.zeros((num_vectors, padded_dim))
        values[:, :dim] = np.rint(vectors / norms * (_SCALE / math.sqrt(padded_dim)))
        values *= np.random.default_rng(self.seed).choice([-1, 1], padded_dim)
        for bit in range(padded_dim.bit_length() - 1):
            left, right = values.reshape(num_vectors, -1, 2, 1 << bit).transpose(
                2, 0, 1, 3
            )
            left[:], right[:] = left + right, left - right
        return np.ascontiguousarray(
            values.reshape(num_vectors, -1, BLOCK_DIMENSIONS).transpose(1, 0, 2)
        )

    def _budget(self, rotated: np.ndarray) -> int:
        """Return the per-block squared distance threshold, allowing for worst-case rounding error."""
        distance = (
            _SCALE * math.sqrt(2 - 2 * self.min_cosine + 1e-12)
            + len(rotated) * BLOCK_DIMENSIONS
        )
        return math.ceil(distance**2 / len(rotated))

    def _cells_of(self, rotated: np.ndarray, num_splits: int) -> pa.Array:
        num_blocks, num_vectors, _ = rotated.shape
        if not num_splits:
            return pa.repeat(
                pa.scalar([(ALL_BLOCKS, 0, 0)], pa.list_(_CELL_TYPE)), num_vectors
            )
        distribution = NormalDist(0, _SCALE / math.sqrt(num_blocks * BLOCK_DIMENSIONS))
        boundaries = {}
        for axis in range(min(num_splits, BLOCK_DIMENSIONS)):
            num_bins = 1 << math.ceil((num_splits - axis) / BLOCK_DIMENSIONS)
            boundaries[axis] = [
                distribution.inv_cdf(i / num_bins) for i in range(1, num_bins)
            ]
        points = rotated.transpose(1, 0, 2).reshape(-1, BLOCK_DIMENSIONS)
        point_ids, cell_ids, replica_masks = _assign_grid_cells(
            points, boundaries, _reach(self._budget(rotated))
        )
        row_ids, block_ids = np.divmod(point_ids, num_blocks)
        cells = pa.StructArray.from_arrays(
            [block_ids, cell_ids, replica_masks], fields=list(_CELL_TYPE)
        )
        return to_list_array(
            cells, np.searchsorted(row_ids, np.arange(num_vectors + 1))
        )


def _reach(max_sq_dist: int) -> float:
    return math.sqrt(max_sq_dist) / 2 + 1


def _assign_grid_cells(
    points: np.ndarray, boundaries: Mapping[int, Sequence[float]], radius: float
) -> tuple[np.ndarray, ...]:
    """Assign each point to every cell within `radius` and return point indices, cell ids and replica masks.

    A replica mask (the `guest_axes` field) has a bit set for each axis along which the cell is not the point's first.
    """
    point_ids, (cell_ids, replica_masks) = np.arange(len(points)), np.zeros(
        (2, len(points)), np.int64
    )
    for axis, bin_edges in boundaries.items():
        first_bin = np.searchsorted(bin_edges, points[point_ids, axis] - radius)
        num_bins = (
            np.searchsorted(bin_edges, points[point_ids, axis] + radius) - first_bin + 1
        )
        point_ids, cell_ids, replica_masks, first_bin = np.repeat(
            [point_ids, cell_ids, replica_masks, first_bin], num_bins, axis=1
        )
        offsets = concat_ranges(0, num_bins)
        cell_ids = cell_ids * (len(bin_edges) + 1) + first_bin + offsets
        replica_masks = replica_masks | (offsets > 0) << axis
    return point_ids, cell_ids, replica_masks


def _split_into_subcells(
    points: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split at axis medians where that reduces comparisons, and yield each cell's point indices and replica masks."""
    medians = np.median(points, axis=0)
    overlap = (np.abs(points - medians) <= radius).mean(axis=0)
    best_axes = np.argsort(overlap)[: (len(points) // (2 * ROWS_PER_STEP)).bit_length()]
    boundaries = {
        axis: [medians[axis]]
        for axis in best_axes
        if overlap[axis] < MAX_OVERLAP_FRACTION
    }
    point_ids, cell_ids, replica_masks = _assign_grid_cells(points, boundaries, radius)
    order = np.argsort(cell_ids, kind="stable")
    return (
        (point_ids[order[start:end]], replica_masks[order[start:end]])
        for start, end in runs(cell_ids[order])
    )


def _iter_comparison_batches(
    low_rows: np.ndarray, high_rows: np.ndarray, cores: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of `low_rows`, which must be sorted by core, with the later `high_rows` to compare against."""
    for start in range(0, len(low_rows), ROWS_PER_STEP):
        a = low_rows[start : start + ROWS_PER_STEP]
        b = high_rows[high_rows > a[0]]
        yield a, (
            b[cores[b] != cores[a[0]]] if cores[a[0]] == cores[a[-1]] != NO_CORE else b
        )


def _rescale_embeddings(embeddings: pa.Array) -> np.ndarray:
    """Convert same-dimension vectors to float64, scaling each by a power of two so that squaring cannot overflow."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _within_distance(a: np.ndarray, b: np.ndarray, max_sq_dist: int) -> np.ndarray:
    return (
        2 * a @ b.T - (b * b).sum(axis=1)
        >= (a * a).sum(axis=1, keepdims=True) - max_sq_dist
    )


def _prune_to_candidates(
    a: np.ndarray, b: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop the rows and columns that have no candidate pairs."""
    rows, columns = mask.any(axis=1), mask.any(axis=0)
    return a[rows], b[columns], mask[rows][:, columns]
