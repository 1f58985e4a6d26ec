"""Order the points of a route of any shape into stretches (polylines).

Nearby points are connected in a minimum spanning forest. This follows bends because the next point along a road is
closer than any point across the bend. Each tree's longest path becomes a stretch, as does every branch long enough
to be a road. A stretch whose endpoints are close together is closed into a ring.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

# Maximum distance between consecutive points of a stretch.
MAX_STEP_KM = 15.0

# Shorter stretches are dropped as spots where vehicles cluster, and smaller branches as roadside GPS noise.
MIN_STRETCH_KM = 1.0
LEAST_BRANCH_KM, LEAST_BRANCH_POINTS = 2.0, 2

# Maximum endpoint gap for closing a ring, as a multiple of the longest step and as a fraction of the total length.
# Both limits apply.
RING_GAP_STEPS, RING_GAP_SHARE = 1.5, 0.2

_Forest = dict[int, dict[int, float]]


def trace_stretches(points: np.ndarray) -> list[list[int]]:
    """Trace stretches through 3D Cartesian points (in km) and return them as lists of row indices, longest first."""
    forest = _spanning_forest(points)
    visited = set()
    stretches = []
    for node in sorted(forest):
        if node not in visited:
            depths = _traverse_tree(forest, node)[1]
            visited.update(depths)
            stretches += _split_into_paths(
                forest, points, root=max(depths, key=depths.get)
            )
    return sorted(stretches, key=lambda path: -_step_lengths(points, path).sum())


def _spanning_forest(points: np.ndarray) -> _Forest:
    parents = list(range(len(points)))
    forest = defaultdict(dict)

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for length, a, b in sorted(_nearest_neighbour_edges(points)):
        if find_root(a) != find_root(b):
            parents[find_root(a)] = find_root(b)
            forest[a][b] = forest[b][a] = length
    return forest


def _nearest_neighbour_edges(points: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """Yield an edge from each point to its nearest neighbour within `MAX_STEP_KM` in each of 24 directions."""
    nodes_by_cell = defaultdict(list)
    for node, cell in enumerate((points // MAX_STEP_KM).astype(int).tolist()):
        nodes_by_cell[tuple(cell)].append(node)
    for cell, nodes in nodes_by_cell.items():
        nearby_cells = itertools.product(
            *(range(coord - 1, coord + 2) for coord in cell)
        )
        candidates = np.array(
            [
                node
                for nearby_cell in nearby_cells
                for node in nodes_by_cell.get(nearby_cell, ())
            ]
        )
        for node in nodes:
            offsets = points[candidates] - points[node]
            distances = np.linalg.norm(offsets, axis=1)
            directions = 8 * np.abs(offsets).argmax(axis=1) + (offsets > 0) @ [4, 2, 1]
            in_range = np.flatnonzero((distances <= MAX_STEP_KM) & (candidates != node))
            in_range = in_range[np.argsort(distances[in_range], kind="stable")]
            for nearest in in_range[
                np.unique(directions[in_range], return_index=True)[1]
            ]:
                yield float(distances[nearest]), node, int(candidates[nearest])


def _traverse_tree(
    forest: _Forest, root: int
) -> tuple[dict[int, int | None], dict[int, float]]:
    """Return each reachable node's parent and distance from `root`, in breadth-first order."""
    parents = {root: None}
    depths = {root: 0.0}
    queue = [root]
    for node in queue:
        for child in forest[node].keys() - {parents[node]}:
            parents[child], depths[child] = node, depths[node] + forest[node][child]
            queue.append(child)
    return parents, depths


def _split_into_paths(
    forest: _Forest, points: np.ndarray, root: int
) -> Iterator[list[int]]:
    """Split a tree into paths, tracing each from the deepest unvisited node back to the root or an earlier path."""
    (parents, depths), visited = _traverse_tree(forest, root), {root}
    for node in sorted(depths, key=depths.get, reverse=True):
        path, is_main_path = [node], len(visited) == 1
        while path[-1] not in visited:
            path.append(parents[path[-1]])
        visited.update(path)
        length = depths[node] - depths[path[-1]]
        if is_main_path and length >= MIN_STRETCH_KM:
            max_ring_gap = min(
                RING_GAP_STEPS * _step_lengths(points, path).max(),
                RING_GAP_SHARE * length,
            )
            yield (
                [*path, node]
                if math.dist(points[node], points[root]) <= max_ring_gap
                else path
            )
        elif length >= LEAST_BRANCH_KM and len(path) > LEAST_BRANCH_POINTS:
            yield path[::-1]


def _step_lengths(points: np.ndarray, path: list[int]) -> np.ndarray:
    return np.linalg.norm(np.diff(points[path], axis=0), axis=1)
