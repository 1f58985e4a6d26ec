"""Test whether two sets of circles intersect without comparing all pairs.

Each set is a matrix of (latitude, longitude, radius) rows. The search prunes circles outside the other set's bounding
circle and bisects the larger set, repeating until few enough pairs remain to brute-force or an intersection is found.
"""

from __future__ import annotations

import numpy as np

from waytally.functions.geo import EARTH_RADIUS_KM, KM_PER_DEGREE

PAIR_BATCH_SIZE = 4096

# One micrometre of tolerance so that rounding error never prunes a tangent circle.
EPSILON_KM = 1e-9


def any_touch(left: np.ndarray, right: np.ndarray) -> bool:
    """Return whether any circle in `left` intersects any in `right` (centre distance <= sum of radii)."""
    stack = [(left, right)]
    while stack:
        left, right = stack.pop()
        right = _filter_by_bounding_circle(right, left)
        left, right = sorted((_filter_by_bounding_circle(left, right), right), key=len)
        if len(left) * len(right) > PAIR_BATCH_SIZE:
            scale = [KM_PER_DEGREE, KM_PER_DEGREE * np.cos(np.radians(right[0, 0])), 1]
            sorted_circles = right[
                np.argsort(right[:, np.argmax(np.ptp(right, axis=0) * scale)])
            ]
            stack += [(half, left) for half in np.array_split(sorted_circles, 2)]
        elif (
            _haversine_km(left[:, None], right) <= left[:, None, 2] + right[:, 2]
        ).any():
            return True
    return False


def _filter_by_bounding_circle(circles: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Keep the circles that intersect the bounding circle of `targets`."""
    if not len(targets):
        return circles[:0]
    centre = targets.mean(axis=0)
    bounding_radius = (_haversine_km(targets, centre) + targets[:, 2]).max()
    return circles[
        _haversine_km(circles, centre) <= circles[:, 2] + bounding_radius + EPSILON_KM
    ]


def _haversine_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    sin_dlat, sin_dlng = (
        np.sin(np.radians(b[..., axis] - a[..., axis]) / 2) for axis in (0, 1)
    )
    hav = (
        sin_dlat * sin_dlat
        + np.cos(np.radians(a[..., 0]))
        * np.cos(np.radians(b[..., 0]))
        * sin_dlng
        * sin_dlng
    )
    return 2 * EARTH_RADIUS_KM * np.arctan2(np.sqrt(hav), np.sqrt(np.abs(1 - hav)))
