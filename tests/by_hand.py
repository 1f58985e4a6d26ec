"""Brute-force reference implementations of the library's core logic, for jobs that cannot be expressed in SQL."""

from __future__ import annotations

import math
import re
from datetime import datetime, timedelta
from functools import cache

import numpy as np

from tests.support import START, read_table_rows, unit_vector

DECIMAL = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)


def window_start(timestamp: datetime, seconds: int) -> datetime:
    return timestamp - (timestamp - START) % timedelta(seconds=seconds)


def window_end(timestamp: datetime, seconds: int) -> datetime:
    return window_start(timestamp, seconds) + timedelta(seconds=seconds)


def parse_position(message: dict) -> list[float] | None:
    raw_coords = message["latitude"], message["longitude"]
    has_coordinates = all(
        text and DECIMAL.fullmatch(text) and math.isfinite(float(text))
        for text in raw_coords
    )
    return [float(text) for text in raw_coords] if has_coordinates else None


@cache
def messages(data_dir: str) -> list[dict]:
    """Return deduplicated messages in arrival order."""
    rows_by_key = {
        (row["arrived_at"], row["message_id"]): row
        for row in read_table_rows(data_dir, "sensor_messages")
    }
    return [rows_by_key[key] for key in sorted(rows_by_key)]


def get_last_midnight(data_dir: str) -> datetime:
    return window_start(messages(data_dir)[-1]["arrived_at"], 86400)


def admissions(data_dir: str) -> list[dict]:
    last_seen, admitted = {}, []
    for row in messages(data_dir):
        if None not in (row["vehicleid"], row["routeid"], row["vehicletype"]):
            if row["arrived_at"] - last_seen.get(
                row["vehicleid"], datetime.min
            ) > timedelta(hours=1):
                admitted.append(row)
            last_seen[row["vehicleid"]] = row["arrived_at"]
    return admitted


def get_valid_fixes(data_dir: str) -> list[tuple[dict, list[float]]]:
    """Return (message, position) pairs for messages with a vehicle id and a valid position other than (0, 0)."""
    fixes = (
        (row, parse_position(row))
        for row in messages(data_dir)
        if row["vehicleid"] is not None
    )
    return [
        (row, position)
        for row, position in fixes
        if position and any(position) and _is_valid_position(*position)
    ]


def vehicles_by_circle(data_dir: str, kind: str) -> dict[int, set[str]]:
    """Map each 'poi' or 'geofence' id to the vehicles seen inside it, omitting circles with no vehicles."""
    rows, positions = zip(*get_valid_fixes(data_dir), strict=True)
    vectors = np.array([unit_vector(*position) for position in positions])
    vehicles = {}
    for circle in read_table_rows(data_dir, f"{kind}s"):
        lat = circle["latitude"]
        lng = circle["longitude"]
        radius = circle["radius"]
        if (
            None not in (lat, lng, radius)
            and _is_valid_position(lat, lng)
            and 0 <= radius < math.inf
        ):
            half_chords = np.minimum(
                1, np.linalg.norm(vectors - unit_vector(lat, lng), axis=1) / 2
            )
            for i in np.flatnonzero(2 * 6371 * np.arcsin(half_chords) <= radius):
                vehicles.setdefault(circle[f"{kind}_id"], set()).add(
                    rows[i]["vehicleid"]
                )
    return vehicles


def _is_valid_position(lat: float, lng: float) -> bool:
    return abs(lat) <= 90 and abs(lng) <= 180
