"""Small synthetic input tables made up mostly of edge cases.

Timestamps fall on batch, window and one-hour idle timeout boundaries, or a microsecond to either side. One hot key
accounts for a third of the messages, and one message is redelivered many times. Positions straddle the antimeridian
and surround the pole.
"""

from __future__ import annotations

import math
import random
from datetime import timedelta

from tests.frames import SENSOR_TYPES, framed, make_record_schema, make_registry_rows
from tests.support import at, epoch_ms, make_message

LOCATIONS = [
    (34.06, -96.6),
    (34.334, -96.594),
    (34.40, -96.6),
    (-16.7, 179.999),
    (89.9995, 20.0),
    (48.4, 0.0),
]
VEHICLES = [
    "",
    " v1",
    "V1",
    "é",
    "é",
    "～",
    "\U0001f69a",
    None,
    *(f"v{i}" for i in range(14)),
]
ROUTES = ["Route-1"] * 6 + ["Route-2"] * 3 + ["route-1", "", None]
VEHICLE_TYPES = ["Bus"] * 5 + ["School Bus", "Minibus", "Car", "Car", "", None]
INVALID_COORDINATES = [
    None,
    "",
    "NaN",
    "Infinity",
    "1e999",
    "34,1",
    "34.1°",
    "34.1f",
    "0x22p0",
    "\t34.1",
    "٣٤",
    "1e4",
]
TIME_JITTER_SECONDS = [0, 0, 0, 1e-6, -1e-6, 0.001]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    messages = _generate_messages(rng) + _generate_new_vehicle_messages()
    return {
        "sensor_messages": messages,
        "sensor_frames": list(map(framed, messages)),
        "sensor_schemas": make_registry_rows({1: make_record_schema(SENSOR_TYPES)}),
        "consumer_commits": _commits(rng),
        "pois": [
            {"poi_id": i, "routeid": rng.choice(ROUTES + [None] * 6), **circle}
            | {"vehicletype": rng.choice([None, "", "Bus", "bus", "Ca"])}
            for i, circle in enumerate(
                _generate_circles(rng, 20, [0.3, 1.0, 5.0, 40.0, 700.0, 25_000.0])
            )
        ],
        "geofences": [
            {"geofence_id": 50 - i, **circle}
            for i, circle in enumerate(
                _generate_circles(rng, 150, [0.0, 0.02, 0.05, 0.07, 0.1, 0.12, 0.3])
            )
        ],
        "total_traffic_log": _generate_count_log(rng),
        "window_traffic_log": _generate_count_log(rng),
        "poi_traffic_log": _add_duplicates(
            rng, [_generate_sighting(rng, write_id) for write_id in range(60)]
        ),
        "total_traffic_run_log": _generate_run_log(rng, messages),
        "schema_registrations": [{"schema_id": 1, "registered_at": at(2 * 3600)}],
    }


def _random_time_offset(rng: random.Random) -> float:
    hour = rng.choice([1, 2, 3, 5, 22, 23, 24, 25, 26, 47, 48])
    return (
        hour * 3600
        + rng.choice([-120, -60, -5, 0, 0, 0, 2, 5, 10, 600, 1800])
        + rng.choice(TIME_JITTER_SECONDS)
    )


def _random_nearby_position(
    rng: random.Random, spread_deg: float
) -> tuple[float, float]:
    lat, lng = rng.choice(LOCATIONS)
    lng += rng.uniform(-180, 180) if lat > 89 else rng.uniform(-spread_deg, spread_deg)
    return (
        90 - abs(90 - lat - rng.uniform(-spread_deg, spread_deg)),
        (lng + 180) % 360 - 180,
    )


def _random_coordinates(rng: random.Random) -> tuple[str | None, str | None]:
    lat, lng = _random_nearby_position(rng, rng.choice([0.0006, 0.0006, 0.005]))
    edge_cases = [
        (f" {lat:+f} ", f"{lng:.9E}"),
        (f"{lat:f}", f"{lng + 360:f}"),
        (f"{180 - lat:f}", f"{lng + 180:f}"),
        ("0", "-0.0"),
        ("-16.7", "180"),
        ("48.4", ".0"),
        (rng.choice(INVALID_COORDINATES), f"{lng:f}"),
        (f"{lat:f}", rng.choice(INVALID_COORDINATES)),
    ]
    return (
        rng.choice(edge_cases) if rng.random() < 0.2 else (f"{lat:.9f}", f"{lng:.9f}")
    )


def _random_device_timestamp(rng: random.Random, arrival_seconds: float) -> int | None:
    if rng.random() < 0.05:
        return rng.choice([None, 0, -(2**63), 2**63 - 1])
    delay = rng.choice(
        [0] * 9 + [5, 120, 595, 600, 600.001, -60, -60.001, 86400, -86400, 86400.001]
    )
    return epoch_ms(arrival_seconds - delay)


def _generate_messages(rng: random.Random) -> list[dict]:
    rows: list[dict] = []
    for msg_id in rng.sample(range(-50, 5000), 1200):
        seconds, (latitude, longitude) = _random_time_offset(rng), _random_coordinates(
            rng
        )
        fields = {
            "vehicleid": "shared" if rng.random() < 1 / 3 else rng.choice(VEHICLES),
            "routeid": rng.choice(ROUTES),
            "vehicletype": rng.choice(VEHICLE_TYPES),
            "latitude": latitude,
            "longitude": longitude,
            "ts_ms": _random_device_timestamp(rng, seconds),
            "speed": rng.choice(
                [
                    0.0,
                    0.0,
                    -0.0,
                    250.0,
                    250.1,
                    -1.0,
                    math.nan,
                    None,
                    30.0,
                    rng.uniform(30, 31),
                ]
            ),
            "fuellevel": rng.choice(
                [0.0, 9.9, 9.9, 10.0, 19.9, 20.0, 100.0, 255.0, -1.0, math.nan, None]
            ),
        }
        if rows and rng.random() < 0.15:
            original = rng.choice(rows[:40])
            fields = {name: original[name] for name in fields}
        rows.append(
            make_message(
                msg_id,
                seconds,
                topic_partition=msg_id % 4,
                topic_offset=msg_id // 16,
                **fields,
            )
        )
    return (
        _add_duplicates(rng, rows + _generate_convoy_messages())
        + [make_message(9000, 24 * 3600, "shared", fuellevel=5.0)] * 400
    )


def _generate_new_vehicle_messages() -> list[dict]:
    """Generate vehicles first seen on the last day, entering the monitored area. One never reports its type."""
    reports = [
        ("new", "Car", "34.4"),
        ("untyped", "", "34.4"),
        ("untyped", None, "34.39"),
        ("new", "Bus", "34.3"),
    ]
    return [
        make_message(
            8000 + i,
            48 * 3600 + 200 * i + 1800,
            vehicle_id,
            vehicletype=vehicle_type,
            latitude=latitude,
        )
        for i, (vehicle_id, vehicle_type, latitude) in enumerate(reports)
    ]


def _generate_convoy_messages() -> list[dict]:
    """Generate a convoy of nine trucks across the antimeridian, each within 200 m of adjacent trucks only.

    The sixth truck is one report short of the threshold.
    """
    rows = []
    for truck in range(9):
        position = {
            "latitude": "-16.7",
            "longitude": f"{(359.9952 + 0.0015 * truck) % 360 - 180:f}",
        }
        for slot in range(4 if truck == 5 else 5):
            rows.append(
                make_message(
                    6000 + len(rows),
                    40_000 + 5 * slot,
                    f"truck-{truck * 4 % 9}",
                    **position,
                )
            )
    return rows


def _generate_circles(rng: random.Random, count: int, radii: list[float]) -> list[dict]:
    circles = [
        (
            *_random_nearby_position(rng, rng.choice([0.002, 0.006, 0.2])),
            rng.choice(radii),
        )
        for _ in range(count)
    ]
    circles += circles[:1] * 4 + [(90.0, 0.0, 0.2), (-16.7001, -180.0, 0.1)]
    circles += [(34.06, -96.6, radius) for radius in (None, -1.0, math.nan, math.inf)]
    circles += [(lat, -96.6, 5.0) for lat in (None, math.nan, 134.0)]
    return [
        dict(zip(("latitude", "longitude", "radius"), circle, strict=True))
        for circle in circles
    ]


def _commits(rng: random.Random) -> list[dict]:
    return [
        {
            "commit_id": commit_id,
            "group_name": rng.choice(["monitor", "monitor", "Monitor"]),
            "topic_partition": rng.choice([0, 1, 2, 7]),
            "next_offset": rng.choice([None, 63, 64, 65, 200]),
            "committed_at": at(rng.choice([0, 1])),
        }
        for commit_id in range(20)
    ]


def _generate_count_log(rng: random.Random) -> list[dict]:
    timestamps = [
        at(_random_time_offset(rng) - rng.choice([3600, 3600, 86400]))
        for _ in range(300)
    ]
    writes = [
        {
            "write_id": write_id,
            "routeid": rng.choice(ROUTES[:-1]),
            "vehicletype": rng.choice(VEHICLE_TYPES[:-1]),
            "totalcount": rng.randint(1, 4),
            "written_at": timestamp,
            "recorddate": timestamp.date().isoformat(),
        }
        for write_id, timestamp in enumerate(timestamps)
    ]
    return _add_duplicates(rng, writes)


def _generate_run_log(rng: random.Random, messages: list[dict]) -> list[dict]:
    """Generate writes with random totals, timestamped just after the message batches of the first two days."""
    valid_messages = [
        row for row in messages if None not in (row["routeid"], row["vehicletype"])
    ]
    writes = [
        {**row, "write_id": write_id, "totalcount": rng.randint(1, 3), "recorddate": ""}
        | {"written_at": row["arrived_at"] + timedelta(seconds=5)}
        for write_id, row in enumerate(rng.sample(valid_messages, 600))
        if row["arrived_at"] < at(47.5 * 3600)
    ]
    return _add_duplicates(rng, writes)


def _generate_sighting(rng: random.Random, write_id: int) -> dict:
    return {
        "write_id": write_id,
        "vehicleid": rng.choice(VEHICLES) or "",
        "vehicletype": "Bus",
        "written_at": at(rng.choice([-500, 0, 0, 1e-6, 120])),
        **{name: rng.random() for name in ("distance", "lat", "lng")},
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows
