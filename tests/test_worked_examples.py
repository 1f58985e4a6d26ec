"""Small synthetic inputs for each job, with expected results calculated by hand from the job's intended behaviour."""

from __future__ import annotations

import math
from typing import NamedTuple

import pytest

from tests.support import (
    assert_same_rows,
    at,
    epoch_ms,
    make_message,
    to_sorted_rows,
    write_tables,
)
from tests.test_plain_sql import JOBS, side_by_side

DAY, NEXT_DAY = at(0).date(), at(86400).date()


class Example(NamedTuple):
    tables: dict[str, list[dict]]
    columns: str
    rows: list[tuple]


def north(km: float, lat: float = 34.06454) -> dict:
    """Return the coordinates `km` north of the watched point, or of another latitude `lat` on the same meridian."""
    return {"latitude": repr(lat + math.degrees(km / 6371)), "longitude": "-96.594215"}


def make_message_tables(
    *rows: tuple, **extra_tables: list[dict]
) -> dict[str, list[dict]]:
    """Build input tables from `(second, vehicle[, field overrides])` tuples, with message IDs starting at 0."""
    messages = [
        make_message(message_id, *row[:2], **dict(*row[2:]))
        for message_id, row in enumerate(rows)
    ]
    return {"sensor_messages": messages, **extra_tables}


def make_circles(id_prefix: str, *circles: tuple[float, float]) -> list[dict]:
    """Build POI or geofence rows from `(km north of the watched point, radius)` tuples, with IDs starting at 1."""
    return [
        {
            f"{id_prefix}_id": circle_id,
            "radius": radius,
            **{axis: float(value) for axis, value in north(km).items()},
        }
        for circle_id, (km, radius) in enumerate(circles, 1)
    ]


def writes(*rows: tuple[float, int]) -> list[dict]:
    """Build a write log of bus counts on Route-1 from `(second, count)` tuples."""
    return [
        {
            "write_id": write_id,
            "routeid": "Route-1",
            "vehicletype": "Bus",
            "totalcount": count,
        }
        | {"written_at": at(second), "recorddate": str(at(second).date())}
        for write_id, (second, count) in enumerate(rows)
    ]


# Vehicle a is admitted immediately, changes route, and is readmitted after being idle for over an hour. Vehicle b is
# idle for exactly an hour, which is not enough to be readmitted.
SHIFT_TABLES = make_message_tables(
    (0, "a"),
    (2, "a"),
    (3, "b"),
    (70, "a", {"routeid": "Route-2"}),
    (3603, "b"),
    (3700, "a"),
    (3710, "c"),
)

# Circles of radius 1 km centred at km 0 and km 10. Vehicle a dwells in the first, moves to the second and returns.
TOUR_TABLES = make_message_tables(
    *(
        (second, "a", north(km))
        for second, km in [(0, 0.5), (30, 0.25), (300, 5), (630, 10), (1500, 0.75)]
    ),
    (40, "b", north(0.125) | {"vehicletype": "Car"}),
    pois=[
        poi | {"vehicletype": "Ca" if poi["poi_id"] == 1 else None}
        for poi in make_circles("poi", (0, 1.0), (10, 1.0))
    ],
    geofences=make_circles("geofence", (0, 1.0), (10, 1.0), (20, 1.0), (25, 1.0)),
)
TOUR_VISITS = [
    (1, "a", at(0), 30_000, 0.25),
    (2, "a", at(630), 0, 0.0),
    (1, "a", at(1500), 0, 0.75),
]
TOUR_VISITS += [(1, "b", at(40), 0, 0.125)]

# Two legs at 60 km/h, a position jump of 100 km in a minute, and a leg spanning a long reporting gap.
DRIVE_TABLES = make_message_tables(
    *(
        (second, "a", north(km))
        for second, km in [(0, 0), (60, 1), (180, 3), (240, 103), (9000, 104)]
    )
)

FUEL_LEVEL_TABLES = make_message_tables(
    *(
        (60 * step, "a", {"fuellevel": level})
        for step, level in enumerate([30.0, 9, 15, 8, 60, 255, 5])
    )
)

EXAMPLES = {
    "admitted_vehicles_stream": Example(
        SHIFT_TABLES,
        "message_id readmitted",
        [(0, False), (2, False), (5, True), (6, False)],
    ),
    "window_traffic_stream": Example(
        SHIFT_TABLES, "timestamp totalcount", [(at(60), 2), (at(3720), 2)]
    ),
    "total_traffic_checkpoint_restart": Example(
        SHIFT_TABLES, "timestamp totalcount", [(at(5), 2), (at(3705), 1), (at(3715), 2)]
    ),
    "total_traffic_warm_start": Example(
        SHIFT_TABLES | {"total_traffic_log": writes((-200, 3), (-100, 40), (1, 99))},
        "timestamp totalcount carried",
        [(at(5), 42, 40), (at(3705), 1, 0), (at(3715), 2, 0)],
    ),
    "route_hourly_traffic_stream": Example(
        SHIFT_TABLES,
        "hour_start totalcount readmitted",
        [(at(0), 2, 0), (at(3600), 2, 1)],
    ),
    "vehicle_timeout_stream": Example(
        SHIFT_TABLES, "vehicleid routeid expired_at", [("a", "Route-2", at(3670))]
    ),
    "batch_counts": Example(
        SHIFT_TABLES,
        "batch_end messages vehicles admitted",
        [
            (at(5), 3, 2, 2),
            (at(75), 1, 1, 0),
            (at(3605), 1, 1, 0),
            (at(3705), 1, 1, 1),
            (at(3715), 1, 1, 1),
        ],
    ),
    "first_message_per_batch": Example(
        SHIFT_TABLES,
        "message_id messages seen",
        [
            (0, 2, False),
            (2, 1, False),
            (3, 1, True),
            (4, 1, True),
            (5, 1, False),
            (6, 1, False),
        ],
    ),
    "vehicle_sessions": Example(
        SHIFT_TABLES,
        "vehicleid started_at ended_at routes",
        [
            ("a", at(0), at(70), 2),
            ("a", at(3700), at(3700), 1),
            ("b", at(3), at(3603), 1),
        ]
        + [("c", at(3710), at(3710), 1)],
    ),
    "route_switch_undercount": Example(
        SHIFT_TABLES, "routeid counted missed", [("Route-1", 4, 0), ("Route-2", 0, 1)]
    ),
    "idle_timeout_profile": Example(
        SHIFT_TABLES,
        "idle_minutes admissions",
        [
            *((minutes, 5) for minutes in (5, 10, 15, 30, 45)),
            (60, 4),
            (90, 3),
            (120, 3),
            (240, 3),
            (480, 3),
        ],
    ),
    "traffic_rollup": Example(
        SHIFT_TABLES,
        "traffic_date routeid vehicletype totalcount vehicles",
        [
            (day, route, vehicle_type, 4, 3)
            for day in (DAY, None)
            for route in ("Route-1", None)
            for vehicle_type in ("Bus", None)
        ],
    ),
    "topic_load_hourly": Example(
        SHIFT_TABLES,
        "hour_start deliveries peak_batch_end peak_batch_deliveries",
        [(at(0), 4, at(5), 3), (at(3600), 3, at(3605), 1)],
    ),
    "window_traffic_reconcile": Example(
        make_message_tables(
            (0, "a"),
            (60, "b"),
            (120, "c"),
            (900, "d"),
            window_traffic_log=writes((61, 1), (182, 2), (241, 1)),
        ),
        "timestamp status",
        [
            (at(60), "equal"),
            (at(120), "missing"),
            (at(180), "different"),
            (at(240), "extra"),
        ],
    ),
    "total_traffic_reconcile": Example(
        make_message_tables(
            *((10 * step, f"v{step}") for step in range(6)),
            total_traffic_run_log=writes(
                (6, 1), (16, 9), (17, 3), (36, 5), (41, 5), (46, 7)
            ),
        ),
        "timestamp status",
        [
            (at(5), "equal"),
            (at(15), "different"),
            (at(25), "missing"),
            (at(35), "inherited"),
            (at(40), "extra"),
        ]
        + [(at(45), "different"), (at(55), "pending")],
    ),
    "daily_volume_from_stored_totals": Example(
        {
            "total_traffic_log": writes(
                (86000, 3), (86300, 5), (86500, 9), (86600, 2), (99000, 4)
            )
        },
        "recorddate volume runs_started",
        [(str(DAY), 5, 1), (str(NEXT_DAY), 4 + 2 + 4, 2)],
    ),
    "active_vehicles_by_minute": Example(
        make_message_tables((0, "a"), (90, "b")),
        "at_time vehicles",
        [(at(60 * minute), 2 if 2 <= minute <= 60 else 1) for minute in range(62)],
    ),
    "route_peak_hour": Example(
        make_message_tables(
            (0, "a"), (3630, "b"), (5000, "c"), (7199, "d"), (7200, "e")
        ),
        "peak_start peak_count day_count",
        [(at(3600), 3, 5)],
    ),
    "route_traffic_surges": Example(
        make_message_tables(*((900 * (i >= 16), f"v{i}") for i in range(22))),
        "slot_start totalcount baseline",
        [(at(0), 16, 0.0)],
    ),
    "route_congestion_hourly": Example(
        make_message_tables(
            (0, "a", {"speed": 10.0}),
            (1, "a", {"speed": 30.0}),
            (2, "b", {"speed": 60.0}),
            (3600, "a"),
        ),
        "hour_start mean_speed free_speed",
        [(at(0), 40.0, 60.0), (at(3600), 50.0, 60.0)],
    ),
    "resend_dedup_stream": Example(
        make_message_tables(
            *((second, "a", {"ts_ms": 1}) for second in (0, 3600, 7201)),
            (7202, "a", {"ts_ms": 1, "speed": 1.0}),
        ),
        "message_id",
        [(0,), (2,), (3,)],
    ),
    "feed_health_hourly": Example(
        make_message_tables(
            *((0, "a", {"ts_ms": epoch_ms(-delay)}) for delay in (-1, 2, 700, 90_000))
        ),
        "messages bad_clock ahead late delay_p50_ms delay_p99_ms",
        [(4, 1, 1, 1, 2000, 700_000)],
    ),
    "topic_offset_audit": Example(
        {
            "sensor_messages": [make_message(offset, 0) for offset in (3, 4, 4, 7, 9)],
            "consumer_commits": [
                {
                    "commit_id": 1,
                    "group_name": "monitor",
                    "topic_partition": 0,
                    "next_offset": 7,
                    "committed_at": at(0),
                }
            ],
        },
        "records redelivered lost gaps backlog",
        [(4, 1, 3, 2, 2)],
    ),
    "poi_visits": Example(
        TOUR_TABLES, "poi_id vehicleid entered_at dwell_ms min_distance", TOUR_VISITS
    ),
    "geofence_visits": Example(
        TOUR_TABLES,
        "geofence_id vehicleid entered_at dwell_ms min_distance",
        TOUR_VISITS,
    ),
    "poi_headways": Example(
        TOUR_TABLES,
        "poi_id headways mean_seconds mean_wait_seconds",
        [(1, 2, 750.0, (40**2 + 1460**2) / (2 * 1500))],
    ),
    "poi_flows": Example(
        TOUR_TABLES,
        "from_poi_id to_poi_id moves mean_seconds",
        [(1, 2, 1, 600.0), (2, 1, 1, 870.0)],
    ),
    "poi_closest_vehicles": Example(
        TOUR_TABLES, "poi_id rank vehicleid", [(1, 1, "b"), (1, 2, "a"), (2, 1, "a")]
    ),
    "poi_watchlist_stream": Example(TOUR_TABLES, "poi_id message_id", [(2, 3), (1, 5)]),
    "poi_window_traffic_stream": Example(
        TOUR_TABLES,
        "poi_id vehicletype window_end messages vehicles",
        [
            (1, "Bus", at(60), 2, 1),
            (1, "Car", at(60), 1, 1),
            (2, "Bus", at(660), 1, 1),
            (1, "Bus", at(1560), 1, 1),
        ],
    ),
    "nearest_geofences": Example(
        TOUR_TABLES,
        "vehicleid geofence_id distance",
        [
            ("a", 1, 0.75),
            ("a", 2, 9.25),
            ("a", 3, 19.25),
            ("b", 1, 0.125),
            ("b", 2, 9.875),
            ("b", 3, 19.875),
        ],
    ),
    "poi_traffic_live_table": Example(
        TOUR_TABLES, "vehicleid distance timestamp", [("a", 0.75, at(1505))]
    ),
    "poi_occupancy_by_minute": Example(
        make_message_tables(
            (0, "a", north(2)),
            (55, "b", north(4)),
            (70, "a", north(6)),
            (71, "c", north(31)),
        ),
        "at_time vehicles mean_distance",
        [(at(60), 2, 3.0), (at(120), 2, 5.0), (at(180), 1, 6.0)],
    ),
    "poi_enter_exit_stream": Example(
        make_message_tables(
            *(
                (second, "a", north(km))
                for second, km in [
                    (0, 31),
                    (1, 29),
                    (2, 28),
                    (3, 32),
                    (4, 5),
                    (4000, 5),
                ]
            )
        ),
        "message_id event",
        [(1, "enter"), (3, "exit"), (4, "enter"), (5, "enter")],
    ),
    "geofence_missed_crossings": Example(
        make_message_tables(
            *((second, "a", north(km)) for second, km in [(0, 0), (200, 8), (600, 16)]),
            geofences=make_circles(
                "geofence", (2.5, 0.1), (7.9, 0.2), (-0.3, 0.2), (12, 0.1)
            ),
        ),
        "geofence_id message_id next_message_id seconds_after",
        [(1, 0, 1, 62.5)],
    ),
    "vehicle_last_position_stream": Example(
        make_message_tables(
            (100, "a"),
            (200, "a", {"ts_ms": epoch_ms(50)}),
            (300, "a", {"latitude": "0", "longitude": "0"}),
        ),
        "vehicleid message_id",
        [("a", 0)],
    ),
    "vehicle_distance_daily": Example(
        DRIVE_TABLES,
        "travel_date legs distance_km duration_ms",
        [(DAY, 2, 3.0, 180_000)],
    ),
    "position_jumps": Example(
        DRIVE_TABLES, "previous_message_id message_id distance", [(2, 3, 100.0)]
    ),
    "vehicle_fuel_daily": Example(
        FUEL_LEVEL_TABLES,
        "readings fuel_used refuels min_fuellevel",
        [(6, 21.0 + 7 + 55, 1, 5.0)],
    ),
    "low_fuel_alert_stream": Example(
        FUEL_LEVEL_TABLES, "message_id fuellevel", [(1, 9.0), (6, 5.0)]
    ),
    "shared_vehicle_ids": Example(
        make_message_tables(
            *(
                (20 * step, f"at {lat}", north(km, lat))
                for step in range(15)
                for lat in (1, 60, 89.9)
                for km in (0, 10)
            ),
            *(
                (20 * step, "three", north(km))
                for step in range(18)
                for km in (0, 85, 200)
            ),
            *(
                (20 * step, "briefly", north(km))
                for step in range(12)
                for km in (0, 10)
            ),
            *((second, "fast", north(second * 250 / 3600)) for second in range(600)),
        ),
        "vehicleid least_units minutes",
        [("at 1", 2, 5), ("at 60", 2, 5), ("at 89.9", 2, 5), ("three", 3, 6)],
    ),
    "busiest_routes_hourly": Example(
        make_message_tables(
            *((0, f"on {route}", {"routeid": route}) for route in "FEDCBA"),
            *(
                (1, vehicle, {"routeid": "F", "vehicletype": "Car"})
                for vehicle in ("x", "y", "y", "on A")
            ),
        ),
        "hour_start rank routeid totalcount share top_vehicletype",
        [
            (at(0), 1, "F", 3, 3 / 8, "Car"),
            *(
                (at(0), rank, route, 1, 1 / 8, "Bus")
                for rank, route in enumerate("ABCD", 2)
            ),
        ],
    ),
    "vehicle_encounters": Example(
        make_message_tables(
            *((second, "a", north(0)) for second in (0, 5, 10)),
            *(
                (second, "b", north(km))
                for second, km in [(1, 0.19), (2, 0), (6, 0.1), (11, 0.21), (15, 0)]
            ),
        ),
        "vehicle_a vehicle_b slots first_slot min_distance",
        [("a", "b", 2, at(0), 0.1)],
    ),
    "poi_traffic_route_type": Example(
        make_message_tables(
            (0, "a", north(29.9) | {"vehicletype": "School Bus"}),
            (0, "b", north(30.1)),
            (0, "c", north(1) | {"vehicletype": "Minibus"}),
            (0, "d", north(1) | {"routeid": "Route-10"}),
            (5, None, north(2)),
        ),
        "message_id distance timestamp",
        [(0, 29.9, at(5)), (4, 2.0, at(10))],
    ),
    "poi_traffic_many": Example(
        make_message_tables(
            *((0, "a", north(km)) for km in (0.5, 1.5, 44)),
            pois=make_circles("poi", (0, 1), (3, 40), (0, -1)),
        ),
        "poi_id message_id distance",
        [(1, 0, 0.5), (2, 0, 2.5), (2, 1, 1.5)],
    ),
    "geofence_hits": Example(
        make_message_tables(
            *((0, None, north(km)) for km in (0.05, 0.11)),
            geofences=make_circles("geofence", (0, 0.1), (0, 0.1), (0, math.nan)),
        ),
        "geofence_id message_id vehicleid distance",
        [(1, 0, None, 0.05), (2, 0, None, 0.05)],
    ),
    "geofence_traffic_daily": Example(
        make_message_tables(
            *((second, vehicle, north(0.5)) for second, vehicle in enumerate("aab")),
            (9, "just outside", north(1.01)),
            (86400, "far off", north(500)),
            (2 * 86400, "no fix", {"latitude": "0", "longitude": "0"}),
            geofences=make_circles("geofence", (0, 1), (50, 1)),
        ),
        "geofence_id traffic_date messages vehicles last_arrival",
        [
            (1, DAY, 3, 2, at(2)),
            (1, NEXT_DAY, 0, 0, None),
            (2, DAY, 0, 0, None),
            (2, NEXT_DAY, 0, 0, None),
        ],
    ),
    "stop_hotspots": Example(
        make_message_tables(
            *(
                (
                    0,
                    vehicle,
                    {"speed": 0.0, "latitude": str(cell / 1024), "longitude": "1"},
                )
                for cell, vehicles in {
                    10: "abc",
                    11: "bcd",
                    12: "aab",
                    13: "xyz",
                }.items()
                for vehicle in vehicles
            )
        ),
        "cell_y cells messages vehicles",
        [(10, 2, 6, 4), (13, 1, 3, 3)],
    ),
    "traffic_density_grid": Example(
        make_message_tables(
            *(
                (0, "a", {"latitude": lat, "longitude": "-0.001"})
                for lat in ("1.0", "1.02")
            )
        ),
        "cells_per_degree cell_y cell_x messages vehicles",
        [
            (8, 8, -1, 2, 1),
            (32, 32, -1, 2, 1),
            (128, 128, -1, 1, 1),
            (128, 130, -1, 1, 1),
        ],
    ),
}


@pytest.fixture(scope="class")
def results(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")
    yield from side_by_side(
        request,
        lambda name: JOBS[name](
            spark.newSession(), write_tables(base_dir / name, **EXAMPLES[name].tables)
        ),
    )


class TestWorkedExamples:
    @pytest.mark.parametrize("name", EXAMPLES)
    def test_rows(self, results, name):
        assert_same_rows(
            to_sorted_rows(results[name].result(), *EXAMPLES[name].columns.split()),
            EXAMPLES[name].rows,
        )
