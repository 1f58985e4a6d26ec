"""Evaluate models on the held-out last day, or on synthetic traffic with known ground truth."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import multimode

import numpy as np
import pytest

from tests import by_hand
from tests.support import (
    epoch_ms,
    great_circle_km,
    make_message,
    records,
    to_sorted_rows,
    read_table_rows,
    write_tables,
)
from waytally.models.arrival import poi_arrival_model
from waytally.models.centerlines import off_route_vehicles, route_centerlines
from waytally.models.faults import faulty_sensor_scores
from waytally.models.forecast import route_traffic_forecast
from waytally.models.profiles import route_profile_clusters
from waytally.models.vehicle_types import vehicle_type_classifier

CENTRE = 34.06454, -96.594215


def test_forecast_beats_mean_baseline(spark, data_dir, awkward_dir):
    holdout_start = by_hand.get_last_midnight(data_dir)
    admissions = by_hand.admissions(data_dir)
    hourly_counts = Counter(
        (row["routeid"], by_hand.window_start(row["arrived_at"], 3600))
        for row in admissions
    )
    train_counts = Counter(
        row["routeid"] for row in admissions if row["arrived_at"] < holdout_start
    )
    num_train_days = len(
        {hour.date() for _, hour in hourly_counts if hour < holdout_start}
    )

    rows = to_sorted_rows(route_traffic_forecast(spark, data_dir))
    expected_keys = [
        (route, holdout_start + timedelta(hours=hour))
        for route in sorted(train_counts)
        for hour in range(24)
    ]
    assert [row[:3] for row in rows] == [
        (*key, hourly_counts[key]) for key in expected_keys
    ]
    assert all(0 <= row[3] < math.inf for row in rows)
    if data_dir != awkward_dir:
        squared_error = sum((count - forecast) ** 2 for _, _, count, forecast in rows)
        assert squared_error <= 0.8 * sum(
            (count - train_counts[route] / 24 / num_train_days) ** 2
            for route, _, count, _ in rows
        )


def test_arrival_model_meets_auc_threshold(spark, data_dir, awkward_dir):
    fixes_by_vehicle = defaultdict(list)
    candidates = []
    holdout_start = by_hand.get_last_midnight(data_dir)
    for row, position in by_hand.get_valid_fixes(data_dir):
        fixes_by_vehicle[row["vehicleid"]].append(
            (row["arrived_at"], row["message_id"], great_circle_km(*position, *CENTRE))
        )
    for vehicle, fixes in fixes_by_vehicle.items():
        poi_fixes = [fix for fix in fixes if fix[2] <= 30]
        for fix in (
            fix for fix in fixes if 30 < fix[2] <= 40 and fix[0] >= holdout_start
        ):
            poi_fixes_in_window = [
                poi_fix
                for poi_fix in poi_fixes
                if abs(poi_fix[0] - fix[0]) <= timedelta(seconds=600)
            ]
            if all(poi_fix > fix for poi_fix in poi_fixes_in_window):
                candidates.append((fix[1], vehicle, bool(poi_fixes_in_window)))

    rows = to_sorted_rows(poi_arrival_model(spark, data_dir))
    assert rows and [row[:3] for row in rows] == sorted(candidates)
    assert all(0 <= row[3] <= 1 for row in rows)
    if data_dir != awkward_dir:
        positive_scores, negative_scores = (
            np.array([row[3] for row in rows if row[2] is label])
            for label in (True, False)
        )
        assert (
            1 + np.sign(positive_scores[:, None] - negative_scores).mean()
        ) / 2 >= 0.75


def test_type_classifier_beats_majority_class_baseline(spark, data_dir, awkward_dir):
    types_by_vehicle = defaultdict(list)
    is_holdout = {}
    holdout_start = by_hand.get_last_midnight(data_dir)
    for row in by_hand.messages(data_dir):
        if row["vehicleid"] is not None:
            is_holdout.setdefault(row["vehicleid"], row["arrived_at"] >= holdout_start)
            types_by_vehicle[row["vehicleid"]].append(row["vehicletype"])
    vehicle_labels = sorted(
        (vehicle, min(multimode(filter(None, reported_types)), default=None))
        for vehicle, reported_types in types_by_vehicle.items()
    )
    train_label_counts = Counter(
        label for vehicle, label in vehicle_labels if label and not is_holdout[vehicle]
    )

    rows = to_sorted_rows(vehicle_type_classifier(spark, data_dir))
    assert rows and [row[:2] for row in rows] == [
        (vehicle, label) for vehicle, label in vehicle_labels if is_holdout[vehicle]
    ]
    assert {row[2] for row in rows} <= set(train_label_counts)
    if data_dir != awkward_dir:
        majority_class = train_label_counts.most_common(1)[0][0]
        assert (
            np.mean(
                [
                    (label == predicted) - (label == majority_class)
                    for _, label, predicted in rows
                    if label
                ]
            )
            >= 0.08
        )


@pytest.mark.parametrize("types", [20, 55])
def test_type_classifier_predicts_rare_classes_at_high_cardinality(
    spark, tmp_path, types
):
    fleet = [
        (type_id, day)
        for type_id in range(types)
        for day in [0] * (8 + (types - type_id) // 4) + [1]
    ]
    messages = [
        make_message(
            i,
            86400 * day,
            f"v{i}",
            vehicletype=f"type-{type_id}",
            speed=10.0 + 4 * type_id,
        )
        for i, (type_id, day) in enumerate(fleet)
    ]
    rows = to_sorted_rows(
        vehicle_type_classifier(spark, write_tables(tmp_path, sensor_messages=messages))
    )
    assert len(rows) == types and all(
        reported == predicted for _, reported, predicted in rows
    )


@pytest.mark.parametrize(
    ("model", "columns"),
    [
        (route_traffic_forecast, ("routeid", "hour_start", "forecast")),
        (poi_arrival_model, ("message_id", "probability")),
    ],
)
def test_predictions_have_no_future_data_leakage(
    spark, data_root, tmp_path, model, columns
):
    messages = read_table_rows(data_root / "sf0.01", "sensor_messages")
    cutoff = max(row["arrived_at"] for row in messages).replace(hour=15)
    truncated_dir = write_tables(
        tmp_path,
        sensor_messages=[row for row in messages[::-1] if row["arrived_at"] < cutoff],
    )
    truncated_predictions = set(to_sorted_rows(model(spark, truncated_dir), *columns))
    assert truncated_predictions and truncated_predictions <= set(
        to_sorted_rows(model(spark, str(data_root / "sf0.01")), *columns)
    )


def test_clusters_converge_and_match_or_beat_peak_hour_baseline(spark, data_dir):
    hourly_counts = defaultdict(lambda: [0] * 24)
    for row in by_hand.admissions(data_dir):
        hourly_counts[row["routeid"]][row["arrived_at"].hour] += 1
    routes = sorted(
        route
        for route, route_counts in hourly_counts.items()
        if sum(route_counts) >= 10
    )
    counts = np.array([hourly_counts[route] for route in routes])
    profiles = counts / counts.sum(axis=1, keepdims=True)

    def compute_inertia(labels: np.ndarray) -> float:
        return sum(
            profiles[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    rows = to_sorted_rows(route_profile_clusters(spark, data_dir))
    assert [row[:3] for row in rows] == list(
        zip(routes, counts.sum(axis=1), counts.argmax(axis=1), strict=True)
    )
    labels = np.array([row[3] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    assert (
        np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert compute_inertia(labels) <= compute_inertia(counts.argmax(axis=1) // 6)


def test_clustering_raises_when_not_converged(spark, data_root, monkeypatch):
    monkeypatch.setattr("waytally.models.profiles.MAX_STEPS", 2)
    monkeypatch.setattr("waytally.models.profiles.SETTLED_SHARE", -1)
    with pytest.raises(RuntimeError, match="not settled"):
        route_profile_clusters(spark, str(data_root / "sf0.01"))


def test_injected_faults_rank_first_with_correct_fault_type(spark, tmp_path):
    faults = {
        "clock_unusable": lambda step: {"ts_ms": 0},
        "clock_offset": lambda step: {"ts_ms": epoch_ms(60 * step - 900)},
        "position_unusable": lambda step: {"latitude": "0", "longitude": "0"},
        "position_jump": lambda step: {"latitude": str(34 + step % 2)},
        "speed_unusable": lambda step: {"speed": math.nan},
        "speed_mismatch": lambda step: {"speed": 200.0},
        "fuel_unusable": lambda step: {"fuellevel": None},
        "fuel_jump": lambda step: {"fuellevel": 80.0 - 60 * (step % 2)},
    }
    injectors_by_vehicle = faults | {f"healthy-{i}": lambda step: {} for i in range(40)}
    injectors_by_vehicle["one slip"] = lambda step: {"speed": -1.0} if step == 3 else {}
    messages = [make_message(-1, 0, None)]
    for name, inject_fault in injectors_by_vehicle.items():
        for step in range(20):
            fields = {"latitude": str(34 + step * 0.0075)} | inject_fault(step)
            messages.append(make_message(len(messages), 60 * step, name, **fields))

    ranking = records(
        faulty_sensor_scores(
            spark, write_tables(tmp_path, sensor_messages=messages * 2)
        )
    )
    ranking.sort(key=lambda row: row["rank"])
    assert {(row["vehicleid"], row["main_fault"]) for row in ranking[:8]} == {
        (name, name) for name in faults
    }
    assert (ranking[8]["vehicleid"], ranking[8]["rank"]) == ("one slip", 9)
    assert [
        (row["rank"], row["main_fault"], row["messages"]) for row in ranking[9:]
    ] == [(10, None, 20)] * 40


def winding_road_position(share: float) -> tuple[float, float]:
    """Return the (lat, lng) at fraction `share` along a winding road of about 40 km that crosses the antimeridian."""
    return (
        -16.7 + 0.15 * share + 0.02 * math.sin(8 * share),
        (179.85 + 0.3 * share + 180) % 360 - 180,
    )


@pytest.fixture
def road_traffic(tmp_path) -> str:
    """Write 20 on-route vehicles with individual and shared GPS outliers, plus one high-volume off-route vehicle."""
    rng = random.Random(0)
    messages = [
        make_message(-1, 0, routeid=None),
        make_message(-2, 0, latitude="north"),
    ]
    for vehicle, num_messages, lat_offset in [
        *((f"v{i}", 80, 0.0) for i in range(20)),
        ("stray", 2000, 0.1),
    ]:
        for step in range(num_messages):
            lat, lng = (
                (50.0, rng.uniform(-99, 99))
                if step == 7
                else winding_road_position(rng.random())
            )
            lat, lng = (-60.0, 120.0) if step == 8 else (lat, lng)
            position = {
                "latitude": str(lat + lat_offset + rng.gauss(0, 0.0002)),
                "longitude": str(lng),
            }
            messages.append(make_message(len(messages), step, vehicle, **position))
    return write_tables(tmp_path, sensor_messages=messages + messages[-100:])


def test_centerline_matches_ground_truth(spark, road_traffic):
    ground_truth = [winding_road_position(step / 2000) for step in range(2001)]
    length_km = sum(
        great_circle_km(*start, *end)
        for start, end in zip(ground_truth, ground_truth[1:], strict=False)
    )
    points = to_sorted_rows(
        route_centerlines(spark, road_traffic), "point_no", "lat", "lng", "along_km"
    )
    assert [point[0] for point in points] == list(range(1, len(points) + 1))
    assert (
        max(
            min(great_circle_km(lat, lng, *position) for position in ground_truth)
            for _, lat, lng, _ in points
        )
        < 0.1
    )
    assert points[-1][3] == pytest.approx(length_km, abs=1.5)


def test_flags_only_off_route_vehicle(spark, road_traffic, as_if_large):
    off_route_rows = to_sorted_rows(
        off_route_vehicles(spark, road_traffic),
        "vehicleid",
        "messages",
        "off_route_messages",
    )
    assert off_route_rows == [("stray", 2000, 2000)]


def u_turn(share: float) -> tuple[float, float]:
    angle = math.pi * min(max(5 * share - 2, 0), 1)
    return min(share, 0.4, 1 - share) * 88 + 5.6 * math.sin(angle), 5.6 * math.cos(
        angle
    )


# Per route: a function mapping the fraction traveled to (east, north) offsets in km, and the segment lengths in km.
SHAPES = {
    "ring": (
        lambda share: (
            11 * math.cos(math.tau * share),
            11 * math.sin(math.tau * share),
        ),
        [69.1],
    ),
    "u": (u_turn, [88.0]),
    "hole": (lambda share: (50 * share + 21 * (share > 0.6), 0.0), [30.0, 20.0]),
    "fork": (
        lambda share: (
            (60 * share, 0.0) if share < 0.75 else (20.3, 60 * (share - 0.75))
        ),
        [45.0, 15.0],
    ),
    "quiet tail": (lambda share: (35.2 * share, 26.4 * share), [44.0]),
}


def position_on_route(route: str, share: float) -> tuple[float, float]:
    east_km, north_km = SHAPES[route][0](share)
    return 10 + north_km / 111.195, 20 + east_km / 109.5


@pytest.fixture(scope="module")
def shaped_traffic(tmp_path_factory) -> str:
    """Write five full-length trips per route, 400 short trips at one end of "quiet tail", and a one-vehicle route."""
    rng = random.Random(0)
    messages = [
        make_message(-1, 0, routeid="lone"),
        make_message(-2, 0, routeid="lost", latitude=""),
    ]
    trips = [(route, 600, 1.0) for route in SHAPES for _ in range(5)] + [
        ("quiet tail", 12, 0.12)
    ] * 400
    for vehicle, (route, num_messages, coverage) in enumerate(trips):
        for step in range(num_messages):
            lat, lng = (
                str(coord + rng.gauss(0, 0.0001))
                for coord in position_on_route(route, coverage * step / num_messages)
            )
            messages.append(
                make_message(
                    len(messages),
                    step,
                    f"v{vehicle}",
                    routeid=route,
                    latitude=lat,
                    longitude=lng,
                )
            )
    return write_tables(tmp_path_factory.mktemp("shapes"), sensor_messages=messages)


def test_centerlines_preserve_all_segments_for_each_route_shape(spark, shaped_traffic):
    points = to_sorted_rows(
        route_centerlines(spark, shaped_traffic),
        "routeid",
        "stretch_no",
        "along_km",
        "lat",
        "lng",
    )
    assert [point[0] for point in points if point[1] is None] == ["lone", "lost"]
    for route, (_, segment_lengths) in SHAPES.items():
        route_points, ground_truth = [point for point in points if point[0] == route], [
            position_on_route(route, n / 1000) for n in range(1001)
        ]
        assert list(
            {segment: along_km for _, segment, along_km, *_ in route_points}.values()
        ) == pytest.approx(segment_lengths, abs=1.5)
        assert (
            max(
                min(great_circle_km(*point[3:], *position) for position in ground_truth)
                for point in route_points
            )
            < 0.2
        )


def test_off_route_detection_omits_on_route_vehicles_and_reports_missing_centerlines(
    spark, shaped_traffic
):
    rows = to_sorted_rows(
        off_route_vehicles(spark, shaped_traffic),
        "routeid",
        "status",
        "messages",
        "farthest_km",
    )
    assert rows == [("lone", "not_judged", 1, None)]
