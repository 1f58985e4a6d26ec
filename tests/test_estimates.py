"""Test sketch error bounds, and check greedy geofence selection against a reference implementation."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests import by_hand
from tests.support import to_sorted_rows, read_table_rows
from waytally.plans import estimates
from waytally.plans.geofences import geofence_coverage_selection


def test_distinct_vehicles(spark, data_dir):
    exact_vehicles = defaultdict(set)
    for row in by_hand.messages(data_dir):
        if None not in (row["vehicleid"], row["routeid"]):
            for route in (row["routeid"], None):
                for day in (row["arrived_at"].date(), None):
                    exact_vehicles[route, day].add(row["vehicleid"])

    estimated = to_sorted_rows(estimates.distinct_vehicles_approx(spark, data_dir))
    assert len(estimated) == len(exact_vehicles)
    for route, day, estimate in estimated:
        assert estimate >= 1 and estimate == pytest.approx(
            len(exact_vehicles[route, day]), rel=0.05, abs=1
        )


def test_speed_quantiles(spark, data_dir):
    speeds_by_group = defaultdict(list)
    for row in by_hand.messages(data_dir):
        if (
            None not in (row["routeid"], row["vehicletype"], row["speed"])
            and 0 < row["speed"] <= 250
        ):
            insort(speeds_by_group[row["routeid"], row["vehicletype"]], row["speed"])

    estimated = to_sorted_rows(estimates.route_speed_quantiles_approx(spark, data_dir))
    for row, (key, speeds) in zip(
        estimated, sorted(speeds_by_group.items()), strict=True
    ):
        count = len(speeds)
        rank_tolerance = 0.01 * len(speeds) + 1
        assert row[:3] == (*key, count)
        for quantile, speed in zip((0.15, 0.5, 0.85), row[3:], strict=True):
            assert speed in speeds
            assert (
                bisect_left(speeds, speed) + 1 - rank_tolerance
                <= quantile * count
                <= bisect_right(speeds, speed) + rank_tolerance
            )


def test_flooding_vehicles(spark, data_dir):
    rows = [
        row
        for row in read_table_rows(data_dir, "sensor_messages")
        if row["vehicleid"] is not None
    ]
    message_counts = Counter(
        (row["arrived_at"].date(), row["vehicleid"]) for row in rows
    )
    daily_totals = Counter(row["arrived_at"].date() for row in rows)

    heavy_hitters = to_sorted_rows(estimates.flooding_vehicles_approx(spark, data_dir))
    assert {
        key
        for key, count in message_counts.items()
        if count >= 0.005 * daily_totals[key[0]]
    } <= {row[:2] for row in heavy_hitters}
    for day, vehicle, estimate, daily_total in heavy_hitters:
        assert (
            daily_total == daily_totals[day]
            and message_counts[day, vehicle] >= 0.004 * daily_total
        )
        assert abs(estimate - message_counts[day, vehicle]) <= 0.001 * daily_total


def test_shared_vehicles(spark, data_dir):
    poi_vehicles = by_hand.vehicles_by_circle(data_dir, "poi")
    pairs = to_sorted_rows(estimates.poi_shared_vehicles_approx(spark, data_dir))
    assert [row[:2] for row in pairs] == list(combinations(sorted(poi_vehicles), 2))
    for a, b, estimate in pairs:
        assert estimate >= 0 and abs(
            estimate - len(poi_vehicles[a] & poi_vehicles[b])
        ) <= 0.05 * len(poi_vehicles[a] | poi_vehicles[b])


def compute_expected_samples(data_dir: str) -> list[tuple]:
    geofence_vehicles, covered, selections = (
        by_hand.vehicles_by_circle(data_dir, "geofence"),
        set(),
        [],
    )
    for rank in range(1, 11):
        best = min(
            geofence_vehicles,
            key=lambda geofence: (
                -len(geofence_vehicles[geofence] - covered),
                geofence,
            ),
        )
        if marginal_gain := len(geofence_vehicles[best] - covered):
            covered |= geofence_vehicles[best]
            selections.append((rank, best, marginal_gain, len(covered)))
    return selections


def test_coverage_selection(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert to_sorted_rows(
        geofence_coverage_selection(spark, data_dir)
    ) == compute_expected_samples(data_dir)


def test_coverage_selection_stops_at_zero_marginal_gain(
    spark, awkward_dir, as_if_large
):
    expected = compute_expected_samples(awkward_dir)
    assert 1 < len(expected) < 10
    assert to_sorted_rows(geofence_coverage_selection(spark, awkward_dir)) == expected
