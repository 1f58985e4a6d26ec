"""Operator unit tests, using inputs small enough to verify manually or by brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.support import (
    at,
    make_dataframe,
    great_circle_km,
    make_message,
    to_sorted_rows,
)
from waytally.operators.admission import admit
from waytally.operators.circles import CircleIndex
from waytally.operators.components import connected_components
from waytally.operators.messages import sightings, with_coordinates, with_distance
from waytally.operators.sequence import with_previous
from waytally.operators.touching import any_touch

POSITIONS = st.tuples(st.floats(-90, 90), st.floats(-180, 180))


def table(spark, column_names: str, rows) -> DataFrame:
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows, strict=True))), column_names.split())
    )


def test_vehicle_is_readmitted_only_after_idle_timeout_is_exceeded(spark):
    arrival_seconds = [0, 2400, 4800, 8400, 12000.000001, 12000.000001]
    messages = [
        make_message(i, second, routeid=f"Route-{i}")
        for i, second in enumerate(arrival_seconds)
    ]
    assert to_sorted_rows(
        admit(make_dataframe(spark, "sensor_messages", messages * 2)), "message_id"
    ) == [(0,), (4,)]


def test_previous_is_null_only_for_first_row_despite_nulls_and_duplicates(spark):
    df = table(
        spark,
        "key time value",
        [("a", 1, None), ("a", 2, 5), (None, 1, 7), (None, 3, None), ("", 1, 9)] * 2,
    )
    lagged_df = with_previous(df, ["key"], ["time"], ["value"])
    assert {(row.key, row.time): row.previous for row in lagged_df.collect()} == {
        ("a", 1): None,
        ("a", 2): (1, None),
        (None, 1): None,
        (None, 3): (1, 7),
        ("", 1): None,
    }
    assert (
        lagged_df.count() == 5
        and with_previous(df.limit(0), ["key"], ["time"], ["value"]).isEmpty()
    )


def test_only_finite_decimal_strings_parse_as_coordinates(spark):
    valid_inputs = {
        "1.5": 1.5,
        "  -1.5 ": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "3.4E+1": 34.0,
        "007": 7.0,
        "1e-999": 0.0,
    }
    invalid_inputs = [
        "",
        " ",
        ".",
        "-",
        "1e",
        "1 5",
        "1,5",
        "1.5f",
        "1d",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        "1\n",
        "５",
        "1°",
    ]
    messages = [
        make_message(0, 0, latitude=text) for text in [*valid_inputs, *invalid_inputs]
    ]
    parsed = to_sorted_rows(
        with_coordinates(make_dataframe(spark, "sensor_messages", messages)),
        "latitude",
        "lat",
    )
    assert dict(parsed) == valid_inputs | dict.fromkeys(invalid_inputs)


def test_distances_to_poi_match_known_values(spark):
    expected_distances = {
        ("34.06454", "-96.594215"): 0.0,
        ("34.06454", "263.405785"): 0.0,
        ("34.334", "-96.594215"): 29.962584933643054,
        ("34.3344", "-96.594215"): 30.00706290430077,
        ("0", "0"): 10614.5451862702,
        ("-34.06454", "83.405785"): math.pi * 6371,
    }
    rows = [
        make_message(i, 0, latitude=lat, longitude=lng)
        for i, (lat, lng) in enumerate(expected_distances)
    ]
    messages_df = make_dataframe(spark, "sensor_messages", rows)
    actual = to_sorted_rows(
        with_distance(with_coordinates(messages_df)), "message_id", "distance"
    )
    assert [distance for _, distance in actual] == pytest.approx(
        list(expected_distances.values()), rel=1e-12, abs=1e-9
    )
    assert to_sorted_rows(sightings(messages_df), "message_id") == [(0,), (1,), (2,)]


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(centres=st.lists(POSITIONS, min_size=20, max_size=20))
def test_circle_index_matches_brute_force_worldwide(spark, centres):
    rng, circles, positions = random.Random(0), [], []
    for lat, lng in [
        *centres,
        (90.0, 0.0),
        (-89.99, 5.0),
        (0.0, 180.0),
        (78.0, -179.99),
    ]:
        radius = 10 ** rng.uniform(-2, 4.4)
        circles.append((len(circles), lat, lng, radius))
        for _ in range(40):
            lat_offset, lng_offset = (
                rng.uniform(-1.2, 1.2) * radius / 111 for _ in range(2)
            )
            lng_offset /= max(math.cos(math.radians(lat)), 1e-6)
            positions.append(
                (
                    len(positions),
                    max(-90.0, min(90.0, lat + lat_offset)),
                    (lng + lng_offset + 180) % 360 - 180,
                )
            )

    index = CircleIndex(table(spark, "circle centre_lat centre_lng radius", circles))
    matches = to_sorted_rows(
        index.match(table(spark, "message_id lat lng", positions)),
        "circle",
        "message_id",
    )
    assert matches == [
        (c[0], p[0])
        for c in circles
        for p in positions
        if great_circle_km(*c[1:3], *p[1:]) <= c[3]
    ]


@pytest.mark.parametrize("lat", [0.0, 60.0, 89.9])
def test_circle_clusters_intersect_iff_closest_pair_intersects(lat):
    rng = np.random.default_rng(0)
    left, right = (
        rng.uniform([min_lat, 0, 0.4], [min_lat + 0.004, 0.004, 0.5], (300, 3))
        for min_lat in (lat, lat + 0.02)
    )
    gap = min(
        great_circle_km(*a[:2], *b[:2]) - a[2] - b[2]
        for a in left.tolist()
        for b in right.tolist()
    )
    assert any_touch(left + [0, 0, gap + 1e-6], right) and not any_touch(
        left + [0, 0, gap - 1e-6], right
    )


def test_connected_components_handles_long_chain_star_and_isolated_node(spark):
    chain = random.Random(0).sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1500, leaf) for leaf in range(1000, 1500)),
        (2000, 2000),
    ]
    components_df = connected_components(table(spark, "a b", edges), links_per_task=300)
    summary_df = components_df.groupBy("component", "size").agg(
        count("*"), F.max("node")
    )
    assert to_sorted_rows(summary_df) == [
        (0, 1000, 1000, 999),
        (1000, 501, 501, 1500),
        (2000, 1, 1, 2000),
    ]
