"""Fit route centerlines and detect off-route vehicles.

Each grid cell with enough distinct vehicles on a route yields one point, the median of their positions. Sampling one
position per vehicle and cell stops parked or high-volume devices from biasing the line, and GPS outliers fall below
the vehicle threshold. Only these points, one per square kilometre of the route, are sent to a single task for
ordering (see `line_tracing`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    percentile_approx,
    row_number,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from waytally.functions.arcs import arc_length_km, distance_to_arc_km, unit_vector
from waytally.functions.clock import utc_date
from waytally.functions.geo import EARTH_RADIUS_KM
from waytally.functions.grid import Grid
from waytally.models.line_tracing import trace_stretches
from waytally.operators.joins import lookup_join
from waytally.operators.messages import filter_identified, filter_valid_coordinates
from waytally.session import cut_lineage, ship_library
from waytally.sources.tables import read_messages

CELL_KM = 1.0
MEDIAN_ACCURACY = 200

# A cell needs MIN_VEHICLES distinct vehicles to yield a point. Cells with less than SCATTER_SHARE of a neighbouring
# cell's vehicle count are dropped as GPS noise from that neighbour.
MIN_VEHICLES = 3
SCATTER_SHARE = 0.05

# Positions further than this from the centerline are off route.
OFF_ROUTE_KM = 2.0

# Approximate number of points sampled along each route to estimate the off-route distance.
LANDMARKS = 256


def fit_centerlines(positions: DataFrame) -> DataFrame:
    """Fit each route's centerline from positions with `routeid`, `vehicleid`, `lat` and `lng` columns.

    Returns one row per point, with 1-based `stretch_no` and `point_no`, `lat`, `lng` and a `vehicles` count.
    """
    ship_library(positions.sparkSession)
    grid = Grid(CELL_KM)
    lat = col("lat")
    lng = col("lng")
    medians = (
        percentile_approx(axis, 0.5, MEDIAN_ACCURACY).alias(axis)
        for axis in ("lat", "lng")
    )
    cells = cut_lineage(
        positions.groupBy("routeid", grid.cell(lat, lng).alias("cell"), "vehicleid")
        .agg(
            *(
                min_by(axis, xxhash64("vehicleid", "lat", "lng")).alias(axis)
                for axis in ("lat", "lng")
            )
        )
        .groupBy("routeid", "cell")
        .agg(*medians, count("*").alias("vehicles"))
        .filter(col("vehicles") >= MIN_VEHICLES)
    )
    neighbours = grid.cover(cells.drop("cell"), lat, lng, lit(CELL_KM))
    neighbours = neighbours.groupBy("routeid", "cell").agg(
        F.max("vehicles").alias("most")
    )
    position = array(*(EARTH_RADIUS_KM * axis for axis in unit_vector(_place())))
    return (
        cells.join(neighbours, ["routeid", "cell"])
        .filter(col("vehicles") >= SCATTER_SHARE * col("most"))
        .select("routeid", "lat", "lng", "vehicles", "cell", position.alias("position"))
        .groupBy("routeid")
        .applyInArrow(
            _order_points,
            "routeid string, lat double, lng double, vehicles long, stretch_no int, point_no int",
        )
    )


def with_on_route_flag(
    positions: DataFrame, centerlines: DataFrame, tolerance_km: float
) -> DataFrame:
    """Add an `on_route` column, true if the position is within `tolerance_km` of its route's centerline."""
    grid = Grid(max(tolerance_km, CELL_KM))
    prev_point = lag(_place()).over(_stretch_window())
    segments = centerlines.select(
        "routeid", prev_point.alias("start"), _place().alias("end")
    ).dropna()
    search_radius_km = arc_length_km(col("start"), col("end")) + tolerance_km
    segment_cells = grid.cover(
        segments, col("start.lat"), col("start.lng"), search_radius_km
    )
    segments_by_cell = cut_lineage(
        segment_cells.groupBy("routeid", "cell").agg(
            collect_list(struct("start", "end")).alias("legs")
        )
    )

    def is_within_tolerance(segment: Column) -> Column:
        return (
            distance_to_arc_km(segment["start"], segment["end"], _place())
            <= tolerance_km
        )

    positions_with_cell = positions.withColumn(
        "cell", grid.cell(col("lat"), col("lng"))
    )
    lookup_size = segments_by_cell.select(F.sum(size("legs"))).first()[0] or 0
    joined = lookup_join(
        positions_with_cell,
        segments_by_cell,
        ["routeid", "cell"],
        lookup_size,
        "lat",
        "left",
    )
    return joined.select(
        *positions.columns,
        exists("legs", is_within_tolerance).eqNullSafe(True).alias("on_route"),
    )


def route_centerlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's centerline as stretches (polylines) of ordered points about a kilometre apart.

    Stretches are numbered longest first. A branch starts at its junction, and a ring ends at its first point.
    `along_km` is the cumulative distance along the stretch, and `vehicles` is the number of vehicles supporting the
    point. A route with too little traffic to fit a centerline gets one row, null in every column but `routeid`.
    """
    positions = _read_route_positions(spark, data_dir)
    step_km = coalesce(
        arc_length_km(lag(_place()).over(_stretch_window()), _place()), lit(0.0)
    )
    centerlines = fit_centerlines(positions).withColumn("step_km", step_km)
    along_km = F.sum("step_km").over(_stretch_window()).alias("along_km")
    centerlines = centerlines.select(
        "routeid", "stretch_no", "point_no", "lat", "lng", along_km, "vehicles"
    )
    routes = (
        read_messages(spark, data_dir, "routeid").select("routeid").dropna().distinct()
    )
    return routes.join(centerlines, "routeid", "left")


def off_route_vehicles(
    spark: SparkSession,
    data_dir: str,
    tolerance_km: float = OFF_ROUTE_KM,
    min_messages: int = 3,
) -> DataFrame:
    """List vehicles with at least `min_messages` reports in one day over `tolerance_km` from their route's centerline.

    These have `status` 'off_route'. They are either on a detour or reporting the wrong route, and the traffic tables
    count them under the reported route. All vehicles on routes without a centerline are also listed, as 'not_judged'
    with null off-route metrics.
    """
    positions = _read_route_positions(spark, data_dir)
    centerlines = cut_lineage(fit_centerlines(positions))
    daily_key = ["routeid", "vehicleid", "traffic_date"]
    point_count = centerlines.count()
    location_counts = (
        with_on_route_flag(positions.distinct(), centerlines, tolerance_km)
        .withColumns(
            {
                "traffic_date": utc_date("arrived_at"),
                "off_at": when(~col("on_route"), _place()),
            }
        )
        .groupBy(*daily_key, "off_at")
        .agg(count("*").alias("messages"), F.min("arrived_at").alias("first_arrival"))
        .withColumn("to_measure", isnotnull("off_at"))
    )
    distance_km = array_min(
        transform("landmarks", lambda landmark: arc_length_km(landmark, col("off_at")))
    )
    is_off_route = isnotnull("km")
    daily_stats = (
        lookup_join(
            location_counts,
            _select_landmarks(centerlines),
            ["routeid", "to_measure"],
            point_count,
            "vehicleid",
            "left",
        )
        .withColumn("km", distance_km)
        .groupBy(*daily_key)
        .agg(
            when(bool_or(is_off_route | isnull("off_at")), "off_route")
            .otherwise("not_judged")
            .alias("status"),
            F.sum("messages").alias("messages"),
            F.sum(when(is_off_route, col("messages"))).alias("off_route_messages"),
            F.min(when(is_off_route, col("first_arrival"))).alias("first_off_route"),
            F.max("km").alias("farthest_km"),
        )
    )
    return daily_stats.filter(
        (col("off_route_messages") >= min_messages) | (col("status") == "not_judged")
    )


def _read_route_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_messages(spark, data_dir, "routeid", "latitude", "longitude")
    return filter_valid_coordinates(
        filter_identified(messages).filter(isnotnull("routeid"))
    )


def _order_points(points: pa.Table) -> pa.Table:
    points = points.sort_by("cell")
    stretches = trace_stretches(
        points["position"].combine_chunks().flatten().to_numpy().reshape(-1, 3)
    )
    numbered_points = [
        (idx, stretch_no, point_no)
        for stretch_no, path in enumerate(stretches, 1)
        for point_no, idx in enumerate(path, 1)
    ]
    row_indices, stretch_numbers, point_numbers = (
        np.array(numbered_points, np.int32).reshape(-1, 3).T
    )
    ordered = points.take(row_indices).drop_columns(["cell", "position"])
    return ordered.append_column("stretch_no", [stretch_numbers]).append_column(
        "point_no", [point_numbers]
    )


def _select_landmarks(centerlines: DataFrame) -> DataFrame:
    window = Window.partitionBy("routeid")
    row_num = row_number().over(window.orderBy("stretch_no", "point_no"))
    stride = count("*").over(window) / LANDMARKS
    sampled = centerlines.withColumn("is_landmark", row_num % ceil(stride) == 0).filter(
        "is_landmark"
    )
    return sampled.groupBy("routeid").agg(
        collect_list(_place()).alias("landmarks"), lit(True).alias("to_measure")
    )


def _stretch_window() -> WindowSpec:
    return Window.partitionBy("routeid", "stretch_no").orderBy("point_no")


def _place() -> Column:
    return struct("lat", "lng")
