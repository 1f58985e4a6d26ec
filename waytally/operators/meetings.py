"""Detect meetings: pairs of vehicles within a given distance of each other in the same time slot.

Each vehicle is compared only with vehicles in the same slot and in grid cells within the search radius. Dense cells,
such as depots, are salted to distribute the comparisons across tasks. When only connectivity matters, rather than
individual pairs, most comparisons in dense cells are skipped: see `convoy_links`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    timestamp_millis,
)

from waytally.functions.clock import period_start
from waytally.functions.geo import EARTH_RADIUS_KM, KM_PER_DEGREE, distance_to
from waytally.functions.grid import Grid
from waytally.operators.components import connected_components
from waytally.operators.joins import lookup_join, salted_join, weighted_count
from waytally.operators.rows import evaluate_once
from waytally.operators.tracks import DEVICE_ORDER, track_points
from waytally.session import cut_lineage

# Comparisons are quadratic in a cell's vehicle count, so even this few in one slot make it a hot key.
CROWD = 500

# 1 mm tolerance so that rounding error never prunes a pair at the distance threshold.
EPSILON_KM = 1e-6


def stands(messages: DataFrame, slot_seconds: int) -> DataFrame:
    """Return the first reported position (`lat`, `lng`) per `vehicleid` and device-time `slot`."""
    return cut_lineage(
        track_points(messages)
        .groupBy(
            period_start(timestamp_millis("ts_ms"), slot_seconds).alias("slot"),
            "vehicleid",
        )
        .agg(F.min(struct(*DEVICE_ORDER, "lat", "lng")).alias("first"))
        .select("slot", "vehicleid", "first.lat", "first.lng")
    )


def meetings(positions: DataFrame, within_km: float) -> DataFrame:
    """Return pairs of `stands` at most `within_km` apart per `slot`, with `distance` and `vehicle_a` < `vehicle_b`."""
    return _join_within_distance(
        *_assign_grid_cells(positions, within_km), ["slot", "cell"], within_km
    )


def convoy_links(positions: DataFrame, within_km: float, min_slots: int) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs that meet in at least `min_slots` slots.

    An edge between already connected vehicles is redundant. If any cell is dense, components are first built from
    edges that need no all-pairs comparison, and vehicles are then compared only across components.
    """
    home, covered = _assign_grid_cells(positions, within_km)
    if home.groupBy("slot", "cell").count().filter(col("count") > CROWD).isEmpty():
        return _filter_frequent_pairs(
            _join_within_distance(home, covered, ["slot", "cell"], within_km), min_slots
        )

    eligible_vehicles = (
        positions.groupBy("vehicleid")
        .count()
        .filter(col("count") >= min_slots)
        .select("vehicleid")
    )
    positions = cut_lineage(
        salted_join(positions, eligible_vehicles, ["vehicleid"], "slot")
    )
    edges = cut_lineage(
        _filter_frequent_pairs(
            _meetings_within_subcells(positions, within_km), min_slots
        )
    )
    components = connected_components(edges).select(
        col("node").alias("vehicleid"), col("component").alias("party")
    )
    labelled = lookup_join(
        positions, components, ["vehicleid"], weighted_count(components), "slot", "left"
    )
    labelled = cut_lineage(labelled.withColumn("party", coalesce("party", "vehicleid")))
    return edges.union(
        _filter_frequent_pairs(
            _meetings_between_components(labelled, within_km), min_slots
        )
    )


def _assign_grid_cells(
    positions: DataFrame, within_km: float
) -> tuple[DataFrame, DataFrame]:
    """Return the positions with their home `cell`, and the positions exploded to every cell their radius covers."""
    grid = Grid(cell_km=max(5 * within_km, 0.01))
    lat = col("lat")
    lng = col("lng")
    return evaluate_once(positions, cell=grid.cell(lat, lng)), grid.cover(
        positions, lat, lng, lit(within_km)
    )


def _join_within_distance(
    home: DataFrame, covered: DataFrame, keys: Sequence[str], within_km: float
) -> DataFrame:
    left = home.select(*keys, "vehicleid", "lat", "lng").toDF(
        *keys, "vehicle_a", "lat", "lng"
    )
    right = covered.select(*keys, "vehicleid", "lat", "lng").toDF(
        *keys, "vehicle_b", "lat_b", "lng_b"
    )
    candidates = salted_join(left, right, keys, "vehicle_a", rows_per_salt=CROWD)
    pairs = candidates.filter(col("vehicle_a") < col("vehicle_b"))
    distances = evaluate_once(pairs, distance=distance_to(col("lat_b"), col("lng_b")))
    return distances.filter(col("distance") <= within_km).select(
        "vehicle_a", "vehicle_b", "slot", "distance"
    )


def _filter_frequent_pairs(pairs: DataFrame, min_slots: int) -> DataFrame:
    pair_counts = pairs.groupBy(
        col("vehicle_a").alias("a"), col("vehicle_b").alias("b")
    ).count()
    return pair_counts.filter(col("count") >= min_slots).drop("count")


def _assign_subcells(positions: DataFrame, within_km: float) -> DataFrame:
    size_deg = within_km / 2 / KM_PER_DEGREE
    return positions.withColumns(
        {"spot_y": floor(col("lat") / size_deg), "spot_x": floor(col("lng") / size_deg)}
    )


def _meetings_within_subcells(positions: DataFrame, within_km: float) -> DataFrame:
    """Pair each vehicle with its subcell's leader (minimum id). Subcells are half the radius wide, so all qualify."""
    bucketed = _assign_subcells(positions, within_km)
    subcell_keys = ["slot", "spot_y", "spot_x"]
    leaders = bucketed.groupBy(*subcell_keys).agg(F.min("vehicleid").alias("vehicle_a"))
    pairs = salted_join(
        bucketed.withColumnRenamed("vehicleid", "vehicle_b"),
        leaders,
        subcell_keys,
        "vehicle_b",
    )
    # There are few leaders to compare, and their meetings merge a dense area's subcells into one component.
    is_leader = col("vehicle_a") == col("vehicle_b")
    leader_pairs = meetings(
        cut_lineage(
            pairs.filter(is_leader).withColumnRenamed("vehicle_a", "vehicleid")
        ),
        within_km,
    )
    return (
        pairs.filter(~is_leader)
        .select("vehicle_a", "vehicle_b")
        .union(leader_pairs.select("vehicle_a", "vehicle_b"))
    )


def _meetings_between_components(positions: DataFrame, within_km: float) -> DataFrame:
    """Find meetings across components. Groups (`squad`) of vehicles sharing a subcell and component are paired by
    bounding box, then only vehicles in range of the other box are compared. `vehicle_a` has the lower component id.
    """
    members = _assign_subcells(positions, within_km).select(
        struct("slot", "spot_y", "spot_x", "party").alias("squad"),
        "vehicleid",
        "lat",
        "lng",
    )
    boxes = members.groupBy("squad").agg(
        _bounding_box(F.min("lat"), F.max("lat"), F.min("lng"), F.max("lng")).alias(
            "box"
        )
    )
    corners = boxes.select(
        "*", "squad.slot", col("box.south").alias("lat"), col("box.west").alias("lng")
    )
    # Pad the search radius by two subcell diagonals, each less than 0.75 * within_km.
    home, covered = _assign_grid_cells(cut_lineage(corners), 2.5 * within_km)
    left = home.select(
        "slot", "cell", col("squad").alias("squad_a"), col("box").alias("box_a")
    )
    right = covered.select(
        "slot", "cell", col("squad").alias("squad_b"), col("box").alias("box_b")
    )
    pairs = salted_join(
        left, right, ["slot", "cell"], "squad_a", rows_per_salt=CROWD
    ).drop("cell")
    in_range = _km_between_boxes(col("box_a"), col("box_b")) <= within_km
    pairs = cut_lineage(
        pairs.filter((col("squad_a.party") < col("squad_b.party")) & in_range)
    )
    pair_count = pairs.count()
    lat = col("lat")
    lng = col("lng")

    def get_candidates(side: str, other_side: str) -> DataFrame:
        df = members.withColumnsRenamed(
            {"squad": f"squad_{side}", "vehicleid": f"vehicle_{side}"}
        )
        df = lookup_join(df, pairs, [f"squad_{side}"], pair_count, f"vehicle_{side}")
        df = df.filter(
            _km_between_boxes(
                _bounding_box(lat, lat, lng, lng), col(f"box_{other_side}")
            )
            <= within_km
        )
        return df.select("squad_a", "squad_b", f"vehicle_{side}", "lat", "lng")

    vehicles_b = get_candidates("b", "a").withColumnsRenamed(
        {"lat": "lat_b", "lng": "lng_b"}
    )
    joined = salted_join(
        get_candidates("a", "b"),
        vehicles_b,
        ["squad_a", "squad_b"],
        "vehicle_a",
        rows_per_salt=CROWD,
    )
    return joined.filter(distance_to(col("lat_b"), col("lng_b")) <= within_km)


def _bounding_box(south: Column, north: Column, west: Column, east: Column) -> Column:
    return struct(
        south.alias("south"),
        north.alias("north"),
        west.alias("west"),
        east.alias("east"),
    )


def _km_between_boxes(a: Column, b: Column) -> Column:
    """Return a lower bound on the distance between two bounding boxes by minimizing each haversine term."""
    lat_gap = greatest(a["south"] - b["north"], b["south"] - a["north"], lit(0.0))
    lng_gap = greatest(a["west"] - b["east"], b["west"] - a["east"], lit(0.0))
    lng_gap = least(
        lng_gap, 360 - greatest(a["east"], b["east"]) + least(a["west"], b["west"])
    )
    cos_lat_a, cos_lat_b = (
        cos(radians(greatest(-box["south"], box["north"]))) for box in (a, b)
    )
    hav = F.pow(sin(radians(lat_gap) / 2), 2) + cos_lat_a * cos_lat_b * F.pow(
        sin(radians(lng_gap) / 2), 2
    )
    return 2 * EARTH_RADIUS_KM * sqrt(hav) - EPSILON_KM
