"""Build a sparse edge list that preserves the connected components of intersecting circles.

A set of n overlapping circles has O(n^2) intersecting pairs, too many to enumerate. Circles of similar radius whose
centres share a grid cell no wider than that radius all intersect, so they form a cluster (`clump`) and each is linked
only to the cluster's leader. Clusters are then compared as units; each has few neighbours of its own size or larger.
Unresolved pairs of large clusters are split into tiles and searched until an intersection is found (see `touching`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from waytally.functions.geo import KM_PER_DEGREE, haversine_km
from waytally.operators.circles import CircleIndex
from waytally.operators.components import connected_components
from waytally.operators.joins import lookup_join
from waytally.operators.touching import any_touch
from waytally.session import cut_lineage, ship_library, shuffle_tasks

# 1 mm. Smaller circles are clustered only if their centres are identical.
MIN_RADIUS_KM = 1e-6

# Up to this many member pairs are tested directly. Above it, already connected cluster pairs are pruned first.
MAX_UNSCREENED_PAIRS = 1_000_000

# Two clusters with more member pairs than this are searched in tiles of CIRCLES_PER_TILE instead of being joined.
MAX_JOINED_PAIRS = 2_000
CIRCLES_PER_TILE = 50_000


def touching_links(circles: DataFrame, id_column: str) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the intersection graph, covering every circle."""
    circle = struct(col(id_column).alias("id"), "centre_lat", "centre_lng", "radius")
    clustered = circles.select(_cluster_key().alias("clump"), circle.alias("circle"))
    extents = [
        F.max(f"circle.{axis}") - F.min(f"circle.{axis}")
        for axis in ("centre_lat", "centre_lng")
    ]
    clusters = cut_lineage(
        clustered.groupBy("clump").agg(
            F.min("circle").alias("leader"),
            (
                F.max("circle.radius") + sum(extents) * KM_PER_DEGREE + MIN_RADIUS_KM
            ).alias("reach"),
            count("*").alias("size"),
        )
    )
    cluster_count, circle_count = clusters.select(
        count("*"), coalesce(F.sum("size"), lit(0))
    ).first()
    leaders = clusters.select("clump", col("leader.id").alias("leader_id"))
    members = lookup_join(clustered, leaders, ["clump"], cluster_count, "circle")

    neighbours = cut_lineage(_candidate_cluster_pairs(clusters))
    known_edges = neighbours.filter("leaders_touch").select("a", "b")
    candidates = neighbours.filter(~col("leaders_touch") & (col("member_pairs") > 1))
    if (
        circle_count**2 > MAX_UNSCREENED_PAIRS
        and _sum_column(candidates, "member_pairs") > MAX_UNSCREENED_PAIRS
    ):
        candidates = cut_lineage(
            _filter_unconnected_pairs(candidates, known_edges, cluster_count)
        )
        is_large = col("member_pairs") > MAX_JOINED_PAIRS
        known_edges = known_edges.union(
            _filter_touching_by_tiles(candidates.filter(is_large), members)
        )
        candidates = candidates.filter(~is_large)
    verified_edges = _filter_touching_by_members(candidates, members, circle_count)
    return known_edges.union(verified_edges).union(
        members.select("leader_id", "circle.id")
    )


def _cluster_key() -> Column:
    radius = col("radius")
    size_deg = F.pow(2, floor(log2(radius))) / KM_PER_DEGREE
    lat = col("centre_lat")
    lng = col("centre_lng")
    cell = array(size_deg, floor(lat / size_deg), floor(lng / size_deg))
    return when(radius >= MIN_RADIUS_KM, cell).otherwise(array(lat, lng))


def _circles_touch(left_col: str, right_col: str) -> Column:
    a, b = col(left_col), col(right_col)
    return (
        haversine_km(a["centre_lat"], a["centre_lng"], b["centre_lat"], b["centre_lng"])
        <= a["radius"] + b["radius"]
    )


def _sum_column(df: DataFrame, column: str) -> float:
    return df.select(F.sum(column)).first()[0] or 0


def _candidate_cluster_pairs(clusters: DataFrame) -> DataFrame:
    """Return cluster pairs whose bounding circles overlap, searching within twice the larger radius (`reach`)."""
    larger = clusters.select(
        "leader.centre_lat",
        "leader.centre_lng",
        (2 * col("reach")).alias("radius"),
        "*",
    )
    smaller = clusters.select(
        col("leader.centre_lat").alias("lat"),
        col("leader.centre_lng").alias("lng"),
        *(col(name).alias(f"other_{name}") for name in ("leader", "reach", "size")),
    )
    radius = col("reach")
    other_radius = col("other_reach")
    is_canonical = (other_radius < radius) | (
        (other_radius == radius) & (col("other_leader.id") < col("leader.id"))
    )
    return (
        CircleIndex(larger.drop("clump"))
        .match(smaller, spread_by="other_leader")
        .filter(is_canonical & (col("distance") <= radius + other_radius))
        .select(
            col("leader.id").alias("a"),
            col("other_leader.id").alias("b"),
            (
                col("distance") <= col("leader.radius") + col("other_leader.radius")
            ).alias("leaders_touch"),
            (col("size").cast("double") * col("other_size")).alias("member_pairs"),
            ceil(col("size") / CIRCLES_PER_TILE).alias("tiles_a"),
            ceil(col("other_size") / CIRCLES_PER_TILE).alias("tiles_b"),
        )
    )


def _filter_unconnected_pairs(
    pairs: DataFrame, edges: DataFrame, cluster_count: int
) -> DataFrame:
    components = connected_components(edges)
    for side, other_side in ("ab", "ba"):
        lookup = components.select(
            col("node").alias(side), col("component").alias(f"zone_{side}")
        )
        pairs = lookup_join(pairs, lookup, [side], cluster_count, other_side, "left")
    return pairs.filter(coalesce("zone_a", "a") != coalesce("zone_b", "b"))


def _filter_touching_by_members(
    pairs: DataFrame, members: DataFrame, circle_count: int
) -> DataFrame:
    geometries = members.select("leader_id", col("circle").dropFields("id")).distinct()
    pairs = lookup_join(
        pairs, geometries.toDF("a", "circle_a"), ["a"], circle_count, "b"
    )
    pairs = lookup_join(
        pairs, geometries.toDF("b", "circle_b"), ["b"], circle_count, "circle_a"
    )
    return (
        pairs.filter(_circles_touch("circle_a", "circle_b")).select("a", "b").distinct()
    )


def _filter_touching_by_tiles(pairs: DataFrame, members: DataFrame) -> DataFrame:
    ship_library(pairs.sparkSession)
    for side in "ab":
        pairs = pairs.withColumn(
            f"tile_{side}", explode(sequence(lit(0), col(f"tiles_{side}") - 1))
        )
    tile_keys = ["a", "b", "tile_a", "tile_b"]
    pair_count = pairs.count()

    def get_circles(side: str) -> DataFrame:
        joined = lookup_join(
            members.select(col("leader_id").alias(side), "circle"),
            pairs,
            [side],
            pair_count,
            "circle",
        )
        in_tile = pmod(xxhash64("circle.id"), f"tiles_{side}") == col(f"tile_{side}")
        return joined.filter(in_tile).select(
            *tile_keys, lit(side == "a").alias("is_of_a"), "circle.*"
        )

    tiles = (
        get_circles("a")
        .union(get_circles("b"))
        .repartition(shuffle_tasks(pairs.sparkSession), *tile_keys)
    )
    return tiles.groupBy(*tile_keys).applyInArrow(
        _link_if_touching, pairs.select("a", "b").schema.toNullable()
    )


def _link_if_touching(tiles: pa.Table) -> pa.Table:
    circles = np.column_stack(
        [tiles[name].to_numpy() for name in ("centre_lat", "centre_lng", "radius")]
    )
    is_side_a = tiles["is_of_a"].to_numpy()
    return tiles.select(["a", "b"]).slice(
        0, int(any_touch(circles[is_side_a], circles[~is_side_a]))
    )
