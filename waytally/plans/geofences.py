"""Jobs on geofences: small circles whose number grows with the road network. Invalid geometries are ignored."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    least,
    lit,
    sequence,
    struct,
    when,
)

from waytally.functions.arcs import (
    along_and_cross_track_km,
    arc_length_km,
    interpolate_arc,
)
from waytally.functions.clock import utc_date
from waytally.operators.circles import CircleIndex, valid_circles
from waytally.operators.components import connected_components
from waytally.operators.joins import lookup_join, row_weight
from waytally.operators.messages import filter_identified, filter_valid_coordinates
from waytally.operators.overlaps import touching_links
from waytally.operators.rows import (
    evaluate_once,
    latest_per_key,
    global_aggregate,
    top_per_group,
)
from waytally.operators.tracks import build_tracks, detect_visits
from waytally.rules import HOUR, TOP_SPEED_KMH
from waytally.session import cached, cut_lineage
from waytally.sources.tables import read_messages, read_table

# Successive radii for the nearest-geofence search, as fractions of the maximum distance.
SEARCH_STEPS = (1 / 25, 1 / 5)

# A large radius can match thousands of geofences per vehicle, so cells above this vehicle count are salted.
SEARCHES_PER_SALT = 500

# Maximum gap between two reports for which straight-line travel can be assumed.
MAX_LEG_SECONDS = 300

# Legs are split into segments of at most this length, and geofences are looked up from each segment's midpoint.
PIECE_KM = 1.0


def _read_geofences(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_circles(read_table(spark, data_dir, "geofences"), "geofence_id")


def _read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_coordinates(
        read_messages(spark, data_dir, "latitude", "longitude")
    )


def geofence_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every message to all geofences that contain it, at any latitude and across the antimeridian."""
    hits = CircleIndex(_read_geofences(spark, data_dir)).match(
        _read_positions(spark, data_dir)
    )
    return hits.select("geofence_id", "message_id", "vehicleid", "distance").distinct()


def geofence_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and distinct vehicles per geofence for each date in the feed, zero-filling missing counts."""
    geofences = _read_geofences(spark, data_dir)
    positions = filter_identified(_read_positions(spark, data_dir)).withColumn(
        "traffic_date", utc_date("arrived_at")
    )
    # Unmatched positions get null ids and aggregate to one row per day, so the same scan yields all feed dates.
    ids = [
        when(col("is_inside"), col(name)).alias(name)
        for name in ("geofence_id", "vehicleid", "message_id")
    ]
    daily = cut_lineage(
        CircleIndex(geofences)
        .screen(positions)
        .select(*ids, "traffic_date", "arrived_at")
        .groupBy("geofence_id", "traffic_date", "vehicleid")
        .agg(
            count_distinct("message_id").alias("messages"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .groupBy("geofence_id", "traffic_date")
        .agg(
            F.sum("messages").alias("messages"),
            count("vehicleid").alias("vehicles"),
            F.max("last_arrival").alias("last_arrival"),
        )
    )
    date_spine = geofences.select("geofence_id").distinct()
    date_spine = date_spine.withColumn(
        "days", global_aggregate(daily, collect_set("traffic_date"))
    )
    date_spine = date_spine.select("geofence_id", explode("days").alias("traffic_date"))
    return date_spine.join(daily, ["geofence_id", "traffic_date"], "left").fillna(
        {"messages": 0, "vehicles": 0}
    )


def geofence_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each vehicle visit to a geofence, such as a depot or a loading bay, with its start time and duration.

    A visit ends at the vehicle's first report outside the geofence, or after more than an hour of inactivity.
    """
    index = CircleIndex(_read_geofences(spark, data_dir))
    return detect_visits(
        read_table(spark, data_dir, "sensor_messages"), index, "geofence_id"
    )


def geofence_missed_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that crossed a geofence between two reports that were both outside it.

    Each leg is modelled as a great-circle arc at constant speed; `seconds_after` is the time from its start to its
    closest approach. Legs are split into segments, and only the segment containing that point emits the crossing.
    """
    start = col("start")
    end = col("end")
    length = col("length_km")
    point_pairs = build_tracks(
        read_messages(spark, data_dir, "ts_ms", "latitude", "longitude")
    )
    point_pairs = point_pairs.filter(
        col("gap_ms").between(1, 1000 * MAX_LEG_SECONDS)
    ).select(
        col("previous.message_id"),
        col("message_id").alias("next_message_id"),
        *("vehicleid", "gap_ms"),
        struct("previous.lat", "previous.lng").alias("start"),
        struct("lat", "lng").alias("end"),
    )
    legs = evaluate_once(point_pairs, length_km=arc_length_km(start, end))
    legs = legs.filter(
        (length > 0) & (length <= col("gap_ms") * TOP_SPEED_KMH / (HOUR * 1000))
    )
    num_segments = ceil(length / PIECE_KM)
    segments = legs.withColumn("piece", explode(sequence(lit(0), num_segments - 1)))
    segments = evaluate_once(
        segments,
        middle=interpolate_arc(start, end, length, (col("piece") + 0.5) / num_segments),
    )

    buffered_cols = {
        "own_radius": col("radius"),
        "radius": col("radius") + 0.501 * PIECE_KM,
    }
    index = CircleIndex(
        _read_geofences(spark, data_dir).withColumns(buffered_cols), few_grids=True
    )
    candidates = index.match(segments.select("*", "middle.*"))
    centre = struct(col("centre_lat").alias("lat"), col("centre_lng").alias("lng"))
    along_track_km, cross_track_km = along_and_cross_track_km(start, end, centre)
    nearest_endpoint_km = least(
        arc_length_km(start, centre), arc_length_km(end, centre)
    )
    leg_fraction = col("share")
    radius = col("own_radius")
    return (
        evaluate_once(
            candidates,
            share=along_track_km / length,
            across=cross_track_km,
            nearer_end=nearest_endpoint_km,
        )
        .filter(
            (floor(leg_fraction * num_segments) == col("piece"))
            & (col("across") <= radius)
        )
        .filter(col("nearer_end") > radius)
        .withColumn("seconds_after", leg_fraction * col("gap_ms") / 1000)
        .select(
            "geofence_id", "message_id", "next_message_id", "vehicleid", "seconds_after"
        )
    )


def nearest_geofences(
    spark: SparkSession, data_dir: str, k: int = 3, max_distance_km: float = 30.0
) -> DataFrame:
    """Find the `k` geofences whose centres are nearest to each vehicle's latest position, within `max_distance_km`.

    The search radius expands in steps, and vehicles with `k` matches are excluded from later steps. This avoids
    comparing a vehicle in a dense city with all of that city's geofences.
    """
    positions = filter_identified(_read_positions(spark, data_dir))
    latest_positions = latest_per_key(
        positions, ["vehicleid"], ["arrived_at", "message_id"]
    )
    pending = cut_lineage(latest_positions.select("vehicleid", "lat", "lng"))
    # Ties are broken by id, so only the k lowest ids among geofences with the same centre can be returned.
    pruned = top_per_group(
        _read_geofences(spark, data_dir),
        ["centre_lat", "centre_lng"],
        ["geofence_id"],
        k,
    )
    centres = cut_lineage(pruned.drop("rank").withColumnRenamed("radius", "own_radius"))

    def find_nearest(vehicles: DataFrame, radius_km: float) -> DataFrame:
        index = CircleIndex(
            centres.withColumn("radius", lit(radius_km)), SEARCHES_PER_SALT
        )
        candidates = index.match(vehicles, spread_by="vehicleid")
        is_inside = col("distance") <= col("own_radius")
        candidates = candidates.select(
            "vehicleid", "geofence_id", "distance", is_inside.alias("inside")
        )
        return top_per_group(candidates, ["vehicleid"], ["distance", "geofence_id"], k)

    results = []
    by_vehicle = Window.partitionBy("vehicleid")
    for fraction in SEARCH_STEPS:
        matches = find_nearest(pending, fraction * max_distance_km).withColumn(
            "found", count("*").over(by_vehicle)
        )
        results.append(cut_lineage(matches.filter(col("found") == k).drop("found")))
        pending = pending.join(results[-1], "vehicleid", "left_anti")
    results.append(find_nearest(pending, max_distance_km))
    return reduce(DataFrame.unionByName, results).select(
        "vehicleid", "rank", "geofence_id", "distance", "inside"
    )


def geofence_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group geofences that touch, directly or transitively, into zones identified by their minimum `geofence_id`."""
    zones = connected_components(
        touching_links(_read_geofences(spark, data_dir), "geofence_id")
    )
    return zones.withColumnsRenamed(
        {"node": "geofence_id", "component": "zone_id", "size": "zone_size"}
    )


def geofence_coverage_selection(
    spark: SparkSession, data_dir: str, max_geofences: int = 10
) -> DataFrame:
    """Greedily select up to `max_geofences` geofences to monitor, each adding the most uncovered vehicles.

    The spatial join runs once. Each iteration is then one aggregation over the distinct (geofence, vehicle) pairs.
    """
    hits = CircleIndex(_read_geofences(spark, data_dir)).match(
        filter_identified(_read_positions(spark, data_dir))
    )
    with cached(hits.select("geofence_id", "vehicleid").distinct()) as coverage:
        gains = _greedy_cover(coverage, max_geofences)
    report = {
        "pick_no": pa.array(range(1, len(gains) + 1), pa.int32()),
        "geofence_id": pa.array(gains.keys(), pa.int64()),
        "new_vehicles": pa.array(gains.values(), pa.int64()),
        "covered_vehicles": pa.array(accumulate(gains.values()), pa.int64()),
    }
    return spark.createDataFrame(pa.table(report))


def _greedy_cover(coverage: DataFrame, max_geofences: int) -> dict[int, int]:
    """Return a mapping of selected geofence id to the number of newly covered vehicles, in selection order."""
    gains: dict[int, int] = {}
    uncovered = coverage
    max_row_weight = coverage.select(F.max(row_weight(coverage))).first()[0]
    while len(gains) < max_geofences:
        best = (
            uncovered.groupBy("geofence_id")
            .count()
            .orderBy(desc("count"), "geofence_id")
            .first()
        )
        if best is None:
            break
        gains[best["geofence_id"]] = best["count"]
        # Pass the selected ids as one array literal so the generated code is compiled once for all iterations.
        covered = coverage.filter(
            array_contains(lit(list(gains)).cast("array<long>"), col("geofence_id"))
        )
        # Upper bound on the lookup size: no geofence covers more vehicles than the first one selected.
        max_size = len(gains) * max(gains.values()) * max_row_weight
        uncovered = lookup_join(
            coverage,
            covered.select("vehicleid"),
            ["vehicleid"],
            max_size,
            "geofence_id",
            "anti",
        )
    return gains
