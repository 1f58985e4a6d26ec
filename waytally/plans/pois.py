"""Reports on all points of interest (POIs), each with its own radius. POIs with invalid geometry are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    min_by,
    struct,
    try_divide,
)

from waytally.functions.clock import period_start, seconds_between, utc_date
from waytally.operators.circles import CircleIndex, valid_circles
from waytally.operators.messages import filter_identified, filter_valid_coordinates
from waytally.operators.rows import top_per_group
from waytally.operators.sequence import with_previous
from waytally.operators.tracks import DEVICE_ORDER, track_points, detect_visits
from waytally.rules import HOUR, IDLE_SECONDS
from waytally.session import cut_lineage
from waytally.sources.tables import read_messages, read_table


def build_poi_index(spark: SparkSession, data_dir: str) -> CircleIndex:
    """Build a spatial index for matching positions to POIs."""
    return CircleIndex(valid_circles(read_table(spark, data_dir, "pois"), "poi_id"))


def poi_traffic_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each message to all POIs whose radius contains its position."""
    positions = filter_valid_coordinates(
        read_messages(spark, data_dir, "vehicletype", "latitude", "longitude")
    )
    matches = build_poi_index(spark, data_dir).match(positions)
    return matches.select(
        "poi_id", "message_id", "vehicleid", "vehicletype", "distance"
    ).distinct()


def poi_closest_vehicles(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` closest vehicles within each POI's radius, per hour."""
    positions = filter_valid_coordinates(
        filter_identified(read_messages(spark, data_dir, "latitude", "longitude"))
    )
    min_distances = (
        build_poi_index(spark, data_dir)
        .match(positions)
        .groupBy(
            "poi_id", period_start("arrived_at", HOUR).alias("hour_start"), "vehicleid"
        )
        .agg(F.min("distance").alias("distance"))
    )
    closest = top_per_group(
        min_distances, ["poi_id", "hour_start"], ["distance", "vehicleid"], top_n
    )
    return closest.select("poi_id", "hour_start", "rank", "vehicleid", "distance")


def poi_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize vehicle positions into POI visits with entry time, dwell time and minimum distance.

    A visit ends at the vehicle's first message outside the POI, or after more than an hour of inactivity.
    """
    return detect_visits(
        read_table(spark, data_dir, "sensor_messages"),
        build_poi_index(spark, data_dir),
        "poi_id",
    )


def poi_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics on headways, the intervals between consecutive entries to each POI.

    Each headway is dated by its later entry. Returns the count (`headways`), mean, maximum and `mean_wait_seconds`,
    the expected wait for a random arrival. The wait is half the mean for evenly spaced vehicles and rises with
    bunching. Gaps over an hour are treated as service breaks and excluded.
    """
    entries = cut_lineage(
        poi_visits(spark, data_dir).select("poi_id", "entered_at", "first_message_id")
    )
    headway = seconds_between("previous.entered_at", "entered_at")
    return (
        with_previous(entries, ["poi_id"], ["entered_at", "first_message_id"])
        .filter(headway <= IDLE_SECONDS)
        .groupBy("poi_id", utc_date("entered_at").alias("traffic_date"))
        .agg(
            count("*").alias("headways"),
            avg(headway).alias("mean_seconds"),
            F.max(headway).alias("longest_seconds"),
            try_divide(F.sum(headway * headway), 2 * F.sum(headway)).alias(
                "mean_wait_seconds"
            ),
        )
    )


def poi_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination table from moves between POIs that took at most an hour.

    Where POIs overlap, a message is assigned to the one with the smallest radius.
    """
    poi_positions = cut_lineage(
        build_poi_index(spark, data_dir)
        .match(track_points(read_table(spark, data_dir, "sensor_messages")))
        .groupBy("vehicleid", *DEVICE_ORDER)
        .agg(min_by("poi_id", struct("radius", "poi_id")).alias("poi_id"))
    )
    origin = col("previous.poi_id")
    gap_ms = col("ts_ms") - col("previous.ts_ms")
    return (
        with_previous(poi_positions, ["vehicleid"], DEVICE_ORDER, ["poi_id"])
        .filter((origin != col("poi_id")) & (gap_ms <= IDLE_SECONDS * 1000))
        .groupBy(origin.alias("from_poi_id"), col("poi_id").alias("to_poi_id"))
        .agg(
            count("*").alias("moves"),
            count_distinct("vehicleid").alias("vehicles"),
            (avg(gap_ms) / 1000).alias("mean_seconds"),
        )
    )
