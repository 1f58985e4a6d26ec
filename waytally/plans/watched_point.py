"""Reports on the watched point, the single point of interest tracked by the monitor."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    posexplode,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from waytally.functions.clock import floor_div
from waytally.operators.messages import filter_identified, sightings, with_expiry
from waytally.operators.rows import latest_per_key
from waytally.rules import MINUTE, TRAFFIC_KEY, WATCHED_POINT
from waytally.sources.tables import read_messages


def poi_traffic_route_type(
    spark: SparkSession,
    data_dir: str,
    routeid: str = "Route-1",
    type_fragment: str = "Bus",
) -> DataFrame:
    """Return sightings near the watched point, filtered by route and vehicle type substring."""
    point = replace(WATCHED_POINT, routeid=routeid, type_fragment=type_fragment)
    matches = with_expiry(
        sightings(
            read_messages(spark, data_dir, *TRAFFIC_KEY, "latitude", "longitude"), point
        )
    )
    return matches.select(
        "message_id", "vehicleid", "distance", "vehicletype", "timestamp", "lat", "lng"
    ).distinct()


def poi_radius_profile(
    spark: SparkSession, data_dir: str, step_km: int = 5, max_radius_km: int = 100
) -> DataFrame:
    """Count messages and distinct vehicles within each candidate radius of the watched point, for radius tuning."""
    radii = range(step_km, max_radius_km + 1, step_km)
    messages = read_messages(spark, data_dir, "latitude", "longitude")
    counts_by_vehicle = (
        sightings(messages, replace(WATCHED_POINT, radius_km=max_radius_km))
        .select("message_id", "vehicleid", "distance")
        .distinct()
        .groupBy("vehicleid")
        .agg(
            array(*(count_if(col("distance") <= radius) for radius in radii)).alias(
                "within"
            )
        )
        .select("vehicleid", posexplode("within").alias("step", "messages"))
    )
    zero_counts = spark.range(len(radii), numPartitions=1).select(
        col("id").alias("step"), lit(0).alias("messages")
    )
    is_vehicle_in_range = isnotnull("vehicleid") & (col("messages") > 0)
    return (
        counts_by_vehicle.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(((col("step") + 1) * step_km).cast("int").alias("radius_km"))
        .agg(
            F.sum("messages").alias("messages"),
            count_if(is_vehicle_in_range).alias("vehicles"),
        )
    )


def poi_occupancy_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct point-in-time occupancy from the `poi_traffic` rows that would be unexpired at each whole minute."""
    matches = with_expiry(
        sightings(
            filter_identified(read_messages(spark, data_dir, "latitude", "longitude"))
        )
    )
    first_minute = floor_div(unix_seconds("timestamp") + (MINUTE - 1), MINUTE)
    last_minute = floor_div(unix_seconds("expires_at") - 1, MINUTE)
    active_sightings = matches.select(
        explode(sequence(first_minute, last_minute)).alias("minute"),
        *("vehicleid", "arrived_at", "message_id", "distance"),
    )
    return (
        latest_per_key(
            active_sightings, ["minute", "vehicleid"], ["arrived_at", "message_id"]
        )
        .groupBy(timestamp_seconds(col("minute") * MINUTE).alias("at_time"))
        .agg(
            count("*").alias("vehicles"),
            F.min("distance").alias("min_distance"),
            avg("distance").alias("mean_distance"),
        )
    )
