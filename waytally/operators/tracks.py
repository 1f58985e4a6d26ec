"""Build vehicle tracks from valid positions ordered by device time, and detect visits to circular geofences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    last,
    struct,
    timestamp_millis,
    when,
)

from waytally.functions.geo import haversine_km
from waytally.operators.circles import CircleIndex
from waytally.operators.messages import (
    filter_identified,
    filter_valid_coordinates,
    filter_valid_clock,
)
from waytally.operators.sequence import with_previous
from waytally.rules import IDLE_SECONDS

DEVICE_ORDER = ("ts_ms", "message_id")


def track_points(messages: DataFrame) -> DataFrame:
    """Select `vehicleid`, `ts_ms`, `message_id`, `lat` and `lng` from messages with a valid vehicle, clock and fix."""
    return filter_valid_coordinates(
        filter_valid_clock(filter_identified(messages))
    ).select("vehicleid", *DEVICE_ORDER, "lat", "lng")


def build_tracks(messages: DataFrame) -> DataFrame:
    """Deduplicate track points and add the `previous` point and `gap_ms` since it, both null for a vehicle's first."""
    lagged = with_previous(
        messages, ["vehicleid"], DEVICE_ORDER, ["lat", "lng"], prepare=track_points
    )
    return lagged.withColumn("gap_ms", col("ts_ms") - col("previous.ts_ms"))


def detect_visits(
    messages: DataFrame,
    circles: CircleIndex,
    id_column: str,
    idle_seconds: int = IDLE_SECONDS,
) -> DataFrame:
    """Return one row per visit to a circle. A visit ends at the first position outside it or after the idle timeout.

    Each row has the visit's `first_message_id`, `entered_at`, `dwell_ms`, `messages` count and `min_distance`.
    """
    prev = col("previous")
    was_inside = haversine_km(
        prev["lat"], prev["lng"], col("centre_lat"), col("centre_lng")
    ) <= col("radius")
    is_same_visit = (
        prev.isNotNull() & (col("gap_ms") <= idle_seconds * 1000) & was_inside
    )

    # Number the visits within each chunk (`piece`) of a track. Visit 0 continues from an earlier chunk.
    chunk_window = Window.partitionBy("vehicleid", "piece", id_column)
    segments = (
        circles.match(build_tracks(messages))
        .withColumn(
            "visit", count_if(~is_same_visit).over(chunk_window.orderBy(*DEVICE_ORDER))
        )
        .groupBy("vehicleid", "piece", id_column, "visit")
        .agg(
            F.min(struct(*DEVICE_ORDER)).alias("first"),
            F.max("ts_ms").alias("last_ms"),
            count("*").alias("messages"),
            F.min("distance").alias("min_distance"),
        )
    )
    # Only a chunk's first and last segments can merge across chunks; every other one gets its own window partition.
    visit = col("visit")
    segments = segments.withColumn(
        "complete",
        when((visit > 0) & (visit < F.max("visit").over(chunk_window)), col("first")),
    )
    merge_window = Window.partitionBy("vehicleid", id_column, "complete").orderBy(
        "piece", "visit"
    )
    return (
        segments.withColumn(
            "entry",
            last(when(visit > 0, col("first")), ignorenulls=True).over(merge_window),
        )
        .groupBy("vehicleid", id_column, "complete", "entry")
        .agg(
            F.max("last_ms").alias("last_ms"),
            F.sum("messages").alias("messages"),
            F.min("min_distance").alias("min_distance"),
        )
        .select(
            id_column,
            col("entry.message_id").alias("first_message_id"),
            "vehicleid",
            timestamp_millis("entry.ts_ms").alias("entered_at"),
            (col("last_ms") - col("entry.ts_ms")).alias("dwell_ms"),
            "messages",
            "min_distance",
        )
    )
