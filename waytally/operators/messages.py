"""Filter and enrich messages. All functions support both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, timestamp_millis

from waytally.functions.clock import clock_status, period_end, add_seconds
from waytally.functions.geo import (
    KM_PER_DEGREE,
    wrap_over_pole,
    has_fix,
    haversine_km,
    parse_coordinate,
)
from waytally.functions.grid import MARGIN_DEGREES
from waytally.functions.readings import is_watched
from waytally.operators.rows import evaluate_once
from waytally.rules import (
    BATCH_SECONDS,
    CLOCK_TOLERANCE_SECONDS,
    LIFETIME_SECONDS,
    WATCHED_POINT,
    WatchedPoint,
)


def filter_identified(messages: DataFrame) -> DataFrame:
    """Keep messages with a non-null `vehicleid`. An empty string is a valid id."""
    return messages.filter(isnotnull("vehicleid"))


def is_countable() -> Column:
    """Return whether a message has the non-null vehicle id, route id and vehicle type needed for traffic counts."""
    return isnotnull("vehicleid") & isnotnull("routeid") & isnotnull("vehicletype")


def filter_countable(messages: DataFrame) -> DataFrame:
    """Keep messages that can be counted as traffic."""
    return messages.filter(is_countable())


def filter_valid_clock(
    messages: DataFrame,
    max_behind: int = CLOCK_TOLERANCE_SECONDS,
    max_ahead: int = CLOCK_TOLERANCE_SECONDS,
) -> DataFrame:
    """Keep messages whose device timestamp is within tolerance of their arrival time, and add it as `event_time`."""
    return messages.filter(clock_status(max_behind, max_ahead) == "ok").withColumn(
        "event_time", timestamp_millis("ts_ms")
    )


def filter_invalid_clock(
    messages: DataFrame,
    max_behind: int = CLOCK_TOLERANCE_SECONDS,
    max_ahead: int = CLOCK_TOLERANCE_SECONDS,
) -> DataFrame:
    """Return the messages rejected by `filter_valid_clock`, with the reason as `status`."""
    return messages.withColumn("status", clock_status(max_behind, max_ahead)).filter(
        col("status") != "ok"
    )


def with_coordinates(messages: DataFrame) -> DataFrame:
    """Parse `latitude` and `longitude` into numeric `lat` and `lng` columns. Unparseable values become null."""
    return evaluate_once(
        messages,
        lat=parse_coordinate(col("latitude")),
        lng=parse_coordinate(col("longitude")),
    )


def filter_valid_coordinates(messages: DataFrame) -> DataFrame:
    """Keep messages with a valid GPS fix, replacing the raw coordinate strings with `lat` and `lng`."""
    return with_coordinates(messages).filter(has_fix()).drop("latitude", "longitude")


def with_distance(
    positions: DataFrame, point: WatchedPoint = WATCHED_POINT
) -> DataFrame:
    """Add `distance`, in km from `lat` and `lng` to the watched point."""
    lat, lng = wrap_over_pole(col("lat"), col("lng"))
    return evaluate_once(
        positions,
        distance=haversine_km(lat, lng, lit(point.latitude), lit(point.longitude)),
    )


def is_sighting(point: WatchedPoint = WATCHED_POINT) -> Column:
    """Return whether `distance` is within the point's radius (inclusive) and any route or type filter matches."""
    in_radius = col("distance") <= point.radius_km
    if point.routeid is None and point.type_fragment is None:
        return in_radius
    return in_radius & is_watched(point.routeid, point.type_fragment)


def sightings(messages: DataFrame, point: WatchedPoint = WATCHED_POINT) -> DataFrame:
    """Return the messages that match the watched point's radius and filters, with `lat`, `lng` and `distance`.

    Coordinates are not range-checked: some receivers report longitude from 0 to 360, which still yields the correct
    distance.
    """
    lat = col("lat")
    in_lat_band = (
        F.abs(lat - point.latitude) <= point.radius_km / KM_PER_DEGREE + MARGIN_DEGREES
    )
    candidates = with_coordinates(messages).filter(in_lat_band | (F.abs(lat) > 90))
    return (
        with_distance(candidates, point)
        .filter(is_sighting(point))
        .drop("latitude", "longitude")
    )


def with_expiry(
    df: DataFrame,
    batch_seconds: int = BATCH_SECONDS,
    ttl_seconds: int = LIFETIME_SECONDS,
) -> DataFrame:
    """Add `timestamp`, the end of the batch interval in which a message arrived, and `expires_at`, one TTL later."""
    batch_end = period_end("arrived_at", batch_seconds)
    return df.withColumns(
        {"timestamp": batch_end, "expires_at": add_seconds(batch_end, ttl_seconds)}
    )
