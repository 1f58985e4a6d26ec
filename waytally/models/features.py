"""Feature engineering shared by several models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, unix_millis, when

from waytally.functions.clock import clock_status, period_start
from waytally.functions.geo import distance_to, has_fix
from waytally.functions.readings import is_valid_fuel_level, is_valid_speed
from waytally.operators.messages import filter_identified, with_coordinates
from waytally.operators.rows import evaluate_once, latest_time
from waytally.operators.sequence import with_previous
from waytally.rules import DAY, HOUR


def last_day_start(messages: DataFrame) -> Column:
    """Return midnight before the latest arrival as a constant column: the cutoff between training and prediction."""
    return period_start(latest_time(messages, "arrived_at"), DAY)


def vehicle_deltas(messages: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate messages from identified vehicles and add deltas against each vehicle's previous message.

    Invalid `device_ms`, `lat`, `lng`, `speed` and `fuellevel` values become null, which propagates to `step_km`,
    `step_hours` and `fuel_change`. Messages without a valid device timestamp are ordered by arrival time.
    """
    device_ms = when(clock_status() == "ok", col("ts_ms"))

    def clean_readings(df: DataFrame) -> DataFrame:
        return with_coordinates(filter_identified(df)).select(
            *("vehicleid", "message_id", "arrived_at", *columns),
            device_ms.alias("device_ms"),
            coalesce(device_ms, unix_millis("arrived_at")).alias("placed_ms"),
            when(has_fix(), col("lat")).alias("lat"),
            when(has_fix(), col("lng")).alias("lng"),
            when(is_valid_speed(), col("speed")).alias("speed"),
            when(is_valid_fuel_level(), col("fuellevel")).alias("fuellevel"),
        )

    previous = col("previous")
    lag_cols = ["device_ms", "lat", "lng", "fuellevel"]
    return evaluate_once(
        with_previous(
            messages,
            ["vehicleid"],
            ["placed_ms", "message_id"],
            lag_cols,
            prepare=clean_readings,
        ),
        step_km=distance_to(previous["lat"], previous["lng"]),
        step_hours=(col("device_ms") - previous["device_ms"]) / (HOUR * 1000),
        fuel_change=col("fuellevel") - previous["fuellevel"],
    )
