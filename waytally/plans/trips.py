"""Reports derived from each vehicle's consecutive messages, ordered by device timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    struct,
    timestamp_millis,
    when,
)

from waytally.functions.clock import period_start, utc_date
from waytally.functions.geo import distance_to
from waytally.functions.grid import Grid
from waytally.functions.readings import is_valid_fuel_level
from waytally.operators.messages import filter_identified, filter_valid_clock
from waytally.operators.rows import evaluate_once, latest_per_key
from waytally.operators.sequence import with_previous
from waytally.operators.tracks import DEVICE_ORDER, track_points, build_tracks
from waytally.rules import (
    HOUR,
    IDLE_SECONDS,
    MINUTE,
    POSITION_NOISE_KM,
    REFUEL_RISE,
    TOP_SPEED_KMH,
)
from waytally.session import cut_lineage
from waytally.sources.tables import read_messages

# Maximum plausible distance between two positions reported by the same device within one minute.
MAX_KM_PER_MINUTE = TOP_SPEED_KMH * MINUTE / HOUR + POSITION_NOISE_KM


def _read_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track point after a vehicle's first, with `distance` and `gap_ms` from the `previous` point."""
    legs = build_tracks(
        read_messages(spark, data_dir, "ts_ms", "latitude", "longitude")
    ).filter(isnotnull("previous"))
    return evaluate_once(
        legs, distance=distance_to(col("previous.lat"), col("previous.lng"))
    )


def _valid_fuel_readings(messages: DataFrame) -> DataFrame:
    return (
        filter_valid_clock(filter_identified(messages))
        .filter(is_valid_fuel_level())
        .select("vehicleid", *DEVICE_ORDER, "fuellevel")
    )


def _exceeds_top_speed() -> Column:
    return col("distance") > col("gap_ms") * TOP_SPEED_KMH / (HOUR * 1000)


def _travel_date() -> Column:
    return utc_date(timestamp_millis("ts_ms")).alias("travel_date")


def vehicle_distance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily distance per vehicle, excluding legs that exceed the top speed or the idle timeout."""
    return (
        _read_legs(spark, data_dir)
        .filter(col("gap_ms").between(1, IDLE_SECONDS * 1000) & ~_exceeds_top_speed())
        .groupBy("vehicleid", _travel_date())
        .agg(
            count("*").alias("legs"),
            F.sum("distance").alias("distance_km"),
            F.sum("gap_ms").alias("duration_ms"),
        )
    )


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return implausibly fast position changes, which indicate positioning errors or IDs shared by multiple devices."""
    jumps = _read_legs(spark, data_dir).filter(
        (col("distance") > POSITION_NOISE_KM) & _exceeds_top_speed()
    )
    return jumps.select(
        "message_id",
        col("previous.message_id").alias("previous_message_id"),
        "vehicleid",
        "distance",
        "gap_ms",
    )


def shared_vehicle_ids(
    spark: SparkSession, data_dir: str, min_minutes: int = 5
) -> DataFrame:
    """Detect vehicle IDs shared by multiple devices, which the traffic tables count as a single vehicle.

    For each ID and minute, positions are downsampled to one per grid cell (`spot`) of half `MAX_KM_PER_MINUTE`.
    A position counts as a separate device if no position with a lower `spot` is within `MAX_KM_PER_MINUTE`, since
    any two such positions are too far apart for one device. `least_units` is the highest per-minute count, a lower
    bound on the number of devices. IDs with multiple devices in fewer than `min_minutes` minutes are excluded as
    positioning outliers.
    """
    lat = col("lat")
    lng = col("lng")
    join_grid = Grid(8 * MAX_KM_PER_MINUTE)
    points = track_points(
        read_messages(spark, data_dir, "ts_ms", "latitude", "longitude")
    ).select(
        *("vehicleid", "lat", "lng"),
        period_start(timestamp_millis("ts_ms"), MINUTE).alias("minute"),
        Grid(MAX_KM_PER_MINUTE / 2).cell(lat, lng).alias("spot"),
    )
    downsampled = cut_lineage(
        latest_per_key(points, ["vehicleid", "minute", "spot"], ["lat", "lng"])
    )
    candidates = join_grid.cover(downsampled, lat, lng, lit(MAX_KM_PER_MINUTE)).select(
        struct("*").alias("other")
    )
    other = col("other")
    key_conditions = [
        col(name) == other[name] for name in ("vehicleid", "minute", "cell")
    ]
    near_lower_spot = (other["spot"] < col("spot")) & (
        distance_to(other["lat"], other["lng"]) <= MAX_KM_PER_MINUTE
    )
    return (
        downsampled.withColumn("cell", join_grid.cell(lat, lng))
        .join(candidates, [*key_conditions, near_lower_spot], "left_anti")
        .groupBy("vehicleid", "minute")
        .agg(count("*").alias("units"))
        .filter(col("units") > 1)
        .groupBy("vehicleid")
        .agg(
            F.max("units").alias("least_units"),
            count_distinct("minute").alias("minutes"),
            F.min("minute").alias("first_minute"),
        )
        .filter(col("minutes") >= min_minutes)
    )


def vehicle_fuel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's daily fuel consumption and refuel count from consecutive fuel level readings."""
    messages = read_messages(spark, data_dir, "ts_ms", "fuellevel")
    fuel_delta = col("fuellevel") - col("previous.fuellevel")
    return (
        with_previous(
            messages,
            ["vehicleid"],
            DEVICE_ORDER,
            ["fuellevel"],
            prepare=_valid_fuel_readings,
        )
        .groupBy("vehicleid", _travel_date())
        .agg(
            count("*").alias("readings"),
            F.sum(when(fuel_delta < 0, -fuel_delta).otherwise(0.0)).alias("fuel_used"),
            count_if(fuel_delta > REFUEL_RISE).alias("refuels"),
            F.min("fuellevel").alias("min_fuellevel"),
        )
    )
