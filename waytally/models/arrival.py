"""Predict whether a vehicle just outside the circular geofence is about to enter it."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    try_divide,
    unix_millis,
    when,
)

from waytally.functions.clock import (
    clock_status,
    follows_within,
    period_number,
    add_seconds,
)
from waytally.functions.readings import is_valid_speed
from waytally.models.features import last_day_start
from waytally.models.forest import train_forest
from waytally.operators.joins import salted_join
from waytally.operators.messages import (
    filter_identified,
    filter_valid_coordinates,
    with_distance,
)
from waytally.operators.sequence import with_previous
from waytally.rules import HOUR, TOP_SPEED_KMH, WATCHED_POINT
from waytally.session import cut_lineage
from waytally.sources.tables import read_messages

# Maximum distance from the geofence boundary for a vehicle to be a candidate, and the prediction horizon.
APPROACH_KM = 10
HORIZON_SECONDS = 600

# Messages farther than this from the geofence boundary carry no signal about a candidate's movement.
CONTEXT_KM = 30


def poi_arrival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each message just outside the geofence with the probability that its vehicle enters within ten minutes.

    Vehicles that were inside within the past ten minutes are excluded. The model is a random forest over distance to
    the boundary, speed, and closing speed since the vehicle's previous message.
    """
    messages = read_messages(spark, data_dir, "latitude", "longitude", "ts_ms", "speed")
    holdout_start = last_day_start(messages)
    candidates = cut_lineage(_candidates(messages))

    # Avoid label leakage: the labels of candidates in the last minutes before midnight depend on the holdout day.
    train_df = candidates.filter(
        add_seconds("arrived_at", HORIZON_SECONDS) < holdout_start
    )
    num_rows, num_positives = train_df.select(count("*"), count_if("entered")).first()
    holdout_df = candidates.filter(col("arrived_at") >= holdout_start)
    if 0 < num_positives < num_rows:
        ml_columns = {
            "features": array_to_vector(col("features")),
            "label": col("entered").cast("double"),
        }
        classifier = RandomForestClassifier(
            numTrees=20, maxDepth=6, minInstancesPerNode=10, seed=0
        )
        model = train_forest(
            classifier, train_df.withColumns(ml_columns), "message_id", num_rows
        )
        holdout_df = model.transform(holdout_df.withColumns(ml_columns))
        probability = vector_to_array(col("probability"))[1]
    else:
        probability = lit((num_positives + 1) / (num_rows + 2))
    return holdout_df.select(
        "message_id", "vehicleid", "entered", probability.alias("probability")
    )


def _candidates(messages: DataFrame) -> DataFrame:
    """Return the candidate messages with their `features` and `entered` label."""
    boundary_km = col("distance") - WATCHED_POINT.radius_km
    measured_ms = when(clock_status() == "ok", col("ts_ms")).otherwise(
        unix_millis("arrived_at")
    )
    nearby = cut_lineage(
        with_distance(filter_valid_coordinates(filter_identified(messages)))
        .filter(boundary_km <= CONTEXT_KM)
        .withColumns({"margin": boundary_km, "measured_ms": measured_ms})
        .select(
            "vehicleid", "arrived_at", "message_id", "speed", "margin", "measured_ms"
        )
        .withColumn("period", period_number("arrived_at", HORIZON_SECONDS))
    )
    lagged = with_previous(
        nearby, ["vehicleid"], ["arrived_at", "message_id"], ["margin", "measured_ms"]
    )
    outside = lagged.filter((col("margin") > 0) & (col("margin") <= APPROACH_KM))

    sort_key = struct("arrived_at", "message_id")
    first = col("first_inside")
    last = col("last_inside")
    was_inside = (first < sort_key).eqNullSafe(True) | follows_within(
        "inside_before", "arrived_at", HORIZON_SECONDS
    )
    will_enter = (last > sort_key).eqNullSafe(True) | follows_within(
        "arrived_at", "inside_after", HORIZON_SECONDS
    )
    return (
        salted_join(
            outside,
            _inside_times_by_period(nearby),
            ["vehicleid", "period"],
            "message_id",
            "left",
        )
        .filter(~was_inside)
        .select(
            "message_id",
            "vehicleid",
            "arrived_at",
            will_enter.alias("entered"),
            _features().alias("features"),
        )
    )


def _inside_times_by_period(nearby: DataFrame) -> DataFrame:
    """Return the first and last in-geofence message per vehicle and period, plus the nearest in each adjacent period.

    The period length equals the horizon, so these four values cover the lookback and lookahead checks for every
    message in the period, regardless of message volume.
    """
    sort_key = struct("arrived_at", "message_id")
    shift = col("shift")
    return (
        nearby.filter(col("margin") <= 0)
        .withColumn("shift", explode(lit([-1, 0, 1])))
        .groupBy("vehicleid", (col("period") + shift).alias("period"))
        .agg(
            F.min(when(shift == 0, sort_key)).alias("first_inside"),
            F.max(when(shift == 0, sort_key)).alias("last_inside"),
            F.max(when(shift == 1, col("arrived_at"))).alias("inside_before"),
            F.min(when(shift == -1, col("arrived_at"))).alias("inside_after"),
        )
    )


def _features() -> Column:
    boundary_km = col("margin")
    elapsed_hours = (col("measured_ms") - col("previous.measured_ms")) / (HOUR * 1000)
    raw_closing_speed = try_divide(col("previous.margin") - boundary_km, elapsed_hours)
    is_recent = F.abs(elapsed_hours) <= HORIZON_SECONDS / HOUR
    is_tracked = (is_recent & (F.abs(raw_closing_speed) <= TOP_SPEED_KMH)).eqNullSafe(
        True
    )
    closing_speed = when(is_tracked, raw_closing_speed).otherwise(0.0)
    speed = when(is_valid_speed(), col("speed")).otherwise(F.abs(closing_speed))
    projected_distances = [
        boundary_km - speed_kmh * HORIZON_SECONDS / HOUR
        for speed_kmh in (closing_speed, speed)
    ]
    return array(
        boundary_km,
        closing_speed,
        speed,
        is_tracked.cast("double"),
        *projected_distances,
    )
