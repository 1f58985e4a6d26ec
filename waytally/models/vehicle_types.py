"""Classify vehicle types from driving behaviour."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    desc,
    get,
    isnotnull,
    lit,
    mode,
    nullif,
    pmod,
    posexplode,
    stddev,
    struct,
    try_divide,
    when,
)

from waytally.models.features import last_day_start, vehicle_deltas
from waytally.models.forest import train_forest
from waytally.operators.joins import lookup_join
from waytally.rules import REFUEL_RISE, TOP_SPEED_KMH
from waytally.session import cut_lineage
from waytally.sources.tables import read_table

TREES, DEPTH = 20, 9

# Number of most frequent types that get their own training label; the rest are hashed into as many extra labels.
# This only bounds the cost of finding splits: leaves vote on the original types, so rare ones can still be predicted.
GROWING_CLASSES = 48

# Sentinel for features that can't be computed from a vehicle's messages. Lower than any real value.
MISSING_VALUE = -1000.0


def vehicle_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and reported type of each vehicle first seen on the feed's last day.

    A random forest is trained on the speed, stop and fuel consumption features of earlier vehicles. Each leaf votes
    for its most frequent type, weighted by the square of that type's share. The vehicle id and reported type are not
    used as features.
    """
    messages = read_table(spark, data_dir, "sensor_messages")
    is_new = col("first_arrival") >= last_day_start(messages)
    vehicles = cut_lineage(_build_vehicle_features(messages)).withColumn(
        "features", array_to_vector(col("features"))
    )
    labelled = vehicles.filter(~is_new & isnotnull("reported_type"))
    new_vehicles = vehicles.filter(is_new)

    top_types = (
        labelled.groupBy("reported_type")
        .count()
        .orderBy(desc("count"), "reported_type")
    )
    top_types = [row.reported_type for row in top_types.take(GROWING_CLASSES)]
    reported = new_vehicles.select("vehicleid", "reported_type")
    type_array = lit(top_types).cast("array<string>")
    if len(top_types) <= 1:
        return reported.withColumn("predicted_type", get(type_array, 0))

    rank = array_position(type_array, col("reported_type"))
    bucket = pmod(F.hash("reported_type"), GROWING_CLASSES)
    training = labelled.withColumn(
        "label", when(rank > 0, rank - 1).otherwise(GROWING_CLASSES + bucket)
    )
    # Entropy favours balanced splits, which separate more types within the depth limit.
    split_params = {
        "impurity": "entropy",
        "featureSubsetStrategy": "0.75",
        "maxBins": 64,
        "minInstancesPerNode": 3,
    }
    classifier = RandomForestClassifier(
        numTrees=TREES, maxDepth=DEPTH, leafCol="leaves", seed=0, **split_params
    )
    model = train_forest(classifier, training, "vehicleid", labelled.count())

    def assign_leaves(df: DataFrame, column: str) -> DataFrame:
        leaves = posexplode(vector_to_array(col("leaves"))).alias("tree", "leaf")
        return model.transform(df).select(column, leaves)

    leaf_type_counts = (
        assign_leaves(labelled, "reported_type")
        .groupBy("tree", "leaf", "reported_type")
        .count()
    )
    most_frequent = F.min(struct((-col("count")).alias("order"), "reported_type"))
    votes = leaf_type_counts.groupBy("tree", "leaf").agg(
        most_frequent["reported_type"].alias("predicted_type"),
        F.pow(F.max("count") / F.sum("count"), 2).cast("decimal(7, 6)").alias("weight"),
    )
    return reported.join(
        lookup_join(
            assign_leaves(new_vehicles, "vehicleid"),
            votes,
            ["tree", "leaf"],
            TREES * 2**DEPTH,
            "vehicleid",
        )
        .groupBy("vehicleid", "predicted_type")
        .agg((-F.sum("weight")).alias("order"))
        .groupBy("vehicleid")
        .agg(
            F.min(struct("order", "predicted_type"))["predicted_type"].alias(
                "predicted_type"
            )
        ),
        "vehicleid",
    )


def _build_vehicle_features(messages: DataFrame) -> DataFrame:
    """Return one row per vehicle with its `first_arrival`, most frequent `reported_type` and `features`."""
    speed = col("speed")
    km = col("step_km")
    hours = col("step_hours")
    fuel_used = -col("fuel_change")
    moving_speed = when(speed > 0, speed)
    is_valid_step = (
        (hours > 0)
        & (hours < 0.25)
        & (km <= hours * TOP_SPEED_KMH)
        & (F.abs(fuel_used) <= REFUEL_RISE)
    )

    def sum_valid_steps(value: Column) -> Column:
        return F.sum(when(is_valid_step, value))

    features = [
        avg(moving_speed),
        F.max(moving_speed),
        try_divide(stddev(moving_speed), avg(moving_speed)),
        avg((speed == 0).cast("double")),
        try_divide(sum_valid_steps(fuel_used), sum_valid_steps(km)),
        try_divide(sum_valid_steps(fuel_used), sum_valid_steps(hours)),
        try_divide(sum_valid_steps(km), sum_valid_steps(hours)),
        sum_valid_steps(km),
    ]
    return (
        vehicle_deltas(messages, "vehicletype")
        .groupBy("vehicleid")
        .agg(
            F.min("arrived_at").alias("first_arrival"),
            mode(nullif("vehicletype", lit("")), deterministic=True).alias(
                "reported_type"
            ),
            array(
                *(coalesce(feature, lit(MISSING_VALUE)) for feature in features)
            ).alias("features"),
        )
    )
