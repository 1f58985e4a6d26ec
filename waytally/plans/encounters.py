"""Detection of co-located vehicles and convoys, based on event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from waytally.operators.components import connected_components
from waytally.operators.meetings import convoy_links, meetings, stands
from waytally.rules import BATCH_SECONDS
from waytally.sources.tables import read_table

MEETING_KM = 0.2
CONVOY_SLOTS = 5


def vehicle_encounters(
    spark: SparkSession, data_dir: str, max_distance_km: float = MEETING_KM
) -> DataFrame:
    """Find the pairs of vehicles that were within 200 metres of each other in the same 5-second slot.

    Uses each vehicle's first reported position in each slot.
    """
    return (
        meetings(
            stands(read_table(spark, data_dir, "sensor_messages"), BATCH_SECONDS),
            max_distance_km,
        )
        .groupBy("vehicle_a", "vehicle_b")
        .agg(
            count("*").alias("slots"),
            F.min("slot").alias("first_slot"),
            F.min("distance").alias("min_distance"),
        )
    )


def convoy_groups(
    spark: SparkSession, data_dir: str, min_slots: int = CONVOY_SLOTS
) -> DataFrame:
    """Group vehicles into convoys: connected components of pairs co-located in at least `min_slots` slots.

    Each convoy is identified by its minimum vehicle id.
    """
    positions = stands(read_table(spark, data_dir, "sensor_messages"), BATCH_SECONDS)
    convoys = connected_components(convoy_links(positions, MEETING_KM, min_slots))
    return convoys.withColumnsRenamed(
        {"node": "vehicleid", "component": "convoy_id", "size": "convoy_size"}
    )
