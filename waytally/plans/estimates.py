"""Approximate aggregations using mergeable sketches: bounded-size summaries built per task before the shuffle."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from waytally.functions.clock import utc_date
from waytally.functions.readings import is_moving
from waytally.operators.messages import filter_identified, filter_valid_coordinates
from waytally.operators.rows import global_aggregate
from waytally.plans.pois import build_poi_index
from waytally.rules import TRAFFIC_KEY
from waytally.session import cut_lineage, work_folder
from waytally.sinks.layouts import TableSpec
from waytally.sinks.parquet import ParquetTable
from waytally.sources.tables import read_messages

VEHICLE_SKETCHES = TableSpec(
    "vehicle_sketches", "routeid string, traffic_date date, sketch binary"
)

# Sketches of 2^13 entries count distinct values with a standard error of about one percent.
SKETCH_LOG_SIZE = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
SPEED_PERCENTS = (15, 50, 85)

# With this many counters, the error in a vehicle's count is at most 0.03 percent of the total row count.
FLOOD_COUNTERS = 10_000

# Every scan task produces a sketch for a hot key. With a two-stage merge, a million sketches require no task to
# merge more than a thousand.
MERGE_BUCKETS = 1000


def _group_by_merge_bucket(df: DataFrame, *keys: Column | str) -> GroupedData:
    """Group by `keys` and a salt derived from the partition id. Merge the partial results by `keys` afterwards."""
    return df.withColumn("lane", spark_partition_id() % MERGE_BUCKETS).groupBy(
        *keys, "lane"
    )


def _vehicle_hash() -> Column:
    """Hash the vehicle id, because sketches ignore empty strings and an empty string is a valid id."""
    return xxhash64("vehicleid")


def distinct_vehicles_approx(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store one HyperLogLog sketch of the vehicles per route and day, and estimate all subtotals from them.

    Stored sketches can be merged for any set of routes and days without rescanning the messages.
    """
    table = ParquetTable(spark, work_folder(spark, work_dir), VEHICLE_SKETCHES)
    messages = filter_identified(read_messages(spark, data_dir, "routeid")).filter(
        isnotnull("routeid")
    )
    table.replace(
        _group_by_merge_bucket(
            messages, "routeid", utc_date("arrived_at").alias("traffic_date")
        )
        .agg(hll_sketch_agg(_vehicle_hash(), SKETCH_LOG_SIZE).alias("sketch"))
        .groupBy("routeid", "traffic_date")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    vehicle_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        table.read()
        .cube("routeid", "traffic_date")
        .agg(vehicle_count.alias("vehicles"))
    )


def route_speed_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 15th, 50th and 85th percentile speeds of moving vehicles per route and vehicle type."""
    quantiles = percentile_approx(
        "speed", [percentile / 100 for percentile in SPEED_PERCENTS], QUANTILE_ACCURACY
    )
    return (
        read_messages(spark, data_dir, *TRAFFIC_KEY, "speed")
        .filter(isnotnull("routeid") & isnotnull("vehicletype") & is_moving())
        .select("message_id", *TRAFFIC_KEY, "speed")
        .distinct()
        .groupBy(*TRAFFIC_KEY)
        .agg(
            count("*").alias("readings"),
            *(
                quantiles[i].alias(f"speed_p{percentile}")
                for i, percentile in enumerate(SPEED_PERCENTS)
            ),
        )
    )


def flooding_vehicles_approx(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find heavy hitters: vehicle ids that account for at least `min_share` of a day's rows, including duplicates.

    Uses a frequent-items sketch instead of exact per-vehicle counts. The threshold is lowered by 10 percent to allow
    for estimation error, so ids slightly below `min_share` may also be returned.
    """
    threshold = 0.9 * min_share
    top_k = math.ceil(1 / threshold)
    num_counters = lit(max(FLOOD_COUNTERS, 40 * top_k))
    sketch = call_function("approx_top_k_accumulate", col("vehicleid"), num_counters)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), num_counters)
    frequent_items = call_function("approx_top_k_estimate", merged_sketch, lit(top_k))
    return (
        _group_by_merge_bucket(
            filter_identified(read_messages(spark, data_dir)),
            utc_date("arrived_at").alias("traffic_date"),
        )
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy("traffic_date")
        .agg(frequent_items.alias("frequent"), F.sum("rows").alias("day_rows"))
        .select(
            "traffic_date",
            inline("frequent").alias("vehicleid", "estimated_rows"),
            "day_rows",
        )
        .filter(col("estimated_rows") >= threshold * col("day_rows"))
    )


def poi_shared_vehicles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of vehicles shared by each pair of points of interest (POIs) with traffic.

    Each POI's vehicles are aggregated into one theta sketch before the self-join, so pairing costs one sketch
    intersection per output row, regardless of the number of vehicles.
    """
    positions = filter_valid_coordinates(
        filter_identified(read_messages(spark, data_dir, "latitude", "longitude"))
    )
    sketches = cut_lineage(
        _group_by_merge_bucket(
            build_poi_index(spark, data_dir).match(positions), "poi_id"
        )
        .agg(theta_sketch_agg(_vehicle_hash(), SKETCH_LOG_SIZE).alias("sketch"))
        .groupBy("poi_id")
        .agg(theta_union_agg("sketch", SKETCH_LOG_SIZE).alias("sketch"))
    )
    shared_count = theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b"))
    return (
        sketches.toDF("poi_a", "sketch_a")
        .withColumn("partners", global_aggregate(sketches, collect_list("poi_id")))
        .withColumn(
            "poi_b", explode(F.filter("partners", lambda poi_id: poi_id > col("poi_a")))
        )
        .join(sketches.toDF("poi_b", "sketch_b"), "poi_b")
        .select("poi_a", "poi_b", shared_count.alias("shared_vehicles"))
    )
