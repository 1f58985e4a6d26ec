"""Spatial grid aggregations: traffic density and stop hotspots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    pmod,
)

from waytally.functions.clock import floor_div, utc_date
from waytally.operators.components import connected_components
from waytally.operators.joins import lookup_join
from waytally.operators.messages import filter_identified, filter_valid_coordinates
from waytally.session import cut_lineage
from waytally.sources.tables import read_messages

# Grid resolutions in cells per degree. Each divides the highest evenly, so fine cells roll up into coarse ones.
ZOOM_LEVELS = (8, 32, 128)

# Stop detection cells are about 100 m per side. Cell ids are in row-major order, so they sort by (y, x).
HALT_CELLS_PER_DEGREE = 1024
ROW_LENGTH = 2**20
SELF_AND_LATER_NEIGHBOURS = (0, 1, ROW_LENGTH - 1, ROW_LENGTH, ROW_LENGTH + 1)


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily heat map of messages and distinct vehicles at three zoom levels."""
    max_resolution = max(ZOOM_LEVELS)

    def rescale_axis(axis: str) -> Column:
        return (
            floor(col(axis) * col("cells_per_degree") / max_resolution)
            .cast("int")
            .alias(f"cell_{axis}")
        )

    return (
        filter_valid_coordinates(
            filter_identified(read_messages(spark, data_dir, "latitude", "longitude"))
        )
        .groupBy(
            utc_date("arrived_at").alias("traffic_date"),
            floor(col("lat") * max_resolution).alias("y"),
            floor(col("lng") * max_resolution).alias("x"),
            "vehicleid",
        )
        .agg(count_distinct("message_id").alias("messages"))
        .withColumn("cells_per_degree", explode(lit(list(ZOOM_LEVELS))))
        .groupBy(
            "traffic_date", "cells_per_degree", rescale_axis("y"), rescale_axis("x")
        )
        .agg(
            F.sum("messages").alias("messages"),
            count_distinct("vehicleid").alias("vehicles"),
        )
    )


def stop_hotspots(
    spark: SparkSession, data_dir: str, min_vehicles: int = 3
) -> DataFrame:
    """Find locations where many vehicles stop, as candidates for new points of interest.

    A cell is dense if at least `min_vehicles` vehicles stopped in it. Dense cells that share an edge or a corner form
    one hotspot, identified by its minimum cell id and located at the centroid of its stop positions.
    """
    messages = read_messages(spark, data_dir, "latitude", "longitude", "speed")
    y, x = (floor(col(axis) * HALT_CELLS_PER_DEGREE) for axis in ("lat", "lng"))
    stops = cut_lineage(
        filter_valid_coordinates(filter_identified(messages).filter(col("speed") == 0))
        .select("message_id", "vehicleid", "lat", "lng")
        .distinct()
        .groupBy((y * ROW_LENGTH + x + ROW_LENGTH // 2).alias("node"), "vehicleid")
        .agg(
            count("*").alias("messages"),
            F.sum("lat").alias("lat_sum"),
            F.sum("lng").alias("lng_sum"),
        )
    )
    dense_cells = cut_lineage(
        stops.groupBy("node")
        .count()
        .filter(col("count") >= min_vehicles)
        .select("node")
    )
    neighbours = explode(
        array(*(col("a") + offset for offset in SELF_AND_LATER_NEIGHBOURS))
    )
    edges = (
        dense_cells.toDF("a")
        .withColumn("b", neighbours)
        .join(dense_cells.toDF("b"), "b", "left_semi")
    )

    hotspot_id = col("component")
    message_count = F.sum("messages")
    return (
        lookup_join(
            stops,
            connected_components(edges),
            ["node"],
            dense_cells.count(),
            "vehicleid",
        )
        .groupBy(
            floor_div(hotspot_id, ROW_LENGTH).cast("int").alias("cell_y"),
            (pmod(hotspot_id, lit(ROW_LENGTH)) - ROW_LENGTH // 2)
            .cast("int")
            .alias("cell_x"),
            col("size").alias("cells"),
        )
        .agg(
            message_count.alias("messages"),
            count_distinct("vehicleid").alias("vehicles"),
            (F.sum("lat_sum") / message_count).alias("lat"),
            (F.sum("lng_sum") / message_count).alias("lng"),
        )
    )
