"""Cluster routes by their hourly traffic profile.

Uses k-means, initialised by grouping routes by the quarter of the day in which they peak. Iterations can only reduce
the within-cluster variance, and cluster ids keep their meaning across runs. MLlib's k-means doesn't accept initial
centroids, so the loop is implemented here: each iteration is one aggregation that returns a row per cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    col,
    count_if,
    expr,
    lit,
    struct,
    transform,
    zip_with,
)

from waytally.functions.clock import floor_div, utc_hour
from waytally.operators.admission import admit
from waytally.rules import TRAFFIC_KEY
from waytally.session import cut_lineage
from waytally.sources.tables import read_messages

HOURS = 24
NUM_CLUSTERS = 4

# Safety limit on iterations. K-means always converges, so only oscillation from rounding errors could reach it.
MAX_STEPS = 10_000

# Convergence threshold: the maximum fraction of routes that are closer to another centroid than to their own.
SETTLED_SHARE = 0.01


def route_profile_clusters(
    spark: SparkSession, data_dir: str, min_admissions: int = 10
) -> DataFrame:
    """Group routes into four clusters by their traffic distribution over the 24 UTC hours."""
    routes = cut_lineage(
        _build_hourly_profiles(
            admit(read_messages(spark, data_dir, *TRAFFIC_KEY)), min_admissions
        )
    )
    cluster = floor_div(col("peak_hour"), HOURS // NUM_CLUSTERS).cast("int")
    centroids = {
        row.cluster: row.centre
        for row in routes.groupBy(cluster.alias("cluster")).agg(_centroid()).collect()
    }

    iteration = 0
    while centroids:
        if (iteration := iteration + 1) > MAX_STEPS:
            raise RuntimeError(f"the clusters have not settled after {MAX_STEPS} steps")
        nearest = _nearest_centroid(centroids)
        stats = _reassign_clusters(routes, cluster, nearest)
        empty_clusters = sorted(
            set(range(NUM_CLUSTERS)) - {row.cluster for row in stats}
        )
        outlier = max((row.outlier for row in stats if row.is_mixed), default=None)
        can_split = bool(empty_clusters) and outlier is not None
        num_moved = sum(row.moved for row in stats)
        num_routes = sum(row.size for row in stats)
        if (
            not can_split
            and num_moved <= SETTLED_SHARE * num_routes
            and all(row.moved < row.size for row in stats)
        ):
            break
        cluster, centroids = nearest["cluster"], {
            row.cluster: row.centre for row in stats
        }
        if can_split:
            centroids[empty_clusters[0]] = outlier.profile
    return routes.select("routeid", "totalcount", "peak_hour", cluster.alias("cluster"))


def _build_hourly_profiles(admissions: DataFrame, min_admissions: int) -> DataFrame:
    hourly_counts = array(*(count_if(col("hour") == hour) for hour in range(HOURS)))
    return (
        admissions.select("routeid", utc_hour("arrived_at").alias("hour"))
        .groupBy("routeid")
        .agg(F.count("*").alias("totalcount"), hourly_counts.alias("by_hour"))
        .filter(col("totalcount") >= min_admissions)
        .select(
            "routeid",
            "totalcount",
            (array_position("by_hour", array_max("by_hour")) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform("by_hour", lambda count: count / col("totalcount")).alias(
                "profile"
            ),
        )
    )


def _centroid() -> Column:
    return array(*(expr(f"avg(profile[{hour}])") for hour in range(HOURS))).alias(
        "centre"
    )


def _nearest_centroid(centroids: Mapping[int, Sequence[float]]) -> Column:
    """Return a struct with the squared `distance` and `cluster` id of the centroid nearest to a route's `profile`."""

    def squared_distance(centroid: Sequence[float]) -> Column:
        differences = zip_with(
            "profile", lit(np.array(centroid)), lambda share, mean: share - mean
        )
        return aggregate(differences, lit(0.0), lambda acc, diff: acc + diff * diff)

    candidates = [
        struct(
            squared_distance(centroid).alias("distance"), lit(cluster).alias("cluster")
        )
        for cluster, centroid in sorted(centroids.items())
    ]
    return array_min(array(*candidates))


def _reassign_clusters(
    routes: DataFrame, current_cluster: Column, nearest: Column
) -> list[Row]:
    """Assign each route to its `nearest` centroid and collect statistics for the new clusters."""
    return (
        routes.withColumns({"was": current_cluster, "nearest": nearest})
        .groupBy(col("nearest.cluster").alias("cluster"))
        .agg(
            _centroid(),
            F.count("*").alias("size"),
            count_if(col("was") != col("nearest.cluster")).alias("moved"),
            F.max(struct("nearest.distance", "profile")).alias("outlier"),
            (F.min("profile") != F.max("profile")).alias("is_mixed"),
        )
        .collect()
    )
