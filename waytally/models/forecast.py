"""Forecast each route's hourly traffic a day ahead.

A forecast is the route's mean daily traffic times its share for the hour. Most routes have too little traffic to
estimate 24 shares independently, so the shares use hierarchical shrinkage: a route's hourly profile is shrunk towards
its time zone's, and a zone's towards the network's in local solar time. Shrinkage decreases as traffic grows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    mode,
    pmod,
    rint,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from waytally.functions.clock import utc_date, utc_hour
from waytally.functions.geo import has_fix
from waytally.models.features import last_day_start
from waytally.operators.admission import first_after_idle_gap
from waytally.operators.messages import filter_countable, with_coordinates
from waytally.operators.rows import global_aggregate
from waytally.rules import HOUR, TRAFFIC_KEY
from waytally.session import cut_lineage
from waytally.sources.tables import read_messages

HOURS = 24

# Weight of the prior profile for a route or zone, as a pseudo-count of admissions.
PRIOR_ADMISSIONS = 200


def route_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each route's hourly profile and forecast its admissions for every hour of the feed's last day."""
    messages = read_messages(spark, data_dir, *TRAFFIC_KEY, "latitude", "longitude")
    cutoff = last_day_start(messages)
    admissions = cut_lineage(
        with_coordinates(
            first_after_idle_gap(
                filter_countable(messages).drop("vehicletype"), ["vehicleid"]
            )
        ).select(
            "routeid",
            utc_date("arrived_at").alias("day"),
            utc_hour("arrived_at").alias("hour"),
            (col("arrived_at") < cutoff).alias("is_training"),
            when(
                has_fix(), pmod(rint(col("lng") * HOURS / 360).cast("int"), lit(HOURS))
            ).alias("zone"),
        )
    )
    hourly_counts = cut_lineage(_route_hourly_counts(admissions))

    zone_share = get(
        lit(_zone_hourly_shares(hourly_counts).ravel()),
        col("zone") * HOURS + col("hour"),
    )
    route_share = (col("trained") + PRIOR_ADMISSIONS * zone_share) / (
        col("route_total") + PRIOR_ADMISSIONS
    )
    training_days = global_aggregate(
        admissions.filter("is_training"), count_distinct("day")
    )
    return hourly_counts.select(
        "routeid",
        timestamp_seconds(unix_seconds(cutoff) + col("hour") * HOUR).alias(
            "hour_start"
        ),
        "actual",
        (col("route_total") / training_days * route_share).alias("forecast"),
    )


def _route_hourly_counts(admissions: DataFrame) -> DataFrame:
    """Return 24 hourly rows per route seen in training, with its zone and training and last-day admission counts."""
    route_hours = (
        admissions.filter("is_training")
        .groupBy("routeid")
        .agg(
            coalesce(mode("zone", deterministic=True), lit(0)).alias("zone"),
            F.count("*").alias("route_total"),
        )
        .withColumn("hour", explode(sequence(lit(0), lit(HOURS - 1))))
    )
    counts = admissions.groupBy("routeid", "hour").agg(
        count_if("is_training").alias("trained"),
        count_if(~col("is_training")).alias("actual"),
    )
    return route_hours.join(counts, ["routeid", "hour"], "left").fillna(
        0, ["trained", "actual"]
    )


def _zone_hourly_shares(hourly_counts: DataFrame) -> np.ndarray:
    """Return smoothed traffic shares indexed by [zone, UTC hour]. Collects at most 24 x 24 sums to the driver."""
    counts = np.zeros((HOURS, HOURS))
    for zone, hour, count in (
        hourly_counts.groupBy("zone", "hour").sum("trained").collect()
    ):
        counts[zone, hour] = count
    local_hour_counts = 1 + sum(np.roll(counts[zone], zone) for zone in range(HOURS))
    network_prior = np.array(
        [
            np.roll(local_hour_counts / local_hour_counts.sum(), -zone)
            for zone in range(HOURS)
        ]
    )
    return (counts + PRIOR_ADMISSIONS * network_prior) / (
        counts.sum(axis=1, keepdims=True) + PRIOR_ADMISSIONS
    )
