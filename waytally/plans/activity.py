"""Vehicle activity metrics: the batches and sessions underlying the traffic counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    unix_micros,
    when,
)

from waytally.functions.clock import (
    MICROS_PER_SECOND,
    floor_div,
    follows_within,
    period_end,
    period_number,
)
from waytally.operators.admission import admit
from waytally.operators.messages import filter_countable, filter_identified
from waytally.operators.sessions import session_routes
from waytally.rules import BATCH_SECONDS, HOUR, IDLE_SECONDS, MINUTE, TRAFFIC_KEY
from waytally.sources.tables import read_messages


def first_message_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's first message per 5-second batch; `seen` is true if it reported in the preceding hour.

    The window runs after aggregation, so even a high-volume vehicle contributes only one row per batch.
    """
    batches = (
        filter_identified(read_messages(spark, data_dir, *TRAFFIC_KEY))
        .distinct()
        .groupBy(
            "vehicleid", period_end("arrived_at", BATCH_SECONDS).alias("batch_end")
        )
        .agg(
            F.min(struct("arrived_at", "message_id", *TRAFFIC_KEY)).alias("first"),
            F.max("arrived_at").alias("last"),
            count("*").alias("messages"),
        )
    )
    previous_arrival = lag("last").over(
        Window.partitionBy("vehicleid").orderBy("batch_end")
    )
    seen = follows_within(previous_arrival, "first.arrived_at", IDLE_SECONDS).alias(
        "seen"
    )
    return batches.select(
        "vehicleid",
        "batch_end",
        "first.message_id",
        "first.routeid",
        "first.vehicletype",
        "messages",
        seen,
    )


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, distinct vehicles and admissions per route and vehicle type in every 5-second batch."""
    messages = filter_countable(read_messages(spark, data_dir, *TRAFFIC_KEY))
    batch_end = period_end("arrived_at", BATCH_SECONDS).alias("batch_end")
    vehicle_counts = (
        messages.distinct()
        .groupBy(*TRAFFIC_KEY, batch_end, "vehicleid")
        .agg(count("*").alias("sent"))
    )
    admissions = admit(messages).select(
        *TRAFFIC_KEY, batch_end, col("message_id").alias("admission")
    )
    return (
        vehicle_counts.unionByName(admissions, allowMissingColumns=True)
        .groupBy(*TRAFFIC_KEY, "batch_end")
        .agg(
            F.sum("sent").alias("messages"),
            count("sent").alias("vehicles"),
            count("admission").alias("admitted"),
        )
    )


def vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each vehicle's sessions. A session ends only after more than an hour of inactivity."""
    messages = (
        filter_countable(read_messages(spark, data_dir, *TRAFFIC_KEY))
        .drop("vehicletype")
        .distinct()
    )
    return (
        session_routes(messages)
        .groupBy("vehicleid", col("start.arrived_at").alias("started_at"))
        .agg(
            F.max("last.arrived_at").alias("ended_at"),
            F.sum("messages").alias("messages"),
            min_by("routeid", "first").alias("first_routeid"),
            max_by("routeid", "last").alias("last_routeid"),
            count("*").alias("routes"),
        )
    )


def route_switch_undercount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the undercount per route caused by attributing each session only to its starting route."""
    is_starting_route = col("first") == col("start")
    return (
        session_routes(filter_countable(read_messages(spark, data_dir, *TRAFFIC_KEY)))
        .groupBy("routeid")
        .agg(
            count_if(is_starting_route).alias("counted"),
            count_if(~is_starting_route).alias("missed"),
        )
        .withColumn("missed_share", col("missed") / (col("counted") + col("missed")))
    )


def idle_timeout_profile(
    spark: SparkSession,
    data_dir: str,
    idle_minutes: Sequence[int] = (5, 10, 15, 30, 45, 60, 90, 120, 240, 480),
) -> DataFrame:
    """Count admissions and readmissions of known vehicles for each candidate idle timeout, to help tune it.

    Messages are bucketed into periods as long as the shortest timeout. Only a vehicle's first message per period can
    be admitted under any timeout, so all timeouts are evaluated in a single pass over those messages.
    """
    previous_arrival = lag("last").over(
        Window.partitionBy("vehicleid").orderBy("period")
    )
    periods = (
        filter_countable(read_messages(spark, data_dir, *TRAFFIC_KEY))
        .groupBy(
            "vehicleid",
            period_number("arrived_at", min(idle_minutes) * MINUTE).alias("period"),
        )
        .agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
        .withColumn("before", previous_arrival)
    )

    def count_admissions(minutes: int) -> Column:
        is_admitted = ~follows_within("before", "first", minutes * MINUTE)
        return struct(
            lit(minutes).alias("idle_minutes"),
            count_if(is_admitted).alias("admissions"),
            count_if(is_admitted & isnotnull("before")).alias("readmissions"),
        )

    return periods.agg(
        array(*map(count_admissions, idle_minutes)).alias("outcomes")
    ).select(inline("outcomes"))


def active_vehicles_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct vehicles over a trailing one-hour window at every minute boundary.

    Within each clock hour, a vehicle is active until its last message from the previous hour leaves the window, and
    again from its first message in the current hour. Vehicles with the same two boundary minutes are pre-aggregated
    before each hour is exploded into minutes.
    """
    offset_us = pmod(unix_micros("arrived_at"), lit(HOUR * MICROS_PER_SECOND))
    minute_us = MINUTE * MICROS_PER_SECOND
    active_intervals = (
        filter_identified(read_messages(spark, data_dir))
        .withColumn("hours_on", explode(lit([0, 1])))
        .groupBy(
            "vehicleid",
            (period_number("arrived_at", HOUR) + col("hours_on")).alias("hour"),
        )
        .agg(
            F.min(
                when(
                    col("hours_on") == 0,
                    floor_div(offset_us + (minute_us - 1), minute_us),
                )
            ).alias("active_from"),
            F.max(when(col("hours_on") == 1, floor_div(offset_us, minute_us))).alias(
                "active_until"
            ),
        )
    )
    return (
        active_intervals.groupBy("hour", "active_from", "active_until")
        .count()
        .withColumn("minute", explode(sequence(lit(0), lit(59))))
        .filter(
            (col("minute") >= col("active_from"))
            | (col("minute") <= col("active_until"))
        )
        .groupBy(
            timestamp_seconds(col("hour") * HOUR + col("minute") * MINUTE).alias(
                "at_time"
            )
        )
        .agg(F.sum("count").alias("vehicles"))
    )
