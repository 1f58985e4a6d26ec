"""Route reports: traffic volume, peak periods and congestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    lit,
    min_by,
    struct,
    unix_seconds,
)

from waytally.functions.clock import period_start, utc_date
from waytally.functions.readings import is_moving
from waytally.operators.admission import admit
from waytally.operators.messages import filter_identified, filter_valid_clock
from waytally.operators.quantiles import exact_percentiles
from waytally.operators.rows import top_per_group
from waytally.rules import HOUR, MINUTE, TRAFFIC_KEY
from waytally.session import cut_lineage
from waytally.sources.tables import read_messages

FREE_FLOW_PERCENT = 85
SPEED_BIN_KMH = 1 / 64


def _read_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return admit(read_messages(spark, data_dir, *TRAFFIC_KEY))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions and distinct vehicles over a cube of day, route and vehicle type. Nulls mark subtotals."""
    return (
        _read_admissions(spark, data_dir)
        .withColumn("traffic_date", utc_date("arrived_at"))
        .cube("traffic_date", *TRAFFIC_KEY)
        .agg(
            count("*").alias("totalcount"),
            count_distinct("vehicleid").alias("vehicles"),
        )
    )


def busiest_routes_hourly(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Rank each hour's `top_n` routes by admissions, with their share of the total and most common vehicle type."""
    counts_by_type = (
        _read_admissions(spark, data_dir)
        .groupBy(period_start("arrived_at", HOUR).alias("hour_start"), *TRAFFIC_KEY)
        .count()
    )
    # Rank the hourly total alongside its routes, where it sorts first, so admissions are computed only once.
    totals = counts_by_type.groupingSets(
        [["hour_start", "routeid"], ["hour_start"]], "hour_start", "routeid"
    ).agg(
        F.sum("count").alias("totalcount"),
        min_by("vehicletype", struct(-col("count"), "vehicletype")).alias(
            "top_vehicletype"
        ),
    )
    share = col("totalcount") / F.max("totalcount").over(
        Window.partitionBy("hour_start")
    )
    return (
        top_per_group(
            totals, ["hour_start"], [desc("totalcount"), "routeid"], 1 + top_n
        )
        .withColumns({"share": share, "rank": col("rank") - 1})
        .filter(col("rank") > 0)
        .select(
            "hour_start", "rank", "routeid", "totalcount", "share", "top_vehicletype"
        )
    )


def route_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each route's daily peak 60-minute window. Windows start at a minute with traffic and may span midnight."""
    next_hour_window = (
        Window.partitionBy("routeid")
        .orderBy(unix_seconds("minute"))
        .rangeBetween(0, HOUR - 1)
    )
    return (
        _read_admissions(spark, data_dir)
        .groupBy("routeid", period_start("arrived_at", MINUTE).alias("minute"))
        .count()
        .withColumn("in_span", F.sum("count").over(next_hour_window))
        .groupBy("routeid", utc_date("minute").alias("traffic_date"))
        .agg(
            min_by("minute", struct(-col("in_span"), "minute")).alias("peak_start"),
            F.max("in_span").alias("peak_count"),
            F.sum("count").alias("day_count"),
        )
    )


def route_traffic_surges(
    spark: SparkSession,
    data_dir: str,
    slot_seconds: int = 15 * MINUTE,
    baseline_slots: int = 8,
    factor: float = 3.0,
    min_count: int = 5,
) -> DataFrame:
    """Return time slots where a route has at least `min_count` admissions and over `factor` times its trailing mean."""
    baseline_window = (
        Window.partitionBy("routeid")
        .orderBy(unix_seconds("slot_start"))
        .rangeBetween(-baseline_slots * slot_seconds, -1)
    )
    return (
        _read_admissions(spark, data_dir)
        .groupBy(
            "routeid", period_start("arrived_at", slot_seconds).alias("slot_start")
        )
        .agg(count("*").alias("totalcount"))
        .withColumn(
            "baseline",
            coalesce(F.sum("totalcount").over(baseline_window), lit(0))
            / baseline_slots,
        )
        .filter(
            (col("totalcount") >= min_count)
            & (col("totalcount") > factor * col("baseline"))
        )
    )


def route_congestion_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's hourly speed with its free-flow speed, the exact 85th percentile of all its readings.

    Hourly speed weights vehicles equally, regardless of reporting frequency. Stationary readings are excluded.
    """
    messages = filter_valid_clock(
        filter_identified(read_messages(spark, data_dir, "routeid", "ts_ms", "speed"))
    )
    readings = (
        messages.filter(isnotnull("routeid") & is_moving())
        .select(
            "message_id",
            "routeid",
            period_start("event_time", HOUR).alias("hour_start"),
            "vehicleid",
            "speed",
        )
        .distinct()
    )
    speed_keys = ("routeid", "speed")
    vehicle_keys = ("routeid", "hour_start", "vehicleid")
    aggregates = cut_lineage(
        readings.groupingSets([speed_keys, vehicle_keys], *vehicle_keys, "speed").agg(
            count("*").alias("count"), avg("speed").alias("own_speed")
        )
    )
    speed_counts = aggregates.filter(isnotnull("speed")).select(*speed_keys, "count")
    free_flow = exact_percentiles(
        speed_counts,
        "routeid",
        "speed",
        {"free_speed": FREE_FLOW_PERCENT},
        SPEED_BIN_KMH,
    )
    return (
        filter_identified(aggregates)
        .groupBy("routeid", "hour_start")
        .agg(count("*").alias("vehicles"), avg("own_speed").alias("mean_speed"))
        .join(free_flow, "routeid")
        .withColumn("speed_ratio", col("mean_speed") / col("free_speed"))
    )
