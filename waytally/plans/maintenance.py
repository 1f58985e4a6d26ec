"""Traffic table maintenance: compaction, TTL expiry, reconciliation, and volumes derived from running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, last, lit, when

from waytally.functions.clock import (
    follows_within,
    period_end,
    period_start,
    add_seconds,
)
from waytally.operators.admission import admit
from waytally.operators.counts import running_totals, window_counts
from waytally.operators.messages import filter_countable
from waytally.operators.rows import latest_per_key, global_aggregate
from waytally.operators.sequence import with_previous
from waytally.operators.write_logs import standing_writes, stored_totals, stored_windows
from waytally.rules import (
    BATCH_SECONDS,
    IDLE_SECONDS,
    LIFETIME_SECONDS,
    TRAFFIC_KEY,
    WINDOW_SECONDS,
)
from waytally.session import cut_lineage, work_folder
from waytally.sinks.layouts import TOTAL_TRAFFIC, TableSpec
from waytally.sinks.parquet import ParquetTable
from waytally.sources.tables import read_table

LIVE_SIGHTINGS = TableSpec(
    "live_sightings",
    "vehicleid string, distance double, vehicletype string, timestamp timestamp, lat double, lng double",
)


def total_traffic_compaction(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact the `total_traffic` write log into a current snapshot, and count the `superseded` writes per key."""
    table = ParquetTable(
        spark,
        work_folder(spark, work_dir),
        TOTAL_TRAFFIC.with_column("superseded long"),
    )
    latest_totals = stored_totals(
        read_table(spark, data_dir, "total_traffic_log").distinct()
    )
    table.replace(latest_totals.withColumn("superseded", col("writes") - 1))
    return table.read()


def poi_traffic_expiry(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    ttl_seconds: int = LIFETIME_SECONDS,
) -> DataFrame:
    """Apply upserts and TTL expiry to the `poi_traffic` log as of its latest write, and store the live rows.

    Returns each vehicle's latest write, whether it is still `live`, and how many of its writes were `purged`.
    """
    log = read_table(spark, data_dir, "poi_traffic_log")
    latest_writes = cut_lineage(
        standing_writes(log.distinct(), ["vehicleid"])
        .withColumnRenamed("written_at", "timestamp")
        .withColumn(
            "live",
            add_seconds("timestamp", ttl_seconds)
            > global_aggregate(log, F.max("written_at")),
        )
        .select(
            *LIVE_SIGHTINGS.columns,
            "live",
            (col("writes") - col("live").cast("long")).alias("purged"),
        )
    )
    ParquetTable(spark, work_folder(spark, work_dir), LIVE_SIGHTINGS).replace(
        latest_writes.filter("live")
    )
    return latest_writes


def window_traffic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored per-minute counts against the messages, to find windows lost or miscounted in a crash.

    Covers the overlapping time range, from the first recomputed window to the last stored one. `status` is
    'missing' (recomputed only), 'extra' (stored only), 'equal' or 'different'.
    """
    messages = filter_countable(read_table(spark, data_dir, "sensor_messages"))
    log = read_table(spark, data_dir, "window_traffic_log")
    range_start = global_aggregate(
        messages, period_end(F.min("arrived_at"), WINDOW_SECONDS)
    )
    range_end = global_aggregate(log, period_start(F.max("written_at"), WINDOW_SECONDS))

    # Admission depends only on earlier messages, so later ones can be filtered out before the shuffle.
    recomputed = window_counts(admit(messages.filter(col("arrived_at") < range_end)))
    stored = stored_windows(log.filter(col("written_at") >= range_start))
    keys = [*TRAFFIC_KEY, "timestamp"]
    status = (
        when(isnull("stored_count"), "missing")
        .when(isnull("recomputed_count"), "extra")
        .when(col("stored_count") == col("recomputed_count"), "equal")
        .otherwise("different")
    )
    return (
        stored.select(*keys, col("totalcount").alias("stored_count"))
        .join(
            recomputed.select(*keys, col("totalcount").alias("recomputed_count")),
            keys,
            "full",
        )
        .withColumn("status", status)
    )


def total_traffic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a run's stored running totals against the messages, to find incorrect updates and where drift began.

    `status` is 'pending' after the run's last write. Otherwise it is 'missing' (recomputed only), 'extra' (stored
    only), 'equal', 'inherited' (same drift as in the previous comparison) or 'different'.
    """
    log = read_table(spark, data_dir, "total_traffic_run_log")
    keys = [*TRAFFIC_KEY, "timestamp"]
    log = log.withColumn("timestamp", period_start("written_at", BATCH_SECONDS))
    stored = standing_writes(log, keys).select(
        *keys, col("totalcount").alias("stored_count")
    )
    recomputed = running_totals(admit(read_table(spark, data_dir, "sensor_messages")))
    joined = stored.join(
        recomputed.select(*keys, col("totalcount").alias("recomputed_count")),
        keys,
        "full",
    )

    # Each route and vehicle type has at most one row per batch, so hot keys do not skew this window.
    preceding = (
        Window.partitionBy(*TRAFFIC_KEY)
        .orderBy("timestamp")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    drift = col("stored_count").cast("decimal(20)") - col("recomputed_count")
    joined = joined.withColumns(
        {"drift": drift, "last_drift": last(drift, ignorenulls=True).over(preceding)}
    )
    status = (
        when(
            coalesce(
                col("timestamp") > global_aggregate(log, F.max("timestamp")), lit(True)
            ),
            "pending",
        )
        .when(isnull("stored_count"), "missing")
        .when(isnull("recomputed_count"), "extra")
        .when(col("drift") == 0, "equal")
        .when(col("drift") == col("last_drift"), "inherited")
        .otherwise("different")
    )
    return joined.select(
        *keys, "stored_count", "recomputed_count", status.alias("status")
    )


def daily_volume_from_stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive daily volumes from stored running totals, which carry over midnight and reset on inactivity or a crash.

    A write contributes its delta if it is within the one-hour idle timeout of the previous write and has a higher
    total. Any other write starts a new run and contributes its full total.
    """
    log = read_table(spark, data_dir, "total_traffic_log")
    writes = cut_lineage(
        latest_per_key(log, [*TRAFFIC_KEY, "written_at"], ["write_id"]).drop("write_id")
    )
    total = col("totalcount")
    previous_total = col("previous.totalcount")
    is_same_run = follows_within("previous.written_at", "written_at", IDLE_SECONDS) & (
        total > previous_total
    )
    return (
        with_previous(writes, TRAFFIC_KEY, ["written_at"], ["totalcount"])
        .groupBy(*TRAFFIC_KEY, "recorddate")
        .agg(
            F.sum(when(is_same_run, total - previous_total).otherwise(total)).alias(
                "volume"
            ),
            count_if(~is_same_run).alias("runs_started"),
        )
    )
