"""Data quality checks for the message feed: coordinates, topic offsets, clock skew and delivery delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    pmod,
    shiftright,
    struct,
    unix_millis,
    when,
)

from waytally.functions.clock import period_end, period_start
from waytally.functions.geo import position_status
from waytally.operators.messages import with_coordinates
from waytally.operators.offsets import MONITOR_GROUP, is_unread, with_committed_offset
from waytally.operators.quantiles import exact_percentiles
from waytally.rules import BATCH_SECONDS, CLOCK_TOLERANCE_SECONDS, HOUR, LATE_SECONDS
from waytally.session import cut_lineage, work_folder
from waytally.sinks.layouts import COORDINATE_QUARANTINE
from waytally.sinks.parquet import ParquetTable
from waytally.sources.tables import read_table

WORD_BITS = 64
DELAY_BIN_MS = 8192


def coordinate_validation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse and validate each message's coordinates, and quarantine invalid rows with their raw values.

    `status` is the first match among 'missing', 'unreadable', 'out_of_range', 'no_fix' and 'ok'.
    """
    validated = with_coordinates(
        read_table(spark, data_dir, "sensor_messages")
    ).withColumn("status", position_status())
    rejected = (
        validated.filter(col("status") != "ok")
        .select(*COORDINATE_QUARANTINE.columns)
        .distinct()
    )
    ParquetTable(spark, work_folder(spark, work_dir), COORDINATE_QUARANTINE).replace(
        rejected
    )
    return validated.select("message_id", "lat", "lng", "status").distinct()


def topic_offset_audit(
    spark: SparkSession, data_dir: str, consumer_group: str = MONITOR_GROUP
) -> DataFrame:
    """Report lost records, redeliveries and consumer lag for each topic partition.

    Offsets are packed into 64-bit bitmaps, which avoids a sort, shuffles one row per 64 records and distributes a
    large partition across all tasks. A contiguous run starts at each offset whose predecessor is missing.
    """
    topic_offsets = read_table(spark, data_dir, "sensor_messages").select(
        "topic_partition", "topic_offset"
    )
    records = with_committed_offset(
        topic_offsets, read_table(spark, data_dir, "consumer_commits"), consumer_group
    )

    offset = col("topic_offset")
    is_record = col("step") == 0
    bit_position = pmod(offset, lit(WORD_BITS)) + col("step")
    word_index = shiftright(offset, 6) + shiftright(bit_position, 6)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_position % WORD_BITS).cast("int")
    )

    def build_bitmap(condition: Column) -> Column:
        return bit_or(when(condition, bit_mask).otherwise(0))

    bitmaps = (
        records.withColumn("step", explode(lit([0, 1])))
        .groupBy("topic_partition", "next_offset", word_index)
        .agg(
            build_bitmap(is_record).alias("present"),
            build_bitmap(~is_record).alias("successors"),
            build_bitmap(is_record & is_unread()).alias("unread"),
            count_if(is_record).alias("deliveries"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
        )
    )
    min_offset = F.min("first_offset")
    max_offset = F.max("last_offset")
    record_count = F.sum(bit_count("present"))
    run_count = F.sum(bit_count(col("present").bitwiseAND(bitwise_not("successors"))))
    return bitmaps.groupBy("topic_partition").agg(
        min_offset.alias("first_offset"),
        max_offset.alias("last_offset"),
        record_count.alias("records"),
        (F.sum("deliveries") - record_count).alias("redelivered"),
        (max_offset - min_offset - (record_count - 1)).alias("lost"),
        (run_count - 1).alias("gaps"),
        F.max("next_offset").alias("next_offset"),
        F.sum(bit_count("unread")).alias("backlog"),
    )


def topic_load_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hour's peak 5-second batch, for sizing the monitor. Duplicates are included because they add load.

    `peak_partition_deliveries` is the maximum per-batch count for a single topic partition, and thus one reader task.
    """
    hour_start = period_start("arrived_at", HOUR)
    batch_end = period_end("arrived_at", BATCH_SECONDS)
    return (
        read_table(spark, data_dir, "sensor_messages")
        .groupBy(
            hour_start.alias("hour_start"),
            batch_end.alias("batch_end"),
            "topic_partition",
        )
        .count()
        .groupBy("hour_start", "batch_end")
        .agg(F.sum("count").alias("in_batch"), F.max("count").alias("in_partition"))
        .groupBy("hour_start")
        .agg(
            F.sum("in_batch").alias("deliveries"),
            min_by("batch_end", struct(-col("in_batch"), "batch_end")).alias(
                "peak_batch_end"
            ),
            F.max("in_batch").alias("peak_batch_deliveries"),
            F.max("in_partition").alias("peak_partition_deliveries"),
        )
    )


def feed_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly redeliveries, invalid timestamps and delivery delays, to help tune the allowed lateness.

    The median and 99th percentile are exact and exclude event timestamps that are null or off by more than a day.
    """
    arrival_ms = unix_millis("arrived_at")
    tolerance_ms = CLOCK_TOLERANCE_SECONDS * 1000
    has_valid_timestamp = col("ts_ms").between(
        arrival_ms - tolerance_ms, arrival_ms + tolerance_ms
    )
    histogram = cut_lineage(
        read_table(spark, data_dir, "sensor_messages")
        .groupBy(
            "message_id",
            period_start("arrived_at", HOUR).alias("hour_start"),
            when(has_valid_timestamp, arrival_ms - col("ts_ms")).alias("delay"),
        )
        .agg(count("*").alias("deliveries"))
        .groupBy("hour_start", "delay")
        .agg(count("*").alias("count"), F.sum("deliveries").alias("deliveries"))
    )

    def count_messages_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    delay = col("delay")
    counts = histogram.groupBy("hour_start").agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("count").alias("messages"),
        count_messages_if(delay.isNull()).alias("bad_clock"),
        count_messages_if(delay < 0).alias("ahead"),
        count_messages_if(delay > LATE_SECONDS * 1000).alias("late"),
    )
    percentiles = {"delay_p50_ms": 50, "delay_p99_ms": 99}
    delays = exact_percentiles(
        histogram.filter(delay.isNotNull()),
        "hour_start",
        "delay",
        percentiles,
        DELAY_BIN_MS,
    )
    return counts.join(delays, "hour_start", "left")
