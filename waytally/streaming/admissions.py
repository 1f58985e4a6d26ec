"""Stateful streams that track vehicles and readings seen in the past hour: admissions, deduplication and timeouts."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    isnotnull,
    lit,
    session_window,
    sha2,
    struct,
    timestamp_millis,
    to_json,
    unhex,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from waytally.functions.clock import add_seconds
from waytally.operators.admission import admit, first_after_idle_gap
from waytally.operators.messages import filter_countable, filter_identified
from waytally.rules import IDLE_SECONDS, TRAFFIC_KEY
from waytally.session import cached
from waytally.sinks.layouts import TableSpec, Sink
from waytally.sources.tables import SCHEMAS, SENSOR_FIELDS, read_messages, read_table
from waytally.streaming.replay import Replay
from waytally.streaming.runtime import MicroBatch, StreamSettings, start_query

ADMITTED_VEHICLES = TableSpec(
    "admitted_vehicles",
    "message_id long, vehicleid string, routeid string, vehicletype string, arrived_at timestamp, readmitted boolean",
    followed=True,
)
DISTINCT_READINGS = TableSpec(
    "distinct_readings", SCHEMAS["sensor_messages"], followed=True
)
VEHICLE_TIMEOUTS = TableSpec(
    "vehicle_timeouts",
    "last_message_id long, vehicleid string, routeid string, expired_at timestamp",
)

# Keys are nearly all distinct, so partial aggregation doesn't reduce the shuffle, and a task needs 1 KB per reading.
READINGS_PER_TASK = 300_000


def start_admissions(
    messages: DataFrame,
    settings: StreamSettings,
    *sinks: Sink,
    idle_seconds: int = IDLE_SECONDS,
) -> StreamingQuery:
    """Append each admission to the `sinks` in the micro-batch in which its message arrives.

    Admission state is evicted for idle vehicles, so `readmitted` uses a second aggregate that keeps each vehicle's
    first arrival time indefinitely. That time is emitted in every micro-batch in which the vehicle appears.
    """
    first_seen_df = (
        filter_countable(messages)
        .groupBy("vehicleid")
        .agg(F.min("arrived_at").alias("arrived_at"))
    )
    updates_df = admit(messages, idle_seconds=idle_seconds).unionByName(
        first_seen_df, allowMissingColumns=True
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        is_readmitted = col("arrived_at") > F.min("arrived_at").over(
            Window.partitionBy("vehicleid")
        )
        admissions_df = batch_df.withColumn("readmitted", is_readmitted).filter(
            isnotnull("message_id")
        )
        with cached(admissions_df) if len(sinks) > 1 else nullcontext():
            for sink in sinks:
                sink.write(admissions_df, batch.token)

    return start_query(updates_df, "admissions", settings, write_batch)


def admitted_vehicles_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Admit each vehicle once per session, writing to a table that other jobs can stream.

    A vehicle is admitted on its first message and on any that arrives over an hour after its previous one.
    """
    replay = Replay(read_messages(spark, data_dir, *TRAFFIC_KEY), work_dir)
    table = replay.table(ADMITTED_VEHICLES)
    replay.run(lambda messages, settings: start_admissions(messages, settings, table))
    return table.read()


def start_reading_deduplication(
    messages: DataFrame,
    settings: StreamSettings,
    sink: Sink,
    idle_seconds: int = IDLE_SECONDS,
) -> StreamingQuery:
    """Append each message to `sink` unless one with the same sensor fields arrived in the previous `idle_seconds`.

    State is keyed by the SHA-256 of the sensor fields; the field values come from the micro-batch itself.
    """
    messages = filter_identified(messages)
    # Adding zero normalizes -0.0 to 0.0, so that both hash the same.
    fields = [
        col(field.column) + 0.0 if field.kind == "double" else col(field.column)
        for field in SENSOR_FIELDS
    ]
    digest = unhex(sha2(to_json(struct(*fields)), 256))
    digests_df = messages.select("message_id", "arrived_at", digest.alias("sha"))
    deduplicated_df = first_after_idle_gap(
        digests_df, ["sha"], idle_seconds=idle_seconds
    )
    contents_df = messages.select(
        "message_id", struct("*").alias("content"), lit(False).alias("passes")
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        content = first("content", ignorenulls=True).alias("content")
        flagged_df = batch_df.groupBy("message_id").agg(
            content, F.max("passes").alias("passes")
        )
        sink.write(flagged_df.filter("passes").select("content.*"), batch.token)

    keep_flags_df = deduplicated_df.select("message_id", lit(None), lit(True))
    return start_query(
        contents_df.union(keep_flags_df), "resends", settings, write_batch
    )


def resend_dedup_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate redelivered and resent messages, keeping every distinct reading.

    Messages are duplicates if all eight sensor fields match, with null equal to null and NaN equal to NaN. A
    reading's state expires an hour after its last occurrence.
    """
    replay = Replay(
        read_table(spark, data_dir, "sensor_messages"), work_dir, READINGS_PER_TASK
    )
    table = replay.table(DISTINCT_READINGS)
    replay.run(
        lambda messages, settings: start_reading_deduplication(
            messages, settings, table
        )
    )
    return table.read().select("message_id", "vehicleid", "ts_ms", "arrived_at")


def start_timeouts(
    messages: DataFrame,
    settings: StreamSettings,
    sink: Sink,
    idle_seconds: int = IDLE_SECONDS,
) -> StreamingQuery:
    """Append a vehicle's last message to `sink` once stream time is more than `idle_seconds` past it.

    A timeout is a session window closed by the watermark. Messages without a vehicle id also advance the watermark,
    so they are filtered out only at write time.
    """
    # Watermarks have millisecond precision and close a session on reaching its end, but arrivals are in microseconds
    # and must be strictly past the end. Scaling time by 1000 with a one-millisecond watermark delay achieves this.
    sessions_df = (
        messages.withColumn("clock", timestamp_millis(unix_micros("arrived_at")))
        .withWatermark("clock", "1 millisecond")
        .groupBy("vehicleid", session_window("clock", f"{idle_seconds * 1000} seconds"))
        .agg(F.max(struct("arrived_at", "message_id", "routeid")).alias("last"))
    )
    timeouts_df = sessions_df.select(
        col("last.message_id").alias("last_message_id"),
        "vehicleid",
        "last.routeid",
        add_seconds("last.arrived_at", idle_seconds).alias("expired_at"),
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        sink.write(filter_identified(batch_df), batch.token)

    return start_query(
        timeouts_df, "timeouts", settings, write_batch, output_mode="append"
    )


def vehicle_timeout_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report each vehicle that has been inactive for over an hour, without waiting for its next message."""
    replay = Replay(read_messages(spark, data_dir, "routeid"), work_dir)
    table = replay.table(VEHICLE_TIMEOUTS)
    replay.run(lambda messages, settings: start_timeouts(messages, settings, table))
    return table.read()
