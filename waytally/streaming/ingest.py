"""Decode the binary topic into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from waytally.sinks.layouts import FRAME_QUARANTINE, TableSpec, Sink
from waytally.sources.frames import decode_frames
from waytally.sources.registry import Schemas, table_registry
from waytally.sources.tables import SCHEMAS, SENSOR_COLUMNS, read_table
from waytally.streaming.redelivery import start_deduplicated_query
from waytally.streaming.replay import Replay
from waytally.streaming.runtime import StreamSettings, make_batch_writer

DECODED_MESSAGES = TableSpec(
    "sensor_messages", SCHEMAS["sensor_messages"], followed=True
)


def start_frame_ingest(
    frames: DataFrame,
    settings: StreamSettings,
    table: Sink,
    quarantine: Sink,
    registry: Schemas,
) -> StreamingQuery:
    """Append deduplicated frames to `table` if they decode, or to `quarantine` with raw bytes and failure reason."""
    is_decoded = col("status") == "ok"
    writers = [
        make_batch_writer(table, is_decoded),
        make_batch_writer(quarantine, ~is_decoded),
    ]
    return start_deduplicated_query(
        decode_frames(frames, registry), "frame_ingest", settings, writers
    )


def sensor_frames_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decode the binary topic using its registered schemas, and quarantine frames that fail to decode.

    Returns the union of both tables: every message's `status`, plus its sensor fields when the status is 'ok'.
    """
    registry = table_registry(read_table(spark, data_dir, "sensor_schemas"))
    replay = Replay(
        read_table(spark, data_dir, "sensor_frames").drop("message_key"), work_dir
    )
    table = replay.table(DECODED_MESSAGES)
    quarantine = replay.table(FRAME_QUARANTINE)
    replay.run(
        lambda frames, settings: start_frame_ingest(
            frames, settings, table, quarantine, registry
        )
    )
    decoded = table.read().select(
        "message_id", lit("ok").alias("status"), *SENSOR_COLUMNS
    )
    return decoded.unionByName(
        quarantine.read().select("message_id", "status"), allowMissingColumns=True
    )
