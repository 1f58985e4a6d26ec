"""A downstream query that consumes admissions on its own trigger and keeps no per-vehicle state."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from waytally.rules import TRAFFIC_KEY
from waytally.sinks.layouts import TableSpec, Sink
from waytally.sources.tables import read_messages
from waytally.streaming.admissions import ADMITTED_VEHICLES, start_admissions
from waytally.streaming.handover import StagingBuffer
from waytally.streaming.replay import Replay
from waytally.streaming.runtime import StreamSettings, start_query, make_batch_writer

HOURLY_TRAFFIC = TableSpec(
    "route_hourly_traffic",
    "routeid string, hour_start timestamp, totalcount long, readmitted long",
    key=("routeid", "hour_start"),
)


def start_hourly_traffic(
    admissions: DataFrame, settings: StreamSettings, table: Sink
) -> StreamingQuery:
    """Incrementally upsert hourly admission counts per route into `table`. The watermark evicts completed hours."""
    counts = (
        admissions.withWatermark("arrived_at", "0 seconds")
        .groupBy("routeid", window("arrived_at", "1 hour"))
        .agg(count("*").alias("totalcount"), count_if("readmitted").alias("readmitted"))
        .withColumn("hour_start", col("window.start"))
    )
    return start_query(counts, "hourly_traffic", settings, make_batch_writer(table))


def route_hourly_traffic_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the stored admissions and maintain hourly counts of total and readmitted vehicles per route."""
    replay = Replay(read_messages(spark, data_dir, *TRAFFIC_KEY), work_dir)
    admitted = replay.table(replace(ADMITTED_VEHICLES, followed=False))
    hourly = replay.table(HOURLY_TRAFFIC)

    def start_queries(
        messages: DataFrame, settings: StreamSettings
    ) -> list[StreamingQuery]:
        buffer = StagingBuffer(spark, settings, ADMITTED_VEHICLES)
        upstream = start_admissions(messages, settings, admitted, buffer)
        return buffer.connect(
            upstream,
            lambda df, query_settings: start_hourly_traffic(df, query_settings, hourly),
        )

    replay.run(start_queries)
    return hourly.read()
