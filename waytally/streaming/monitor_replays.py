"""Replay stored frames and schemas through the monitor's entry point, writing the output to Parquet."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from waytally.config import MonitorConfig
from waytally.functions.clock import (
    floor_div,
    timestamp_literal,
    period_start,
    add_seconds,
)
from waytally.operators.rows import union_with_target
from waytally.rules import MINUTE, TRAFFIC_KEY
from waytally.service import run_monitor
from waytally.session import work_folder
from waytally.sinks.layouts import (
    POI_TRAFFIC,
    TOTAL_TRAFFIC,
    TOTAL_TRAFFIC_UPDATES,
    WINDOW_TRAFFIC,
)
from waytally.sinks.parquet import ParquetTable
from waytally.sources.files import FrameFolder
from waytally.sources.tables import read_table
from waytally.streaming.replay import Replay
from waytally.streaming.watched_point import get_stream_end_time


def traffic_monitor_app(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the full monitor over the stored frames with mid-stream restarts, and return every write by `target`."""
    replay = Replay(read_table(spark, data_dir, "sensor_frames"), work_dir)
    _run_monitor_per_slice(
        spark, replay, replace(_build_config(replay, data_dir), keep_expired=True)
    )
    writes = union_with_target(
        total_traffic=replay.table(TOTAL_TRAFFIC_UPDATES).read(),
        window_traffic=replay.table(WINDOW_TRAFFIC).read(),
        poi_traffic=replay.table(POI_TRAFFIC).read_with_expired(),
    )
    return writes.select(
        "target",
        "routeid",
        "vehicletype",
        "vehicleid",
        "totalcount",
        "distance",
        "timestamp",
    )


def traffic_monitor_live(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Feed frames to a running monitor and return the final snapshot of the three traffic tables.

    This is the long-running mode of `python -m waytally monitor` with its 5-second trigger, stopped once all stored
    frames have been delivered. Expired sightings are excluded.
    """
    frames = read_table(spark, data_dir, "sensor_frames")
    stop_event = threading.Event()
    replay = Replay(frames, work_dir)

    def feed_and_stop(queries: Sequence[StreamingQuery]) -> None:
        replay.feed(queries)
        stop_event.set()

    run_monitor(
        spark, _build_config(replay, data_dir), stop=stop_event, on_start=feed_and_stop
    )
    replay.clear()
    return union_with_target(
        total_traffic=replay.table(TOTAL_TRAFFIC).read(),
        window_traffic=replay.table(WINDOW_TRAFFIC).read(),
        poi_traffic=replay.table(POI_TRAFFIC).read(now=get_stream_end_time(frames)),
    )


def traffic_monitor_cold_recovery(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stop the monitor mid-window, restart it without its checkpoint, and return the totals and windows written.

    The second run receives the whole topic again. It skips frames before the committed offsets and restores the
    totals and the open window from the stored tables. Vehicle state is lost, so active vehicles are admitted again.
    """
    frames = read_table(spark, data_dir, "sensor_frames")
    arrival_micros = unix_micros("arrived_at")
    (midpoint,) = frames.select(
        floor_div(F.min(arrival_micros) + F.max(arrival_micros), 2)
    ).first()
    outage_time = add_seconds(
        period_start(timestamp_literal(midpoint), MINUTE), MINUTE // 2
    )

    tables_dir = f"{work_folder(spark, work_dir)}/tables"
    for run_name, input_frames in {
        "before": frames.filter(col("arrived_at") < outage_time),
        "after": frames,
    }.items():
        replay = Replay(input_frames, work_dir and f"{work_dir}/{run_name}")
        _run_monitor_per_slice(
            spark,
            replay,
            replace(_build_config(replay, data_dir), tables_dir=tables_dir),
        )
    writes = union_with_target(
        total_traffic=ParquetTable(spark, tables_dir, TOTAL_TRAFFIC_UPDATES).read(),
        window_traffic=ParquetTable(spark, tables_dir, WINDOW_TRAFFIC).read(),
    )
    return writes.select("target", *TRAFFIC_KEY, "timestamp", "totalcount")


def _build_config(replay: Replay, data_dir: str) -> MonitorConfig:
    return MonitorConfig(
        source=FrameFolder(replay.landing_dir),
        registry=f"{data_dir}/sensor_schemas.parquet",
        checkpoint_dir=replay.settings.checkpoint_dir,
        tables_dir=replay.tables_dir,
        state_partitions=replay.settings.partitions,
    )


def _run_monitor_per_slice(
    spark: SparkSession, replay: Replay, config: MonitorConfig
) -> None:
    for _ in replay.deliveries():
        run_monitor(spark, config, until_caught_up=True)
    replay.clear()
