"""Streaming running totals and windowed counts of admitted vehicles per route and vehicle type.

Messages are assigned to batch intervals and windows by arrival time, independent of Spark's micro-batches. An
interval or window that spans two micro-batches is written by both, and the second upsert holds the complete count.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from waytally.functions.clock import follows_within, add_seconds
from waytally.operators.admission import admit
from waytally.operators.counts import OPENING_TOTALS, running_totals, window_counts
from waytally.operators.rows import latest_per_key, latest_time, global_aggregate
from waytally.rules import BATCH_SECONDS, IDLE_SECONDS, TRAFFIC_KEY, WINDOW_SECONDS
from waytally.session import cached, run_concurrently
from waytally.sinks.layouts import (
    TOTAL_TRAFFIC,
    TOTAL_TRAFFIC_UPDATES,
    WINDOW_TRAFFIC,
    TableSpec,
    Sink,
)
from waytally.sources.tables import read_messages, read_table
from waytally.streaming.carry import BatchState
from waytally.streaming.replay import Replay
from waytally.streaming.runtime import (
    BatchHandler,
    MicroBatch,
    StreamSettings,
    start_query,
)

SLIDING_TRAFFIC = TableSpec(
    "sliding_traffic",
    "routeid string, vehicletype string, window_start timestamp, window_end timestamp, totalcount long",
    key=(*TRAFFIC_KEY, "window_start"),
)
_LIVE_TOTALS = TableSpec("live_totals", OPENING_TOTALS)
_OPEN_WINDOWS_SCHEMA = (
    "routeid string, vehicletype string, timestamp timestamp, totalcount long"
)


class TotalCounter:
    """Adds each micro-batch of admissions to the running totals and upserts the changed totals into `tables`."""

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        tables: Sequence[Sink],
        batch_seconds: int = BATCH_SECONDS,
        idle_seconds: int = IDLE_SECONDS,
    ) -> None:
        self._tables = tables
        self._batch_seconds = batch_seconds
        self._idle_seconds = idle_seconds
        self._live = BatchState(spark, settings, _LIVE_TOTALS)

    def open_with(self, totals: DataFrame) -> None:
        """Seed the state with one previous `totalcount` and `timestamp` per key. Call before the first batch."""
        self._live.seed(totals.withColumn("carried", col("totalcount")))

    def __call__(self, admissions: DataFrame, batch: MicroBatch) -> None:
        previous_totals = self._live.load(batch)
        totals = running_totals(
            admissions,
            "arrived_at",
            previous_totals,
            self._batch_seconds,
            self._idle_seconds,
        )
        with cached(totals):
            is_active = col("newest") & follows_within(
                "timestamp", latest_time(totals, "timestamp"), self._idle_seconds
            )
            run_concurrently(
                totals.sparkSession,
                partial(self._live.save, totals.filter(is_active), batch),
                *(
                    partial(table.write, totals.filter("changed"), batch.token)
                    for table in self._tables
                ),
            )


class WindowCounter:
    """Adds each micro-batch of admissions to the window counts and upserts the changed windows into `table`."""

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        table: Sink,
        window_seconds: int = WINDOW_SECONDS,
        slide_seconds: int | None = None,
    ) -> None:
        self._table = table
        self._length = window_seconds
        self._slide = slide_seconds or window_seconds
        self._open = BatchState(
            spark,
            settings,
            TableSpec(
                f"open_windows_{self._length}_{self._slide}", _OPEN_WINDOWS_SCHEMA
            ),
        )

    def open_with(self, windows: DataFrame) -> None:
        """Seed the state with the previous `totalcount` of each open window. Call before the first batch."""
        self._open.seed(windows)

    def __call__(self, admissions: DataFrame, batch: MicroBatch) -> None:
        counts = window_counts(
            admissions, "arrived_at", self._open.load(batch), self._length, self._slide
        ).withColumns(
            {
                "window_start": add_seconds("timestamp", -self._length),
                "window_end": col("timestamp"),
            }
        )
        with cached(counts):
            is_open = col("window_end") > add_seconds(
                latest_time(counts, "timestamp"), -self._length
            )
            run_concurrently(
                counts.sparkSession,
                partial(self._open.save, counts.filter(is_open), batch),
                partial(self._table.write, counts.filter("changed"), batch.token),
            )


def start_counts(
    messages: DataFrame, settings: StreamSettings, counter: BatchHandler
) -> StreamingQuery:
    """Start a query that admits vehicles from `messages` and passes each micro-batch of admissions to `counter`."""
    return start_query(
        admit(messages).select(*TRAFFIC_KEY, "arrived_at"), "counts", settings, counter
    )


def total_traffic_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain `total_traffic`: the latest running count of admitted vehicles per route, vehicle type and day.

    A total continues across midnight and resets to zero after an hour without admissions.
    """
    replay = Replay(read_messages(spark, data_dir, *TRAFFIC_KEY), work_dir)
    table = replay.table(TOTAL_TRAFFIC)
    replay.run(
        partial(start_counts, counter=TotalCounter(spark, replay.settings, [table]))
    )
    return table.read()


def total_traffic_checkpoint_restart(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return every running total update from a run that is stopped and restarted mid-stream.

    Each restart rebuilds the job from the checkpoint alone: source offsets, vehicle state and totals. The output
    matches that of an uninterrupted run.
    """
    replay = Replay(read_messages(spark, data_dir, *TRAFFIC_KEY), work_dir)

    def restart_query(messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        return start_counts(
            messages,
            settings,
            TotalCounter(spark, settings, [replay.table(TOTAL_TRAFFIC_UPDATES)]),
        )

    replay.run_with_restarts(restart_query)
    return replay.table(TOTAL_TRAFFIC_UPDATES).read()


def total_traffic_warm_start(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resume the running totals from the latest stored writes after a checkpoint is lost.

    Returns every update. `carried` is the portion of a total restored from the stored write, and drops to zero when
    the total resets.
    """
    messages = read_messages(spark, data_dir, *TRAFFIC_KEY)
    write_log = read_table(spark, data_dir, "total_traffic_log")
    previous_writes = write_log.filter(
        col("written_at") < global_aggregate(messages, F.min("arrived_at"))
    )
    initial_totals = latest_per_key(
        previous_writes, TRAFFIC_KEY, ["written_at", "write_id"]
    )

    replay = Replay(messages, work_dir)
    table = replay.table(TOTAL_TRAFFIC_UPDATES.with_column("carried long"))
    counter = TotalCounter(spark, replay.settings, [table])
    counter.open_with(initial_totals.withColumnRenamed("written_at", "timestamp"))
    replay.run(partial(start_counts, counter=counter))
    return table.read().select(*TRAFFIC_KEY, "timestamp", "totalcount", "carried")


def window_traffic_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain `window_traffic`: admissions per route, vehicle type and minute, timestamped with the window end."""
    replay = Replay(read_messages(spark, data_dir, *TRAFFIC_KEY), work_dir)
    table = replay.table(WINDOW_TRAFFIC)
    replay.run(
        partial(start_counts, counter=WindowCounter(spark, replay.settings, table))
    )
    return table.read()


def window_traffic_sliding_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    window_seconds: int = 30,
    slide_seconds: int = 10,
) -> DataFrame:
    """Count admissions per route and vehicle type in sliding windows (default: 30 seconds, sliding every 10)."""
    replay = Replay(read_messages(spark, data_dir, *TRAFFIC_KEY), work_dir)
    table = replay.table(SLIDING_TRAFFIC)
    counter = WindowCounter(
        spark, replay.settings, table, window_seconds, slide_seconds
    )
    replay.run(partial(start_counts, counter=counter))
    return table.read()
