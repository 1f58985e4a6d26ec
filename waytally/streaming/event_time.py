"""Event-time window counts over an out-of-order stream, using device timestamps.

Counts are written immediately and corrected later. A late message can retract an admission by filling the idle gap
before it, or move it to an earlier window. Admissions therefore remain provisional and are kept in state until
arrival time passes their window by the allowed lateness.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from waytally.functions.clock import period_end, add_seconds, record_date
from waytally.operators.admission import admission_decisions
from waytally.operators.messages import filter_invalid_clock, filter_valid_clock
from waytally.operators.rows import global_aggregate
from waytally.rules import LATE_SECONDS, TRAFFIC_KEY, WINDOW_SECONDS
from waytally.session import cached
from waytally.sinks.layouts import CLOCK_QUARANTINE, WINDOW_TRAFFIC, TableSpec, Sink
from waytally.sources.tables import read_messages
from waytally.streaming.carry import BatchState
from waytally.streaming.redelivery import start_deduplicated_query
from waytally.streaming.replay import Replay
from waytally.streaming.runtime import (
    MicroBatch,
    StreamSettings,
    start_query,
    make_batch_writer,
)

_PROVISIONAL_ADMISSIONS = TableSpec(
    "provisional_admissions",
    "vehicleid string, period long, routeid string, vehicletype string, arrived_at timestamp, timestamp timestamp",
)


@dataclass(frozen=True)
class ClockTolerance:
    """Maximum number of seconds a device timestamp may be behind or ahead of the message's arrival time."""

    behind: int = LATE_SECONDS
    ahead: int = 60


def start_event_time_windows(
    messages: DataFrame,
    settings: StreamSettings,
    table: Sink,
    quarantine: Sink,
    tolerance: ClockTolerance = ClockTolerance(),
    window_seconds: int = WINDOW_SECONDS,
) -> list[StreamingQuery]:
    """Upsert event-time window counts into `table`; a zero count deletes a window with no admissions left.

    Messages outside the tolerance go to `quarantine`. The check is per message rather than watermark-based, so the
    result does not depend on micro-batch boundaries.
    """
    provisional_state = BatchState(
        messages.sparkSession, settings, _PROVISIONAL_ADMISSIONS
    )

    def update_counts(decisions: DataFrame, batch: MicroBatch) -> None:
        # Rows loaded from state have a null `admitted`: they stay valid unless this batch re-evaluates their period.
        is_reevaluated = (
            count("admitted").over(Window.partitionBy("vehicleid", "period")) > 0
        )
        combined = (
            decisions.withColumn("timestamp", period_end("event_time", window_seconds))
            .unionByName(provisional_state.load(batch), allowMissingColumns=True)
            .withColumn("stands", coalesce("admitted", ~is_reevaluated))
        )
        with cached(combined):
            counts = combined.groupBy(*TRAFFIC_KEY, "timestamp").agg(
                count_if("stands").alias("totalcount"),
                count_if(isnull("admitted")).alias("stored"),
            )
            changed_counts = counts.filter(col("totalcount") != col("stored"))
            table.write(
                changed_counts.withColumn("recorddate", record_date("timestamp")),
                batch.token,
            )
            is_open = add_seconds("timestamp", tolerance.behind) > global_aggregate(
                combined, F.max("arrived_at")
            )
            provisional_state.save(combined.filter(col("stands") & is_open), batch)

    valid_messages = filter_valid_clock(messages, tolerance.behind, tolerance.ahead)
    decisions = admission_decisions(
        valid_messages,
        "event_time",
        disorder_seconds=tolerance.behind + tolerance.ahead,
    )
    invalid_messages = filter_invalid_clock(messages, tolerance.behind, tolerance.ahead)
    return [
        start_query(decisions, "event_time_windows", settings, update_counts),
        start_deduplicated_query(
            invalid_messages, "clock_faults", settings, [make_batch_writer(quarantine)]
        ),
    ]


def window_traffic_event_time_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count admissions per event-time minute, quarantining messages over ten minutes late or one minute early."""
    replay = Replay(read_messages(spark, data_dir, *TRAFFIC_KEY, "ts_ms"), work_dir)
    table = replay.table(WINDOW_TRAFFIC)
    quarantine = replay.table(CLOCK_QUARANTINE)
    replay.run(
        lambda messages, settings: start_event_time_windows(
            messages, settings, table, quarantine
        )
    )
    return table.read()
