"""Deduplicate redelivered messages within and across micro-batches.

A duplicate has the same arrival time as the original, and the stream is ordered by arrival time. A duplicate can
therefore appear in a later micro-batch only if it has the maximum arrival time of an earlier one, so only those IDs
are retained. This is much cheaper than one state store entry per message, and bursts of duplicates are collapsed
before the shuffle. For sources that redeliver older messages, `StreamSettings.redelivery_seconds` extends retention.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from waytally.functions.clock import follows_within, timestamp_literal
from waytally.operators.rows import latest_micros
from waytally.session import cached, run_concurrently
from waytally.sinks.layouts import TableSpec
from waytally.streaming.carry import BatchState
from waytally.streaming.runtime import (
    BatchHandler,
    MicroBatch,
    StreamSettings,
    start_query,
)


class DeduplicationState:
    """Cross-batch state for the query `name`: the maximum arrival time and the IDs that may be redelivered."""

    def __init__(
        self, spark: SparkSession, settings: StreamSettings, name: str
    ) -> None:
        self._spark = spark
        self._seconds = settings.redelivery_seconds
        self._rows = BatchState(
            spark,
            settings,
            TableSpec(f"{name}_recent_ids", "message_id long, arrived_at timestamp"),
        )
        self._clocks: dict[int, int | None] = {}

    def open_at(self, max_arrival: int | None) -> None:
        """Seed the state with a previous run's maximum arrival time. Call before the first batch."""
        self._rows.seed(self._mark(max_arrival))

    def clock(self, batch: MicroBatch) -> int | None:
        """Return the maximum arrival time seen before this batch, in epoch microseconds."""
        if batch.number not in self._clocks:
            self._clocks = {
                batch.number: latest_micros(self._rows.load(batch), "arrived_at")
            }
        return self._clocks[batch.number]

    def unseen(self, df: DataFrame, batch: MicroBatch) -> DataFrame:
        """Return the distinct rows whose `message_id` was not seen in an earlier batch."""
        return df.join(self._rows.load(batch), "message_id", "left_anti").distinct()

    def remember(
        self, df: DataFrame, max_arrival: int | None, batch: MicroBatch
    ) -> None:
        """Save the maximum arrival time as of this batch and the IDs still within the redelivery window."""
        seen_ids = df.select("message_id", "arrived_at").union(self._rows.load(batch))
        if max_arrival is not None:
            in_window = isnotnull("message_id") & follows_within(
                "arrived_at", timestamp_literal(max_arrival), self._seconds
            )
            seen_ids, self._clocks = seen_ids.filter(in_window).union(
                self._mark(max_arrival)
            ), {batch.number + 1: max_arrival}
        self._rows.save(seen_ids, batch)

    def _mark(self, max_arrival: int | None) -> DataFrame:
        single_row_df = self._spark.range(1, numPartitions=1)
        return single_row_df.select(
            lit(None).cast("long").alias("message_id"),
            timestamp_literal(max_arrival).alias("arrived_at"),
        )


def start_deduplicated_query(
    stream: DataFrame,
    name: str,
    settings: StreamSettings,
    handlers: Sequence[BatchHandler],
) -> StreamingQuery:
    """Start a query that drops redelivered messages and runs all `handlers` concurrently on each micro-batch."""
    dedup_state = DeduplicationState(stream.sparkSession, settings, name)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(dedup_state.unseen(batch_df, batch)) as deduped_df:
            run_concurrently(
                batch_df.sparkSession,
                partial(
                    dedup_state.remember,
                    deduped_df,
                    latest_micros(deduped_df, "arrived_at"),
                    batch,
                ),
                *(partial(handler, deduped_df, batch) for handler in handlers),
            )

    return start_query(stream, name, settings, process_batch)
