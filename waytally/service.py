"""Run the monitor from its config, log micro-batch progress and compact its Parquet tables."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from waytally.config import MonitorConfig
from waytally.sinks.parquet import ParquetTable
from waytally.sources.registry import open_registry
from waytally.streaming.monitor import (
    MONITOR_TABLES,
    MonitorOutput,
    opening_offsets,
    start_monitor,
)
from waytally.streaming.runtime import StreamSettings, running

POLL_SECONDS = 0.5

log = logging.getLogger(__name__)


def run_monitor(
    spark: SparkSession,
    config: MonitorConfig,
    until_caught_up: bool = False,
    stop: threading.Event | None = None,
    on_start: Callable[[Sequence[StreamingQuery]], None] = lambda queries: None,
) -> None:
    """Run the monitor from its checkpoint indefinitely, until `stop` is set, or until it has caught up.

    With a new checkpoint, it resumes from any offsets and counts that a previous run stored in its tables. `on_start`
    is called with the running queries. If one query fails, the other is stopped and the error is raised so that
    the cluster restarts both.
    """
    rules = config.rules
    stop = stop or threading.Event()
    settings = StreamSettings(
        config.checkpoint_dir,
        trigger_seconds=None if until_caught_up else rules.batch_seconds,
        partitions=config.state_partitions or _default_partition_count(spark),
        redelivery_seconds=config.redelivery_seconds,
    )
    output = MonitorOutput.in_parquet(
        spark,
        config.tables_dir,
        None if config.keep_expired else rules.lifetime_seconds,
    )
    if config.database is not None:
        output = output.with_database(config.database, rules.lifetime_seconds)
    registry = open_registry(spark, config.registry)
    start_offsets = opening_offsets(spark, settings, output)
    frames = config.source.frames(spark, start_offsets)

    with ExitStack() as stack:
        stack.callback(output.settle)
        queries = stack.enter_context(
            running(
                start_monitor(frames, settings, registry, output, rules, start_offsets)
            )
        )
        on_start(queries)
        progress_loggers = [
            _ProgressLogger(query, settings.trigger_seconds) for query in queries
        ]
        finished = False
        while not finished and not stop.is_set():
            finished = all([query.awaitTermination(POLL_SECONDS) for query in queries])
            for progress_logger in progress_loggers:
                progress_logger.log_latest_batch()


def compact_tables(spark: SparkSession, tables_dir: str) -> list[str]:
    """Compact each table of a stopped monitor, dropping superseded and expired rows.

    Returns the superseded folders, which are left in place for the deployment's retention job.
    """
    tables = [ParquetTable(spark, tables_dir, spec) for spec in MONITOR_TABLES]
    for table in tables:
        table.compact()
    return [folder for table in tables for folder in table.superseded_folders()]


def _default_partition_count(spark: SparkSession) -> int:
    """Return the shuffle partition count if set, else the default parallelism. Each partition adds batch overhead."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


class _ProgressLogger:
    """Logs a query's latest micro-batch once, as a warning if it exceeded the trigger interval."""

    def __init__(self, query: StreamingQuery, trigger_seconds: float | None) -> None:
        self._query = query
        self._trigger_seconds = trigger_seconds
        self._reported = -1

    def log_latest_batch(self) -> None:
        progress = self._query.lastProgress
        if (
            progress is None
            or progress.batchId == self._reported
            or not progress.numInputRows
        ):
            return
        self._reported = progress.batchId
        seconds = progress.durationMs["triggerExecution"] / 1000
        level = (
            logging.WARNING
            if self._trigger_seconds and seconds > self._trigger_seconds
            else logging.INFO
        )
        log.log(
            level,
            "%s #%d: %d records in %.1f s",
            progress.name,
            progress.batchId,
            progress.numInputRows,
            seconds,
        )
