"""Start streaming queries that support exactly-once micro-batch writes."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from waytally.session import overridden
from waytally.sinks.folder import Folder
from waytally.sinks.layouts import Sink

# Applied unless already set on the session. State is stored off-heap in RocksDB with changelog checkpointing. Row count
# tracking is disabled because it doubles the cost of every update. Session windows are merged locally before the
# shuffle, and artifact isolation is disabled so that queries share compiled code.
STREAM_DEFAULTS = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# A plain rename is atomic on a mounted disk, and Spark's default manager spawns several shell commands per rename.
MOUNTED_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Spark disables adaptive query execution (AQE) for streams because state can't be repartitioned. Handlers run ordinary
# batch queries, so re-enable AQE to write a few large files instead of one per partition.
HANDLER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# A query copies the session config on startup, so concurrent starts must not modify it in the meantime.
_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Runtime configuration for a streaming job.

    `checkpoint_dir` stores offsets and state; restarting with the same directory resumes the job. The job triggers
    every `trigger_seconds` indefinitely or, if that is None, stops after processing the available data. `partitions`
    is the number of state partitions; it defaults to the session's shuffle partitions and is fixed on first start.
    `redelivery_seconds` is the maximum time by which a redelivered record can lag behind the stream.
    """

    checkpoint_dir: str
    trigger_seconds: float | None = None
    partitions: int | None = None
    redelivery_seconds: int = 0

    def folder(self, name: str) -> str:
        """Return the path of the named query checkpoint or cross-batch state."""
        return f"{self.checkpoint_dir.rstrip('/')}/{name}"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch identifier. `token` is an idempotency key: stable on retry, but different for a new checkpoint."""

    number: int
    token: str


BatchHandler = Callable[[DataFrame, MicroBatch], None]


def start_query(
    stream: DataFrame,
    name: str,
    settings: StreamSettings,
    handler: BatchHandler,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that calls `handler` on each micro-batch of `stream`.

    Append mode enables no-data micro-batches, since output is only emitted once the watermark advances.
    """
    spark = stream.sparkSession
    checkpoint = Folder(spark, settings.folder(name))

    @cache
    def get_query_id() -> str:
        return json.loads(checkpoint.read_text("metadata"))["id"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with overridden(batch_df.sparkSession, HANDLER_SETTINGS):
            handler(batch_df, MicroBatch(batch_id, f"{get_query_id()}-{batch_id}"))

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint.path
    )
    if settings.trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{settings.trigger_seconds} seconds")

    default_conf = STREAM_DEFAULTS | (
        MOUNTED_DISK_DEFAULTS if checkpoint.is_mounted else {}
    )
    required_conf = {
        "spark.sql.streaming.noDataMicroBatches.enabled": str(output_mode == "append")
    }
    if settings.partitions is not None:
        required_conf["spark.sql.shuffle.partitions"] = str(settings.partitions)
    with _start_lock:
        missing_conf = {
            key: value
            for key, value in default_conf.items()
            if spark.conf.get(key, None) is None
        }
        with overridden(spark, missing_conf | required_conf):
            return writer.queryName(checkpoint.path).foreachBatch(process_batch).start()


def make_batch_writer(table: Sink, condition: Column | None = None) -> BatchHandler:
    """Return a handler that writes each micro-batch to `table`, optionally filtered by `condition`."""
    return lambda df, batch: table.write(
        df if condition is None else df.filter(condition), batch.token
    )


@contextmanager
def running(
    queries: StreamingQuery | Sequence[StreamingQuery],
) -> Iterator[Sequence[StreamingQuery]]:
    """Stop all of a job's queries on exit, so that none keeps running after another has failed."""
    queries = queries if isinstance(queries, Sequence) else [queries]
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()
