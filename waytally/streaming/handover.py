"""A file-based staging buffer between two streaming queries in the same job.

The upstream query writes each micro-batch to a directory that the downstream query streams from. Consumed entries
are deleted, so each trigger lists only a few entries regardless of how long the job has been running.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from waytally.session import run_concurrently
from waytally.sinks.folder import Folder
from waytally.sinks.layouts import TableSpec
from waytally.sources.files import stream_folder
from waytally.streaming.runtime import StreamSettings

POLL_SECONDS = 0.1

# If batch N was last reported, N+1 may have been planned before an entry appeared, so only N+2 is guaranteed to
# consume it. One more batch is needed because an idle query reports the ID of a batch it has not run yet.
BATCHES_UNTIL_CONSUMED = 3


class StagingBuffer:
    """A sink for one query and a source for another, stored in the job's checkpoint directory."""

    def __init__(
        self, spark: SparkSession, settings: StreamSettings, spec: TableSpec
    ) -> None:
        self._spark = spark
        self._settings = settings
        self._layout = spec
        self._folder = Folder(spark, settings.folder(f"{spec.name}_handover"))
        self._folder.create()
        self._follower: StreamingQuery | None = None
        self._waiting: dict[str, int | None] = {}

    def write(
        self,
        df: DataFrame,
        token: str | None = None,
        alongside: Sequence[Callable[[], None]] = (),
    ) -> None:
        """Write `df` to the buffer, unless a batch with this token has already been written.

        The `alongside` actions run concurrently, and the rows become visible downstream only if all of them succeed.
        """
        name = f"batch-{token}"
        writer = self._layout.shape(df).write
        if name in self._folder:
            # Streaming state is only saved when the batch is evaluated, so a retried batch must be evaluated too.
            run_concurrently(
                self._spark, writer.format("noop").mode("append").save, *alongside
            )
            return
        staged, *_ = run_concurrently(
            self._spark, partial(self._folder.stage, writer), *alongside
        )
        self._folder.move_in(staged, name, is_own=True)
        self._waiting[name] = None
        self._remove_taken()

    def connect(
        self,
        upstream: StreamingQuery,
        start_downstream: Callable[[DataFrame, StreamSettings], StreamingQuery],
    ) -> list[StreamingQuery]:
        """Start the downstream query and return both queries. In catch-up mode, block until both have finished."""
        with ExitStack() as cleanup:
            cleanup.callback(upstream.stop)
            # A consumed entry may be deleted while the directory is being listed.
            df = stream_folder(
                self._spark,
                self._folder.path,
                self._layout.schema,
                ignoreMissingFiles=True,
            )
            self._follower = start_downstream(
                df, replace(self._settings, trigger_seconds=POLL_SECONDS)
            )
            cleanup.callback(self._follower.stop)
            if self._settings.trigger_seconds is None:
                upstream.awaitTermination()
                self._follower.processAllAvailable()
            else:
                cleanup.pop_all()
        return [upstream, self._follower]

    def _remove_taken(self) -> None:
        if (progress := self._follower and self._follower.lastProgress) is None:
            return
        for name, reported_batch_id in list(self._waiting.items()):
            if reported_batch_id is None:
                self._waiting[name] = progress.batchId
            elif progress.batchId >= reported_batch_id + BATCHES_UNTIL_CONSUMED:
                self._folder.retract(name)
                del self._waiting[name]
