"""Replay a stored topic through a streaming job in arrival order.

The table is split into slices of roughly equal size at arrival time quantiles. Slices are moved one at a time into
the job's landing directory, so no micro-batch is larger than a slice, and each is read by many tasks in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    percentile_approx,
    size,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from waytally.session import overridden, shuffle_tasks, work_folder
from waytally.sinks.folder import Folder
from waytally.sinks.layouts import TableSpec
from waytally.sinks.parquet import ParquetTable
from waytally.sources.files import stream_folder
from waytally.streaming.runtime import StreamSettings, running

MIN_SLICES = 2

# Bounds on the records per task in a slice. Below the minimum, an extra task is not worth the overhead.
MIN_TASK_RECORDS = 25_000
MAX_TASK_RECORDS = 4_000_000

# Each task writes a file for every slice in its input. Above this many slices, shuffle first to avoid small files.
MAX_UNSHUFFLED_SLICES = 8

# Use concurrent output writers so that tasks don't have to sort their input by slice first.
SLICE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_UNSHUFFLED_SLICES + 1)
}

# Each slice is read once in a full scan, so dictionary encoding and column statistics would only double the write cost.
# Keep row groups small because each open file buffers one in memory.
SLICE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.block.size": str(8 * 2**20),
}

Job = Callable[[DataFrame, StreamSettings], StreamingQuery | Sequence[StreamingQuery]]


def cut_into_slices(records: DataFrame, num_slices: int) -> DataFrame:
    """Add a `slice` column holding the quantile bucket index, which is non-decreasing in `arrived_at`."""
    arrival_micros = unix_micros("arrived_at")
    quantiles = [i / num_slices for i in range(1, num_slices)]
    (bounds,) = records.select(
        percentile_approx(arrival_micros, quantiles, 20 * num_slices)
    ).first()
    return records.withColumn(
        "slice",
        size(F.filter(lit(bounds or [0]), lambda bound: bound < arrival_micros)),
    )


class Replay:
    """A replay of `records`, with its checkpoints and output tables. Requires `arrived_at` and `message_id` columns.

    All files are stored under `work_dir`. Reusing a directory resumes the previous replay, or raises an error
    if the records have changed. Without a `work_dir`, the slices are deleted once all have been processed.
    Memory-intensive jobs can set `task_records` to limit the records per task in each micro-batch.
    """

    def __init__(
        self,
        records: DataFrame,
        work_dir: str | None = None,
        task_records: int | None = None,
    ) -> None:
        self._spark = records.sparkSession
        self._records = records
        self._work = Folder(self._spark, work_folder(self._spark, work_dir))
        self._waiting = Folder(self._spark, self._work / "waiting")
        self._delivered = Folder(self._spark, self._work / "delivered")
        self._delivered.create()
        self.landing_dir = self._delivered.path
        self._is_scratch = work_dir is None

        num_records = records.count()
        num_cores = self._spark.sparkContext.defaultParallelism
        # An autoscaling cluster starts with few cores, so only its shuffle partition count reflects its full size.
        max_tasks = max(num_cores, shuffle_tasks(self._spark))
        self._slices = max(
            MIN_SLICES, math.ceil(num_records / max_tasks / MAX_TASK_RECORDS)
        )
        slice_size = num_records // self._slices
        num_tasks = max(
            2,
            min(num_cores, slice_size // MIN_TASK_RECORDS),
            math.ceil(slice_size / MAX_TASK_RECORDS),
        )
        if task_records is not None:
            # Add slices rather than tasks, since each task's state store holds memory for the entire run.
            self._slices = max(
                self._slices, math.ceil(num_records / num_tasks / task_records)
            )
            slice_size = num_records // self._slices
        self._file_records = max(
            MIN_TASK_RECORDS, math.ceil(1.1 * slice_size / num_tasks)
        )
        self.settings = StreamSettings(self._work / "checkpoints", partitions=num_tasks)
        self.tables_dir = self._work / "tables"

    def table(self, spec: TableSpec) -> ParquetTable:
        """Return this replay's output table for `spec`."""
        return ParquetTable(self._spark, self.tables_dir, spec)

    def run(self, start_job: Job) -> None:
        """Start the job once with a processing-time trigger and deliver slices as fast as it can process them."""
        with running(
            start_job(self._stream(), replace(self.settings, trigger_seconds=0))
        ) as queries:
            self.feed(queries)
        self.clear()

    def feed(self, queries: Sequence[StreamingQuery]) -> None:
        """Deliver slices one at a time, waiting for all running queries to process each before the next."""
        for _ in self.deliveries():
            for query in queries:
                query.processAllAvailable()

    def run_with_restarts(self, start_job: Job) -> None:
        """For each slice, restart the job from its checkpoint, process the available data and stop."""
        for _ in self.deliveries():
            with running(start_job(self._stream(), self.settings)) as queries:
                for query in queries:
                    query.awaitTermination()
        self.clear()

    def deliveries(self) -> Iterator[str]:
        """Move slices into `landing_dir` one at a time, yielding each slice's name."""
        for name in self._slices_to_deliver():
            if name in self._waiting:
                self._delivered.move_in(
                    self._waiting / name, name, is_own=self._is_scratch
                )
            yield name

    def clear(self) -> None:
        """Delete the delivered slices, unless they are in a `work_dir` that a later run may resume from."""
        for name in self._delivered.names():
            self._delivered.retract(name)

    def _slices_to_deliver(self) -> list[str]:
        """Return the last delivered slice, which a previous run may not have finished, then the pending slices."""
        if "waiting" not in self._work:
            sliced_df = cut_into_slices(self._records, self._slices)
            if self._slices > MAX_UNSHUFFLED_SLICES:
                sliced_df = sliced_df.hint("rebalance", "slice")
            writer = sliced_df.write.partitionBy("slice").options(
                maxRecordsPerFile=self._file_records, **SLICE_OPTIONS
            )
            with overridden(self._spark, SLICE_SETTINGS):
                self._work.publish("waiting", writer)
        elif _fingerprint(self._sliced_records()) != _fingerprint(self._records):
            raise ValueError(
                f"the records have changed since the replay in {self._work.path} began; use a new folder"
            )
        return _list_slices(self._delivered)[-1:] + _list_slices(self._waiting)

    def _sliced_records(self) -> DataFrame:
        reader = self._spark.read.schema(self._records.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._waiting.path, self._delivered.path)

    def _stream(self) -> DataFrame:
        return stream_folder(self._spark, self._delivered.path, self._records.schema)


def _fingerprint(records: DataFrame) -> tuple:
    return tuple(
        records.select(
            count("*"), F.sum(xxhash64(*records.columns).cast("decimal(28)"))
        ).first()
    )


def _list_slices(folder: Folder) -> list[str]:
    return sorted(folder.names(), key=lambda name: int(name.removeprefix("slice=")))
