"""State persisted between micro-batches.

Spark's custom stateful operators send all rows for a key to one task. A step whose state doesn't fit a streaming
aggregate runs instead as a batch computation over the new rows plus the saved state, so it can pre-aggregate or
split hot keys like any batch job. State is versioned by micro-batch number and stored in the checkpoint
directory, so a retried batch starts from the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waytally.operators.rows import empty_dataframe
from waytally.sinks.folder import Folder
from waytally.sinks.layouts import TableSpec
from waytally.streaming.runtime import MicroBatch, StreamSettings


class BatchState:
    """State with the given table spec that a job persists between micro-batches."""

    def __init__(
        self, spark: SparkSession, settings: StreamSettings, spec: TableSpec
    ) -> None:
        self._spark = spark
        self._layout = spec
        self._folder = Folder(spark, settings.folder(spec.name))

    def seed(self, df: DataFrame) -> None:
        """Set the initial state for the first batch. Does nothing if state already exists."""
        if not self._folder.names():
            self._publish(0, df)

    def load(self, batch: MicroBatch) -> DataFrame:
        """Load the state saved by the previous batch."""
        if batch.number == 0 and _batch_entry_name(0) not in self._folder:
            return empty_dataframe(self._spark, self._layout.schema)
        return self._spark.read.schema(self._layout.schema).parquet(
            self._folder / _batch_entry_name(batch.number)
        )

    def save(self, df: DataFrame, batch: MicroBatch) -> None:
        """Save the state for the next batch. This batch's input state is kept in case it is retried."""
        if _batch_entry_name(batch.number + 1) not in self._folder:
            self._publish(batch.number + 1, df)
        self._folder.retract(_batch_entry_name(batch.number - 1))

    def _publish(self, batch_number: int, df: DataFrame) -> None:
        self._folder.publish(
            _batch_entry_name(batch_number), self._layout.shape(df).write
        )


def _batch_entry_name(batch_number: int) -> str:
    return f"for-batch-{batch_number}"
