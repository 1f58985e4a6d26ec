"""Streaming Kafka source for frames. Requires the `spark-sql-kafka-0-10` package on the classpath."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

MAX_PARTITIONS = 2**18
EARLIEST_OFFSET = -2


@dataclass(frozen=True)
class KafkaTopic:
    """Connection and read settings for a Kafka topic. Offsets are tracked in the query's checkpoint.

    A backlog is processed in batches of `max_records_per_batch`, and a topic partition with more than
    `max_records_per_task` pending records is split across tasks. Spark can start from specific offsets only if it
    is given one for every partition, so this requires `partitions`, the partition count.
    """

    bootstrap_servers: str
    topic: str
    starting_offsets: str = "earliest"
    group_prefix: str = "waytally"
    max_records_per_batch: int = 5_000_000
    max_records_per_task: int = 250_000
    partitions: int | None = None
    client_options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, next_offsets: DataFrame | None = None) -> dict[str, str]:
        """Return the Kafka source options. Queries must not share a consumer group, so only its prefix is set."""
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "startingOffsets": self._start(next_offsets),
            "groupIdPrefix": self.group_prefix,
            "maxOffsetsPerTrigger": str(self.max_records_per_batch),
            "maxRecordsPerPartition": str(self.max_records_per_task),
            **{
                f"kafka.{name}": str(value)
                for name, value in self.client_options.items()
            },
        }

    def frames(
        self, spark: SparkSession, next_offsets: DataFrame | None = None
    ) -> DataFrame:
        """Subscribe to the topic, starting each `topic_partition` at its `next_offset` if possible."""
        return frames_from_records(
            spark.readStream.format("kafka")
            .options(**self.reader_options(next_offsets))
            .load()
        )

    def _start(self, next_offsets: DataFrame | None) -> str:
        if next_offsets is None:
            return self.starting_offsets
        if self.partitions is None:
            return "earliest"
        valid_offsets_df = next_offsets.filter(
            col("topic_partition").between(0, self.partitions - 1)
        )
        stored_offsets = dict(
            valid_offsets_df.select("topic_partition", "next_offset").collect()
        )
        return json.dumps(
            {
                self.topic: dict.fromkeys(range(self.partitions), EARLIEST_OFFSET)
                | stored_offsets
            }
        )


def frames_from_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to the `sensor_frames` schema.

    `arrived_at` is the micro-batch timestamp. Unlike broker timestamps it is monotonic across partitions, and
    Spark stores it in the checkpoint, so a retried batch sees the same value.
    """
    return records.select(
        (col("offset") * MAX_PARTITIONS + col("partition")).alias("message_id"),
        col("partition").cast("long").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        current_timestamp().alias("arrived_at"),
        col("key").cast("string").alias("message_key"),
        col("value").alias("payload"),
    )
