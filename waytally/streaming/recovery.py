"""Restart without a checkpoint, from the offsets committed by the previous consumer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from waytally.operators.admission import admit
from waytally.operators.messages import is_countable
from waytally.operators.offsets import is_unread, with_committed_offset
from waytally.rules import TRAFFIC_KEY
from waytally.sinks.layouts import NEXT_OFFSETS, TableSpec, Sink
from waytally.sources.tables import read_messages, read_table
from waytally.streaming.redelivery import start_deduplicated_query
from waytally.streaming.replay import Replay
from waytally.streaming.runtime import MicroBatch, StreamSettings

TRAFFIC_SEEN = TableSpec(
    "traffic_seen",
    "routeid string, vehicletype string, messages long, admitted long, first_arrival timestamp",
)


def start_traffic_counts(
    messages: DataFrame, settings: StreamSettings, table: Sink, offsets: Sink
) -> StreamingQuery:
    """Append each micro-batch's message and admission counts per route and type to `table`, then commit `offsets`.

    Offsets are written last, so they never advance past a record whose output could still be lost.
    """
    common_cols = ("message_id", "arrived_at", *TRAFFIC_KEY)
    records = messages.select(
        *common_cols,
        "topic_partition",
        "topic_offset",
        is_countable().alias("is_traffic"),
    )
    admissions = admit(messages).select(*common_cols, lit(True).alias("is_admission"))

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        counts = (
            batch_df.filter(col("is_traffic") | col("is_admission"))
            .groupBy(*TRAFFIC_KEY)
            .agg(
                count_if("is_traffic").alias("messages"),
                count_if("is_admission").alias("admitted"),
                F.min("arrived_at").alias("first_arrival"),
            )
        )
        table.write(counts, batch.token)
        next_offsets = batch_df.groupBy("topic_partition").agg(
            (F.max("topic_offset") + 1).alias("next_offset")
        )
        offsets.write(next_offsets.dropna(), batch.token)

    return start_deduplicated_query(
        records.unionByName(admissions, allowMissingColumns=True),
        "tally",
        settings,
        [write_batch],
    )


def restart_from_committed_offsets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count messages and admissions per route and vehicle type, starting from the committed offsets.

    The run starts without vehicle state, so active vehicles are admitted again. Its progress is stored in the
    `next_offsets` table.
    """
    topic = read_messages(
        spark, data_dir, *TRAFFIC_KEY, "topic_partition", "topic_offset"
    )
    unread = with_committed_offset(
        topic, read_table(spark, data_dir, "consumer_commits")
    ).filter(is_unread())

    replay = Replay(unread.select(*topic.columns), work_dir)
    table = replay.table(TRAFFIC_SEEN)
    offsets = replay.table(NEXT_OFFSETS)
    replay.run(
        lambda messages, settings: start_traffic_counts(
            messages, settings, table, offsets
        )
    )
    return (
        table.read()
        .groupBy(*TRAFFIC_KEY)
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("admitted").alias("admitted"),
            F.min("first_arrival").alias("first_arrival"),
        )
    )
