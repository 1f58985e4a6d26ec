"""Streaming queries for vehicles near the point of interest (POI). Messages are not filtered by admission."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    count,
    format_string,
    lit,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from waytally.functions.clock import period_end
from waytally.functions.geo import has_coordinates, position_status
from waytally.operators.messages import (
    filter_identified,
    is_sighting,
    sightings,
    with_coordinates,
    with_distance,
    with_expiry,
)
from waytally.operators.rows import global_aggregate
from waytally.rules import BATCH_SECONDS, LIFETIME_SECONDS, WATCHED_POINT, WatchedPoint
from waytally.session import cached, run_concurrently
from waytally.sinks.layouts import (
    COORDINATE_QUARANTINE,
    POI_TRAFFIC,
    POI_VEHICLES,
    TableSpec,
    Sink,
)
from waytally.sinks.parquet import ParquetTable
from waytally.sources.tables import read_messages
from waytally.streaming.expiry import Purger
from waytally.streaming.redelivery import DeduplicationState, start_deduplicated_query
from waytally.streaming.replay import Replay
from waytally.streaming.runtime import (
    MicroBatch,
    StreamSettings,
    start_query,
    make_batch_writer,
)

POI_TRAFFIC_WRITTEN_LAYOUT = TableSpec(
    "poi_traffic_written", "timestamp timestamp, written long"
)


def start_poi_traffic_query(
    messages: DataFrame,
    settings: StreamSettings,
    table: Sink,
    quarantine: Sink | None,
    point: WatchedPoint = WATCHED_POINT,
) -> StreamingQuery:
    """Append each message within the POI radius to `table`, with its distance and expiry time.

    Messages with unparseable coordinates are written to `quarantine`. If it is None, they fail the query before any
    rows from their micro-batch are written.
    """
    positions = with_coordinates(messages).withColumn("status", position_status())
    handlers = [make_batch_writer(table, has_coordinates())]
    if quarantine is None:
        error_message = format_string(
            "unreadable coordinates in %d: %s, %s",
            "message_id",
            "latitude",
            "longitude",
        )
        is_malformed = assert_true(has_coordinates(), error_message).isNotNull()
    else:
        is_malformed = ~has_coordinates()
        handlers.append(make_batch_writer(quarantine, is_malformed))
    output_df = with_distance(positions, point).filter(
        is_malformed | is_sighting(point)
    )
    return start_deduplicated_query(
        with_expiry(output_df), "sightings", settings, handlers
    )


def poi_traffic_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    fail_on_unreadable: bool = False,
) -> DataFrame:
    """Write every message sent within 30 km of the POI to `poi_traffic` with a two-minute TTL.

    Returns all rows written, including expired ones.
    """
    replay = Replay(
        read_messages(spark, data_dir, "vehicletype", "latitude", "longitude"), work_dir
    )
    table = replay.table(POI_TRAFFIC)
    quarantine = None if fail_on_unreadable else replay.table(COORDINATE_QUARANTINE)
    replay.run(
        lambda messages, settings: start_poi_traffic_query(
            messages, settings, table, quarantine
        )
    )
    return table.read_with_expired()


def start_poi_traffic_purge_query(
    messages: DataFrame,
    settings: StreamSettings,
    table: ParquetTable,
    audit_table: Sink,
) -> StreamingQuery:
    """Append sightings to `table` and row counts to `audit_table`, purging expired rows as stream time advances."""
    dedup_state = DeduplicationState(messages.sparkSession, settings, "expiring")
    purger = Purger(table, LIFETIME_SECONDS)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        max_arrival, stream_time = batch_df.select(
            *(unix_micros(F.max(column)) for column in ("arrived_at", "timestamp"))
        ).first()
        with cached(dedup_state.unseen(sightings(batch_df), batch)) as sightings_df:
            audit_table.write(
                sightings_df.groupBy("timestamp").agg(count("*").alias("written")),
                batch.token,
            )
            save_state = partial(dedup_state.remember, sightings_df, max_arrival, batch)
            run_concurrently(
                batch_df.sparkSession,
                save_state,
                partial(table.write, sightings_df, batch.token),
            )
        purger.advance(stream_time)

    return start_query(with_expiry(messages), "expiring", settings, process_batch)


def poi_traffic_purge_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Purge expired `poi_traffic` rows while the stream runs, and reconcile the `written` row count for each batch.

    `stored` counts the rows left in the table's files after a final purge, expired or not; the rest were `purged`.
    """
    topic = read_messages(spark, data_dir, "vehicletype", "latitude", "longitude")
    replay = Replay(topic, work_dir)
    table = replay.table(POI_TRAFFIC)
    audit_table = replay.table(POI_TRAFFIC_WRITTEN_LAYOUT)
    try:
        replay.run(
            lambda messages, settings: start_poi_traffic_purge_query(
                messages, settings, table, audit_table
            )
        )
    finally:
        table.settle()
    table.compact(get_stream_end_time(topic))
    table.settle(free_space=True)

    stored_df = table.read_with_expired().select(
        "timestamp", lit(0).alias("written"), lit(1).alias("stored")
    )
    combined_df = stored_df.union(audit_table.read().withColumn("stored", lit(0)))
    counts = combined_df.groupBy("timestamp").agg(
        F.sum("written").alias("written"), F.sum("stored").alias("stored")
    )
    return counts.select(
        "timestamp",
        "written",
        (col("written") - col("stored")).alias("purged"),
        "stored",
    )


def start_nearby_vehicles_query(
    messages: DataFrame,
    settings: StreamSettings,
    table: Sink,
    point: WatchedPoint = WATCHED_POINT,
) -> StreamingQuery:
    """Upsert each vehicle's latest sighting into `table`. Upserts are idempotent, so no dedup state is needed."""
    sightings_df = with_expiry(sightings(filter_identified(messages), point))
    return start_query(
        sightings_df, "vehicles_nearby", settings, make_batch_writer(table)
    )


def poi_traffic_live_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain one row with a TTL per vehicle near the POI, and return the unexpired rows at the end of the stream."""
    topic = read_messages(spark, data_dir, "vehicletype", "latitude", "longitude")
    replay = Replay(topic, work_dir)
    table = replay.table(POI_VEHICLES)
    replay.run(
        lambda messages, settings: start_nearby_vehicles_query(
            messages, settings, table
        )
    )
    nearby_df = table.read(now=get_stream_end_time(topic))
    return nearby_df.select(
        "vehicleid", "distance", "vehicletype", "timestamp", "lat", "lng"
    )


def get_stream_end_time(topic: DataFrame) -> Column:
    """Return the end of the batch interval in which the topic's last record arrived."""
    return global_aggregate(topic, period_end(F.max("arrived_at"), BATCH_SECONDS))
