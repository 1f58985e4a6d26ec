"""Streaming queries over all points of interest (POIs), each with its own radius."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from waytally.functions.clock import period_end
from waytally.functions.readings import is_watched
from waytally.operators.circles import CircleIndex, valid_circles
from waytally.operators.messages import filter_identified, filter_valid_coordinates
from waytally.operators.rows import latest_time
from waytally.rules import TRAFFIC_KEY, WINDOW_SECONDS
from waytally.session import cached, run_concurrently
from waytally.sinks.layouts import TableSpec, Sink
from waytally.sources.tables import read_messages, read_table
from waytally.streaming.carry import BatchState
from waytally.streaming.redelivery import start_deduplicated_query
from waytally.streaming.replay import Replay
from waytally.streaming.runtime import MicroBatch, StreamSettings, make_batch_writer

POI_ALERTS = TableSpec(
    "poi_alerts",
    "poi_id long, message_id long, vehicleid string, arrived_at timestamp, distance double",
)
_WINDOW_KEY = ("poi_id", "vehicletype", "window_end")
_WINDOW = "poi_id long, vehicletype string, window_end timestamp"
POI_WINDOWS = TableSpec(
    "poi_window_traffic", f"{_WINDOW}, messages long, vehicles long", key=_WINDOW_KEY
)
_OPEN_WINDOW_VEHICLES = TableSpec(
    "visitors_in_open_window", f"{_WINDOW}, vehicleid string, messages long"
)


def watchlist(pois: DataFrame) -> CircleIndex:
    """Build a spatial index of POIs with each one's watched route and vehicle type substring."""
    watched_cols = col("routeid").alias("watched_route"), col("vehicletype").alias(
        "watched_type"
    )
    return CircleIndex(valid_circles(pois, "poi_id", *watched_cols))


def start_watchlist(
    messages: DataFrame, settings: StreamSettings, table: Sink, pois: CircleIndex
) -> StreamingQuery:
    """Append an alert to `table` for each message and `watchlist` POI that match on radius, route and vehicle type."""
    alerts = pois.match(filter_valid_coordinates(messages)).filter(
        is_watched(col("watched_route"), col("watched_type"))
    )
    return start_deduplicated_query(
        alerts.select(*POI_ALERTS.columns),
        "watchlist",
        settings,
        [make_batch_writer(table)],
    )


def poi_watchlist_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Alert when a vehicle matching a POI's watched route and type reports a position within the POI's radius."""
    pois = watchlist(read_table(spark, data_dir, "pois"))
    replay = Replay(
        read_messages(spark, data_dir, *TRAFFIC_KEY, "latitude", "longitude"), work_dir
    )
    table = replay.table(POI_ALERTS)
    replay.run(
        lambda messages, settings: start_watchlist(messages, settings, table, pois)
    )
    return table.read()


def start_poi_windows(
    messages: DataFrame,
    settings: StreamSettings,
    table: Sink,
    pois: CircleIndex,
    window_seconds: int = WINDOW_SECONDS,
) -> StreamingQuery:
    """Upsert message counts and exact distinct vehicle counts per POI, vehicle type and window.

    For the latest window, state holds one count per POI, type and vehicle so that no vehicle is counted twice.
    """
    state = BatchState(messages.sparkSession, settings, _OPEN_WINDOW_VEHICLES)

    def write_batch(matches: DataFrame, batch: MicroBatch) -> None:
        window_end = period_end("arrived_at", window_seconds)
        new_rows = matches.withColumns(
            {"window_end": window_end, "messages": lit(1), "changed": lit(True)}
        )
        aggs = F.sum("messages").alias("messages"), F.max("changed").alias("changed")
        combined = new_rows.unionByName(state.load(batch), allowMissingColumns=True)
        with cached(
            combined.groupBy(*_WINDOW_KEY, "vehicleid").agg(*aggs)
        ) as per_vehicle:
            counts = (
                per_vehicle.groupBy(*_WINDOW_KEY)
                .agg(*aggs, count("*").alias("vehicles"))
                .filter("changed")
            )
            open_window = per_vehicle.filter(
                col("window_end") == latest_time(per_vehicle, "window_end")
            )
            run_concurrently(
                matches.sparkSession,
                partial(table.write, counts, batch.token),
                partial(state.save, open_window, batch),
            )

    matches = pois.match(filter_valid_coordinates(filter_identified(messages)))
    matches = matches.select(
        "poi_id", "message_id", "arrived_at", "vehicleid", "vehicletype"
    )
    return start_deduplicated_query(matches, "poi_windows", settings, [write_batch])


def poi_window_traffic_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count messages and distinct vehicles within each POI's radius, per vehicle type and one-minute window."""
    pois = CircleIndex(valid_circles(read_table(spark, data_dir, "pois"), "poi_id"))
    replay = Replay(
        read_messages(spark, data_dir, "vehicletype", "latitude", "longitude"), work_dir
    )
    table = replay.table(POI_WINDOWS)
    replay.run(
        lambda messages, settings: start_poi_windows(messages, settings, table, pois)
    )
    return table.read()
