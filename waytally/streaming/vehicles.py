"""Per-vehicle streaming queries: last known positions, geofence events and low fuel alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from waytally.functions.clock import follows_within, add_seconds
from waytally.functions.geo import has_coordinates
from waytally.functions.readings import is_valid_fuel_level
from waytally.operators.messages import (
    filter_identified,
    is_sighting,
    filter_valid_coordinates,
    filter_valid_clock,
    with_coordinates,
    with_distance,
)
from waytally.operators.rows import latest_micros, latest_per_key
from waytally.operators.sequence import with_previous
from waytally.rules import IDLE_SECONDS, WATCHED_POINT, WatchedPoint
from waytally.session import cached
from waytally.sinks.layouts import TableSpec, Sink
from waytally.sinks.parquet import ParquetTable
from waytally.sources.tables import read_messages
from waytally.streaming.expiry import Purger
from waytally.streaming.replay import Replay
from waytally.streaming.runtime import (
    MicroBatch,
    StreamSettings,
    start_query,
    make_batch_writer,
)

# In percent. The gap adds hysteresis, so readings that fluctuate around the low threshold don't trigger repeat alerts.
LOW_FUEL_THRESHOLD = 10
REFUELLED_THRESHOLD = 20

LAST_POSITIONS_LAYOUT = TableSpec(
    "last_positions",
    "vehicleid string, message_id long, ts_ms long, routeid string, lat double, lng double, speed double, "
    "fuellevel double",
    key=("vehicleid",),
    version=("ts_ms", "message_id"),
)
GEOFENCE_EVENTS_LAYOUT = TableSpec(
    "poi_crossings",
    "message_id long, vehicleid string, event string, arrived_at timestamp, distance double",
)
FUEL_ALERTS_LAYOUT = TableSpec(
    "fuel_alerts",
    "message_id long, vehicleid string, routeid string, arrived_at timestamp, fuellevel double",
)
_LAST_MESSAGE_SCHEMA = (
    "vehicleid string, arrived_at timestamp, message_id long, flag boolean"
)


def start_last_positions_query(
    messages: DataFrame, settings: StreamSettings, table: Sink
) -> StreamingQuery:
    """Upsert positions by vehicle. Rows are versioned by device time, so late data never overwrites newer data."""
    return start_query(
        filter_valid_coordinates(filter_valid_clock(filter_identified(messages))),
        "last_positions",
        settings,
        make_batch_writer(table),
    )


def vehicle_last_position_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each vehicle's latest valid position by device time."""
    topic = read_messages(
        spark,
        data_dir,
        "routeid",
        "latitude",
        "longitude",
        "ts_ms",
        "speed",
        "fuellevel",
    )
    replay = Replay(topic, work_dir)
    table = replay.table(LAST_POSITIONS_LAYOUT)
    replay.run(
        lambda messages, settings: start_last_positions_query(messages, settings, table)
    )
    return table.read()


def start_flag_changes_query(
    flagged_df: DataFrame,
    name: str,
    settings: StreamSettings,
    table: Sink,
    raised_only: bool = False,
    idle_seconds: int | None = None,
) -> StreamingQuery:
    """Append the messages whose boolean `flag` differs from that of their vehicle's previous message.

    A vehicle's flag defaults to false and resets after `idle_seconds` of inactivity without emitting an event. State
    is therefore only stored for vehicles whose flag is true, and each batch reads and writes only its own vehicles.
    """
    state_spec = TableSpec(
        f"{name}_raised",
        _LAST_MESSAGE_SCHEMA,
        key=("vehicleid",),
        deleted_if="NOT flag",
    )
    ttl_spec = state_spec.with_column("expires_at timestamp")
    state_table = ParquetTable(
        flagged_df.sparkSession,
        settings.checkpoint_dir,
        ttl_spec if idle_seconds else state_spec,
    )
    purger = Purger(state_table, idle_seconds or 0)

    def load_state(vehicles: DataFrame) -> DataFrame:
        return state_table.read_keys(vehicles.select("vehicleid")).select(
            *state_spec.columns, lit(False).alias("is_new")
        )

    def detect_changes(df: DataFrame) -> DataFrame:
        lagged_df = with_previous(
            df, ["vehicleid"], ["arrived_at", "message_id", "is_new"], ["flag"]
        )
        previous_flag = col("previous.flag").eqNullSafe(True)
        if idle_seconds is not None:
            previous_flag &= follows_within(
                "previous.arrived_at", "arrived_at", idle_seconds
            )
        changes_df = lagged_df.filter(col("is_new") & (col("flag") != previous_flag))
        return changes_df.filter("flag") if raised_only else changes_df

    def build_state_updates(df: DataFrame) -> DataFrame:
        was_stored = bool_or(~col("is_new"))
        updates_df = latest_per_key(
            df, ["vehicleid"], ["arrived_at", "message_id"], was_stored=was_stored
        )
        updates_df = updates_df.filter("flag OR was_stored")
        return (
            updates_df.withColumn(
                "expires_at", add_seconds("arrived_at", idle_seconds + 1)
            )
            if idle_seconds
            else updates_df
        )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        new_df = batch_df.withColumn("is_new", lit(True))
        # The latest row per vehicle is enough to look up state, update it and find the maximum arrival time.
        latest_df = latest_per_key(
            new_df.select(*state_spec.columns, "is_new"),
            ["vehicleid"],
            ["arrived_at", "message_id"],
        )
        with cached(new_df), cached(latest_df), cached(
            load_state(latest_df)
        ) as state_df:
            # Write state last. A retried batch may read its own state updates, but by then its output is committed.
            table.write(
                detect_changes(new_df.unionByName(state_df, allowMissingColumns=True)),
                batch.token,
            )
            state_table.write(
                build_state_updates(latest_df.unionByName(state_df)), batch.token
            )
            if idle_seconds:
                purger.advance(latest_micros(latest_df, "arrived_at"))

    return start_query(flagged_df, name, settings, process_batch)


def start_geofence_events_query(
    messages: DataFrame,
    settings: StreamSettings,
    table: Sink,
    point: WatchedPoint = WATCHED_POINT,
) -> StreamingQuery:
    """Append an 'enter' or 'exit' event to `table` whenever a vehicle crosses the geofence boundary."""
    distances_df = with_distance(
        with_coordinates(filter_identified(messages)).filter(has_coordinates()), point
    )
    is_inside = is_sighting(point)
    flagged_df = distances_df.withColumns(
        {"flag": is_inside, "event": when(is_inside, "enter").otherwise("exit")}
    )
    return start_flag_changes_query(
        flagged_df.select(*GEOFENCE_EVENTS_LAYOUT.columns, "flag"),
        "crossings",
        settings,
        table,
        idle_seconds=IDLE_SECONDS,
    )


def poi_enter_exit_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit an event when a vehicle enters or exits the geofence around the point of interest.

    State for a vehicle inside the geofence expires after an hour of inactivity, without an exit event.
    """
    replay = Replay(read_messages(spark, data_dir, "latitude", "longitude"), work_dir)
    table = replay.table(GEOFENCE_EVENTS_LAYOUT)
    replay.run(
        lambda messages, settings: start_geofence_events_query(
            messages, settings, table
        )
    )
    return table.read()


def start_fuel_alerts_query(
    messages: DataFrame, settings: StreamSettings, table: Sink
) -> StreamingQuery:
    """Append an alert to `table` for a vehicle's first low fuel reading, and for the first after each refuel."""
    is_low = col("fuellevel") < LOW_FUEL_THRESHOLD
    low_or_refuelled_df = filter_identified(messages).filter(
        is_valid_fuel_level() & (is_low | (col("fuellevel") >= REFUELLED_THRESHOLD))
    )
    return start_flag_changes_query(
        low_or_refuelled_df.withColumn("flag", is_low),
        "fuel_alerts",
        settings,
        table,
        raised_only=True,
    )


def low_fuel_alert_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Alert when a vehicle's fuel drops below 10%, suppressing further alerts until it has reached at least 20%."""
    replay = Replay(read_messages(spark, data_dir, "routeid", "fuellevel"), work_dir)
    table = replay.table(FUEL_ALERTS_LAYOUT)
    replay.run(
        lambda messages, settings: start_fuel_alerts_query(messages, settings, table)
    )
    return table.read()
