"""The input tables. Each is a file or directory at `<data_dir>/<name>.parquet`, read with its declared schema."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class SensorField(NamedTuple):
    """A sensor message field: its wire name, its column name, and its type in both Avro and Spark."""

    wire_name: str
    column: str
    kind: str


# The eight required fields of a sensor message.
SENSOR_FIELDS = (
    SensorField("vehicleId", "vehicleid", "string"),
    SensorField("vehicleType", "vehicletype", "string"),
    SensorField("routeId", "routeid", "string"),
    SensorField("longitude", "longitude", "string"),
    SensorField("latitude", "latitude", "string"),
    SensorField("timestamp", "ts_ms", "long"),
    SensorField("speed", "speed", "double"),
    SensorField("fuelLevel", "fuellevel", "double"),
)
SENSOR_COLUMNS = tuple(field.column for field in SENSOR_FIELDS)
SENSOR_SCHEMA = ", ".join(f"{field.column} {field.kind}" for field in SENSOR_FIELDS)

# Message metadata: its id, its topic partition and offset, and the time it first reached the monitor.
ENVELOPE_SCHEMA = (
    "message_id long, topic_partition long, topic_offset long, arrived_at timestamp"
)

_CIRCLE_SCHEMA = "latitude double, longitude double, radius double"
_COUNT_LOG_SCHEMA = "write_id long, routeid string, vehicletype string, totalcount long, written_at timestamp, recorddate string"

SCHEMAS = {
    "sensor_messages": f"{ENVELOPE_SCHEMA}, {SENSOR_SCHEMA}",
    "sensor_frames": f"{ENVELOPE_SCHEMA}, message_key string, payload binary",
    "sensor_schemas": "schema_id long, subject_name string, schema_version int, schema_json string",
    "schema_registrations": "schema_id long, registered_at timestamp",
    "sensor_lines": "line_id long, file_name string, line_text string",
    "consumer_commits": (
        "commit_id long, group_name string, topic_partition long, next_offset long, committed_at timestamp"
    ),
    "pois": f"poi_id long, poi_name string, {_CIRCLE_SCHEMA}, routeid string, vehicletype string",
    "geofences": f"geofence_id long, geofence_name string, {_CIRCLE_SCHEMA}",
    "total_traffic_log": _COUNT_LOG_SCHEMA,
    "total_traffic_run_log": _COUNT_LOG_SCHEMA,
    "window_traffic_log": _COUNT_LOG_SCHEMA,
    "poi_traffic_log": (
        "write_id long, vehicleid string, distance double, vehicletype string, written_at timestamp, "
        "lat double, lng double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_messages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read `message_id`, `arrived_at`, `vehicleid` and any extra `columns` from the decoded sensor messages."""
    return read_table(spark, data_dir, "sensor_messages").select(
        "message_id", "arrived_at", "vehicleid", *columns
    )
