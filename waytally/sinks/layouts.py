"""Output table specifications, and the specs of tables shared by several jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame

from waytally.operators.rows import latest_per_key
from waytally.rules import TRAFFIC_KEY
from waytally.sources.tables import ENVELOPE_SCHEMA


@dataclass(frozen=True)
class TableSpec:
    """A table's name, flat schema and write semantics.

    Without a `key`, writes append. With one they upsert: the row with the greatest `version` columns is kept, and
    ties go to the latest write. If that row matches the SQL condition `deleted_if`, the key is deleted. In a table
    with an `expires_at` column, rows expire at that time. A `followed` table is a streaming source for other jobs: it
    is append-only and never compacted.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    followed: bool = False
    deleted_if: str = "false"

    @property
    def columns(self) -> list[str]:
        return [column_ddl.split()[0] for column_ddl in self.schema.split(",")]

    @property
    def expires(self) -> bool:
        return "expires_at" in self.columns

    def with_column(self, column_ddl: str) -> TableSpec:
        """Return a copy of this spec with an extra column, which readers using the original spec don't see."""
        return replace(self, schema=f"{self.schema}, {column_ddl}")

    def shape(self, df: DataFrame) -> DataFrame:
        """Select the table's columns and deduplicate by key. Without a `version`, keys must already be unique."""
        df = df.select(*self.columns)
        return latest_per_key(df, self.key, self.version) if self.version else df


class Sink(Protocol):
    """A table that a stream can write to."""

    def write(self, df: DataFrame, token: str | None = None) -> None:
        """Write the rows. Repeating a write with the same token must leave the table unchanged."""


class Table(Sink, Protocol):
    """A sink that can be read back."""

    def read(self) -> DataFrame:
        """Return the table's current rows."""


_COUNTS_SCHEMA = "routeid string, vehicletype string, totalcount long, timestamp timestamp, recorddate string"
_ZERO_COUNT_CONDITION = "totalcount = 0"
_SIGHTINGS_SCHEMA = (
    "message_id long, vehicleid string, distance double, vehicletype string, timestamp timestamp, "
    "lat double, lng double, expires_at timestamp"
)

TOTAL_TRAFFIC = TableSpec(
    "total_traffic",
    _COUNTS_SCHEMA,
    key=(*TRAFFIC_KEY, "recorddate"),
    version=("timestamp",),
)
TOTAL_TRAFFIC_UPDATES = TableSpec(
    "total_traffic_updates",
    _COUNTS_SCHEMA,
    key=(*TRAFFIC_KEY, "timestamp"),
    deleted_if=_ZERO_COUNT_CONDITION,
)
WINDOW_TRAFFIC = TableSpec(
    "window_traffic",
    _COUNTS_SCHEMA,
    key=(*TRAFFIC_KEY, "recorddate", "timestamp"),
    deleted_if=_ZERO_COUNT_CONDITION,
)
POI_TRAFFIC = TableSpec("poi_traffic", _SIGHTINGS_SCHEMA)
POI_VEHICLES = TableSpec(
    "poi_vehicles",
    f"{_SIGHTINGS_SCHEMA}, arrived_at timestamp",
    key=("vehicleid",),
    version=("arrived_at", "message_id"),
)
NEXT_OFFSETS = TableSpec(
    "next_offsets",
    "topic_partition long, next_offset long",
    key=("topic_partition",),
    version=("next_offset",),
)

FRAME_QUARANTINE = TableSpec(
    "frame_quarantine", f"{ENVELOPE_SCHEMA}, status string, payload binary"
)
COORDINATE_QUARANTINE = TableSpec(
    "coordinate_quarantine",
    "message_id long, arrived_at timestamp, vehicleid string, status string, latitude string, longitude string",
)
CLOCK_QUARANTINE = TableSpec(
    "clock_quarantine",
    "message_id long, arrived_at timestamp, vehicleid string, status string, ts_ms long",
)
