"""Cassandra sink for the traffic tables. Requires the Spark Cassandra connector on the classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from waytally.sinks.layouts import POI_VEHICLES, TableSpec

CONNECTOR = "org.apache.spark.sql.cassandra"

# Cassandra keeps the latest sighting per vehicle and expires it via TTL.
POI_TRAFFIC_BY_VEHICLE = replace(POI_VEHICLES, name="poi_traffic")
BOOKKEEPING_COLUMNS = ("message_id", "arrived_at", "expires_at")

TABLE_DEFINITIONS = """\
CREATE TABLE IF NOT EXISTS {keyspace}.total_traffic (
    routeid text, vehicletype text, totalcount bigint, timestamp timestamp, recorddate text,
    PRIMARY KEY ((routeid, recorddate), vehicletype));
CREATE TABLE IF NOT EXISTS {keyspace}.window_traffic (
    routeid text, vehicletype text, totalcount bigint, timestamp timestamp, recorddate text,
    PRIMARY KEY ((routeid, recorddate), timestamp, vehicletype));
CREATE TABLE IF NOT EXISTS {keyspace}.poi_traffic (
    vehicleid text, distance double, vehicletype text, timestamp timestamp, lat double, lng double,
    PRIMARY KEY (vehicleid));
"""


@dataclass(frozen=True)
class CassandraStore:
    """Connection settings for the keyspace that holds the traffic tables."""

    host: str
    keyspace: str
    port: int = 9042
    keep_alive_ms: int = 10_000
    connector_options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class CassandraTable:
    """A Cassandra table. Every insert is an upsert, so replayed batches need no idempotency token."""

    store: CassandraStore
    layout: TableSpec
    lifetime_seconds: int | None = None

    def writer_options(self) -> dict[str, str]:
        """Return the connector options for this table."""
        options = {
            "keyspace": self.store.keyspace,
            "table": self.layout.name,
            "spark.cassandra.connection.host": self.store.host,
            "spark.cassandra.connection.port": str(self.store.port),
            "spark.cassandra.connection.keepAliveMS": str(self.store.keep_alive_ms),
            **self.store.connector_options,
        }
        if self.lifetime_seconds is not None:
            options["ttl"] = str(self.lifetime_seconds)
        return options

    def write(self, rows: DataFrame, token: str | None = None) -> None:
        """Upsert the rows."""
        self.as_stored(rows).write.format(CONNECTOR).options(
            **self.writer_options()
        ).mode("append").save()

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return (
            SparkSession.active()
            .read.format(CONNECTOR)
            .options(**self.writer_options())
            .load()
        )

    def as_stored(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns and the latest row per key, since the connector does not guarantee write order."""
        output_rows = self.layout.shape(rows).drop(*BOOKKEEPING_COLUMNS)
        if len(self.layout.key) == 1:
            # Cassandra rejects empty partition keys, which would fail the stream on the same record at every retry.
            # Escape empty keys with a tilde prefix, and do the same for all-tilde keys to avoid collisions.
            (key,) = self.layout.key
            output_rows = output_rows.withColumn(
                key, regexp_replace(key, r"\A(~*)\z", "~$1")
            )
        return output_rows
