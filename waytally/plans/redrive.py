"""Redrive frames quarantined for an unknown schema, and republish stored messages in the topic's wire format."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, isnull, lit

from waytally.operators.admission import admit
from waytally.operators.counts import running_totals, window_counts
from waytally.operators.joins import lookup_join
from waytally.operators.rows import union_with_target
from waytally.rules import TRAFFIC_KEY
from waytally.session import cut_lineage, run_concurrently, work_folder
from waytally.sinks.frames import encode_frames
from waytally.sinks.layouts import (
    FRAME_QUARANTINE,
    TOTAL_TRAFFIC_UPDATES,
    WINDOW_TRAFFIC,
    TableSpec,
)
from waytally.sinks.parquet import ParquetTable
from waytally.sources.frames import decode_frames, header_schema_id
from waytally.sources.registry import Schemas, table_registry
from waytally.sources.tables import SCHEMAS, SENSOR_COLUMNS, read_table

RELEASED_MESSAGES = TableSpec("decoded_messages", SCHEMAS["sensor_messages"])
ADMISSIONS = TableSpec(
    "admissions",
    "vehicleid string, routeid string, vehicletype string, arrived_at timestamp",
)
COUNTS_BEFORE = TableSpec(
    "counts_before_redrive",
    "target string, routeid string, vehicletype string, timestamp timestamp, totalcount long",
)
PUBLISHED_FRAMES = TableSpec(
    "published_frames", SCHEMAS["sensor_frames"], followed=True
)
INCOMPLETE_MESSAGES = TableSpec("incomplete_messages", SCHEMAS["sensor_messages"])


class FrameArchive:
    """Keeps one folder's message, admission, quarantine and count tables consistent across redrives."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        open_table = partial(ParquetTable, spark, folder)
        self.messages = open_table(RELEASED_MESSAGES)
        self.admissions = open_table(ADMISSIONS)
        self.quarantine = open_table(FRAME_QUARANTINE)
        self.totals = open_table(TOTAL_TRAFFIC_UPDATES)
        self.windows = open_table(WINDOW_TRAFFIC)

    def load(
        self, frames: DataFrame, registry: Schemas, registrations: DataFrame
    ) -> None:
        """Populate the tables as of arrival time, treating each schema as unknown before its `registered_at`."""
        with_ids = frames.withColumn("schema_id", header_schema_id())
        enriched = lookup_join(
            with_ids,
            registrations,
            ["schema_id"],
            registrations.count(),
            "message_id",
            "left",
        )
        is_unregistered = col("arrived_at") < col("registered_at")
        self._store(
            cut_lineage(
                decode_frames(
                    enriched.distinct(), registry, unknown_schema=is_unregistered
                )
            )
        )

    def redrive(self, registry: Schemas) -> None:
        """Retry frames with an unknown schema, store those that decode and correct both count tables.

        The rest stay quarantined with an updated status. The quarantine is written last, so an interrupted redrive
        is safe to rerun. Nothing is written if no status changes.
        """
        quarantined = self.quarantine.read()
        is_unknown_schema = col("status") == "unknown_schema"
        retried = cut_lineage(
            decode_frames(
                quarantined.filter(is_unknown_schema).drop("status"), registry
            )
        )
        if not retried.filter(~is_unknown_schema).isEmpty():
            self._store(
                retried.unionByName(
                    quarantined.filter(~is_unknown_schema), allowMissingColumns=True
                )
            )

    def counts(self) -> DataFrame:
        """Return the union of both count tables, with `target` identifying the table."""
        return COUNTS_BEFORE.shape(
            union_with_target(
                total_traffic=self.totals.read(), window_traffic=self.windows.read()
            )
        )

    def _store(self, decoded: DataFrame) -> None:
        is_decoded = col("status") == "ok"
        self.messages.write(
            decoded.filter(is_decoded).join(
                self.messages.read(), "message_id", "left_anti"
            )
        )
        self._admit_anew(
            cut_lineage(decoded.filter(is_decoded).select("vehicleid").distinct())
        )
        admissions = self.admissions.read()
        run_concurrently(
            self._spark,
            partial(_upsert_corrections, self.totals, running_totals(admissions)),
            partial(_upsert_corrections, self.windows, window_counts(admissions)),
        )
        self.quarantine.replace(decoded.filter(~is_decoded))

    def _admit_anew(self, vehicles: DataFrame) -> None:
        """Recompute admissions for `vehicles`. A redriven message can only supersede its own vehicle's later ones."""
        join_vehicles = partial(
            lookup_join,
            lookup=vehicles,
            keys=["vehicleid"],
            lookup_rows=vehicles.count(),
        )
        unaffected = join_vehicles(
            self.admissions.read(), spread_by="arrived_at", how="left_anti"
        )
        recomputed = admit(join_vehicles(self.messages.read(), spread_by="message_id"))
        self.admissions.replace(unaffected.unionByName(recomputed.drop("message_id")))


def frame_quarantine_redrive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Redrive frames that arrived before their schema was registered, and return both counts before and after."""
    folder = work_folder(spark, work_dir)
    registry = table_registry(read_table(spark, data_dir, "sensor_schemas"))
    archive = FrameArchive(spark, folder)
    before = ParquetTable(spark, folder, COUNTS_BEFORE)
    if before.is_new:
        frames = read_table(spark, data_dir, "sensor_frames").drop("message_key")
        archive.load(
            frames, registry, read_table(spark, data_dir, "schema_registrations")
        )
        before.write(archive.counts())
    archive.redrive(registry)

    after = archive.counts().withColumnRenamed("totalcount", "count_after")
    join_keys = ["target", *TRAFFIC_KEY, "timestamp"]
    return (
        before.read()
        .withColumnRenamed("totalcount", "count_before")
        .join(after, join_keys, "full")
    )


def sensor_frames_publish(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, schema_id: int = 21
) -> DataFrame:
    """Publish stored messages as frames to a folder the monitor can read, and quarantine incomplete messages.

    Returns the union of both tables: each message's `status`, plus its key and hex-encoded frame if the status is 'ok'.
    Reruns only append messages that are in neither table.
    """
    open_table = partial(ParquetTable, spark, work_folder(spark, work_dir))
    published = open_table(PUBLISHED_FRAMES)
    quarantine = open_table(INCOMPLETE_MESSAGES)
    processed_ids = (
        published.read()
        .select("message_id")
        .union(quarantine.read().select("message_id"))
    )
    messages = read_table(spark, data_dir, "sensor_messages").join(
        processed_ids, "message_id", "left_anti"
    )
    is_incomplete = array_contains(array(*map(isnull, SENSOR_COLUMNS)), True)
    # Deduplicate after encoding, because distinct() on the raw rows would normalize -0.0 to 0.0.
    run_concurrently(
        spark,
        partial(
            published.write,
            encode_frames(messages.filter(~is_incomplete), schema_id).distinct(),
        ),
        partial(quarantine.write, messages.filter(is_incomplete).distinct()),
    )
    payload_hex = F.hex("payload").alias("payload_hex")
    frames = published.read().select(
        "message_id", lit("ok").alias("status"), "message_key", payload_hex
    )
    incomplete = quarantine.read().select(
        "message_id", lit("incomplete").alias("status")
    )
    return frames.unionByName(incomplete, allowMissingColumns=True)


def _upsert_corrections(table: ParquetTable, counts: DataFrame) -> None:
    """Upsert new and changed counts, and write a zero-count tombstone for each obsolete row."""
    stored = table.read().withColumnRenamed("totalcount", "stored")
    joined = counts.join(
        stored, [*TRAFFIC_KEY, "timestamp", "recorddate"], "full"
    ).fillna({"totalcount": 0})
    table.write(joined.filter(~col("totalcount").eqNullSafe(col("stored"))))
