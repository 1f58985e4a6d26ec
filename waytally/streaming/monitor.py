"""The traffic monitor pipeline: encoded sensor records to `total_traffic`, `window_traffic` and `poi_traffic`.

The intake query reads and decodes each frame once. It writes sightings near the watched point, quarantines malformed
or late records, and forwards each vehicle's first and last arrival times. The counts query derives admissions from
those, updates both counts, and finally commits the offsets up to which all output has been written.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    greatest,
    isnotnull,
    isnull,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from waytally.functions.clock import timestamp_literal
from waytally.functions.geo import has_coordinates, position_status
from waytally.operators.admission import admit, admission_candidates
from waytally.operators.joins import lookup_join
from waytally.operators.messages import (
    is_sighting,
    with_coordinates,
    with_distance,
    with_expiry,
)
from waytally.operators.offsets import is_unread
from waytally.operators.rows import latest_micros, latest_per_key
from waytally.rules import (
    BATCH_SECONDS,
    IDLE_SECONDS,
    LIFETIME_SECONDS,
    TRAFFIC_KEY,
    WATCHED_POINT,
    WINDOW_SECONDS,
    WatchedPoint,
)
from waytally.session import cached, run_concurrently
from waytally.sinks.cassandra import (
    POI_TRAFFIC_BY_VEHICLE,
    CassandraStore,
    CassandraTable,
)
from waytally.sinks.folder import Folder
from waytally.sinks.layouts import (
    COORDINATE_QUARANTINE,
    FRAME_QUARANTINE,
    NEXT_OFFSETS,
    POI_TRAFFIC,
    TOTAL_TRAFFIC,
    TOTAL_TRAFFIC_UPDATES,
    WINDOW_TRAFFIC,
    TableSpec,
    Sink,
    Table,
)
from waytally.sinks.parquet import ParquetTable
from waytally.sources.frames import decode_frames
from waytally.sources.registry import Schemas
from waytally.streaming.counts import TotalCounter, WindowCounter
from waytally.streaming.expiry import Purger
from waytally.streaming.handover import StagingBuffer
from waytally.streaming.redelivery import DeduplicationState
from waytally.streaming.runtime import (
    MicroBatch,
    StreamSettings,
    start_query,
    make_batch_writer,
)

MONITOR_OFFSETS = NEXT_OFFSETS.with_column("arrived_at timestamp")
MONITOR_TABLES = (
    TOTAL_TRAFFIC,
    TOTAL_TRAFFIC_UPDATES,
    WINDOW_TRAFFIC,
    POI_TRAFFIC,
    FRAME_QUARANTINE,
    COORDINATE_QUARANTINE,
    MONITOR_OFFSETS,
)

# Each row is either an admission candidate or the intake query's next offset for one topic partition.
_RECEIVED_MESSAGES = TableSpec(
    "heard",
    f"message_id long, vehicleid string, routeid string, vehicletype string, {MONITOR_OFFSETS.schema}",
)


@dataclass(frozen=True)
class MonitorRules:
    """Counting and sighting rules. Durations are in seconds; set `slide_seconds` for sliding windows."""

    batch_seconds: int = BATCH_SECONDS
    vehicle_idle_seconds: int = IDLE_SECONDS
    total_idle_seconds: int = IDLE_SECONDS
    window_seconds: int = WINDOW_SECONDS
    slide_seconds: int | None = None
    lifetime_seconds: int = LIFETIME_SECONDS
    point: WatchedPoint = WATCHED_POINT

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if (
                name.endswith("_seconds")
                and value is not None
                and not (isinstance(value, int) and value > 0)
            ):
                raise ValueError(
                    f"{name} must be a positive whole number, not {value!r}"
                )


@dataclass(frozen=True)
class MonitorOutput:
    """The monitor's output tables. The first entry in `totals` is `total_traffic`."""

    totals: Sequence[Table]
    windows: Table
    sightings: Sink
    bad_frames: Sink
    bad_coordinates: Sink
    offsets: Table
    purger: Purger | None = None

    @classmethod
    def in_parquet(
        cls, spark: SparkSession, tables_dir: str, purge_seconds: int | None = None
    ) -> MonitorOutput:
        """Store all tables as Parquet under `tables_dir`, with `total_traffic_updates` as the history of the totals.

        Expired sightings are deleted every `purge_seconds`; None disables purging.
        """
        make_table = partial(ParquetTable, spark, tables_dir)
        sightings = make_table(POI_TRAFFIC)
        return cls(
            totals=[make_table(TOTAL_TRAFFIC), make_table(TOTAL_TRAFFIC_UPDATES)],
            windows=make_table(WINDOW_TRAFFIC),
            sightings=sightings,
            bad_frames=make_table(FRAME_QUARANTINE),
            bad_coordinates=make_table(COORDINATE_QUARANTINE),
            offsets=make_table(MONITOR_OFFSETS),
            purger=None if purge_seconds is None else Purger(sightings, purge_seconds),
        )

    def with_database(
        self, store: CassandraStore, ttl_seconds: int = LIFETIME_SECONDS
    ) -> MonitorOutput:
        """Return a copy that writes the three traffic tables to Cassandra; quarantines and offsets are unchanged."""
        return replace(
            self,
            totals=[CassandraTable(store, TOTAL_TRAFFIC)],
            windows=CassandraTable(store, WINDOW_TRAFFIC),
            sightings=CassandraTable(store, POI_TRAFFIC_BY_VEHICLE, ttl_seconds),
            purger=None,
        )

    def settle(self) -> None:
        """Wait for pending compactions and purges on the Parquet tables to finish."""
        for table in (
            *self.totals,
            self.windows,
            self.sightings,
            self.bad_frames,
            self.bad_coordinates,
            self.offsets,
        ):
            if isinstance(table, ParquetTable):
                table.settle()


def opening_offsets(
    spark: SparkSession, settings: StreamSettings, output: MonitorOutput
) -> DataFrame | None:
    """Return the offsets a previous run had committed when this checkpoint was created, or None if there were none."""
    checkpoint = Folder(spark, settings.checkpoint_dir)
    if "opening_offsets" not in checkpoint:
        if (
            "intake" in checkpoint
            or (committed_offsets := output.offsets.read()).isEmpty()
        ):
            return None
        checkpoint.publish("opening_offsets", committed_offsets.write)
    return spark.read.schema(MONITOR_OFFSETS.schema).parquet(
        checkpoint / "opening_offsets"
    )


def start_monitor(
    frames: DataFrame,
    settings: StreamSettings,
    registry: Schemas,
    output: MonitorOutput,
    rules: MonitorRules = MonitorRules(),
    starting_offsets: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Start the monitor on a stream of frames, or resume it if `settings` points to an existing checkpoint.

    A frame that arrived before the latest frame of an earlier micro-batch is quarantined as 'late', so stored counts
    are never recomputed from zero. If `starting_offsets` is given, earlier frames are skipped and counts resume from
    the stored tables; vehicle state is not restored, so active vehicles are admitted again.
    """
    monitor = _Monitor(frames.sparkSession, settings, registry, output, rules)
    if starting_offsets is not None:
        monitor.go_on_from(starting_offsets)
    intake_query = start_query(
        frames.drop("message_key"), "intake", settings, monitor.take_in
    )
    return monitor.heard.connect(intake_query, monitor.start_counts)


class _Monitor:
    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        registry: Schemas,
        output: MonitorOutput,
        rules: MonitorRules,
    ) -> None:
        self._registry = registry
        self._output = output
        self._rules = rules
        self._recent = DeduplicationState(spark, settings, "intake")
        self._totals = TotalCounter(
            spark,
            settings,
            output.totals,
            rules.batch_seconds,
            rules.total_idle_seconds,
        )
        self._windows = WindowCounter(
            spark, settings, output.windows, rules.window_seconds, rules.slide_seconds
        )
        self._redelivers_later = settings.redelivery_seconds > 0
        self._opening: tuple[DataFrame, int] | None = None
        self.heard = StagingBuffer(spark, settings, _RECEIVED_MESSAGES)

    def go_on_from(self, offsets: DataFrame) -> None:
        self._opening, clock = (
            offsets.drop("arrived_at"),
            offsets.count(),
        ), latest_micros(offsets, "arrived_at")
        self._recent.open_at(clock)
        self._totals.open_with(
            latest_per_key(self._output.totals[0].read(), TRAFFIC_KEY, ["timestamp"])
        )
        self._windows.open_with(
            self._output.windows.read().filter(
                col("timestamp") > timestamp_literal(clock)
            )
        )

    def take_in(self, frames: DataFrame, batch: MicroBatch) -> None:
        output = self._output
        clock = timestamp_literal(self._recent.clock(batch))
        sinks = {
            "sighting": output.sightings,
            "bad_frame": output.bad_frames,
            "bad_place": output.bad_coordinates,
        }
        with cached(self._judge(frames, clock)) as classified:
            max_ts = unix_micros(greatest(F.max("arrived_at"), clock))
            max_ts, targets = classified.select(max_ts, collect_set("target")).first()
            aggs = (F.max("topic_offset") + 1).alias("next_offset"), timestamp_literal(
                max_ts
            ).alias("arrived_at")
            offsets = classified.groupBy("topic_partition").agg(*aggs)
            candidates = admission_candidates(
                classified, self._rules.vehicle_idle_seconds
            )
            # If frames can be redelivered later, track all IDs so that duplicates are not mistaken for late frames.
            tracked = (
                classified
                if self._redelivers_later
                else classified.filter(isnotnull("target"))
            )
            with cached(self._recent.unseen(tracked, batch)) as deduped:
                writes = [
                    partial(
                        make_batch_writer(sinks[name], col("target") == name),
                        deduped,
                        batch,
                    )
                    for name in targets
                ]
                writes.append(partial(self._recent.remember, deduped, max_ts, batch))
                self.heard.write(
                    candidates.unionByName(offsets, allowMissingColumns=True),
                    batch.token,
                    alongside=writes,
                )
        if output.purger is not None:
            output.purger.advance(max_ts)

    def start_counts(
        self, staged: DataFrame, settings: StreamSettings
    ) -> StreamingQuery:
        admissions = admit(
            staged, idle_seconds=self._rules.vehicle_idle_seconds
        ).select(*TRAFFIC_KEY, "arrived_at")
        offsets = staged.filter(isnotnull("next_offset")).select(
            *MONITOR_OFFSETS.columns
        )
        return start_query(
            admissions.unionByName(offsets, allowMissingColumns=True),
            "counts",
            settings,
            self._count,
        )

    def _count(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            batch_df.count()
            admissions = batch_df.filter(isnull("next_offset"))
            counters = self._totals, self._windows
            run_concurrently(
                batch_df.sparkSession,
                *(partial(counter, admissions, batch) for counter in counters),
            )
            self._output.offsets.write(
                batch_df.filter(isnotnull("next_offset")), batch.token
            )

    def _judge(self, frames: DataFrame, clock: Column) -> DataFrame:
        """Decode the unread frames and set `target` to each row's destination table, if any."""
        if self._opening is not None:
            offsets, num_partitions = self._opening
            frames = lookup_join(
                frames,
                offsets,
                ["topic_partition"],
                num_partitions,
                "topic_offset",
                "left",
            )
            frames = frames.filter(is_unread()).drop("next_offset")
        rules = self._rules
        is_decoded = col("status") == "ok"
        decoded = decode_frames(frames, self._registry, late=col("arrived_at") < clock)
        enriched = with_distance(with_coordinates(decoded), rules.point)
        target = when(~is_decoded, "bad_frame").when(~has_coordinates(), "bad_place")
        return with_expiry(
            enriched, rules.batch_seconds, rules.lifetime_seconds
        ).withColumns(
            {
                "target": target.when(is_sighting(rules.point), "sighting"),
                "status": when(is_decoded, position_status()).otherwise(col("status")),
            }
        )
