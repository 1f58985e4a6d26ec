"""Streaming guarantees beyond the output rows: bounded memory, corrections, quarantines and write ordering."""

from __future__ import annotations

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from tests.hardships import crash_after_write, split_replays_after
from tests.support import (
    make_arrow_table,
    at,
    epoch_ms,
    make_message,
    to_sorted_rows,
    write_tables,
)
from waytally.sinks.layouts import (
    CLOCK_QUARANTINE,
    COORDINATE_QUARANTINE,
    POI_TRAFFIC,
    WINDOW_TRAFFIC,
    TableSpec,
)
from waytally.sinks.parquet import ParquetTable
from waytally.sources.files import stream_folder
from waytally.sources.tables import SCHEMAS
from waytally.streaming.admissions import resend_dedup_stream
from waytally.streaming.counts import (
    total_traffic_stream,
    window_traffic_sliding_stream,
)
from waytally.streaming.event_time import window_traffic_event_time_stream
from waytally.streaming.handover import StagingBuffer
from waytally.streaming.recovery import NEXT_OFFSETS, restart_from_committed_offsets
from waytally.streaming.replay import Replay
from waytally.streaming.runtime import (
    StreamSettings,
    running,
    start_query,
    make_batch_writer,
)
from waytally.streaming.vehicles import (
    FUEL_ALERTS_LAYOUT,
    poi_enter_exit_stream,
    start_fuel_alerts_query,
)
from waytally.streaming.watched_point import (
    poi_traffic_purge_stream,
    poi_traffic_stream,
)


def test_large_replay_delivers_small_batches_in_arrival_order(spark, monkeypatch):
    monkeypatch.setattr(
        "waytally.streaming.replay.MAX_TASK_RECORDS",
        100 / spark.sparkContext.defaultParallelism,
    )
    records_df = spark.range(1200).selectExpr(
        "id AS message_id", "timestamp_seconds(id * id % 1201) AS arrived_at"
    )
    batches = []

    def collect_batch(batch_df, batch):
        batches.append(to_sorted_rows(batch_df, "arrived_at", "message_id"))

    Replay(records_df).run(
        lambda stream_df, settings: start_query(
            stream_df, "notes", settings, collect_batch
        )
    )
    assert [row for batch in batches for row in batch] == to_sorted_rows(
        records_df, "arrived_at", "message_id"
    )
    assert len(batches) == 12 and max(map(len, batches)) < 120


@pytest.mark.parametrize("size", [300, 600])
def test_more_readings_increase_batch_count_not_batch_size(
    spark, tmp_path, monkeypatch, size
):
    monkeypatch.setattr(
        "waytally.streaming.admissions.READINGS_PER_TASK", 50, raising=False
    )
    # Even messages repeat a reading after exactly an hour, odd ones after 62 minutes.
    messages = [
        make_message(i, 60 * i, ts_ms=i % (62 if i % 2 else 60)) for i in range(size)
    ]
    deduplicated_df = resend_dedup_stream(
        spark, write_tables(tmp_path / "data", sensor_messages=messages), str(tmp_path)
    )

    assert to_sorted_rows(deduplicated_df, "message_id") == [
        (i,) for i in range(size) if i < 60 or i % 2
    ]
    slice_sizes = [
        len(pq.read_table(folder))
        for folder in (tmp_path / "delivered").glob("slice=*")
    ]
    assert sum(slice_sizes) == size and max(slice_sizes) < 120
    assert (
        len(list((tmp_path / "tables" / "distinct_readings").glob("commit=*")))
        == size // 100
    )


def test_idle_vehicles_and_totals_are_evicted_from_state(spark, tmp_path, monkeypatch):
    arrival_hours = {"early": 0, "later": 10, "last": 10.5}
    messages = [
        make_message(i, hour * 3600, name, routeid=name)
        for i, (name, hour) in enumerate(arrival_hours.items())
    ]
    split_replays_after(monkeypatch, 1, 2)
    total_traffic_stream(
        spark, write_tables(tmp_path / "data", sensor_messages=messages), str(tmp_path)
    )

    vehicles_df = (
        spark.read.format("statestore")
        .load(f"{tmp_path}/checkpoints/counts")
        .select("key.vehicleid")
    )
    totals_df = spark.read.parquet(f"{tmp_path}/checkpoints/live_totals/for-batch-3")
    assert (
        to_sorted_rows(vehicles_df.distinct())
        == to_sorted_rows(totals_df, "routeid")
        == [("last",), ("later",)]
    )
    assert not (tmp_path / "checkpoints" / "live_totals" / "for-batch-1").exists()


def test_out_of_order_event_retracts_admission_and_invalid_timestamps_are_quarantined(
    spark, tmp_path, monkeypatch
):
    messages = [
        make_message(1, 0),
        make_message(2, 3700),
        make_message(3, 3710, ts_ms=epoch_ms(3500)),
        make_message(4, 3720, "v2", ts_ms=epoch_ms(3119)),
        make_message(5, 3730, "v2", ts_ms=epoch_ms(3791)),
        *[make_message(6, 3740, "v2", ts_ms=None)] * 2,
    ]
    split_replays_after(monkeypatch, 2)
    data_dir = write_tables(tmp_path / "data", sensor_messages=messages)
    windows_df = window_traffic_event_time_stream(spark, data_dir, str(tmp_path))

    assert to_sorted_rows(windows_df, "timestamp", "totalcount") == [(at(60), 1)]
    assert to_sorted_rows(
        ParquetTable(spark, f"{tmp_path}/tables", WINDOW_TRAFFIC).read()
    ) == to_sorted_rows(windows_df)
    written_rows = to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/tables/window_traffic"),
        "timestamp",
        "totalcount",
    )
    assert written_rows == [(at(60), 1), (at(3720), 0), (at(3720), 1)]
    quarantine_df = ParquetTable(spark, f"{tmp_path}/tables", CLOCK_QUARANTINE).read()
    assert to_sorted_rows(quarantine_df, "message_id", "status") == [
        (4, "late"),
        (5, "early"),
        (6, "no_clock"),
    ]


def test_window_and_slide_durations_are_configurable(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, sensor_messages=[make_message(1, 0, "a"), make_message(2, 45, "b")]
    )
    windows_df = window_traffic_sliding_stream(
        spark, data_dir, window_seconds=80, slide_seconds=40
    )
    expected = [
        (at(start), at(start) + timedelta(seconds=80), count)
        for start, count in [(-40, 1), (0, 2), (40, 1)]
    ]
    assert (
        to_sorted_rows(windows_df, "window_start", "window_end", "totalcount")
        == expected
    )


def test_unparseable_coordinates_are_quarantined_or_fail_the_stream(spark, tmp_path):
    messages = [
        make_message(1, 0),
        *[make_message(2, 0, latitude="34,1")] * 2,
        make_message(3, 0, longitude=None),
    ]
    data_dir = write_tables(tmp_path / "data", sensor_messages=messages)

    assert to_sorted_rows(
        poi_traffic_stream(spark, data_dir, f"{tmp_path}/lenient"), "message_id"
    ) == [(1,)]
    quarantine_df = ParquetTable(
        spark, f"{tmp_path}/lenient/tables", COORDINATE_QUARANTINE
    ).read()
    assert to_sorted_rows(quarantine_df, "status", "latitude") == [
        ("missing", "34.1"),
        ("unreadable", "34,1"),
    ]

    with pytest.raises(StreamingQueryException, match="unreadable coordinates in"):
        poi_traffic_stream(
            spark, data_dir, f"{tmp_path}/strict", fail_on_unreadable=True
        )
    assert (
        ParquetTable(spark, f"{tmp_path}/strict/tables", POI_TRAFFIC)
        .read_with_expired()
        .isEmpty()
    )


def test_offsets_are_committed_only_after_output_is_written(
    spark, tmp_path, monkeypatch
):
    messages = [make_message(i, 0, topic_partition=i % 2) for i in range(6)] + [
        make_message(6, 0, None)
    ]
    commit = {
        "commit_id": 1,
        "group_name": "monitor",
        "topic_partition": 1,
        "next_offset": 4,
        "committed_at": at(0),
    }
    data_dir = write_tables(
        tmp_path / "data", sensor_messages=messages, consumer_commits=[commit]
    )
    offsets_table = ParquetTable(spark, f"{tmp_path}/tables", NEXT_OFFSETS)

    crash_after_write(monkeypatch, 1, "traffic_seen")
    with pytest.raises(StreamingQueryException, match="power cut"):
        restart_from_committed_offsets(spark, data_dir, str(tmp_path))
    assert to_sorted_rows(offsets_table.read()) == []

    assert to_sorted_rows(
        restart_from_committed_offsets(spark, data_dir, str(tmp_path)),
        "messages",
        "admitted",
    ) == [(4, 1)]
    assert to_sorted_rows(offsets_table.read()) == [(0, 7), (1, 6)]


def test_resuming_replay_raises_if_input_changed(spark, tmp_path):
    messages = [make_message(i, i, f"v{i}") for i in range(8)]
    poi_traffic_stream(
        spark,
        write_tables(tmp_path / "data", sensor_messages=messages[:4]),
        str(tmp_path),
    )
    with pytest.raises(ValueError, match="records have changed"):
        poi_traffic_stream(
            spark,
            write_tables(tmp_path / "data", sensor_messages=messages),
            str(tmp_path),
        )
    assert not spark.streams.active


def test_purged_sightings_are_deleted_from_disk(spark, tmp_path, monkeypatch):
    messages = [
        make_message(i, second) for i, second in enumerate([0, 1, 200, 280, 285])
    ]
    data_dir = write_tables(
        tmp_path / "data",
        sensor_messages=[*messages, make_message(9, 404, latitude="far")],
    )
    split_replays_after(monkeypatch, 1, 3)
    purge_summary = to_sorted_rows(
        poi_traffic_purge_stream(spark, data_dir, str(tmp_path))
    )
    assert purge_summary == [
        (at(5), 2, 2, 0),
        (at(205), 1, 1, 0),
        (at(285), 1, 1, 0),
        (at(290), 1, 0, 1),
    ]
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/tables/poi_traffic"), "message_id"
    ) == [(4,)]


def test_batch_looks_up_each_stored_flag_once(spark, tmp_path, monkeypatch):
    lookup_count = spark.sparkContext.accumulator(0)
    read_keys = ParquetTable.read_keys
    count_lookup_udf = udf(
        lambda: lookup_count.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        ParquetTable,
        "read_keys",
        lambda table, keys: read_keys(table, keys).filter(count_lookup_udf()),
    )
    inside = [make_message(i, i, f"v{i}") for i in range(3)]
    outside = [make_message(3 + i, 3 + i, f"v{i}", latitude="40") for i in range(2)]
    split_replays_after(monkeypatch, 3)
    events_df = poi_enter_exit_stream(
        spark, write_tables(tmp_path, sensor_messages=inside + outside)
    )
    assert to_sorted_rows(events_df, "event") == [("enter",)] * 3 + [("exit",)] * 2
    assert lookup_count.value == 2


def test_duplicates_invalid_messages_and_empty_batches_emit_no_extra_crossings(
    spark, tmp_path, monkeypatch
):
    # Synthetic edge cases: null and empty vehicle IDs, and missing or unparseable coordinates.
    messages = [
        *[make_message(1, 0, "")] * 3,
        make_message(2, 1, None),
        make_message(3, 2, "", latitude=None),
        make_message(4, 3, "", longitude="west"),
        *[make_message(5, 3600, "", latitude="40")] * 2,
        make_message(6, 3600, ""),
        make_message(7, 7201, "", latitude="40"),
    ]
    split_replays_after(monkeypatch, 2, 3, 6, 7, 9)
    events_df = poi_enter_exit_stream(
        spark, write_tables(tmp_path, sensor_messages=messages)
    )
    assert to_sorted_rows(events_df, "message_id", "vehicleid", "event") == [
        (1, "", "enter"),
        (5, "", "exit"),
        (6, "", "enter"),
    ]


def feed(landing_dir, queries, batches: list[list[dict]]):
    """Write one file per batch of messages, yielding the batch index once all queries have processed it."""
    for batch_index, messages in enumerate(batches):
        pq.write_table(
            make_arrow_table("sensor_messages", messages), landing_dir / "_upload"
        )
        (landing_dir / "_upload").rename(landing_dir / f"{batch_index}.parquet")
        for query in queries:
            query.processAllAvailable()
        yield batch_index


def test_small_batch_writes_only_its_own_vehicles_regardless_of_state_size(
    spark, tmp_path, tmp_path_factory
):
    landing_dir = tmp_path_factory.mktemp("landing")
    alerts_table = ParquetTable(spark, f"{tmp_path}/tables", FUEL_ALERTS_LAYOUT)
    fleet_batch = [make_message(i, 0, f"v{i}", fuellevel=5.0) for i in range(3000)]
    fuel_levels = [50.0, 5.0, 5.0, 50.0, 50.0] * 10
    small_batches = [
        [make_message(3000 + i, 1 + i, "v7", fuellevel=level)]
        for i, level in enumerate(fuel_levels)
    ]
    messages_df = stream_folder(spark, str(landing_dir), SCHEMAS["sensor_messages"])
    with running(
        start_fuel_alerts_query(
            messages_df, StreamSettings(str(tmp_path), 0, 2), alerts_table
        )
    ) as queries:
        list(feed(landing_dir, queries, [fleet_batch, *small_batches]))
    commit_dirs = sorted((tmp_path / "fuel_alerts_raised").glob("commit=*"))
    initial_count, compacted_count, *later_counts = (
        len(pq.read_table(commit_dir)) for commit_dir in commit_dirs
    )
    assert (initial_count, compacted_count, later_counts) == (
        3000,
        2999,
        [1, 1, 1, 1, 0] + [0, 1, 1, 1, 0] * 9,
    )
    assert alerts_table.read().count() == 3010


def test_downstream_query_reads_each_row_once_and_staging_folders_stay_bounded(
    spark, tmp_path, tmp_path_factory
):
    landing_dir = tmp_path_factory.mktemp("landing")
    settings = StreamSettings(str(tmp_path), 0, 1)
    received_rows = []
    staging = StagingBuffer(spark, settings, TableSpec("ids", "message_id long"))
    messages_df = stream_folder(spark, str(landing_dir), SCHEMAS["sensor_messages"])

    def start_downstream(ids_df, downstream_settings):
        return start_query(
            ids_df,
            "follower",
            downstream_settings,
            lambda batch_df, batch: received_rows.extend(to_sorted_rows(batch_df)),
        )

    with running(
        staging.connect(
            start_query(messages_df, "leader", settings, make_batch_writer(staging)),
            start_downstream,
        )
    ) as queries:
        for _ in feed(landing_dir, queries, [[make_message(i, i)] for i in range(50)]):
            assert len(list((tmp_path / "ids_handover").glob("batch-*"))) <= 5
    assert received_rows == [(i,) for i in range(50)]
