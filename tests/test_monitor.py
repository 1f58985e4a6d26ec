"""End-to-end monitor tests, checked against a pure-Python reference implementation."""

from __future__ import annotations

import logging
import threading
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.by_hand import window_end, parse_position
from tests.frames import (
    SENSOR_TYPES,
    decode,
    make_frame,
    framed,
    encode_payload,
    make_record_schema,
    make_registry_rows,
)
from tests.hardships import crash_after_write
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    great_circle_km,
    make_message,
    to_sorted_rows,
    read_table_rows,
    write_tables,
)
from waytally.cli import main
from waytally.config import load_config
from waytally.plans.redrive import frame_quarantine_redrive
from waytally.rules import WatchedPoint
from waytally.service import run_monitor
from waytally.sinks import layouts
from waytally.sinks.parquet import ParquetTable
from waytally.sources.files import stream_folder
from waytally.sources.kafka import frames_from_records
from waytally.sources.registry import StoredRegistry
from waytally.streaming.monitor import MonitorOutput, MonitorRules, start_monitor
from waytally.streaming.monitor_replays import (
    traffic_monitor_app,
    traffic_monitor_cold_recovery,
    traffic_monitor_live,
)
from waytally.streaming.runtime import StreamSettings


def load_readings(data_dir) -> list[dict]:
    schemas = {
        row["schema_id"]: row["schema_json"]
        for row in read_table_rows(data_dir, "sensor_schemas")
    }
    frames = {
        (row["arrived_at"], row["message_id"]): row
        for row in read_table_rows(data_dir, "sensor_frames")
    }
    return [
        frames[key] | decode(frames[key]["payload"], schemas) for key in sorted(frames)
    ]


def expected_writes(data_dir, rules: MonitorRules = MonitorRules()) -> list[tuple]:
    return compute_expected_writes(load_readings(data_dir), rules)


def compute_expected_writes(
    readings: list[dict], rules: MonitorRules = MonitorRules()
) -> list[tuple]:
    """Return the expected writes as (target, route, vehicle type, vehicle ID, count, distance, timestamp) tuples."""
    last_seen = {}
    running_totals = {}
    totals = {}
    windows = Counter()
    writes = []
    point = rules.point
    for reading in readings:
        if reading["status"] != "ok":
            continue
        arrived_at, vehicle_id, key = (
            reading["arrived_at"],
            reading["vehicleid"],
            (reading["routeid"], reading["vehicletype"]),
        )
        batch_end = window_end(arrived_at, rules.batch_seconds)
        if (
            vehicle_id not in last_seen
            or (arrived_at - last_seen[vehicle_id]).total_seconds()
            > rules.vehicle_idle_seconds
        ):
            updated_at, total = running_totals.get(key, (batch_end, 0))
            total = (
                1
                if (batch_end - updated_at).total_seconds() > rules.total_idle_seconds
                else total + 1
            )
            running_totals[key], totals[key, batch_end] = (batch_end, total), total
            windows[key, window_end(arrived_at, rules.window_seconds)] += 1
        last_seen[vehicle_id] = arrived_at
        position = parse_position(reading)
        if (
            position
            and (
                distance := great_circle_km(*position, point.latitude, point.longitude)
            )
            <= point.radius_km
        ):
            writes.append(
                ("poi_traffic", None, key[1], vehicle_id, None, distance, batch_end)
            )
    for target, counts in (("total_traffic", totals), ("window_traffic", windows)):
        writes += [
            (target, *key, None, count, None, timestamp)
            for (key, timestamp), count in counts.items()
        ]
    return writes


def extract_counts(writes: list[tuple]) -> dict[tuple, int]:
    return {(*row[:3], row[-1]): row[4] for row in writes if row[0] != "poi_traffic"}


def read_stored_writes(spark, tables_dir: str) -> list[tuple]:
    def read_rows(spec: layouts.TableSpec, *columns: str) -> list[tuple]:
        return to_sorted_rows(
            ParquetTable(spark, tables_dir, spec).read_with_expired(), *columns
        )

    sightings = read_rows(
        layouts.POI_TRAFFIC, "vehicletype", "vehicleid", "distance", "timestamp"
    )
    writes = [("poi_traffic", None, *row[:2], None, *row[2:]) for row in sightings]
    for target, spec in {
        "total": layouts.TOTAL_TRAFFIC_UPDATES,
        "window": layouts.WINDOW_TRAFFIC,
    }.items():
        writes += [
            (f"{target}_traffic", *row[:2], None, row[2], None, row[3])
            for row in read_rows(spec)
        ]
    return writes


def test_sample_topic_writes_match_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        to_sorted_rows(traffic_monitor_app(spark, data_dir)), expected_writes(data_dir)
    )


@pytest.mark.parametrize("table", ["window_traffic", "poi_traffic"])
def test_crash_after_write_causes_no_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch, table
):
    crash_after_write(monkeypatch, 2, table)
    with pytest.raises(StreamingQueryException, match="power cut"):
        traffic_monitor_app(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        to_sorted_rows(traffic_monitor_app(spark, awkward_dir, str(tmp_path))),
        expected_writes(awkward_dir),
    )

    readings = load_readings(awkward_dir)
    rejected = {
        layouts.FRAME_QUARANTINE: [row for row in readings if row["status"] != "ok"],
        layouts.COORDINATE_QUARANTINE: [
            row for row in readings if row["status"] == "ok" and not parse_position(row)
        ],
    }
    for spec, rows in rejected.items():
        quarantine_df = ParquetTable(spark, f"{tmp_path}/tables", spec).read()
        assert rows and to_sorted_rows(quarantine_df, "message_id") == sorted(
            (row["message_id"],) for row in rows
        )


def test_cache_loss_does_not_change_writes(spark, awkward_dir, monkeypatch):
    # Simulate executor loss: every use of a micro-batch recomputes it from the checkpointed state.
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df: df)
    assert_same_rows(
        to_sorted_rows(traffic_monitor_app(spark, awkward_dir)),
        expected_writes(awkward_dir),
    )


def test_live_tables_keep_latest_daily_totals_and_exclude_expired_sightings(
    spark, awkward_dir
):
    writes = sorted(expected_writes(awkward_dir), key=lambda row: row[-1])
    expiry_cutoff = window_end(
        load_readings(awkward_dir)[-1]["arrived_at"], 5
    ) - timedelta(seconds=120)
    totals = {
        (*row[:3], row[-1].date()): row for row in writes if row[0] == "total_traffic"
    }
    windows = [row for row in writes if row[0] == "window_traffic"]
    sightings = [
        row for row in writes if row[0] == "poi_traffic" and row[-1] > expiry_cutoff
    ]

    columns = (
        "target",
        "routeid",
        "vehicletype",
        "vehicleid",
        "totalcount",
        "distance",
        "timestamp",
    )
    actual = to_sorted_rows(traffic_monitor_live(spark, awkward_dir), *columns)
    assert sightings
    assert_same_rows(actual, [*totals.values(), *windows, *sightings])


@pytest.fixture(params=["sample", "awkward"])
def frames_dir(request, data_root, awkward_dir) -> str:
    return str(data_root / "sf0.01") if request.param == "sample" else awkward_dir


def test_cold_recovery_resumes_from_stored_offsets_and_counts(spark, frames_dir):
    readings = load_readings(frames_dir)
    last_offsets = {}
    first_arrival = readings[0]["arrived_at"]
    last_arrival = readings[-1]["arrived_at"]
    outage_at = (first_arrival + (last_arrival - first_arrival) / 2).replace(
        second=30, microsecond=0
    )
    before_outage = [row for row in readings if row["arrived_at"] < outage_at]
    for row in sorted(before_outage, key=lambda row: row["topic_offset"]):
        last_offsets[row["topic_partition"]] = row["topic_offset"]
    unread = [
        row
        for row in readings
        if row["topic_offset"] > last_offsets.get(row["topic_partition"], -(2**63))
    ]
    unread_with_new_ids = [
        row | {"vehicleid": ("again", row["vehicleid"])} for row in unread
    ]

    counts = {
        row[:4]: row[4]
        for row in to_sorted_rows(traffic_monitor_cold_recovery(spark, frames_dir))
    }
    assert counts == extract_counts(
        compute_expected_writes(before_outage + unread_with_new_ids)
    )


def test_redrive_corrects_total_and_window_counts_and_is_idempotent(
    spark, frames_dir, tmp_path
):
    registered_at_by_schema = {
        row["schema_id"]: row["registered_at"]
        for row in read_table_rows(frames_dir, "schema_registrations")
    }
    readings = load_readings(frames_dir)
    valid_readings = [row for row in readings if row["status"] == "ok"]
    registration_times = [
        registered_at_by_schema.get(int.from_bytes(row["payload"][1:5]), datetime.min)
        for row in valid_readings
    ]
    decodable_on_arrival = [
        row
        for row, registered_at in zip(valid_readings, registration_times, strict=True)
        if row["arrived_at"] >= registered_at
    ]
    before = extract_counts(compute_expected_writes(decodable_on_arrival))
    after = extract_counts(compute_expected_writes(valid_readings))
    expected = [(*key, before.get(key), after.get(key)) for key in before | after]
    assert before != after

    assert_same_rows(
        to_sorted_rows(frame_quarantine_redrive(spark, frames_dir, str(tmp_path))),
        expected,
    )
    quarantined = to_sorted_rows(
        ParquetTable(spark, str(tmp_path), layouts.FRAME_QUARANTINE).read(),
        "message_id",
        "status",
    )
    assert quarantined == sorted(
        (row["message_id"], row["status"]) for row in readings if row["status"] != "ok"
    )
    files = sorted(tmp_path.rglob("*"))
    assert_same_rows(
        to_sorted_rows(frame_quarantine_redrive(spark, frames_dir, str(tmp_path))),
        expected,
    )
    assert sorted(tmp_path.rglob("*")) == files


@pytest.fixture
def site(tmp_path):
    """Create a working directory with a landing directory and a config file that overrides the default rules."""
    write_tables(
        tmp_path / "data",
        sensor_schemas=make_registry_rows({1: make_record_schema(SENSOR_TYPES)}),
    )
    (tmp_path / "landing").mkdir()
    (tmp_path / "monitor.toml").write_text(f"""
        registry = "{tmp_path}/data/sensor_schemas.parquet"
        checkpoint_dir = "{tmp_path}/checkpoints"
        tables_dir = "{tmp_path}/tables"
        state_partitions = 2
        redelivery_seconds = 300
        keep_expired = true
        frame_folder = {{ path = "{tmp_path}/landing" }}
        [rules]
        batch_seconds = 2
        vehicle_idle_seconds = 40
        total_idle_seconds = 20
        window_seconds = 30
        lifetime_seconds = 10
        point = {{ latitude = 48.0, longitude = 0.0, radius_km = 5.0 }}
        """)
    return tmp_path


def write_landing_file(site, frames: list[dict]) -> None:
    """Atomically write a Parquet file of frames to the landing directory."""
    pq.write_table(make_arrow_table("sensor_frames", frames), site / "upload")
    (site / "upload").rename(site / "landing" / f"{frames[-1]['message_id']}.parquet")


def test_cli_applies_config_and_resumes_from_checkpoint(spark, site, capsys):
    frames = [
        framed(
            make_message(
                i, i**1.3, f"v{i % 7}", latitude=f"48.0{i % 9}", longitude="0.01"
            )
        )
        for i in range(100)
    ]
    for batch in (frames[:60], frames[40:]):
        write_landing_file(site, batch)
        main(["monitor", str(site / "monitor.toml"), "--until-caught-up"])

    pq.write_table(
        make_arrow_table("sensor_frames", frames),
        site / "data" / "sensor_frames.parquet",
    )
    expected = expected_writes(
        site / "data",
        MonitorRules(2, 40, 20, 30, None, 10, WatchedPoint(48.0, 0.0, 5.0)),
    )
    assert_same_rows(read_stored_writes(spark, f"{site}/tables"), expected)

    main(["compact", str(site / "monitor.toml")])
    assert f"{site}/tables/poi_traffic/" in capsys.readouterr().out
    assert_same_rows(
        read_stored_writes(spark, f"{site}/tables"),
        [row for row in expected if row[0] != "poi_traffic"],
    )


def test_late_frames_are_quarantined_and_new_checkpoint_does_not_double_count(
    spark, site
):
    config = replace(
        load_config(site / "monitor.toml"), rules=MonitorRules(), redelivery_seconds=0
    )
    arrival_seconds = [1, 2, 3, 4, 5, 70, 130, 6]
    frames = [
        framed(make_message(i, second, f"v{i}"))
        for i, second in enumerate(arrival_seconds)
    ]
    output = MonitorOutput.in_parquet(spark, config.tables_dir)

    def ingest_and_read_counts(
        batches: list[list[dict]], checkpoint: str
    ) -> tuple[list, list]:
        for batch in batches:
            write_landing_file(site, batch)
            run_monitor(
                spark,
                replace(config, checkpoint_dir=f"{site}/{checkpoint}"),
                until_caught_up=True,
            )
        windows = to_sorted_rows(output.windows.read(), "timestamp", "totalcount")
        return [count for _, count in windows], to_sorted_rows(
            output.totals[0].read(), "totalcount"
        )

    assert ingest_and_read_counts([frames[:5], frames[5:7], frames[7:]], "first") == (
        [5, 1, 1],
        [(7,)],
    )
    on_time = framed(make_message(8, 140, "v8"))
    late = framed(make_message(9, 7, "v9"))
    assert ingest_and_read_counts([[on_time, late]], "second") == ([5, 1, 2], [(8,)])
    quarantined = to_sorted_rows(
        output.bad_frames.read(), "message_id", "status", "payload"
    )
    assert quarantined == [
        (7, "late", frames[7]["payload"]),
        (9, "late", late["payload"]),
    ]
    assert to_sorted_rows(output.offsets.read(), "next_offset") == [(10,)]


def test_monitor_deletes_expired_sightings(spark, site):
    write_landing_file(
        site,
        [
            framed(make_message(i, 8 * i, latitude="48", longitude="0"))
            for i in range(4)
        ],
    )
    run_monitor(
        spark,
        replace(load_config(site / "monitor.toml"), keep_expired=False),
        until_caught_up=True,
    )
    stored_df = ParquetTable(
        spark, f"{site}/tables", layouts.POI_TRAFFIC
    ).read_with_expired()
    assert to_sorted_rows(stored_df, "message_id") == [(2,), (3,)]


def test_state_partitions_use_default_parallelism_when_unset(spark, site):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    write_landing_file(site, [framed(make_message(1, 0))])
    run_monitor(
        session,
        replace(load_config(site / "monitor.toml"), state_partitions=None),
        until_caught_up=True,
    )
    partitions = list((site / "checkpoints" / "counts" / "state" / "0").glob("[0-9]*"))
    assert len(partitions) == spark.sparkContext.defaultParallelism


def test_monitor_processes_new_files_until_stopped(spark, site, caplog):
    caplog.set_level(logging.INFO, "waytally")
    totals_table = ParquetTable(spark, f"{site}/tables", layouts.TOTAL_TRAFFIC)
    stop_event = threading.Event()
    with ThreadPoolExecutor(1) as pool:
        monitor_future = pool.submit(
            run_monitor, spark, load_config(site / "monitor.toml"), stop=stop_event
        )
        try:
            for batch_id in range(2):
                write_landing_file(
                    site, [framed(make_message(batch_id, batch_id, f"v{batch_id}"))]
                )
                deadline = time.monotonic() + 180
                while (
                    f"intake #{batch_id}: 1 records" not in caplog.text
                    or f"counts #{batch_id}" not in caplog.text
                ):
                    assert time.monotonic() < deadline and not monitor_future.done()
                    time.sleep(0.2)
                assert to_sorted_rows(totals_table.read(), "totalcount") == [
                    (batch_id + 1,)
                ]
        finally:
            stop_event.set()
        monitor_future.result()
    assert not spark.streams.active


def test_kafka_records_use_batch_timestamp(spark, site):
    settings = StreamSettings(f"{site}/checkpoints")
    output = MonitorOutput.in_parquet(spark, f"{site}/tables")
    registry = StoredRegistry({1: make_record_schema(SENSOR_TYPES)})
    for partition, vehicle_ids in enumerate(["aab", "bc"]):
        records = [
            {
                "partition": partition,
                "offset": offset,
                "key": b"",
                "value": encode_payload(make_message(0, 0, vehicle_id)),
            }
            for offset, vehicle_id in enumerate(vehicle_ids)
        ]
        pq.write_table(
            pa.Table.from_pylist(records), site / "landing" / f"{partition}.parquet"
        )
        records_df = stream_folder(
            spark,
            f"{site}/landing",
            "partition long, offset long, key binary, value binary",
        )
        for query in start_monitor(
            frames_from_records(records_df), settings, registry, output
        ):
            query.awaitTermination()

    writes = read_stored_writes(spark, f"{site}/tables")
    assert max(row[4] for row in writes if row[0] == "total_traffic") == 3
    assert sum(row[4] for row in writes if row[0] == "window_traffic") == 3
    assert sorted(row[3] for row in writes if row[0] == "poi_traffic") == list("aabbc")
    assert all(
        abs(row[-1].replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=10)
        for row in writes
    )


def test_query_failure_stops_all_queries(spark, site, monkeypatch):
    crash_after_write(monkeypatch, 1, "frame_quarantine")
    write_landing_file(site, [make_frame(1, 0, b"")])
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_monitor(
            spark, replace(load_config(site / "monitor.toml"), state_partitions=1)
        )
    assert not spark.streams.active
