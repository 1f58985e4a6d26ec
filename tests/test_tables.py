"""Output tables: upserts, row expiry, idempotent writes and rerunnable batch jobs."""

from __future__ import annotations

import threading
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, timestamp_micros, timestamp_seconds

from tests.support import at, make_message, to_sorted_rows, write_tables
from waytally.plans.feed import coordinate_validation
from waytally.plans.maintenance import LIVE_SIGHTINGS, poi_traffic_expiry
from waytally.sinks.layouts import COORDINATE_QUARANTINE, TableSpec
from waytally.sinks.parquet import ParquetTable

APPEND_LAYOUT = TableSpec("table", "name string, version long, value long")
UPSERT_LAYOUT = replace(APPEND_LAYOUT, key=("name",), version=("version",))


def rows(spark, *records: tuple) -> DataFrame:
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*records, strict=True))), APPEND_LAYOUT.columns)
    )


def test_upsert_keeps_highest_version_and_breaks_ties_by_latest_write(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), UPSERT_LAYOUT)
    assert to_sorted_rows(table.read()) == []
    table.write(rows(spark, ("a", 2, 9), ("a", 1, 10), ("b", 1, 9), (None, 1, 9)))
    table.write(rows(spark, ("a", 1, 0), ("b", 1, 0), ("c", 1, 0), (None, 2, 0)))
    assert to_sorted_rows(table.read()) == [
        (None, 2, 0),
        ("a", 2, 9),
        ("b", 1, 0),
        ("c", 1, 0),
    ]


def test_batch_write_is_idempotent_across_restart_and_compaction(spark, tmp_path):
    batch_df = rows(spark, ("a", 1, 1))
    ParquetTable(spark, str(tmp_path), APPEND_LAYOUT).write(batch_df, "run-0")
    ParquetTable(spark, str(tmp_path), APPEND_LAYOUT).compact()

    table = ParquetTable(spark, str(tmp_path), APPEND_LAYOUT)
    for token in ("run-0", "run-1", "run-1"):
        table.write(batch_df, token)
    assert table.read().count() == 2


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), APPEND_LAYOUT)
    failing_df = spark.range(10).selectExpr(
        "'a' AS name", "id AS version", "if(id < 9, 0, raise_error('full')) AS value"
    )
    with pytest.raises(Exception, match="full"):
        table.write(failing_df, "run-0")
    table.write(rows(spark, ("a", 1, 1)), "run-0")
    assert to_sorted_rows(table.read()) == [("a", 1, 1)]


@pytest.mark.parametrize(
    "layout", [APPEND_LAYOUT, UPSERT_LAYOUT], ids=["appended", "keyed"]
)
def test_compaction_preserves_rows_and_deletes_only_commits_from_same_run(
    spark, tmp_path, layout
):
    records = [("abc"[i % 3], i, i) for i in range(9)]
    ParquetTable(spark, str(tmp_path), layout).write(rows(spark, records[0]))
    (previous_run_commit,) = (tmp_path / "table").glob("commit=*")

    table = ParquetTable(spark, str(tmp_path), layout, fold_every=2)
    for record in records[1:]:
        table.write(rows(spark, record))
    assert to_sorted_rows(table.read()) == sorted(
        records[-3:] if layout.key else records
    )
    assert (
        len(list((tmp_path / "table").glob("commit=*")))
        - len(table.superseded_folders())
        == 2
    )
    assert str(previous_run_commit) in table.superseded_folders()


def test_row_is_visible_only_before_its_expiry_time(spark, tmp_path):
    table = ParquetTable(
        spark, str(tmp_path), UPSERT_LAYOUT.with_column("expires_at timestamp")
    )
    table.write(
        rows(spark, ("a", 1, 120), ("b", 1, 121)).withColumn(
            "expires_at", timestamp_seconds("value")
        )
    )
    before_expiry = timestamp_micros(lit(119_999_999))
    at_expiry = timestamp_seconds(lit(120))
    assert to_sorted_rows(table.read(before_expiry), "name") == [("a",), ("b",)]
    assert to_sorted_rows(table.read(at_expiry), "name") == [("b",)]
    assert to_sorted_rows(table.read()) == []

    table.compact(at_expiry)
    assert to_sorted_rows(table.read_with_expired(), "name") == [("b",)]


def test_deleted_key_stays_hidden_after_partial_compaction_and_is_removed_by_full_compaction(
    spark, tmp_path
):
    table = ParquetTable(
        spark,
        str(tmp_path),
        replace(UPSERT_LAYOUT, deleted_if="value = 0"),
        fold_every=2,
    )
    for version, (name, value) in enumerate(
        zip("abbbabbc", [1, 1, 2, 3, 0, 4, 5, 1], strict=True)
    ):
        table.write(rows(spark, (name, version, value)))
        assert (("a",) in to_sorted_rows(table.read(), "name")) == (version < 4)
    table.settle(free_space=True)
    assert to_sorted_rows(spark.read.parquet(table.path), "name", "value") == [
        ("b", 5),
        ("c", 1),
    ]


def test_writes_continue_during_compaction_and_compaction_errors_propagate(
    spark, tmp_path, monkeypatch
):
    table = ParquetTable(spark, str(tmp_path), APPEND_LAYOUT, fold_every=2)
    unblock_compaction = threading.Event()

    def block_then_fail(*args) -> None:
        unblock_compaction.wait(60)
        raise OSError("disk full")

    monkeypatch.setattr(table, "_fold", block_then_fail)
    for i in range(3):
        table.write(rows(spark, ("a", i, i)))
    unblock_compaction.set()
    with pytest.raises(OSError, match="disk full"):
        table.settle()
    assert table.read().count() == 3


def test_purge_retains_files_for_active_readers_until_next_purge(spark, tmp_path):
    table = ParquetTable(
        spark, str(tmp_path), APPEND_LAYOUT.with_column("expires_at timestamp")
    )

    def write_and_purge(second: int) -> DataFrame:
        table.write(
            rows(spark, ("a", 0, second)).withColumn(
                "expires_at", timestamp_seconds("value")
            ),
            str(second),
        )
        snapshot_df = table.read_with_expired()
        table.purge(timestamp_seconds(lit(second - 2)))
        table.settle()
        return snapshot_df

    for second in range(5):
        assert to_sorted_rows(write_and_purge(second), "value") == [
            (n,) for n in range(max(0, second - 2), second + 1)
        ]
    assert to_sorted_rows(write_and_purge(4), "value") == [(3,), (4,)]
    assert set(to_sorted_rows(spark.read.parquet(table.path), "value")) == {
        (2,),
        (3,),
        (4,),
    }


def test_streaming_reads_and_compaction_are_mutually_exclusive(spark, tmp_path):
    with pytest.raises(ValueError, match="followers"):
        ParquetTable(
            spark, str(tmp_path), replace(APPEND_LAYOUT, followed=True)
        ).compact()
    with pytest.raises(ValueError, match="to be followed"):
        ParquetTable(spark, str(tmp_path), APPEND_LAYOUT).stream()


@pytest.mark.parametrize(
    ("job", "layout", "expected"),
    [
        (
            coordinate_validation,
            COORDINATE_QUARANTINE,
            [(4, "unreadable"), (5, "out_of_range")],
        ),
    ],
)
def test_batch_jobs_quarantine_invalid_messages_once(
    spark, tmp_path, job, layout, expected
):
    field_overrides = [
        {},
        {"ts_ms": None},
        {"ts_ms": 0},
        {"latitude": "north"},
        {"longitude": "263.4"},
    ]
    messages = [
        make_message(i, 0, **overrides)
        for i, overrides in enumerate(field_overrides, 1)
    ]
    job(
        spark,
        write_tables(tmp_path / "data", sensor_messages=messages * 2),
        str(tmp_path),
    )
    assert (
        to_sorted_rows(
            ParquetTable(spark, str(tmp_path), layout).read(), "message_id", "status"
        )
        == expected
    )


def test_expiry_job_stores_only_unexpired_rows(spark, tmp_path):
    sighting = {"vehicletype": "Bus", "distance": 1.0, "lat": 34.0, "lng": -96.0}
    writes = [("gone", 0), ("here", 0), ("here", 120)]
    log = [
        {"write_id": i, "vehicleid": name, "written_at": at(s), **sighting}
        for i, (name, s) in enumerate(writes)
    ]
    poi_traffic_expiry(
        spark, write_tables(tmp_path / "data", poi_traffic_log=log), str(tmp_path)
    )
    live_df = ParquetTable(spark, str(tmp_path), LIVE_SIGHTINGS).read()
    assert to_sorted_rows(live_df, "vehicleid", "timestamp") == [("here", at(120))]
