"""Monkeypatch helpers that simulate cluster-scale conditions and failures in small local runs."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waytally.sinks.parquet import ParquetTable


def lower_size_limits(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower size thresholds so that small tables exercise the large-table code paths."""
    monkeypatch.setattr("waytally.operators.joins.MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr("waytally.operators.joins.ROWS_PER_SALT", 40)
    monkeypatch.setattr("waytally.operators.sequence.PIECE_ROWS", 6)
    monkeypatch.setattr("waytally.operators.sequence.MAX_CUTS", 150)
    monkeypatch.setattr("waytally.operators.sequence.LONG_PIECE_ROWS", 4)
    monkeypatch.setattr("waytally.operators.components.LINKS_PER_TASK", 100)
    monkeypatch.setattr("waytally.operators.overlaps.MAX_UNSCREENED_PAIRS", 0)
    monkeypatch.setattr("waytally.operators.overlaps.MAX_JOINED_PAIRS", 2)
    monkeypatch.setattr("waytally.operators.overlaps.CIRCLES_PER_TILE", 2)
    monkeypatch.setattr("waytally.operators.meetings.CROWD", 2)
    monkeypatch.setattr("waytally.sources.registry.MAX_STORED_SCHEMAS", 0)
    monkeypatch.setattr("waytally.streaming.replay.MAX_UNSHUFFLED_SLICES", 0)


def split_replays_after(monkeypatch: pytest.MonkeyPatch, *row_counts: int) -> None:
    """Split replays after the given row counts, even between equal timestamps or duplicates of a message."""

    def assign_slices(df: DataFrame, num_slices: int) -> DataFrame:
        row_number = F.row_number().over(Window.orderBy("arrived_at", "message_id"))
        return df.withColumn(
            "slice", sum((row_number > count).cast("int") for count in row_counts)
        )

    monkeypatch.setattr("waytally.streaming.replay.cut_into_slices", assign_slices)


def crash_after_write(
    monkeypatch: pytest.MonkeyPatch, num_writes: int, name: str | None = None
) -> None:
    """Crash each job once, after `num_writes` writes to one of its tables but before the stream commits the batch."""
    original_write = ParquetTable.write
    write_counts = Counter()
    crashed_jobs = set()

    def write_and_crash(table: ParquetTable, *args) -> None:
        original_write(table, *args)
        write_counts[table.path] += 1
        job_dir = (
            table.path.rpartition("/")[0]
            .removesuffix("/tables")
            .removesuffix("/checkpoints")
        )
        if (
            job_dir not in crashed_jobs
            and write_counts[table.path] == num_writes
            and name in (None, table.layout.name)
        ):
            crashed_jobs.add(job_dir)
            raise OSError("power cut")

    monkeypatch.setattr(ParquetTable, "write", write_and_crash)
