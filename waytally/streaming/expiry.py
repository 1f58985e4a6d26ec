"""Purge expired rows to reclaim storage while a stream runs, based on stream time."""

from __future__ import annotations

from waytally.functions.clock import MICROS_PER_SECOND, timestamp_literal
from waytally.sinks.parquet import ParquetTable


class Purger:
    """Purges a table each time stream time advances by `interval_seconds`.

    If the interval equals the row TTL, each row is rewritten about once and is deleted from disk within three TTLs.
    """

    def __init__(self, table: ParquetTable, interval_seconds: int) -> None:
        self._table = table
        self._interval = interval_seconds * MICROS_PER_SECOND
        self._purged_at: int | None = None

    def advance(self, clock_micros: int | None) -> None:
        """Advance stream time after a batch is written, purging if due. Pass None for an empty batch."""
        if clock_micros is not None and (
            self._purged_at is None or clock_micros >= self._purged_at + self._interval
        ):
            self._table.purge(timestamp_literal(clock_micros))
            self._purged_at = clock_micros
