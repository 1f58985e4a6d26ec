"""Epoch-aligned time periods and UTC dates.

All calculations use integer arithmetic on epoch microseconds, so results are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from waytally.rules import CLOCK_TOLERANCE_SECONDS, DAY, HOUR

MICROS_PER_SECOND = 1_000_000


def timestamp_literal(micros: int | None) -> Column:
    """Create a timestamp literal from epoch microseconds, or null if `micros` is None."""
    return timestamp_micros(lit(micros).cast("long"))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def period_number(time: Column | str, seconds: int) -> Column:
    """Return the number of whole periods between the epoch and `time`."""
    return floor_div(unix_micros(time), seconds * MICROS_PER_SECOND)


def period_start(time: Column | str, seconds: int) -> Column:
    """Return the start of the period containing `time`."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def period_end(time: Column | str, seconds: int) -> Column:
    """Return the exclusive end of the period containing `time`."""
    return add_seconds(period_start(time, seconds), seconds)


def add_seconds(time: Column | str, seconds: int) -> Column:
    """Add `seconds` to a timestamp."""
    return timestamp_micros(unix_micros(time) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def follows_within(start: Column | str, end: Column | str, seconds: int) -> Column:
    """Check whether `end` is at most `seconds` after `start`. Return false if either is null."""
    return coalesce(
        unix_micros(end) - unix_micros(start) <= seconds * MICROS_PER_SECOND, lit(False)
    )


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of `time`."""
    return date_from_unix_date(period_number(time, DAY).cast("int"))


def record_date(time: Column | str) -> Column:
    """Return the UTC date of `time` as a yyyy-MM-dd string, the format used by the traffic tables."""
    return utc_date(time).cast("string")


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(period_number(time, HOUR), lit(24)).cast("int")


def clock_status(
    max_lag: int = CLOCK_TOLERANCE_SECONDS, max_lead: int = CLOCK_TOLERANCE_SECONDS
) -> Column:
    """Classify the device timestamp `ts_ms` relative to `arrived_at` as 'no_clock', 'late', 'early' or 'ok'.

    Tolerances are in seconds. `ts_ms` is only used in comparisons, because a faulty clock can report any 64-bit
    value and arithmetic on it could overflow.
    """
    arrival_micros = unix_micros("arrived_at")
    device_ms = col("ts_ms")
    earliest_ms = -floor_div(max_lag * MICROS_PER_SECOND - arrival_micros, 1000)
    latest_ms = floor_div(arrival_micros + max_lead * MICROS_PER_SECOND, 1000)
    return (
        when(device_ms.isNull(), "no_clock")
        .when(device_ms < earliest_ms, "late")
        .when(device_ms > latest_ms, "early")
        .otherwise("ok")
    )
