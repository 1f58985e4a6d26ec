"""Admission logic: count a vehicle once, and again only after an inactivity gap longer than the idle timeout.

Time is bucketed into periods the length of the idle timeout. No gap within a period can exceed the timeout, so only
a period's first message can be admitted, and that depends only on the last message of the previous period.
First and last messages are aggregates, so Spark partially aggregates them before the shuffle. This avoids skew even
when a million devices share one id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    current_timestamp,
    inline,
    isnotnull,
    lag,
    struct,
    when,
    window,
)

from waytally.functions.clock import follows_within, period_number, add_seconds
from waytally.operators.messages import filter_countable
from waytally.rules import IDLE_SECONDS, TRAFFIC_KEY


def admit(
    messages: DataFrame, time_col: str = "arrived_at", idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Return the admitted messages of a batch DataFrame, or of a stream ordered by `time_col` and run in update mode.

    The result has `message_id`, `vehicleid`, `routeid`, `vehicletype` and the `time_col` column. Timestamp ties are
    broken by `message_id`, and duplicate deliveries have no effect.
    """
    countable = filter_countable(messages).select(
        "message_id", "vehicleid", *TRAFFIC_KEY, time_col
    )
    return first_after_idle_gap(countable, ["vehicleid"], time_col, idle_seconds)


def admission_candidates(
    messages: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Keep the first and last message per vehicle and period. `admit` gives the same result on this subset."""
    message = struct("arrived_at", "message_id", *TRAFFIC_KEY)
    periods = filter_countable(messages).groupBy(
        "vehicleid", period_number("arrived_at", idle_seconds)
    )
    first_and_last = periods.agg(
        array_distinct(array(F.min(message), F.max(message))).alias("ends")
    )
    return first_and_last.select("vehicleid", inline("ends"))


def first_after_idle_gap(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str = "arrived_at",
    idle_seconds: int = IDLE_SECONDS,
) -> DataFrame:
    """Keep each key's first row, and every row that comes more than `idle_seconds` after the key's previous one."""
    if df.isStreaming:
        periods = _track_periods(
            df, key_cols, time_col, idle_seconds, disorder_seconds=0
        )
        periods = periods.filter(col("first.read_at") == current_timestamp())
        prev_time = col(f"before.{time_col}")
    else:
        first_row = F.min(
            struct(time_col, "message_id", *_payload_columns(df, key_cols, time_col))
        ).alias("first")
        periods = df.groupBy(
            *key_cols, period_number(time_col, idle_seconds).alias("period")
        )
        periods = periods.agg(first_row, F.max(time_col).alias("last"))
        periods = periods.withColumn(
            "before", lag("last").over(Window.partitionBy(*key_cols).orderBy("period"))
        )
        prev_time = col("before")
    admitted = periods.filter(
        ~follows_within(prev_time, f"first.{time_col}", idle_seconds)
    )
    return admitted.select(
        *(name if name in key_cols else f"first.{name}" for name in df.columns)
    )


def admission_decisions(
    messages: DataFrame,
    time_col: str,
    disorder_seconds: int,
    idle_seconds: int = IDLE_SECONDS,
) -> DataFrame:
    """Emit admission decisions for a stream whose `time_col` may be out of order by up to `disorder_seconds`.

    Run in update mode. Each row holds a vehicle's earliest message so far in a `period` and an `admitted` flag. Late
    data can change a decision, so consumers should upsert rows by vehicle and period.
    """
    countable = filter_countable(messages).select(
        "message_id", "vehicleid", *TRAFFIC_KEY, "arrived_at", time_col
    )
    periods = _track_periods(
        countable, ["vehicleid"], time_col, idle_seconds, disorder_seconds
    )
    changed_in_batch = current_timestamp().isin(
        col("first.read_at"), col("before.read_at")
    )
    return periods.filter(isnotnull("first") & changed_in_batch).select(
        "vehicleid",
        period_number(f"first.{time_col}", idle_seconds).alias("period"),
        *(f"first.{name}" for name in (*TRAFFIC_KEY, "arrived_at", time_col)),
        (
            ~follows_within(f"before.{time_col}", f"first.{time_col}", idle_seconds)
        ).alias("admitted"),
    )


def _track_periods(
    stream: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    idle_seconds: int,
    disorder_seconds: int,
) -> DataFrame:
    """Track each period's `first` row and the previous period's last row (`before`) per key in the state store.

    Each sliding window spans two periods and is evicted once the watermark passes it, which expires idle keys.
    Update mode emits a window whenever it receives input, even if unchanged. To detect real changes, `read_at` is
    set to the micro-batch timestamp, which Spark records in the checkpoint and reuses if the batch is replayed.
    """
    sliding_window = window(
        time_col, f"{2 * idle_seconds} seconds", f"{idle_seconds} seconds"
    )
    windowed = (
        stream.withWatermark(time_col, f"{disorder_seconds} seconds")
        .withColumn("read_at", current_timestamp())
        .select("*", sliding_window.alias("span"))
    )
    in_period = col(time_col) >= add_seconds("span.start", idle_seconds)
    return windowed.groupBy(*key_cols, "span").agg(
        F.min(
            when(
                in_period,
                struct(
                    time_col,
                    "message_id",
                    "read_at",
                    *_payload_columns(stream, key_cols, time_col),
                ),
            )
        ).alias("first"),
        F.max(when(~in_period, struct(time_col, "read_at"))).alias("before"),
    )


def _payload_columns(
    df: DataFrame, key_cols: Sequence[str], time_col: str
) -> list[str]:
    return [
        name for name in df.columns if name not in (*key_cols, time_col, "message_id")
    ]
