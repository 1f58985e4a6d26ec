"""Sessionize each vehicle's messages, starting a new session after any gap longer than the idle timeout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, struct, when

from waytally.functions.clock import follows_within, period_number
from waytally.rules import IDLE_SECONDS
from waytally.session import cut_lineage


def session_routes(messages: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Return one row per session (`vehicleid`, `start`) and `routeid` seen in that session.

    Each row has the `messages` count and the `first` and `last` message. These two and `start`, the session's first
    message, are structs of `arrived_at` and `message_id`. A time bucket as long as the idle timeout cannot span two
    sessions, so the window runs over one pre-aggregated row per vehicle and bucket instead of over every message.
    """
    sort_key = struct("arrived_at", "message_id")
    buckets = cut_lineage(
        messages.groupBy(
            "vehicleid",
            period_number("arrived_at", idle_seconds).alias("period"),
            "routeid",
        ).agg(
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            count("*").alias("messages"),
        )
    )
    window = Window.partitionBy("vehicleid").orderBy("period")
    is_same_session = follows_within(
        lag("ends").over(window), "begins.arrived_at", idle_seconds
    )
    sessions = (
        buckets.groupBy("vehicleid", "period")
        .agg(F.min("first").alias("begins"), F.max("last.arrived_at").alias("ends"))
        .withColumn("opens", when(~is_same_session, col("begins")))
        .select("vehicleid", "period", F.max("opens").over(window).alias("start"))
    )
    return (
        buckets.join(sessions, ["vehicleid", "period"])
        .groupBy("vehicleid", "start", "routeid")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("messages").alias("messages"),
        )
    )
