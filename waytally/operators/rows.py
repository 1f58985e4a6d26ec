"""General-purpose DataFrame helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    row_number,
    struct,
    unix_micros,
)

from waytally.functions.clock import timestamp_literal


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1).select(inline(array().cast(f"array<struct<{schema}>>"))).limit(0)
    )


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without letting downstream filters re-evaluate them.

    Catalyst pushes a predicate through a projection by inlining the projected expression at every reference, which
    would parse one coordinate a dozen times. A generator blocks this predicate pushdown.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.withColumn("evaluated", values).select(
        *df.columns, inline(array("evaluated"))
    )


def union_with_target(**tables: DataFrame) -> DataFrame:
    """Union the tables by column name, tagging each row with its table name as `target`. Missing columns are null."""
    labelled = [
        df.select(lit(name).alias("target"), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labelled
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to `order_by`, plus any `aggregates` over all of the key's rows.

    Uses an aggregation rather than a window, so hot keys are reduced map-side to one row per task before the shuffle.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    extra_aggs = [column.alias(name) for name, column in aggregates.items()]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("winner"), *extra_aggs
    )
    return latest.select(
        *(name if name in keys else f"winner.{name}" for name in df.columns),
        *aggregates,
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows of each group, with their row number as `rank`.

    Spark applies the limit in every task before the shuffle, so a large group is never collected in one task.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn("rank", row_number().over(window)).filter(col("rank") <= limit)


def latest_micros(df: DataFrame, time_col: str) -> int | None:
    """Return the maximum `time_col` in epoch microseconds, or None if empty. Runs a job, which populates any cache."""
    return df.select(unix_micros(F.max(time_col))).first()[0]


def latest_time(df: DataFrame, time_col: str) -> Column:
    """Return `latest_micros` as a timestamp literal."""
    return timestamp_literal(latest_micros(df, time_col))


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of `df` as a scalar subquery, usable in expressions on any other DataFrame."""
    return df.select(aggregate).scalar()
