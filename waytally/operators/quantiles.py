"""Exact quantiles for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, when

from waytally.functions.clock import floor_div


def exact_percentiles(
    value_counts: DataFrame,
    group_col: str,
    value_col: str,
    percentiles: Mapping[str, int],
    bin_width: float,
) -> DataFrame:
    """Compute each named percentile per group of n values by the nearest-rank method: rank ceil(n * percent / 100).

    `value_counts` has one row per group and distinct value, with its `count`. Spark's built-in exact percentile
    collects all of a group's distinct values in one task. To avoid that, a histogram with bins of `bin_width` first
    locates the bin containing each rank, and only that bin's values are sorted.
    """
    binned = value_counts.withColumn("bin", floor(col(value_col) / bin_width))
    group_window = Window.partitionBy(group_col)
    target_bins = (
        binned.groupBy(group_col, "bin")
        .agg(F.sum("count").alias("in_bin"))
        .withColumns(
            {
                "below": F.sum("in_bin").over(group_window.orderBy("bin"))
                - col("in_bin"),
                "size": F.sum("in_bin").over(group_window),
            }
        )
        .withColumn("percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn(
            "position", floor_div(col("size") * col("percent") + 99, 100) - col("below")
        )
        .filter(col("position").between(1, col("in_bin")))
        .select(group_col, "bin", "percent", "position")
    )
    running_count = F.sum("count").over(
        Window.partitionBy(group_col, "percent").orderBy(value_col)
    )
    candidates = binned.join(target_bins, [group_col, "bin"]).withColumn(
        "so_far", running_count
    )
    aggs = [
        F.min(when(col("percent") == pct, col(value_col))).alias(name)
        for name, pct in percentiles.items()
    ]
    return (
        candidates.filter(col("so_far") >= col("position"))
        .groupBy(group_col)
        .agg(*aggs)
    )
