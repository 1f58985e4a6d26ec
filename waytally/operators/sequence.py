"""Skew-resistant `lag`: pair each row with the previous row of its key without sending a whole hot key to one task.

Randomly sampled rows act as boundaries that split each key into chunks. The number of chunks grows with the key's row
count, regardless of its time span, and low-volume keys are not split. Each boundary row ends one chunk and is copied
to the start of the next, so a plain `lag` within each chunk is exact after a single shuffle. The sample affects only
the partitioning, never the result. If the table is so large that the broadcast limit on boundaries leaves oversized
chunks, each of those is split again in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    get,
    lag,
    lit,
    pmod,
    posexplode,
    row_number,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)

from waytally.operators.joins import lookup_join, weighted_count
from waytally.session import cut_lineage

PIECE_ROWS = 2_000

# First-pass boundaries are broadcast. If MAX_CUTS of them leave chunks over LONG_PIECE_ROWS, a second pass splits them.
MAX_CUTS = 200_000
LONG_PIECE_ROWS = 500_000

Preparation = Callable[[DataFrame], DataFrame]


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str] = (),
    prepare: Preparation = lambda df: df,
) -> DataFrame:
    """Add a `previous` struct with the `order_by` and `value_cols` of the key's preceding row, or null for the first.

    Rows are deduplicated on `keys` and `order_by`, which must not contain nulls. Also adds `piece`, a chunk id that
    increases in sort order within each key.

    `prepare` applies row-wise filters and projections first. Passing them here instead of applying them beforehand
    avoids evaluating them on every row a second time just for sampling.
    """
    chunked = _chunk_histories(df, list(keys), order_by, prepare)
    window = Window.partitionBy(*keys, "piece").orderBy(*order_by)
    # Lag each column separately. A lagged struct would be built first, then shuffled and sorted alongside the columns.
    previous = struct(
        *(lag(name).over(window).alias(name) for name in (*order_by, *value_cols))
    )
    lagged = chunked.withColumn(
        "previous", when(row_number().over(window) > 1, previous)
    )
    is_duplicate = struct(*(f"previous.{name}" for name in order_by)).eqNullSafe(
        struct(*order_by)
    )
    return lagged.filter((col("lead_in") == 0) & ~is_duplicate).drop("lead_in")


def _chunk_histories(
    df: DataFrame, keys: list[str], order_by: Sequence[str], prepare: Preparation
) -> DataFrame:
    row_count, prepared = df.count(), prepare(df)
    bounds = _sample_boundaries(df, row_count, keys, prepare)
    if not bounds:
        return prepared.withColumns({"lead_in": lit(0), "piece": lit(0)})
    chunked = _assign_chunks(
        prepared,
        df.sparkSession.createDataFrame(bounds, prepared.schema),
        len(bounds),
        keys,
        order_by,
    )
    return (
        _split_large_chunks(chunked, keys, order_by)
        if row_count > MAX_CUTS * LONG_PIECE_ROWS
        else chunked
    )


def _sample_boundaries(
    df: DataFrame, row_count: int, keys: list[str], prepare: Preparation
) -> pa.Table | None:
    """Sample up to `MAX_CUTS` boundary rows, keeping only hot keys that occur more than once in the sample."""
    if row_count <= PIECE_ROWS:
        return None
    sample = (
        prepare(df.sample(min(1 / PIECE_ROWS, 0.9 * MAX_CUTS / row_count), seed=0))
        .limit(MAX_CUTS)
        .toArrow()
    )
    hot_keys = (
        sample.group_by(keys)
        .aggregate([([], "count_all")])
        .filter(pc.field("count_all") > 1)
    )
    return sample.join(hot_keys, keys, join_type="left semi")


def _split_large_chunks(
    chunked: DataFrame, keys: list[str], order_by: Sequence[str]
) -> DataFrame:
    """Split each chunk as if it were a separate key. Boundaries are not collected to the driver, so there is no cap."""
    df = chunked.withColumnsRenamed(
        {"piece": "outer_piece", "lead_in": "outer_lead_in"}
    )
    outer_keys = [*keys, "outer_piece"]
    is_sampled = pmod(xxhash64(*keys, *order_by), lit(LONG_PIECE_ROWS)) == 0
    bounds = cut_lineage(
        df.filter(is_sampled & (col("outer_lead_in") == 0))
        .dropDuplicates([*keys, *order_by])
        .withColumn("in_piece", count("*").over(Window.partitionBy(*outer_keys)))
        .filter(col("in_piece") > 1)
        .drop("in_piece")
    )
    return (
        _assign_chunks(df, bounds, weighted_count(bounds), outer_keys, order_by)
        .withColumn(
            "piece", shiftleft(col("outer_piece").cast("long"), 32) + col("piece")
        )
        .withColumn("lead_in", col("lead_in") + col("outer_lead_in"))
        .drop("outer_piece", "outer_lead_in")
    )


def _assign_chunks(
    df: DataFrame,
    bounds: DataFrame,
    max_bounds: int,
    keys: list[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Assign each row a chunk id (`piece`), and copy each boundary row into the next chunk with `lead_in` set to 1."""
    sort_key = struct(*order_by)
    chunk_id = col("passed")
    bounds_by_key = bounds.groupBy(*keys).agg(
        sort_array(collect_set(sort_key)).alias("cuts")
    )
    combined = df.unionByName(
        bounds.withColumn("is_drawn", lit(True)), allowMissingColumns=True
    )
    joined = lookup_join(
        combined, bounds_by_key, keys, max_bounds, order_by[-1], "left"
    ).withColumn("passed", lit(0))
    # Binary search for the number of boundaries before each row, resolving one bit per step.
    for bit in reversed(range(max_bounds.bit_length())):
        is_after_boundary = get("cuts", chunk_id + (2**bit - 1)) < sort_key
        joined = joined.withColumn(
            "passed", when(is_after_boundary, chunk_id + 2**bit).otherwise(chunk_id)
        )

    # A heavily duplicated row is almost certainly a boundary, so its duplicates are dropped here, before the shuffle.
    is_boundary = get("cuts", chunk_id).eqNullSafe(sort_key)
    target_chunks = when(~is_boundary, array(chunk_id)).when(
        col("is_drawn"), array(chunk_id, chunk_id + 1)
    )
    return joined.select(
        *df.columns, posexplode(target_chunks).alias("lead_in", "piece")
    )
