"""Broadcast and salted equi-joins for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    nvl,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from waytally.session import shuffle_tasks

# Lookup rows hold a few numbers or ids, so this limits a broadcast to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
TEXT_BYTES_PER_ROW = 128

ROWS_PER_SALT = 100_000
SAMPLES_PER_SALT = 20
MAX_SALTED_KEYS = 100_000

# Enough salts per task to distribute a key evenly. More would only increase replication of the other side.
SALTS_PER_TASK = 4

# A stream can't be sampled up front, so every key gets a fixed number of salts.
STREAM_SALTS = 16


def row_weight(lookup: DataFrame) -> Column:
    """Return each row's weight for size estimation: 1, plus extra for long string or binary values."""
    lengths = (
        nvl(octet_length(name), lit(0))
        for name, dtype in lookup.dtypes
        if dtype in ("string", "binary")
    )
    return 1 + floor(sum(lengths, lit(0)) / TEXT_BYTES_PER_ROW)


def weighted_count(lookup: DataFrame) -> int:
    """Return the size-weighted row count of a lookup table with unbounded strings, such as vehicle ids."""
    return lookup.select(F.sum(row_weight(lookup))).first()[0] or 0


def can_broadcast(lookup_rows: int) -> bool:
    """Return whether a lookup table with this row count is small enough to broadcast, avoiding a shuffle."""
    return lookup_rows <= MAX_BROADCAST_ROWS


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_rows: int,
    spread_by: str,
    how: str = "inner",
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` of at most `lookup_rows` rows, using a broadcast join if small, else a salted join."""
    if lookup_rows <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, spread_by, how, rows_per_salt)


def broadcast_if_small(lookup: DataFrame, lookup_rows: int) -> DataFrame:
    """Broadcast a `lookup` of at most `lookup_rows` rows if small. Larger ones shuffle, so keys must not be skewed."""
    return broadcast(lookup) if lookup_rows <= MAX_BROADCAST_ROWS else lookup


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Perform an inner, left or anti join, salting each hot key in `rows` in proportion to its row count.

    The salt is a hash of the `spread_by` column, so it is deterministic across task retries. `other` is replicated
    for hot keys only. The top `MAX_SALTED_KEYS` keys are salted; the rest are joined unsalted.
    """
    keys = list(keys)
    if rows.isStreaming:
        num_salts = lit(STREAM_SALTS)
    else:
        hot_keys = broadcast(
            _estimate_hot_key_salts(
                rows, keys, spread_by, rows_per_salt or ROWS_PER_SALT
            )
        )
        rows = rows.join(hot_keys, keys, "left")
        other = other.join(hot_keys, keys, "left")
        num_salts = coalesce("salts", lit(1))
    salted = rows.withColumn("salt", pmod(xxhash64(spread_by), num_salts)).drop("salts")
    replicated = other.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    ).drop("salts")
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it could broadcast an unbounded table.
    return salted.join(replicated.hint("merge"), [*keys, "salt"], how).drop("salt")


def _estimate_hot_key_salts(
    rows: DataFrame, keys: list[str], spread_by: str, rows_per_salt: int
) -> DataFrame:
    """Estimate the number of `salts` per key from a hash-based sample, keeping keys that need more than one."""
    sample_modulus = max(1, rows_per_salt // SAMPLES_PER_SALT)
    max_salts = SALTS_PER_TASK * shuffle_tasks(rows.sparkSession)
    return (
        rows.filter(pmod(xxhash64(spread_by, *keys), lit(sample_modulus)) == 0)
        .groupBy(*keys)
        .agg(ceil(count("*") * sample_modulus / rows_per_salt).alias("salts"))
        .filter(col("salts") > 1)
        .orderBy(desc("salts"), *keys)
        .limit(MAX_SALTED_KEYS)
        .withColumn("salts", least("salts", lit(max_salts)))
    )
