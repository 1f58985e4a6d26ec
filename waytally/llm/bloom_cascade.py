"""Exact set membership using a Bloom filter cascade, implemented entirely with Spark expressions.

The first filter stores the member keys. All other keys in the universe are tested against it, and its false positives
are stored in a second filter. Members that match the second filter are stored in a third, and so on until no false
positives remain. A key in the universe is a member if and only if it passes an odd number of consecutive levels,
starting from the first (Larisch et al., "CRLite", IEEE S&P 2017).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    explode,
    expr,
    forall,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    transform,
    when,
    xxhash64,
)

from waytally.session import cut_lineage

# Limit the filter size because filters are embedded in the query plan as literals. The first is by far the largest.
MAX_LEVEL_BITS = 1 << 26

# Maximum false positive rate of each level.
MAX_FALSE_POSITIVE_RATE = 1 / 64


class FilterTooLargeError(ValueError):
    """Raised when the keys require a filter too large to embed in a query plan."""


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter, defined by its bit array (as 64-bit words), hash function count and seed."""

    words: tuple[int, ...]
    hashes: int
    seed: int

    def passes(self, key: Column) -> Column:
        """Check whether the filter might contain `key`, meaning that all of its bits are set."""
        # A single string that the optimizer constant-folds into an array is much cheaper than one literal per word.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<long>")
        bits = _bit_positions(key, 64 * len(self.words), self.hashes, self.seed)
        return forall(
            bits, lambda bit: getbit(get(words, shiftright(bit, 6)), bit % 64) == 1
        )


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filters that alternate between storing member keys and false-positive non-member keys."""

    levels: tuple[BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        """Check whether `key` is a member. The result is exact for keys in the universe used to build the cascade."""
        is_member = when(key.isNull(), False)
        for depth, level in enumerate(self.levels):
            is_member = is_member.when(~level.passes(key), depth % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def build_cascade(listed: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade from the `key` columns of `listed` (the members) and `universe`.

    Duplicate keys are allowed and nulls are ignored. The universe is scanned twice and never shuffled: only keys that
    pass the first level are deduplicated and materialized.
    """
    held = cut_lineage(listed.select("key").dropna().distinct())
    universe = universe.select("key").dropna()
    probes = universe
    key_count = held.count()
    probe_count = universe.count()
    levels = []
    while key_count:
        levels.append(_build_level(held, key_count, probe_count, seed=len(levels)))
        matches = probes.filter(levels[-1].passes(col("key")))
        false_positives = cut_lineage(
            matches.distinct().exceptAll(held) if probes is universe else matches
        )
        held, probes, key_count, probe_count = (
            false_positives,
            held,
            false_positives.count(),
            key_count,
        )
    return BloomCascade(tuple(levels))


def _build_level(
    held: DataFrame, key_count: int, probe_count: int, seed: int
) -> BloomLevel:
    """Build a filter sized to produce fewer false positives than it stores keys, so successive levels shrink."""
    hash_count = math.ceil(
        -math.log2(min(MAX_FALSE_POSITIVE_RATE, key_count / (2 * probe_count + 1)))
    )
    words = [0] * math.ceil(key_count * hash_count / math.log(2) / 64)
    if 64 * len(words) > MAX_LEVEL_BITS:
        raise FilterTooLargeError(f"{key_count} keys need {64 * len(words)} bits")
    bits = held.select(
        explode(_bit_positions(col("key"), 64 * len(words), hash_count, seed)).alias(
            "bit"
        )
    )
    nonzero_words = bits.groupBy(shiftright("bit", 6)).agg(
        bit_or(expr("shiftleft(1L, bit % 64)"))
    )
    for index, word in nonzero_words.collect():
        words[index] = word
    return BloomLevel(tuple(words), hash_count, seed)


def _bit_positions(key: Column, size: int, hash_count: int, seed: int) -> Column:
    hash_indices = sequence(lit(1), lit(hash_count))
    return transform(
        hash_indices, lambda i: pmod(xxhash64(lit(seed), i, key), lit(size)).cast("int")
    )
