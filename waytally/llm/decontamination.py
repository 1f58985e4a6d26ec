"""Detect documents that contain benchmark test items, including fragmented or reordered copies.

Short word n-grams serve as seeds. Each task joins its documents' seeds against a broadcast index of the benchmark,
so the corpus is never shuffled and common passages cause no skew. When the matching seeds could meet an item's
coverage threshold, greedy string tiling computes the actual coverage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline_outer,
    lit,
    nvl,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from waytally.llm.arrays import is_run_start, concat_ranges, runs
from waytally.llm.columns import apply_in_chunks, row_key, sanitize_text
from waytally.llm.tasks import prepare_text_tasks
from waytally.llm.tiling import greedy_tiles
from waytally.llm.words import InvertedIndex, Words, split_words
from waytally.operators.joins import lookup_join
from waytally.session import cut_lineage

MIN_TILE_WORDS = 4
MIN_COVERAGE = 0.5

# The benchmark is indexed and broadcast in blocks of about this size. The corpus is scanned once per block.
BLOCK_BYTES = 32 << 20

_TILE_TYPE = pa.struct(
    {
        "item_word": pa.int64(),
        "words": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_LEAK_TYPE = pa.struct(
    {"item_id": pa.int64(), "coverage": pa.float64(), "tiles": pa.list_(_TILE_TYPE)}
)
_LEAKS_SCHEMA = (
    "array<struct<item_id: long, coverage: double, "
    "tiles: array<struct<item_word: long, words: long, start: long, end: long>>>>"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile_words: int = MIN_TILE_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each pair of document and benchmark item (`item_id`, `text`) with coverage of at least `min_coverage`.

    Each document's full `text` is searched, ignoring case and punctuation. `coverage` is the fraction of the item's
    words that fall in `tiles`: matching spans of at least `min_tile_words` words, in any order, that overlap on neither
    side. Each tile records its first word index (`item_word`), its length (`words`), and its zero-based character range
    in the document (`start` up to `end`). Documents are identified by `doc_id` and `row_key`.

    Null texts are treated as empty, items shorter than `min_tile_words` never match, and items are deduplicated.
    Empty input returns no rows, and extra columns are ignored.
    """
    if min_tile_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_tile_words must be positive, and min_coverage above 0 and at most 1"
        )
    prepare_text_tasks(docs.sparkSession)
    items = benchmark.select(col("item_id").cast("long"), sanitize_text().alias("text"))
    block_count = math.ceil(
        (items.agg(F.sum(octet_length("text") + 32)).first()[0] or 1) / BLOCK_BYTES
    )

    def find_block_leaks(block_id: int) -> DataFrame:
        block = (
            items.filter(
                pmod(xxhash64("item_id", "text"), lit(block_count)) == block_id
            )
            .distinct()
            .toArrow()
        )
        index = docs.sparkSession.sparkContext.broadcast(
            _SeedIndex(block, min_tile_words, min_coverage)
        )
        leaks = apply_in_chunks(
            lambda texts: index.value.leaks(texts), sanitize_text(), _LEAKS_SCHEMA
        )
        # Use an outer explode so the optimizer does not evaluate the UDF a second time to filter out empty arrays.
        matches = docs.select(
            "doc_id", row_key("doc_id").alias("row_key"), inline_outer(leaks)
        )
        return matches.filter(col("coverage").isNotNull())

    return reduce(
        lambda acc, df: acc.union(df), map(find_block_leaks, range(block_count))
    )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag and matched item count (`n_items`), using `find_leaks` output.

    `item_id`, `coverage` and `tiles` describe the item with the highest coverage, with ties broken by lowest ID.
    They are null for clean documents.
    """
    leaks = _materialize_leaks(leaks)
    rows = docs.select("doc_id", row_key("doc_id").alias("row_key"))
    sort_key = struct((-col("coverage")).alias("order"), "item_id", "coverage", "tiles")
    summary = (
        leaks.distinct()
        .groupBy("row_key")
        .agg(count("*").alias("items"), F.min(sort_key).alias("worst"))
    )
    tile_count = leaks.select(F.sum(F.size("tiles"))).first()[0] or 0
    rows = lookup_join(rows, summary, ["row_key"], tile_count, "row_key", "left")
    status_cols = col("items").isNotNull().alias("contaminated"), nvl(
        "items", lit(0)
    ).alias("n_items")
    return rows.select(
        "doc_id", *status_cols, "worst.item_id", "worst.coverage", "worst.tiles"
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows reported by `find_leaks`, leaving the rest unchanged. Duplicates are all kept or all dropped."""
    keys = _materialize_leaks(leaks.select("row_key"))
    rows = docs.select(row_key("doc_id").alias("row_key"), struct("*").alias("row"))
    return lookup_join(
        rows, keys.distinct(), ["row_key"], keys.count(), "row_key", "left_anti"
    ).select("row.*")


def _materialize_leaks(leaks: DataFrame) -> DataFrame:
    """Materialize leaks as one file per core rather than one per corpus split, since leaks are rare."""
    return cut_lineage(
        leaks.repartition(leaks.sparkSession.sparkContext.defaultParallelism)
    )


class _SeedIndex:
    """The tokenized items of one benchmark block and an inverted index of their seeds."""

    def __init__(self, items: pa.Table, ngram_size: int, min_coverage: float) -> None:
        words = split_words(items["text"].combine_chunks())
        self._ids = items["item_id"].to_pylist()
        self._words = words.hashes
        self._offsets = words.offsets
        self._seeds = InvertedIndex(*words.grams(ngram_size))
        self._seed_words = ngram_size
        self._min_coverage = min_coverage

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        seeds, seed_starts = words.grams(self._seed_words)
        hits = self._seeds.hits(seeds)
        rows = words.rows[seed_starts[hits]]
        leaks = [[] for _ in range(len(texts))]
        for start, end in runs(rows):
            row, doc_hits = rows[start], hits[start:end]
            for item, positions in self._candidates(
                seeds[doc_hits], seed_starts[doc_hits] - words.offsets[row]
            ):
                leaks[row].extend(self._tile(item, words, row, positions))
        return pa.array(leaks, pa.list_(_LEAK_TYPE))

    def _candidates(
        self, seeds: np.ndarray, doc_positions: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each item whose seed coverage meets the threshold, with the document positions of the matching seeds.

        Tiles consist of matching seeds, so this never prunes an item that could reach the threshold.
        """
        unique_seeds, seed_ids = np.unique_inverse(seeds)
        matched_ids, positions = self._seeds.join(unique_seeds)
        matched_ids = matched_ids[np.argsort(positions)]
        positions = np.sort(positions)
        items = np.searchsorted(self._offsets, positions, "right") - 1
        starts = np.flatnonzero(is_run_start(items))
        ends = np.append(starts[1:], len(positions))
        items = items[starts]
        covered = np.add.reduceat(
            np.minimum(np.diff(positions, append=self._offsets[-1]), self._seed_words),
            starts,
        )
        for i in np.flatnonzero(
            covered / (self._offsets[items + 1] - self._offsets[items])
            >= self._min_coverage
        ):
            yield items[i], doc_positions[
                np.isin(seed_ids, matched_ids[starts[i] : ends[i]])
            ]

    def _tile(
        self, item: int, words: Words, row: int, seed_positions: np.ndarray
    ) -> Iterator[tuple]:
        """Tile only the words covered by matching seeds, replacing each gap with a sentinel that matches no item."""
        pattern = self._words[self._offsets[item] : self._offsets[item + 1]]
        positions = np.unique(
            concat_ranges(
                seed_positions, np.full(len(seed_positions), self._seed_words)
            )
        )
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        text, positions = np.insert(words.of(row)[positions], gaps, 0), np.insert(
            positions, gaps, -1
        )
        tiles = sorted(greedy_tiles(pattern, text, self._seed_words))
        coverage = sum(tile.length for tile in tiles) / len(pattern)
        if coverage >= self._min_coverage:
            spans = [
                (word, size, *words.span(row, positions[i], positions[i] + size))
                for word, i, size in tiles
            ]
            yield self._ids[item], coverage, spans
