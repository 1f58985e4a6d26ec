"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance r if and only if their Hamming balls of radius r/2 intersect. Each distinct
fingerprint therefore emits every variant in its ball (2,081 for r = 4), and variant collisions identify the matches.

Variants are bucketed for the shuffle by their XOR fold: the XOR of their fixed-width bit chunks. Folding is linear, so
a ball maps to few buckets, and one (fold, fingerprint) row represents all of that fingerprint's variants in the bucket.
Variants are expanded only after the shuffle. Every bit contributes to the fold, so a large cluster of near duplicates
is spread across many buckets.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    shiftrightunsigned,
    struct,
    unhex,
)
from xxhash import xxh64_intdigest

from waytally.llm.arrays import (
    GOLDEN_RATIO_64,
    isin_sorted,
    flatten_to_bytes,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    find_true_runs,
)
from waytally.llm.columns import apply_in_chunks, row_key
from waytally.llm.groups import assign_components, node_key
from waytally.llm.tables import with_row_key, deduplicate_by_key
from waytally.llm.tasks import prepare_text_tasks
from waytally.operators.joins import broadcast_if_small, lookup_join
from waytally.session import cut_lineage, compact_if_small, shuffle_tasks

SHINGLE_SEED = 42
VARIANTS_PER_BUCKET = 1 << 18
VARIANTS_PER_TASK = 1 << 26
LEAST_FOLD_BITS = 11

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def simhash_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming distance `max_distance`.

    `text` is lowercased (ASCII only) and split on ASCII whitespace. A fingerprint bit is set if it is set in more than
    half of the XXH64 shingle hashes; a text with fewer than `shingle_words` words is a single shingle. Returns one row
    per input row: `doc_id`, its `row_key`, the `fingerprint` as a signed long, the group's minimum id as
    `component_id`, and `is_root`, which marks one fingerprint per group among those with that id.

    Null or blank text has fingerprint 0 and is matched normally. Duplicate rows get identical results. A null `doc_id`
    can belong to a group but is never its `component_id` if a non-null id exists. Empty input returns no rows, and
    extra columns are ignored.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 6:
        raise ValueError(
            "shingle_words must be positive and max_distance between 0 and 6"
        )
    prepare_text_tasks(docs.sparkSession)
    fingerprint = apply_in_chunks(
        partial(fingerprints, shingle_words=shingle_words),
        col("text").cast("binary"),
        "long",
    )
    hashed_docs = cut_lineage(
        docs.select(
            "doc_id",
            row_key("doc_id").alias("row_key"),
            fingerprint.alias("fingerprint"),
        )
    )
    fingerprint_aggs = F.min("doc_id").alias("least_id"), count("*").alias("copies")
    doc_count = hashed_docs.count()
    distinct_hashes = cut_lineage(
        compact_if_small(
            hashed_docs.groupBy("fingerprint").agg(*fingerprint_aggs), doc_count
        )
    )

    endpoints = [
        node_key(col(f"{side}.least_id"), _as_bytes(f"{side}.fingerprint")).alias(side)
        for side in "ab"
    ]
    components = assign_components(
        compact_if_small(
            find_near_duplicate_edges(
                distinct_hashes.drop("copies"), max_distance
            ).select(*endpoints),
            doc_count,
        )
    )
    exact_matches = distinct_hashes.filter(col("copies") > 1).select(
        _as_bytes("fingerprint"), "least_id", lit(True)
    )
    component_aggs = F.min("component_id").alias("component_id"), bool_and(
        "is_root"
    ).alias("is_root")
    assignments = cut_lineage(
        compact_if_small(
            components.union(exact_matches).groupBy("content").agg(*component_aggs),
            doc_count,
        )
    )
    result = hashed_docs.withColumn("content", _as_bytes("fingerprint"))
    result = lookup_join(
        result, assignments, ["content"], assignments.count(), "row_key", "left"
    )
    result = result.withColumn(
        "component_id", coalesce("component_id", "doc_id")
    ).fillna({"is_root": True})
    return result.select("doc_id", "row_key", "fingerprint", "component_id", "is_root")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the minimum `doc_id` in each group from `simhash_groups`, preserving all columns.

    Exactly one row is kept per group. Ties between duplicate or null ids are broken by row content, regardless of input
    order. Texts are shuffled once if any ids are null or duplicated, or if there are too many dropped ids to broadcast.
    Otherwise they are not shuffled.
    """
    groups = simhash_groups(docs, shingle_words, max_distance)
    is_canonical = col("is_root") & col("doc_id").eqNullSafe(col("component_id"))
    duplicate_count, ids_are_unique = groups.agg(
        count_if(~is_canonical), count("*") == count_distinct("doc_id")
    ).first()
    if ids_are_unique:
        duplicate_ids = broadcast_if_small(
            groups.filter(~is_canonical).select("doc_id"), duplicate_count
        )
        return (
            docs.select("doc_id", struct("*").alias("row"))
            .join(duplicate_ids, "doc_id", "left_anti")
            .select("row.*")
        )
    canonical_keys = (
        groups.filter(is_canonical)
        .groupBy("fingerprint")
        .agg(F.min("row_key").alias("row_key"))
    )
    return (
        deduplicate_by_key(with_row_key(docs, "doc_id"))
        .join(canonical_keys, "row_key")
        .select("row.*")
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the SimHash fingerprint of each text."""
    hashes, counts = _shingle_hashes(texts, shingle_words)
    bin_offsets = np.repeat(256 * np.arange(len(texts)), counts)
    bit_counts = [
        np.bincount(bin_offsets + byte_plane, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte_plane in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def find_near_duplicate_edges(
    distinct_hashes: DataFrame, max_distance: int
) -> DataFrame:
    """Return verified edges (`a`, `b`) connecting all rows whose `fingerprint` differs by at most `max_distance` bits.

    Instead of emitting all pairs, fingerprints that share a variant are linked to the one nearest to it, and each edge
    is emitted at only one midpoint variant. If a third fingerprint is nearest to that midpoint, it is no farther from
    either endpoint than they are from each other, so by induction the endpoints are still connected.
    """
    flip_masks = _hamming_ball_masks(math.ceil(max_distance / 2))
    num_variants = distinct_hashes.count() * len(flip_masks)
    fold_bits = max(LEAST_FOLD_BITS, (num_variants // VARIANTS_PER_BUCKET).bit_length())
    flip_masks = flip_masks[np.argsort(_fold(flip_masks, fold_bits))]
    mask_folds, starts, counts = np.unique(
        _fold(flip_masks, fold_bits), return_index=True, return_counts=True
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_bucket(batches):
            hashes = table["fingerprint"].to_numpy().view(np.uint64)
            fold_indices = np.searchsorted(
                mask_folds,
                _fold(hashes, fold_bits) ^ table["fold"].to_numpy().view(np.uint64),
            )
            row_indices = np.repeat(np.arange(len(table)), counts[fold_indices])
            endpoints = _find_collisions(
                hashes[row_indices],
                flip_masks[concat_ranges(starts[fold_indices], counts[fold_indices])],
                max_distance,
            )
            row_structs = table.drop_columns("fold").to_struct_array()
            yield from pa.table(
                [row_structs.take(row_indices[side]) for side in endpoints], ["a", "b"]
            ).to_batches()

    base_fold = lit(0)
    for bit_offset in range(0, 64, fold_bits):
        base_fold = base_fold.bitwiseXOR(
            shiftrightunsigned("fingerprint", bit_offset).bitwiseAND(
                (1 << fold_bits) - 1
            )
        )
    num_partitions = max(
        shuffle_tasks(distinct_hashes.sparkSession), num_variants // VARIANTS_PER_TASK
    )
    row_type = distinct_hashes.schema.simpleString()
    return (
        distinct_hashes.withColumns(
            {"fold": base_fold, "shift": explode(lit(mask_folds.tolist()))}
        )
        .select(
            *distinct_hashes.columns, col("fold").bitwiseXOR(col("shift")).alias("fold")
        )
        .repartition(num_partitions, "fold")
        .sortWithinPartitions("fold")
        .mapInArrow(find_partition_edges, f"a {row_type}, b {row_type}")
    )


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the shingle count for each text."""
    data, text_offsets = flatten_to_bytes(texts)
    data = np.insert(data, text_offsets[1:], 32)
    text_offsets = text_offsets + np.arange(len(text_offsets))
    in_word = (data != 32) & ((data < 9) | (data > 13))
    starts, ends = find_true_runs(in_word, text_offsets)
    # Keep exactly one space after each word so that every shingle is a contiguous slice.
    data[ends], in_word[ends] = 32, True
    normalized = data[in_word].tobytes().lower()
    word_offsets = lengths_to_offsets(ends - starts + 1)

    first_words = np.searchsorted(starts, text_offsets)
    word_counts = np.diff(first_words)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    start_words = concat_ranges(first_words[:-1], shingle_counts)
    stops = (
        word_offsets[
            start_words
            + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
        ]
        - 1
    )
    hashes = [
        xxh64_intdigest(normalized[a:b], SHINGLE_SEED)
        for a, b in zip(word_offsets[start_words].tolist(), stops.tolist())
    ]
    return np.array(hashes, "<u8"), shingle_counts


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return all 64-bit masks with at most `radius` bits set."""
    bit_combinations = (
        bits
        for size in range(radius + 1)
        for bits in itertools.combinations(range(64), size)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )


def _fold(values: np.ndarray, bits: int) -> np.ndarray:
    return np.bitwise_xor.reduce(
        [values >> bit_offset for bit_offset in range(0, 64, bits)]
    ) & ((1 << bits) - 1)


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch input sorted by `fold` so that no bucket spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        folds = batch["fold"].to_numpy()
        last_bucket_start = int(np.searchsorted(folds, folds[-1]))
        if last_bucket_start:
            yield pa.Table.from_batches([*pending, batch.slice(0, last_bucket_start)])
            pending = []
        pending.append(batch.slice(last_bucket_start))
    if pending:
        yield pa.Table.from_batches(pending)


def _find_collisions(
    hashes: np.ndarray, flip_masks: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return verified, deduplicated index pairs whose variants (`hashes ^ flip_masks`) collide."""
    variants = hashes ^ flip_masks
    sorted_variants = np.sort(variants)
    duplicates = sorted_variants[~is_run_start(sorted_variants)]
    bloom_filter = np.zeros(1 << 16, bool)
    bloom_filter[duplicates * np.uint64(GOLDEN_RATIO_64) >> 48] = True
    hits = np.flatnonzero(
        bloom_filter[(variants * np.uint64(GOLDEN_RATIO_64) >> 48).view(np.int64)]
    )
    hits = hits[isin_sorted(variants[hits], duplicates)]
    hits = hits[
        np.lexsort((hashes[hits], np.bitwise_count(flip_masks[hits]), variants[hits]))
    ]

    is_first = is_run_start(variants[hits])
    nearest = hits[is_first][np.cumsum(is_first) - 1]
    a, b = hashes[hits], hashes[nearest]
    is_edge = (
        ~is_first
        & (np.bitwise_count(a ^ b) <= max_distance)
        & (variants[hits] == _hamming_midpoint(a, b))
    )
    return hits[is_edge], nearest[is_edge]


def _hamming_midpoint(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smaller of two fingerprints with the lower half of their differing bits flipped."""
    diff_bits = a ^ b
    steps = np.bitwise_count(a ^ b) // 2
    for step in range(steps.max(initial=0)):
        diff_bits = np.where(step < steps, diff_bits & (diff_bits - 1), diff_bits)
    return np.maximum(a, b) ^ diff_bits


def _as_bytes(fingerprint_col: str) -> Column:
    return unhex(F.hex(fingerprint_col))
