"""Deduplicate passages across documents using a sparse suffix array built in hash buckets.

Documents are hash-partitioned into shards of a few megabytes. Only suffixes that start at anchors are sorted (see
`anchors`). Anchors are bucketed by hash, so identical windows land in the same bucket regardless of corpus size.

1. Each shard counts its anchors, and the buckets aggregate the counts to find anchors that occur more than once.
2. Each shard emits the context bytes around those anchors. Contexts are deduplicated within the shard, so even a
   passage shared by a third of the corpus is shuffled only once per shard. Very frequent anchors are split to avoid
   skew: each of their windows is bucketed by its own hash.
3. Each bucket sorts the suffixes that start at its anchors and the reversed prefixes that end there (`suffix_sort`).
   Two windows are equal if they share an LCP interval in both orders. Occurrences outside the earliest document are
   marked as duplicates.
4. Each shard removes the bytes covered by the marked windows.

Hashes only select candidates for comparison. Window equality is always verified on the actual bytes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, sequence, xxhash64

from waytally.llm.anchors import RUN_DTYPE, Shard, count_anchor_offsets
from waytally.llm.arrays import (
    isin_sorted,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    mix64,
    find_true_runs,
)
from waytally.llm.parcels import (
    BLOCK_SCHEMA,
    ShuffleRouter,
    concat_blocks,
    held,
    pack_local_blocks,
    deserialize_block,
    unpack_shuffled_blocks,
)
from waytally.llm.suffix_sort import sort_suffixes
from waytally.session import ship_library, shuffle_tasks

SHARD_BYTES = 8 << 20
FAN_OUT = 8192
FREQUENT_ANCHOR = 50_000
CONTEXT_BYTES_PER_BATCH = 16 << 20

_MAX_ID = np.iinfo(np.int64).max
_COUNT_DTYPE = np.dtype(
    [("to", "i4"), ("sender", "i4"), ("key", "u8"), ("count", "i8")]
)

# A mark covers `windows` consecutive windows from `start`. They are duplicates if `like` is `_REPEATED`;
# otherwise they inherit the duplicate status of the windows starting at offset `like`.
_MARK_DTYPE = np.dtype(
    [("to", "i4"), ("start", "i8"), ("windows", "i2"), ("like", "i8")]
)
_REPEATED = -1

_RESULT_SCHEMA = "doc_id long, copies long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove from each `text` all bytes covered by a `min_bytes` window that also occurs under a smaller `doc_id`.

    Texts are compared as UTF-8 without normalization, and matches never cross document boundaries. Returns one row per
    input row with `doc_id`, `n_bytes`, the maximal removed `spans` (zero-based, end-exclusive byte offsets) and the
    `kept` bytes, which are binary because a span boundary can fall inside a multi-byte character.

    Null text is treated as empty. Rows with the same `doc_id` are not deduplicated against each other, so duplicate
    rows get identical results, and a null `doc_id` sorts last. Texts are never truncated. Empty input returns no rows,
    and extra columns are ignored.
    """
    if not 16 <= min_bytes <= 1024:
        raise ValueError("min_bytes must lie between 16 and 1024")
    ship_library(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("long"), col("text").cast("string").cast("binary")
    )
    id_stats = texts.groupBy("doc_id").agg(
        count("*").alias("rows"), F.sum(F.length("text")).alias("bytes")
    )
    stats = id_stats.agg(
        count("*").alias("ids"),
        F.max("rows").alias("rows"),
        F.sum("bytes").alias("bytes"),
    ).first()
    # Duplicate rows would all hash to one shard, so collapse them into counts first. Skip this shuffle for unique IDs.
    if (stats.rows or 0) > 1:
        texts = texts.groupBy("doc_id", "text").agg(count("*").alias("copies"))
    else:
        texts = texts.withColumn("copies", lit(1).cast("long"))

    num_shards = max(
        math.ceil(((stats.bytes or 0) + 32 * stats.ids) / SHARD_BYTES),
        shuffle_tasks(docs.sparkSession),
    )
    router = ShuffleRouter(num_shards, FAN_OUT)
    stages = _DedupStages(min_bytes, router, FREQUENT_ANCHOR)
    shard_id = pmod(xxhash64("doc_id", "text"), lit(num_shards)).cast("int")
    shards = texts.withColumn("address", shard_id).groupBy("address")

    def apply_per_bucket(
        stage: Callable, blocks_df: DataFrame, dtype: np.dtype
    ) -> DataFrame:
        return router.deliver(blocks_df, dtype).applyInArrow(
            lambda key, blocks: stage(key[0].as_py(), blocks), BLOCK_SCHEMA
        )

    def apply_per_shard(
        stage: Callable, blocks_df: DataFrame, dtype: np.dtype, schema: str
    ) -> DataFrame:
        cogrouped = shards.cogroup(router.deliver(blocks_df, dtype))
        return cogrouped.applyInArrow(
            lambda key, rows, blocks: stage(
                key[0].as_py(), Shard(rows, min_bytes), blocks
            ),
            schema,
        )

    counts = shards.applyInArrow(
        lambda key, rows: stages.tally(key[0].as_py(), Shard(rows, min_bytes)),
        BLOCK_SCHEMA,
    )
    shared_anchors = apply_per_bucket(
        stages.report_shared_anchors, counts, _COUNT_DTYPE
    )
    contexts = apply_per_shard(
        stages.send_contexts, shared_anchors, _COUNT_DTYPE, BLOCK_SCHEMA
    )
    marks = apply_per_bucket(stages.mark_repeats, contexts, stages.context_type)
    deduplicated = apply_per_shard(
        stages.cut_marked, marks, _MARK_DTYPE, _RESULT_SCHEMA
    )
    return deduplicated.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )


@dataclass(frozen=True)
class _DedupStages:
    """Per-shard and per-bucket deduplication stages. None depends on input row order, so task retries are safe."""

    length: int
    routing: ShuffleRouter
    frequent: int

    @property
    def context_type(self) -> np.dtype:
        width = count_anchor_offsets(self.length) - 1 + self.length
        header = [("to", "i4"), ("sender", "i4"), ("key", "u8"), ("doc_id", "i8")]
        return np.dtype([*header, *RUN_DTYPE.descr, ("bytes", "u1", width)])

    def tally(self, sender: int, shard: Shard) -> pa.Table:
        blocks = []
        for runs in shard.runs():
            keys, counts = np.unique(
                self._keys(shard.anchor_hashes(runs)), return_counts=True
            )
            count_records = _records(
                _COUNT_DTYPE,
                len(keys),
                to=keys >> 32,
                sender=sender,
                key=keys,
                count=counts,
            )
            blocks.append(self.routing.pack(count_records, sender))
        return concat_blocks(*blocks)

    def report_shared_anchors(self, bucket: int, blocks: pa.Table) -> pa.Table:
        counts = unpack_shuffled_blocks(blocks, _COUNT_DTYPE)
        anchor_ids = np.unique_inverse(counts["key"]).inverse_indices
        counts["count"], counts["to"] = (
            np.bincount(anchor_ids, counts["count"])[anchor_ids],
            counts["sender"],
        )
        return self.routing.pack(counts.compress(counts["count"] > 1), bucket)

    def send_contexts(self, sender: int, shard: Shard, blocks: pa.Table) -> pa.Table:
        counts = unpack_shuffled_blocks(blocks, _COUNT_DTYPE)
        shared_keys = np.sort(counts["key"])
        hot_keys = np.sort(counts["key"][counts["count"] > self.frequent])

        def emit_blocks(
            runs: np.ndarray, keys: np.ndarray, keys_to_split: np.ndarray
        ) -> Iterator[pa.Table]:
            batch_size = CONTEXT_BYTES_PER_BATCH // self.context_type.itemsize
            for batch_start in range(0, len(runs), batch_size):
                batch = slice(batch_start, batch_start + batch_size)
                contexts, marks = self._distinct_contexts(
                    shard, sender, runs[batch], keys[batch]
                )
                needs_split = isin_sorted(contexts["key"], keys_to_split)
                yield pack_local_blocks(marks)
                yield self.routing.pack(contexts.compress(~needs_split), sender)
                starts = concat_ranges(
                    contexts["start"][needs_split], contexts["windows"][needs_split]
                )
                single_window_runs = _records(
                    RUN_DTYPE, len(starts), start=starts, windows=1, lead=0
                )
                yield from emit_blocks(
                    single_window_runs,
                    self._keys(shard.window_hashes(starts)),
                    keys_to_split[:0],
                )

        output_blocks = []
        for runs in shard.runs():
            keys = self._keys(shard.anchor_hashes(runs))
            is_shared = isin_sorted(keys, shared_keys)
            output_blocks.extend(
                emit_blocks(runs.compress(is_shared), keys[is_shared], hot_keys)
            )
        return concat_blocks(*output_blocks)

    def mark_repeats(self, bucket: int, blocks: pa.Table) -> pa.Table:
        contexts = unpack_shuffled_blocks(blocks, self.context_type)
        num_offsets = count_anchor_offsets(self.length)
        contexts = contexts.take(np.argsort(contexts["key"]))
        is_duplicate = _repeated_windows(contexts, self.length)
        run_starts, run_ends = find_true_runs(
            is_duplicate.ravel(), np.arange(len(contexts)) * num_offsets
        )
        rows, columns = np.divmod(run_starts, num_offsets)
        starts = (
            (contexts["start"] + contexts["lead"])[rows] - (num_offsets - 1) + columns
        )
        senders = contexts["sender"][rows]
        marks = _records(
            _MARK_DTYPE,
            len(rows),
            to=senders,
            start=starts,
            windows=run_ends - run_starts,
            like=_REPEATED,
        )
        return concat_blocks(self.routing.pack(marks, bucket), held(blocks))

    def cut_marked(self, _: int, shard: Shard, blocks: pa.Table) -> pa.Table:
        starts, ends = find_true_runs(
            _marked_windows(blocks, len(shard.data)), shard.offsets
        )
        ends = ends - 1 + self.length
        is_span_start = is_run_start(shard.rows_at(starts))
        is_span_start[1:] |= starts[1:] > ends[:-1]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]

        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(shard.data)
        )
        kept_bytes = shard.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        span_offsets = np.searchsorted(starts, shard.offsets)
        doc_starts = shard.offsets[shard.rows_at(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": shard.documents["doc_id"],
                "copies": shard.documents["copies"],
                "n_bytes": np.diff(shard.offsets),
                "spans": to_list_array(spans, span_offsets),
                "kept": to_binary_array(
                    kept_bytes,
                    shard.offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Build keys with the bucket ID in the high 32 bits and the low 32 hash bits to distinguish its anchors."""
        return ((hashes >> 32) % self.routing.groups << 32) | (hashes & 0xFFFFFFFF)

    def _distinct_contexts(
        self, shard: Shard, sender: int, runs: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate identical runs, returning contexts for the first occurrences and marks for the rest."""
        last_windows = runs["start"] + runs["windows"] - 1
        content_hashes = mix64(
            shard.window_hashes(runs["start"])
        ) + shard.window_hashes(last_windows)
        order = np.lexsort((runs["start"], content_hashes))
        runs, keys = runs.take(order), keys[order]
        doc_ids = (
            shard.documents["doc_id"]
            .fill_null(_MAX_ID)
            .to_numpy()[shard.rows_at(runs["start"])]
        )
        context = shard.contexts(runs)
        is_first = is_run_start(runs["lead"]) | is_run_start(runs["windows"])
        is_first[1:] |= (context[1:] != context[:-1]).any(axis=1)

        first_indices = np.flatnonzero(is_first)[np.cumsum(is_first) - 1]
        refs = np.where(
            doc_ids > doc_ids[first_indices], _REPEATED, runs["start"][first_indices]
        )
        marks = _records(
            _MARK_DTYPE,
            len(runs),
            to=sender,
            start=runs["start"],
            windows=runs["windows"],
            like=refs,
        )
        fields = {name: runs[name] for name in RUN_DTYPE.names} | {
            "key": keys,
            "doc_id": doc_ids,
            "bytes": context,
        }
        contexts = _records(
            self.context_type, len(runs), to=keys >> 32, sender=sender, **fields
        )
        return contexts.compress(is_first), marks.compress(~is_first)


def _repeated_windows(contexts: np.ndarray, length: int) -> np.ndarray:
    """Return a mask, indexed by context and start column, of windows that also occur in an earlier document."""
    num_offsets = count_anchor_offsets(length)
    num_contexts = len(contexts)
    forward_order, forward_lcp = sort_suffixes(
        contexts["bytes"][:, num_offsets - 1 :], contexts["key"]
    )
    backward_order, backward_lcp = sort_suffixes(
        contexts["bytes"][:, num_offsets - 2 :: -1], contexts["key"]
    )
    backward_rank = np.argsort(backward_order)[forward_order]
    doc_ids, anchor_offsets, window_counts = (
        contexts[name][forward_order] for name in ("doc_id", "lead", "windows")
    )

    is_duplicate = np.zeros((num_contexts, num_offsets), bool)
    for offset in range(num_offsets):
        rows = np.flatnonzero(
            (offset <= anchor_offsets) & (offset > anchor_offsets - window_counts)
        )
        forward_intervals = np.cumsum(forward_lcp < length - offset)[rows]
        backward_intervals = np.cumsum(backward_lcp < offset)[backward_rank[rows]]
        window_ids = np.unique_inverse(
            forward_intervals * (num_contexts + 1) + backward_intervals
        ).inverse_indices
        min_doc_ids = np.full(len(rows), _MAX_ID)
        np.minimum.at(min_doc_ids, window_ids, doc_ids[rows])
        is_duplicate[forward_order[rows], num_offsets - 1 - offset] = (
            doc_ids[rows] > min_doc_ids[window_ids]
        )
    return is_duplicate


def _marked_windows(blocks: pa.Table, size: int) -> np.ndarray:
    """Return a mask of the byte offsets in a shard at which a duplicate window starts."""
    mask = np.zeros(size, bool)
    for block in blocks["parcel"]:
        marks = deserialize_block(block, _MARK_DTYPE)
        marks = marks.compress(marks["like"] == _REPEATED)
        mask[concat_ranges(marks["start"], marks["windows"])] = True
    # Two passes are needed: a run can reference one that was split into windows, which in turn reference others.
    for block in 2 * list(held(blocks)["parcel"]):
        marks = deserialize_block(block, _MARK_DTYPE)
        marks = marks.compress(marks["like"] != _REPEATED)
        mask[concat_ranges(marks["start"], marks["windows"])] |= mask[
            concat_ranges(marks["like"], marks["windows"])
        ]
    return mask


def _records(dtype: np.dtype, size: int, /, **fields: np.ndarray | int) -> np.ndarray:
    records = np.empty(size, dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records
