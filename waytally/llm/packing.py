"""Tokenize documents and pack them into fixed-length training sequences using best-fit decreasing.

Only documents longer than the sequence length are split. Segments are assigned, longest first, to the fullest sequence
with enough remaining capacity, which a segment tree finds in logarithmic time (Ding et al., "Fewer truncations improve
language modeling", ICML 2024).

Each input partition is packed independently, in pools of about two million tokens. This avoids a shuffle, preserves
the upstream data mix, and is enough to keep padding well below one percent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from waytally.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    to_list_array,
    lengths_to_offsets,
    iter_chunk_slices,
    concat_ranges,
)
from waytally.llm.columns import sanitize_text
from waytally.llm.tasks import BATCH_BYTES, prepare_text_tasks
from waytally.llm.tokenizer import Tokenizer, read_vocabulary, tokenizer_for

POOL_TOKENS = 1 << 21
BYTES_PER_TOKEN = 3

SEQUENCE_SCHEMA = (
    "shard int, sequence long, n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<long>, doc_rows array<long>, doc_offsets array<long>"
)


def pack_documents(
    docs: DataFrame, length: int = 2048, vocabulary_path: str | None = None
) -> DataFrame:
    """Tokenize `text` and pack the token ids into sequences of `length`, keyed by `shard` and `sequence`.

    `input_ids` and `position_ids` are rows of little-endian matrices (see `as_matrix`). Positions reset at each
    segment. After the first `n_tokens`, ids are padded with the end token and positions with 0. `cu_seqlens` holds 0
    followed by each segment's end offset. So that every text can be reconstructed, each segment records its `doc_id`
    in `doc_ids`, its input row index within the shard in `doc_rows`, and its token offset within the document in
    `doc_offsets`.

    Each row is a separate document, including duplicates and rows with a null id. Null or empty text yields only the
    end token. Equal-length segments keep their order. Empty input returns no rows, and extra columns are ignored.
    """
    if length < 1:
        raise ValueError("length must be positive")
    prepare_text_tasks(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary_path)
    )
    pool_tokens = max(POOL_TOKENS, 64 * length)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_for(vocabulary.value)
        row_offset = 0
        sequence_offset = 0
        for pool in _iter_token_pools(batches, tokenizer, pool_tokens):
            columns = _pack_pool(pool, length, tokenizer.end_id, first_row=row_offset)
            sequence_ids = sequence_offset + np.arange(len(columns["n_tokens"]))
            shard = np.full(
                len(sequence_ids), TaskContext.get().partitionId(), np.int32
            )
            packed = pa.table({"shard": shard, "sequence": sequence_ids, **columns})
            yield from packed.to_batches(
                max(1, BATCH_BYTES * len(packed) // packed.nbytes)
            )
            row_offset = row_offset + len(pool.counts)
            sequence_offset = sequence_offset + len(sequence_ids)

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(pack_partition, SEQUENCE_SCHEMA)


def write_sequences(sequences: DataFrame, path: str) -> DataFrame:
    """Write the sequences to a new Parquet directory, one file per shard, and read them back as a DataFrame."""
    sequences.write.options(
        **{"compression": "zstd", "parquet.enable.dictionary": False}
    ).parquet(path)
    return sequences.sparkSession.read.schema(SEQUENCE_SCHEMA).parquet(path)


def as_matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Decode `input_ids` or `position_ids` into a uint16 or uint32 matrix with one row per sequence."""
    data, _ = flatten_to_bytes(column)
    return data.view("<u4" if len(data) == 4 * length * len(column) else "<u2").reshape(
        -1, length
    )


class CapacityTree:
    """Segment tree of open sequences by remaining capacity. Each node stores the largest capacity in its subtree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._waiting: dict[int, list[int]] = {}

    def put(self, sequence: int, remaining: int) -> None:
        """Add a sequence with capacity for `remaining` more tokens."""
        self._waiting.setdefault(remaining, []).append(sequence)
        self._set(remaining, remaining)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for `size` tokens. Return it with its remaining capacity, or None if none fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        remaining = node - self._leaves
        sequence = self._waiting[remaining].pop()
        if not self._waiting[remaining]:
            self._set(remaining, 0)
        return sequence, remaining

    def _set(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._largest[node] != value:
            self._largest[node] = value
            node, value = node // 2, max(value, self._largest[node ^ 1])


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's sequence index and start offset. `sizes` must be positive and at most `capacity`."""
    tree, num_sequences = CapacityTree(capacity), 0
    sequences, starts = np.empty((2, len(sizes)), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for segment, size in zip(order.tolist(), sizes[order].tolist()):
        sequence, remaining = tree.take(size) or (num_sequences, capacity)
        num_sequences = max(num_sequences, sequence + 1)
        sequences[segment], starts[segment] = sequence, capacity - remaining
        if remaining > size:
            tree.put(sequence, remaining - size)
    return sequences, starts


class _TokenPool(NamedTuple):
    doc_ids: pa.Array
    tokens: np.ndarray
    counts: np.ndarray

    @classmethod
    def joined(cls, pools: list[_TokenPool]) -> _TokenPool:
        doc_ids, tokens, counts = zip(*pools)
        return cls(
            pa.concat_arrays(doc_ids), np.concatenate(tokens), np.concatenate(counts)
        )


def _iter_token_pools(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, pool_tokens: int
) -> Iterator[_TokenPool]:
    pending: list[_TokenPool] = []
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], BYTES_PER_TOKEN * pool_tokens):
            pending.append(
                _TokenPool(
                    batch["doc_id"][chunk], *tokenizer.encode(batch["text"][chunk])
                )
            )
            if sum(len(pool.tokens) for pool in pending) >= pool_tokens:
                yield _TokenPool.joined(pending)
                pending = []
    if pending:
        yield _TokenPool.joined(pending)


def _pack_pool(
    pool: _TokenPool, length: int, pad_id: int, first_row: int
) -> dict[str, pa.Array | np.ndarray]:
    segment_counts = -(-pool.counts // length)
    rows, offsets = np.repeat(
        np.arange(len(segment_counts)), segment_counts
    ), length * concat_ranges(0, segment_counts)
    sizes = np.minimum(pool.counts[rows] - offsets, length)
    sequences, starts = best_fit_decreasing(sizes, length)
    order = np.lexsort((starts, sequences))
    rows, offsets, sizes, sequences, starts = (
        values[order] for values in (rows, offsets, sizes, sequences, starts)
    )

    num_sequences = sequences[-1] + 1
    position_range = np.arange(length, dtype="<u2" if length <= 1 << 16 else "<u4")
    ids = np.full((num_sequences, length), pad_id, pool.tokens.dtype)
    positions = np.zeros((num_sequences, length), position_range.dtype)
    pool_offsets = lengths_to_offsets(pool.counts)[rows] + offsets
    for sequence, start, size, pool_offset in np.column_stack(
        [sequences, starts, sizes, pool_offsets]
    ).tolist():
        ids[sequence, start : start + size] = pool.tokens[
            pool_offset : pool_offset + size
        ]
        positions[sequence, start : start + size] = position_range[:size]

    sequence_bounds = np.arange(num_sequences + 1)
    ends = (starts + sizes).astype(np.int32)
    segment_offsets = np.searchsorted(sequences, sequence_bounds)
    return {
        "n_tokens": ends[segment_offsets[1:] - 1],
        "input_ids": to_binary_array(ids, sequence_bounds * ids[0].nbytes),
        "position_ids": to_binary_array(
            positions, sequence_bounds * positions[0].nbytes
        ),
        "cu_seqlens": to_list_array(
            np.insert(ends, segment_offsets[:-1], 0), segment_offsets + sequence_bounds
        ),
        "doc_ids": to_list_array(pool.doc_ids.take(rows), segment_offsets),
        "doc_rows": to_list_array(first_row + rows, segment_offsets),
        "doc_offsets": to_list_array(offsets, segment_offsets),
    }
