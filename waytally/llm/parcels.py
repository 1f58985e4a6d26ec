"""Batch small records into compressed blocks to reduce shuffle overhead.

Each shuffled row adds about twenty bytes and a microsecond of overhead, which is too expensive when there is nearly
one record per word in the corpus. Each task therefore serializes all records for a destination group into one
compressed row, called a block. Records are NumPy structured arrays whose `to` field holds the destination group id.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData

from waytally.llm.arrays import runs

# `held` marks a local block: state a group saves for its own final stage. Intermediate stages pass it through as is.
BLOCK_SCHEMA = "address int, held boolean, parcel binary"
_ARROW_SCHEMA = pa.schema(
    {"address": pa.int32(), "held": pa.bool_(), "parcel": pa.binary()}
)


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records to `groups` destination groups.

    With more than `fan_out` groups, direct routing would produce very small blocks. Records are instead routed to a
    range of groups and repacked there, which costs one extra shuffle for each additional factor of `fan_out`.
    """

    groups: int
    fan_out: int

    def pack(self, records: np.ndarray, source_group: int) -> pa.Table:
        """Serialize `records` from `source_group` into blocks for the first shuffle."""
        return _serialize_blocks(records, source_group, self._strides()[0])

    def deliver(self, blocks: DataFrame, dtype: np.dtype) -> GroupedData:
        """Route blocks through any intermediate shuffles and group them by final destination."""
        for stride in self._strides()[1:]:
            blocks = _repack_blocks(blocks, dtype, stride)
        return blocks.groupBy("address")

    def _strides(self) -> list[int]:
        """Return the size of the destination group range for each shuffle."""
        num_shuffles = next(
            n for n in itertools.count(1) if self.fan_out**n >= self.groups
        )
        ranges_per_shuffle = math.ceil(self.groups ** (1 / num_shuffles))
        return [
            ranges_per_shuffle**remaining for remaining in reversed(range(num_shuffles))
        ]


def pack_local_blocks(records: np.ndarray) -> pa.Table:
    """Serialize records into local blocks, which stay with the group that produced them."""
    return _serialize_blocks(records, 0, 1, held=True)


def held(blocks: pa.Table) -> pa.Table:
    """Return the local blocks, to be passed through without deserializing."""
    return blocks.filter(blocks["held"]).cast(_ARROW_SCHEMA)


def concat_blocks(*tables: pa.Table) -> pa.Table:
    """Concatenate zero or more tables of blocks."""
    return pa.concat_tables([_ARROW_SCHEMA.empty_table(), *tables])


def unpack_shuffled_blocks(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize all non-local blocks into one array of records."""
    payloads = blocks["parcel"].filter(pc.invert(blocks["held"]))
    buffers = [deserialize_block(payload, dtype).view(np.uint8) for payload in payloads]
    return np.concatenate([np.empty(0, np.uint8), *buffers]).view(dtype)


def deserialize_block(payload: pa.BinaryScalar, dtype: np.dtype) -> np.ndarray:
    """Decompress one block and return its records."""
    byte_planes = np.frombuffer(zstandard.decompress(payload.as_py()), np.uint8)
    return byte_planes.reshape(dtype.itemsize, -1).T.ravel().view(dtype)


def _serialize_blocks(
    records: np.ndarray, source_group: int, stride: int, held: bool = False
) -> pa.Table:
    """Build one compressed block per address, transposing records into byte planes to improve compression."""
    addresses = records["to"] // stride * stride + source_group % stride
    order = np.argsort(addresses, kind="stable")
    addresses = addresses[order]
    record_bytes = records.view(np.uint8).reshape(len(records), records.itemsize)
    compressor = zstandard.ZstdCompressor(level=1)
    bounds = list(runs(addresses))
    payloads = [
        compressor.compress(record_bytes[order[start:end]].T.ravel())
        for start, end in bounds
    ]
    return pa.table(
        [addresses[[start for start, _ in bounds]], [held] * len(bounds), payloads],
        schema=_ARROW_SCHEMA,
    )


def _repack_blocks(blocks: DataFrame, dtype: np.dtype, stride: int) -> DataFrame:
    def repack(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        return concat_blocks(
            _serialize_blocks(
                unpack_shuffled_blocks(group, dtype), key[0].as_py(), stride
            ),
            held(group),
        )

    return blocks.groupBy("address").applyInArrow(repack, BLOCK_SCHEMA)
