"""Encode sensor messages in the topic's wire format: a zero magic byte, a four-byte schema ID and one Avro record."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from waytally.session import ship_library
from waytally.sources.tables import SENSOR_COLUMNS, SENSOR_FIELDS

QUIET_NAN = 0x7FF8000000000000


def encode_frames(messages: DataFrame, schema_id: int) -> DataFrame:
    """Replace the eight sensor columns, which must be non-null, with `message_key` and `payload`.

    The schema for `schema_id` must contain exactly these fields, in their declared order.
    """
    header = struct.pack(">BI", 0, schema_id)
    ship_library(messages.sparkSession)

    @arrow_udf("binary")
    def serialize(records: pa.Array) -> pa.Array:
        encoders = {
            "string": _encode_strings,
            "long": _encode_longs,
            "double": _encode_doubles,
        }
        encoded_fields = (
            encoders[field.kind](records.field(field.column)) for field in SENSOR_FIELDS
        )
        return pc.binary_join_element_wise(header, *encoded_fields, b"")

    frames = messages.withColumns(
        {
            "message_key": col("vehicleid"),
            "payload": serialize(F.struct(*SENSOR_COLUMNS)),
        }
    )
    return frames.drop(*SENSOR_COLUMNS)


def _encode_longs(values: pa.Array) -> pa.Array:
    numbers = values.to_numpy().astype(np.int64)
    shifted_zigzag = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)[
        :, None
    ] >> np.arange(0, 64, 7, dtype=np.uint64)
    byte_mask = (shifted_zigzag > 0) | (np.arange(shifted_zigzag.shape[1]) == 0)
    varint_bytes = (shifted_zigzag & 0x7F).astype(np.uint8) | (
        shifted_zigzag > 0x7F
    ).astype(np.uint8) << 7
    return _to_binary_array(varint_bytes[byte_mask], byte_mask.sum(axis=1))


def _encode_doubles(values: pa.Array) -> pa.Array:
    numbers = values.to_numpy().astype("<f8")
    return _to_binary_array(
        np.where(np.isnan(numbers), QUIET_NAN, numbers.view("<u8")),
        np.full(len(numbers), 8),
    )


def _encode_strings(values: pa.Array) -> pa.Array:
    utf8_bytes = values.cast(pa.binary())
    return pc.binary_join_element_wise(
        _encode_longs(pc.binary_length(utf8_bytes)), utf8_bytes, b""
    )


def _to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
