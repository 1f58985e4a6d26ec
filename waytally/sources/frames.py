"""Decode Confluent wire format frames: a zero magic byte, a four-byte big-endian schema id, then one Avro record."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, length, lit, substring, when

from waytally.operators.joins import salted_join
from waytally.session import ship_library
from waytally.sources.avro import RecordCursor, sensor_layout
from waytally.sources.registry import SchemaRegistry, Schemas, StoredRegistry
from waytally.sources.tables import SENSOR_FIELDS, SENSOR_SCHEMA

HEADER_BYTES = 5
ARROW_TYPES = {"string": pa.string(), "long": pa.int64(), "double": pa.float64()}

# Sentinel values for frames without a schema id. Real ids are never negative.
EMPTY, BAD_HEADER = -1, -2
HEADER_ERRORS = {EMPTY: "empty", BAD_HEADER: "bad_header"}


def header_schema_id() -> Column:
    """Return the schema id from the `payload` header, or `EMPTY` or `BAD_HEADER` if there is none."""
    payload = col("payload")
    return (
        when(payload.isNull() | (length(payload) == 0), EMPTY)
        .when(
            (length(payload) < HEADER_BYTES)
            | (substring(payload, 1, 1) != lit(b"\x00")),
            BAD_HEADER,
        )
        .otherwise(conv(F.hex(substring(payload, 2, 4)), 16, 10).cast("long"))
    )


def decode_frames(
    frames: DataFrame, registry: Schemas, **reject_conditions: Column
) -> DataFrame:
    """Add `status` and the eight sensor columns to batch or streaming frames. Invalid frames never raise an error.

    The status is the first match among 'empty', 'bad_header', 'unknown_schema', 'incompatible', 'corrupt' and 'ok'.
    Sensor columns are populated for 'ok' only; all other frames keep their `payload` for the quarantine. A frame
    that matches one of the `reject_conditions` is not decoded, and gets that condition's name as its status.
    """
    header_id = header_schema_id()
    faults = dict(HEADER_ERRORS)
    for status, condition in reject_conditions.items():
        sentinel_id = min(faults) - 1
        header_id, faults[sentinel_id] = (
            when(condition, sentinel_id).otherwise(header_id),
            status,
        )
    with_header_df = frames.withColumn("header_id", header_id)
    task_registry = registry
    if isinstance(registry, DataFrame):
        with_header_df = salted_join(
            with_header_df,
            registry.toDF("header_id", "header_schema"),
            ["header_id"],
            "message_id",
            "left",
        )
        task_registry = None
    ship_library(frames.sparkSession)
    decode = partial(
        _decode_batches, columns=frames.columns, registry=task_registry, faults=faults
    )
    return with_header_df.mapInArrow(
        decode, f"{frames.schema.toNullable().toDDL()}, status string, {SENSOR_SCHEMA}"
    )


def _decode_batches(
    batches: Iterator[pa.RecordBatch],
    columns: list[str],
    registry: SchemaRegistry | None,
    faults: Mapping[int, str],
) -> Iterator[pa.RecordBatch]:
    """Decode frames grouped by schema id. Without a registry, the schema comes from the `header_schema` column."""
    for batch in batches:
        schema_ids = batch["header_id"].to_numpy()
        for schema_id in np.unique(schema_ids).tolist():
            group = batch.filter(schema_ids == schema_id)
            if schema_id in faults:
                yield _with_decoded_columns(group.select(columns), faults[schema_id])
            else:
                group_registry = registry or StoredRegistry(
                    {schema_id: group["header_schema"][0].as_py()}
                )
                yield from _decode_with_schema(
                    group.select(columns), schema_id, group_registry
                )


def _decode_with_schema(
    frames: pa.RecordBatch, schema_id: int, registry: SchemaRegistry
) -> Iterator[pa.RecordBatch]:
    """Decode frames that share a schema id."""
    if (schema_json := registry.schema_json(schema_id)) is None:
        yield _with_decoded_columns(frames, "unknown_schema")
    elif (layout := sensor_layout(schema_json)) is None:
        yield _with_decoded_columns(frames, "incompatible")
    else:
        payloads = frames["payload"].cast(pa.large_binary())
        _, offsets, data = payloads.buffers()
        bounds = np.frombuffer(
            offsets, np.int64, len(payloads) + 1, 8 * payloads.offset
        )
        cursor = RecordCursor(
            np.frombuffer(data, np.uint8), bounds[:-1] + HEADER_BYTES, bounds[1:]
        )
        values = cursor.read_sensor_fields(layout)

        decoded = frames.filter(cursor.intact)
        null_payloads = pa.nulls(len(decoded), frames["payload"].type)
        decoded = decoded.set_column(
            frames.schema.get_field_index("payload"), "payload", null_payloads
        )
        yield _with_decoded_columns(decoded, "ok", values)
        yield _with_decoded_columns(frames.filter(~cursor.intact), "corrupt")


def _with_decoded_columns(
    frames: pa.RecordBatch, status: str, values: list[pa.Array] | None = None
) -> pa.RecordBatch:
    frames = frames.append_column("status", pa.repeat(status, len(frames)))
    for field, column in zip(
        SENSOR_FIELDS,
        values or [pa.nulls(len(frames))] * len(SENSOR_FIELDS),
        strict=True,
    ):
        frames = frames.append_column(
            field.column, column.cast(ARROW_TYPES[field.kind])
        )
    return frames
