"""Reference frame encoder and decoder that process one value at a time, following the Avro specification."""

from __future__ import annotations

import io
import json
import struct

from tests.support import at
from waytally.sources.tables import SENSOR_FIELDS

SENSOR_TYPES = {field.wire_name: field.kind for field in SENSOR_FIELDS}


def make_record_schema(fields: dict) -> str:
    avro_fields = [
        {"name": name, "type": avro_type} for name, avro_type in fields.items()
    ]
    return json.dumps({"type": "record", "name": "Reading", "fields": avro_fields})


def make_registry_rows(schemas: dict[int, str]) -> list[dict]:
    return [
        {
            "schema_id": schema_id,
            "subject_name": "readings",
            "schema_version": version,
            "schema_json": schema_json,
        }
        for version, (schema_id, schema_json) in enumerate(schemas.items(), 1)
    ]


def avro_long(value: int) -> bytes:
    zigzag = (value << 1) ^ (value >> 63)
    encoded = b""
    while zigzag > 0x7F:
        zigzag, encoded = zigzag >> 7, encoded + bytes([zigzag & 0x7F | 0x80])
    return encoded + bytes([zigzag])


def avro_value(value: bytes | str | int | float) -> bytes:
    """Encode a value as Avro binary. Bytes are treated as already encoded."""
    if isinstance(value, str):
        return avro_long(len(value.encode())) + value.encode()
    if isinstance(value, int):
        return avro_long(value)
    return struct.pack("<d", value) if isinstance(value, float) else value


def encode_payload(
    message: dict, schema_id: int = 1, fields: dict = SENSOR_TYPES, **values
) -> bytes:
    values = {
        field.wire_name: message[field.column] for field in SENSOR_FIELDS
    } | values
    return struct.pack(">BI", 0, schema_id) + b"".join(
        avro_value(values[name]) for name in fields
    )


def make_frame(message_id: int, arrival_seconds: float, payload: bytes | None) -> dict:
    metadata = {
        "message_id": message_id,
        "topic_partition": 0,
        "topic_offset": message_id,
    }
    return {
        **metadata,
        "arrived_at": at(arrival_seconds),
        "message_key": None,
        "payload": payload,
    }


def framed(message: dict) -> dict:
    """Encode a message as a frame using schema 1. The payload is empty if any sensor field is null."""
    is_complete = all(message[field.column] is not None for field in SENSOR_FIELDS)
    return {
        **message,
        "message_key": None,
        "payload": encode_payload(message) if is_complete else b"",
    }


def decode(payload: bytes | None, schemas: dict[int, str]) -> dict:
    """Decode a payload into a status and sensor columns. Only string, long and double fields are supported."""
    null_columns = dict.fromkeys(field.column for field in SENSOR_FIELDS)
    if not payload:
        return {"status": "empty", **null_columns}
    if len(payload) < 5 or payload[0]:
        return {"status": "bad_header", **null_columns}
    if (schema := schemas.get(int.from_bytes(payload[1:5]))) is None:
        return {"status": "unknown_schema", **null_columns}
    field_types = {
        field["name"]: field["type"] for field in json.loads(schema)["fields"]
    }
    if not SENSOR_TYPES.items() <= field_types.items():
        return {"status": "incompatible", **null_columns}
    stream = io.BytesIO(payload[5:])
    try:
        values = {
            name: _read_avro_value(stream, avro_type)
            for name, avro_type in field_types.items()
        }
    except (ValueError, OverflowError):
        return {"status": "corrupt", **null_columns}
    return {
        "status": "ok",
        **{field.column: values[field.wire_name] for field in SENSOR_FIELDS},
    }


def _read_avro_value(stream: io.BytesIO, avro_type: str) -> str | int | float:
    if avro_type == "double":
        return struct.unpack("<d", _read_exact(stream, 8))[0]
    if avro_type == "string":
        return _read_exact(stream, _read_avro_value(stream, "long")).decode()
    zigzag = 0
    for shift in range(0, 64, 7):
        (byte,) = _read_exact(stream, 1)
        zigzag |= (byte & 0x7F) << shift
        if byte < 0x80:
            return (zigzag >> 1) ^ -(zigzag & 1)
    raise ValueError("a number without end")


def _read_exact(stream: io.BytesIO, size: int) -> bytes:
    if size < 0 or len(content := stream.read(size)) < size:
        raise ValueError("cut short")
    return content
