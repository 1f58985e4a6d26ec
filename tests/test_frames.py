"""Test Avro frame decoding for the binary topic. The corrupt frames and invalid schemas are synthetic."""

from __future__ import annotations

import math
import random
import struct
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.frames import (
    SENSOR_TYPES,
    avro_long,
    avro_value,
    decode,
    make_frame,
    encode_payload,
    make_record_schema,
    make_registry_rows,
)
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_message,
    to_sorted_rows,
    read_table_rows,
    write_tables,
)
from waytally.plans.ingest import schema_adoption_daily
from waytally.plans.redrive import sensor_frames_publish
from waytally.sinks.layouts import FRAME_QUARANTINE
from waytally.sinks.parquet import ParquetTable
from waytally.sources.frames import decode_frames
from waytally.sources.registry import StoredRegistry
from waytally.sources.tables import SENSOR_COLUMNS, SENSOR_FIELDS
from waytally.streaming.ingest import sensor_frames_ingest

REORDERED_FIELDS = {
    "firmware": "long",
    **dict(reversed(SENSOR_TYPES.items())),
    "note": "string",
}
SCHEMAS = {
    1: make_record_schema(SENSOR_TYPES),
    2**32 - 1: make_record_schema(REORDERED_FIELDS),
    3: make_record_schema({**SENSOR_TYPES, "speed": "long"}),
    4: make_record_schema(
        {name.lower(): avro_type for name, avro_type in SENSOR_TYPES.items()}
    ),
}
VALID_MESSAGE = make_message(0, 0)


def decode_test_payloads(spark, payloads, schemas=SCHEMAS) -> list[tuple]:
    """Decode each payload and return its status and sensor fields, in input order."""
    frames_df = make_dataframe(
        spark,
        "sensor_frames",
        [make_frame(i, 0, payload) for i, payload in enumerate(payloads)],
    )
    decoded_df = decode_frames(frames_df, StoredRegistry(schemas))
    return [
        row[1:]
        for row in to_sorted_rows(decoded_df, "message_id", "status", *SENSOR_COLUMNS)
    ]


def decode_statuses(spark, payloads, schemas=SCHEMAS) -> list[str]:
    return [row[0] for row in decode_test_payloads(spark, payloads, schemas)]


VALUE_STRATEGIES = {
    "string": st.text(),
    "long": st.integers(-(2**63), 2**63 - 1),
    "double": st.floats(),
}
READINGS = st.fixed_dictionaries(
    {field.column: VALUE_STRATEGIES[field.kind] for field in SENSOR_FIELDS}
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(readings=st.lists(READINGS, min_size=20, max_size=40))
def test_readings_round_trip_regardless_of_field_order(spark, readings):
    payloads = [encode_payload(reading) for reading in readings]
    payloads += [
        encode_payload(
            reading, 2**32 - 1, REORDERED_FIELDS, firmware=7, note="ü" * 4000
        )
        + b"+"
        for reading in readings
    ]
    expected = [
        ("ok", *(reading[name] for name in SENSOR_COLUMNS)) for reading in readings
    ]
    assert_same_rows(decode_test_payloads(spark, payloads), expected * 2)


def test_decode_errors_map_to_expected_statuses(spark):
    valid_payload = encode_payload(VALID_MESSAGE)
    cases = [
        (None, "empty"),
        (b"", "empty"),
        (valid_payload[:4], "bad_header"),
        (b"\x01" + valid_payload[1:], "bad_header"),
        (encode_payload(VALID_MESSAGE, 99), "unknown_schema"),
        (encode_payload(VALID_MESSAGE, 3), "incompatible"),
        (encode_payload(VALID_MESSAGE, 4), "incompatible"),
        (encode_payload(VALID_MESSAGE, 5), "incompatible"),
        (encode_payload(VALID_MESSAGE, 6), "incompatible"),
        (encode_payload(VALID_MESSAGE, routeId=avro_long(-1)), "corrupt"),
        (encode_payload(VALID_MESSAGE, routeId=avro_long(2**63 - 1)), "corrupt"),
        (
            encode_payload(VALID_MESSAGE, routeId=avro_long(3) + b"\xed\xa0\x80"),
            "corrupt",
        ),
        (encode_payload(VALID_MESSAGE, timestamp=b"\xff" * 11), "corrupt"),
        (
            encode_payload(
                VALID_MESSAGE,
                2**32 - 1,
                REORDERED_FIELDS,
                firmware=7,
                note=avro_long(1) + b"\xff",
            ),
            "corrupt",
        ),
        *((valid_payload[:size], "corrupt") for size in range(5, len(valid_payload))),
        (valid_payload, "ok"),
    ]
    payloads, expected = zip(*cases, strict=True)
    assert decode_statuses(
        spark, payloads, {**SCHEMAS, 5: "{not json", 6: '"string"'}
    ) == list(expected)


def test_fuzzed_frames_match_reference_decoder(spark):
    rng, payloads = random.Random(0), []
    for _ in range(3000):
        mutated = bytearray(
            encode_payload(
                make_message(0, 0, "véhicule"),
                2**32 - 1,
                REORDERED_FIELDS,
                firmware=7,
                note="ok",
            )
        )
        mutated[rng.randrange(len(mutated))] = rng.randrange(256)
        payloads.append(bytes(mutated))
    expected = [
        (i, *decode(payload, SCHEMAS).values()) for i, payload in enumerate(payloads)
    ]
    assert_same_rows(
        [(i, *row) for i, row in enumerate(decode_test_payloads(spark, payloads))],
        expected,
    )


def test_skips_extra_fields_of_any_avro_type(spark):
    linked_list_schema = {
        "type": "record",
        "name": "Link",
        "fields": [{"name": "next", "type": ["null", "Link"]}],
    }
    extra_fields = {
        "lit": ("boolean", b"\x01"),
        "load": ("float", b"\x00" * 4),
        "blob": ("bytes", avro_long(2) + b"\xff\xfe"),
        "crew": (["null", "string"], avro_long(1) + avro_value("night shift")),
        "gear": ({"type": "enum", "name": "Gear", "symbols": ["P", "D"]}, avro_long(1)),
        "mac": ({"type": "fixed", "name": "Mac", "size": 6}, b"\xff" * 6),
        "tyres": (
            {"type": "array", "items": "int"},
            b"".join(map(avro_long, [2, 300, 1, -1, 1, 5, 0])),
        ),
        "tags": (
            {"type": "map", "values": "double"},
            b"".join(map(avro_value, [1, "oil", 0.5, 0])),
        ),
        "trailers": (linked_list_schema, b"".join(map(avro_long, [1, 1, 0]))),
    }
    fields = {
        name: avro_type for name, (avro_type, _) in extra_fields.items()
    } | SENSOR_TYPES
    fields["vehicleId"] = {"type": "string", "avro.java.string": "String"}
    values = {name: value for name, (_, value) in extra_fields.items()}
    payloads = [
        encode_payload(VALID_MESSAGE, 1, fields, **values),
        encode_payload(VALID_MESSAGE, 1, fields, **values | {"crew": 2}),
    ]

    valid_row, invalid_union_row = decode_test_payloads(
        spark, payloads, {1: make_record_schema(fields)}
    )
    assert valid_row == ("ok", *(VALID_MESSAGE[name] for name in SENSOR_COLUMNS))
    assert invalid_union_row[0] == "corrupt"


def test_accepts_deep_nesting_but_rejects_infinitely_recursive_records(spark):
    def make_recursive_fields(next_type) -> dict:
        link_schema = {
            "type": "record",
            "name": "Link",
            "fields": [{"name": "next", "type": next_type}],
        }
        return {"trailers": link_schema, **SENSOR_TYPES}

    finite_fields = make_recursive_fields(["null", "Link"])
    infinite_fields = make_recursive_fields("Link")
    payloads = [
        encode_payload(
            VALID_MESSAGE,
            1,
            finite_fields,
            trailers=avro_long(1) * depth + avro_long(0),
        )
        for depth in (0, 50, 3000)
    ]
    payloads += [payloads[-1][:2000], encode_payload(VALID_MESSAGE, 2)]
    schemas = {
        1: make_record_schema(finite_fields),
        2: make_record_schema(infinite_fields),
    }
    assert decode_statuses(spark, payloads, schemas) == 3 * ["ok"] + 2 * ["corrupt"]


def test_publish_is_byte_exact_and_rerun_appends_only_new_frames(
    spark, awkward_dir, tmp_path
):
    (noncanonical_nan,) = struct.unpack(">d", bytes.fromhex("FFF8000000000001"))
    edge_cases = [
        {"speed": -0.0, "fuellevel": -math.inf, "ts_ms": -65},
        {"speed": noncanonical_nan, "routeid": "é" * 9000},
    ]
    messages = read_table_rows(awkward_dir, "sensor_messages")
    messages += [
        make_message(10_000 + i, 0, **fields) for i, fields in enumerate(edge_cases)
    ]
    work_dir, expected = str(tmp_path / "work"), {}
    for row in messages:
        canonical_nans = {
            name: math.nan for name in ("speed", "fuellevel") if row[name] != row[name]
        }
        if any(row[name] is None for name in SENSOR_COLUMNS):
            expected[row["message_id"]] = "incomplete", None, None
        else:
            expected[row["message_id"]] = (
                "ok",
                row["vehicleid"],
                encode_payload(row | canonical_nans, 21).hex().upper(),
            )

    sensor_frames_publish(
        spark, write_tables(tmp_path / "first", sensor_messages=messages[::2]), work_dir
    )
    result_df = sensor_frames_publish(
        spark, write_tables(tmp_path / "second", sensor_messages=messages), work_dir
    )
    assert to_sorted_rows(result_df) == sorted(
        (message_id, *values) for message_id, values in expected.items()
    )
    published_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{work_dir}/published_frames"
    )
    assert published_df.dtypes == make_dataframe(spark, "sensor_frames", []).dtypes
    assert set(
        to_sorted_rows(
            decode_frames(published_df, StoredRegistry({21: SCHEMAS[1]})), "status"
        )
    ) == {("ok",)}


@pytest.mark.parametrize("schemas_in_memory", [100, 0])
def test_ingests_sample_topic(
    spark, data_root, tmp_path, monkeypatch, schemas_in_memory
):
    monkeypatch.setattr(
        "waytally.sources.registry.MAX_STORED_SCHEMAS", schemas_in_memory
    )
    data_dir = data_root / "sf0.01"
    schemas = {
        row["schema_id"]: row["schema_json"]
        for row in read_table_rows(data_dir, "sensor_schemas")
    }
    payloads = {
        row["message_id"]: row["payload"]
        for row in read_table_rows(data_dir, "sensor_frames")
    }
    expected = [
        (message_id, *decode(payload, schemas).values())
        for message_id, payload in payloads.items()
    ]

    assert_same_rows(
        to_sorted_rows(sensor_frames_ingest(spark, str(data_dir), str(tmp_path))),
        expected,
    )
    quarantine_df = ParquetTable(spark, f"{tmp_path}/tables", FRAME_QUARANTINE).read()
    rejected = [
        (message_id, status, payloads[message_id])
        for message_id, status, *_ in expected
        if status != "ok"
    ]
    assert_same_rows(
        to_sorted_rows(quarantine_df, "message_id", "status", "payload"), rejected
    )


def test_schema_adoption_deduplicates_frames(spark, tmp_path, as_if_large):
    rng = random.Random(0)
    payloads = [
        encode_payload(make_message(0, 0, vehicle), schema)
        for vehicle in ("a", "A", "")
        for schema in (1, 3, 99)
    ]
    payloads += [None, b"\x07", payloads[0][:20]]
    frames = [
        make_frame(i, rng.choice([0, 86399.9, 86400]), rng.choice(payloads))
        for i in range(200)
    ]
    data_dir = write_tables(
        tmp_path,
        sensor_frames=frames + frames[:50],
        sensor_schemas=make_registry_rows(SCHEMAS),
    )

    vehicle_ids_by_group = defaultdict(list)
    for frame in frames:
        reading = decode(frame["payload"], SCHEMAS)
        schema_id = (
            None
            if reading["status"] in ("empty", "bad_header")
            else int.from_bytes(frame["payload"][1:5])
        )
        subject_version = (
            ("readings", schema_id) if schema_id in SCHEMAS else (None, None)
        )
        vehicle_ids_by_group[
            (frame["arrived_at"].date(), schema_id, *subject_version)
        ].append(reading["vehicleid"])
    expected = [
        (*key, len(ids), ids.count(None), len(set(ids) - {None}))
        for key, ids in vehicle_ids_by_group.items()
    ]
    assert_same_rows(to_sorted_rows(schema_adoption_daily(spark, data_dir)), expected)
