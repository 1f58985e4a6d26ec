"""Test ingestion of gateway JSON lines. The malformed lines are synthetic."""

from __future__ import annotations

import json

from tests.support import (
    assert_same_rows,
    to_sorted_rows,
    read_table_rows,
    write_tables,
)
from waytally.plans.ingest import LINE_QUARANTINE, sensor_lines_ingest
from waytally.sinks.parquet import ParquetTable
from waytally.sources.tables import SENSOR_FIELDS

JSON_FIELDS = {
    "vehicleId": '"v1"',
    "vehicleType": '" Bus "',
    "routeId": '"Route-1"',
    "longitude": '"west"',
    "latitude": '""',
    "timestamp": "1709078400000",
    "speed": "50.5",
    "fuelLevel": "20",
}


def make_json_line(**members: str | None) -> str:
    return (
        "{"
        + ", ".join(
            f'"{name}": {text}'
            for name, text in (JSON_FIELDS | members).items()
            if text
        )
        + "}"
    )


DEEPLY_NESTED_JSON = "[" * 1100 + "]" * 1100
EDGE_CASE_LINES = [
    *(
        None,
        "",
        " \t\r\n",
        "hello",
        "42",
        "null",
        "{}",
        f"[{make_json_line()}]",
        make_json_line()[:-1],
        make_json_line() + "}",
        make_json_line() + " x",
    ),
    *(
        make_json_line() + make_json_line(),
        f"{make_json_line()},{make_json_line()}",
        f"{make_json_line()},1]",
        make_json_line().replace('"', "'"),
        make_json_line()[:-1] + ",}",
    ),
    *(
        make_json_line(),
        f" \t{make_json_line()}\r\n",
        make_json_line(extra='{"vehicleId": [1, null]}'),
        make_json_line(note=json.dumps("x" * 100_000)),
    ),
    *(
        make_json_line(vehicleId=r'"é🚚\n\"\\\/"'),
        make_json_line(vehicleId='"\t"'),
        make_json_line(vehicleId=r'"\q"'),
    ),
    *(
        make_json_line(vehicleId=None),
        make_json_line(vehicleId="null"),
        make_json_line(vehicleId=None, vehicleid='"v1"'),
        make_json_line(vehicleId='"null"'),
    ),
    *(
        make_json_line(routeId="1"),
        make_json_line(routeId="true"),
        make_json_line(routeId='["Route-1"]'),
        make_json_line(routeId="{}", speed=None),
    ),
    *(
        make_json_line(timestamp=text)
        for text in (
            '"1"',
            "1.0",
            "1e3",
            "-0",
            "01",
            str(2**63 - 1),
            str(2**63),
            str(-(2**63)),
        )
    ),
    *(
        make_json_line(speed=text)
        for text in (
            '"50"',
            "NaN",
            "1e2",
            "-1.5E-3",
            "+1",
            ".5",
            "0.1234567890123456789",
            "9" * 50,
        )
    ),
    *(
        make_json_line(extra=text)
        for text in (
            DEEPLY_NESTED_JSON,
            "1" * 1200,
            f"0.{'3' * 1200}",
            '{"a":' * 1100 + "0" + "}" * 1100,
        )
    ),
    *(
        make_json_line(**{"n" * 60_000: "1"}),
        make_json_line(speed=f"0.{'3' * 1200}"),
        make_json_line(timestamp="1" * 1200),
        make_json_line(routeId=DEEPLY_NESTED_JSON),
    ),
    *(
        make_json_line(extra=DEEPLY_NESTED_JSON, speed=None),
        make_json_line(extra=DEEPLY_NESTED_JSON[1:]),
        make_json_line(extra=DEEPLY_NESTED_JSON[:-1]),
        make_json_line(extra=DEEPLY_NESTED_JSON) + "]",
        DEEPLY_NESTED_JSON,
    ),
    *(
        make_json_line(extra=DEEPLY_NESTED_JSON, note=text)
        for text in ("01", "tru", '"\\x"', "[1,]", "[1 2]", '{"a"}', "{1: 2}", "[}")
    ),
]


def expected_row(text: str | None) -> tuple:
    """Return a line's expected status and sensor fields, using Python's JSON parser as the reference."""
    null_fields = [None] * len(SENSOR_FIELDS)
    if not (text or "").strip():
        return "empty", *null_fields
    try:
        document = json.loads(text, parse_constant=int)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return "malformed", *null_fields
    values = [(document.get(field.wire_name), field.kind) for field in SENSOR_FIELDS]
    if any(value is None for value, _ in values):
        return "missing_field", *null_fields
    allowed_types = {"string": [str], "long": [int], "double": [int, float]}
    if (
        any(type(value) not in allowed_types[dtype] for value, dtype in values)
        or not -(2**63) <= document["timestamp"] < 2**63
    ):
        return "wrong_type", *null_fields
    return "ok", *(
        float(value) if dtype == "double" else value for value, dtype in values
    )


def stored(line_texts: list[str | None]) -> list[dict]:
    return [
        {"line_id": line_id, "file_name": "a.json", "line_text": text}
        for line_id, text in enumerate(line_texts)
    ]


def test_ingests_sample_lines(spark, data_root):
    lines_by_id = {
        row["line_id"]: row["line_text"]
        for row in read_table_rows(data_root / "sf0.1", "sensor_lines")
    }
    result_df = sensor_lines_ingest(spark, str(data_root / "sf0.1"))
    assert_same_rows(
        to_sorted_rows(result_df),
        [(line_id, *expected_row(text)) for line_id, text in lines_by_id.items()],
    )


def test_ingests_edge_case_lines_from_overlapping_batches(spark, tmp_path):
    lines = stored(EDGE_CASE_LINES)
    work_dir = str(tmp_path / "work")
    sensor_lines_ingest(
        spark, write_tables(tmp_path / "first", sensor_lines=lines[::2]), work_dir
    )
    result_df = sensor_lines_ingest(
        spark, write_tables(tmp_path / "second", sensor_lines=lines * 2), work_dir
    )

    expected = [
        (line_id, *expected_row(text)) for line_id, text in enumerate(EDGE_CASE_LINES)
    ]
    assert {row[1] for row in expected} == {
        "empty",
        "malformed",
        "missing_field",
        "wrong_type",
        "ok",
    }
    assert_same_rows(to_sorted_rows(result_df), expected)
    rejected = [
        (line_id, "a.json", EDGE_CASE_LINES[line_id], status)
        for line_id, status, *_ in expected
        if status != "ok"
    ]
    assert_same_rows(
        to_sorted_rows(ParquetTable(spark, work_dir, LINE_QUARANTINE).read()), rejected
    )
