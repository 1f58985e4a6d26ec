"""Helpers to build small input tables and to compare results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from waytally.sources.tables import SCHEMAS

START = datetime(2024, 2, 28)
ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    """Return the UTC timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def epoch_ms(seconds: float) -> int:
    return (at(seconds) - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def make_message(
    message_id: int, seconds: float, vehicleid: str | None = "v1", **fields
) -> dict:
    """Build a valid sensor message near the monitored POI that arrives `seconds` after `START`."""
    return {
        "message_id": message_id,
        "topic_partition": 0,
        "topic_offset": message_id,
        "arrived_at": at(seconds),
        "vehicleid": vehicleid,
        "vehicletype": "Bus",
        "routeid": "Route-1",
        "longitude": "-96.6",
        "latitude": "34.1",
        "ts_ms": epoch_ms(seconds),
        "speed": 50.0,
        "fuellevel": 50.0,
        **fields,
    }


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    column_defs = (column_def.split() for column_def in SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((column, ARROW_TYPES[dtype]) for column, dtype in column_defs),
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def read_table_rows(data_dir: Path | str, table_name: str) -> list[dict]:
    return records(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return normalize_result(conn.sql(sql).to_arrow_table())


def normalize_result(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps and all columns nullable."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def records(result: DataFrame | pa.Table) -> list[dict]:
    return normalize_result(result).to_pylist()


def to_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the result rows as sorted tuples, optionally selecting only `columns`."""
    table = normalize_result(result)
    return in_order(
        zip(
            *(table[name].to_pylist() for name in columns or table.column_names),
            strict=True,
        )
    )


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point error can't reorder them."""

    def sort_key(row: Sequence) -> tuple:
        exact_key = [
            (0,) if value is None else (1,) if isinstance(value, float) else (2, value)
            for value in row
        ]
        return exact_key, [
            (1, 0) if math.isnan(value) else (0, value)
            for value in row
            if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = in_order(actual)
    expected = in_order(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}; {len(actual)} rows, expected {len(expected)}"
    assert len(actual) == len(expected)


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual = normalize_result(actual)
    expected = normalize_result(expected)
    assert actual.schema == expected.schema
    assert_same_rows(to_sorted_rows(actual), to_sorted_rows(expected))


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-8) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def unit_vector(lat: float, lng: float) -> tuple[float, float, float]:
    lat, lng = math.radians(lat), math.radians(lng)
    return math.cos(lat) * math.cos(lng), math.cos(lat) * math.sin(lng), math.sin(lat)


def great_circle_km(lat1: float, lng1: float, lat2: float, lng2: float) -> float:
    """Compute the great-circle distance in km from the chord length between unit vectors."""
    return (
        2
        * 6371
        * math.asin(
            min(1.0, math.dist(unit_vector(lat1, lng1), unit_vector(lat2, lng2)) / 2)
        )
    )
