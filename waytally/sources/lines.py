"""Validate gateway JSON lines against the sensor schema.

Validation uses Spark's variant type, which preserves the JSON type of each field. `from_json` would silently coerce
numbers to strings, and cannot distinguish a missing field from one of the wrong type. It is still used to extract
the values of valid lines, because it is several times faster than casting from a variant.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    from_json,
    isnull,
    lit,
    octet_length,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from waytally.operators.rows import evaluate_once
from waytally.session import ship_library
from waytally.sources.long_json import prune_json
from waytally.sources.tables import SENSOR_FIELDS, SensorField

BLANK_LINE_PATTERN = r"(?U)\A\s*+\z"

# Spark's parser limits nesting depth and the length of numbers and names. Lines up to this size can't hit any limit.
ALWAYS_PARSED_BYTES = 1000


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text`, adding `status` and the eight sensor columns, which are populated for 'ok' only.

    The status is the first match among 'empty', 'malformed', 'missing_field', 'wrong_type' and 'ok'.
    """
    text = col("json")
    json_types = {
        f"{field.column}_type": coalesce(
            schema_of_variant(f"members.{field.wire_name}"), lit("VOID")
        )
        for field in SENSOR_FIELDS
    }
    is_missing = [col(name) == "VOID" for name in json_types]
    has_wrong_type = [
        ~_matches_field_type(col(name), field)
        for name, field in zip(json_types, SENSOR_FIELDS, strict=True)
    ]
    status = (
        when(text.isNull() | text.rlike(BLANK_LINE_PATTERN), "empty")
        .when(isnull("members"), "malformed")
        .when(reduce(or_, is_missing), "missing_field")
        .when(reduce(or_, has_wrong_type), "wrong_type")
        .otherwise("ok")
    )
    values = from_json(
        text, ", ".join(f"{field.wire_name} {field.kind}" for field in SENSOR_FIELDS)
    )
    validated_df = evaluate_once(
        _with_members(_with_json(lines)).withColumns(json_types),
        status=status,
        values=values,
    )

    is_valid = col("status") == "ok"
    columns = [
        when(is_valid, col("values")[field.wire_name]).alias(field.column)
        for field in SENSOR_FIELDS
    ]
    return validated_df.select(*lines.columns, "status", *columns)


def _with_json(lines: DataFrame) -> DataFrame:
    """Add `json`: the line, pruned to its sensor fields if it is valid but exceeds Spark's parser limits."""
    ship_library(lines.sparkSession)
    field_names = {field.wire_name for field in SENSOR_FIELDS}

    @arrow_udf("string")
    def prune_lines(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and prune_json(text, field_names)
                for text in texts.to_numpy(zero_copy_only=False)
            ],
            pa.string(),
        )

    needs_fallback = (octet_length("line_text") > ALWAYS_PARSED_BYTES) & isnull(
        try_parse_json(concat(lit("["), "line_text", lit("]")))
    )
    return lines.withColumn(
        "json",
        coalesce(prune_lines(when(needs_fallback, col("line_text"))), "line_text"),
    )


def _with_members(lines: DataFrame) -> DataFrame:
    """Add `members`, the sensor fields as variants, or null if the line is not exactly one JSON object.

    The parser ignores trailing content after the first value. To detect it, the line is wrapped in an array with its
    own hash as a sentinel, which is the array's second element only if the line was exactly one value.
    """
    sentinel = xxhash64("json")
    wrapped_json = concat(lit("["), "json", lit(","), sentinel.cast("string"), lit("]"))
    is_single_value = try_variant_get("document", "$[1]", "long") == sentinel
    variant_schema = ", ".join(f"{field.wire_name} variant" for field in SENSOR_FIELDS)
    members = when(
        is_single_value,
        try_variant_get("document", "$[0]", f"struct<{variant_schema}>"),
    )
    return evaluate_once(
        evaluate_once(lines, document=try_parse_json(wrapped_json)), members=members
    )


def _matches_field_type(json_type: Column, field: SensorField) -> Column:
    if field.kind == "string":
        return json_type == "STRING"
    if field.kind == "long":
        return json_type == "BIGINT"
    return json_type.isin("BIGINT", "DOUBLE") | json_type.startswith("DECIMAL")
