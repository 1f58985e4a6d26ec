"""Text column expressions shared by multiple operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    struct,
    to_json,
    transform,
    unhex,
    xxhash64,
)

from waytally.llm.arrays import iter_chunk_slices


def apply_in_chunks(
    func: Callable[[pa.Array], pa.Array], text: Column, return_type: str
) -> Column:
    """Apply `func` to `text` as an Arrow UDF, in chunks of a few hundred kilobytes."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    return arrow_udf(apply, return_type)(text)


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to a string that Python can decode, replacing invalid UTF-8 and treating null as empty."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def row_key(*columns: str) -> Column:
    """Return a 128-bit digest of the given columns and `text`. It is never null, so it is safe as a join key."""
    key_fields = struct(
        *columns, xxhash64("text").alias("text"), octet_length("text").alias("bytes")
    )
    return unhex(md5(to_json(key_fields)))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it inside an array function."""
    return transform(array(value), func)[0]
