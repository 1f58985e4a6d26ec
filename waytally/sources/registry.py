"""Schema registries for looking up a frame's Avro writer schema."""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache
from http import HTTPStatus
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

# A table of up to this many schemas is collected and shipped with each task. A larger one is joined with the frames.
MAX_STORED_SCHEMAS = 10_000


class SchemaRegistry(Protocol):
    """Interface for looking up schemas by id from within tasks."""

    def schema_json(self, schema_id: int) -> str | None:
        """Return the schema JSON, or None if no schema has this id."""


Schemas = SchemaRegistry | DataFrame


@dataclass(frozen=True)
class StoredRegistry:
    """An in-memory schema registry."""

    schemas: Mapping[int, str]

    def schema_json(self, schema_id: int) -> str | None:
        return self.schemas.get(schema_id)


@dataclass(frozen=True)
class HttpRegistry:
    """An HTTP schema registry client. Tasks fetch each schema on first use, so new schemas need no restart.

    An outage fails the task and Spark retries it, so valid frames are never marked as having an unknown schema.
    Not-found results are cached for at most `miss_seconds`.
    """

    url: str
    timeout_seconds: float = 10.0
    miss_seconds: float = 30.0

    def schema_json(self, schema_id: int) -> str | None:
        url = f"{self.url.rstrip('/')}/schemas/ids/{schema_id}"
        return _lookup_schema(
            url, self.timeout_seconds, period=time.monotonic() // self.miss_seconds
        )


def table_registry(df: DataFrame) -> Schemas:
    """Return `schema_id` and `schema_json` as an in-memory registry, or as a DataFrame if there are too many rows."""
    schemas_df = df.select("schema_id", "schema_json")
    rows = schemas_df.take(MAX_STORED_SCHEMAS + 1)
    return StoredRegistry(dict(rows)) if len(rows) <= MAX_STORED_SCHEMAS else schemas_df


def open_registry(spark: SparkSession, location: str) -> Schemas:
    """Open the registry at an HTTP(S) URL, or load a Parquet export from any other location."""
    if location.startswith(("http://", "https://")):
        return HttpRegistry(location)
    return table_registry(spark.read.parquet(location))


@lru_cache(maxsize=65536)
def _lookup_schema(url: str, timeout_seconds: float, period: float) -> str | None:
    """Return the schema, or None if it is not found. The result is cached until `period` changes."""
    try:
        return _fetch_schema(url, timeout_seconds)
    except urllib.error.HTTPError as error:
        if error.code == HTTPStatus.NOT_FOUND:
            return None
        raise


@lru_cache(maxsize=1024)
def _fetch_schema(url: str, timeout_seconds: float) -> str:
    """Fetch a schema. Registered schemas are immutable, so each worker process caches the result."""
    with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
        return json.load(response)["schema"]
