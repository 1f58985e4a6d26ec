"""Helpers for building small test corpora. All text, addresses and benchmark items are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "embeddings": {
        "vec_id": "int64",
        "embedding": pa.list_(pa.float32()),
        "label": "int32",
    },
}

SYLLABLES = {
    "kal": "ka lo mi tu ne ra si po ve du ga hi".split(),
    "örz": "schr öm ung keit zw ach pf ütz ein tz ber lich".split(),
    "вед": "ве до ри ст ко на лу жи ча мы по ешь".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "address copies row row_key fingerprint fold component component_id size taken target shard place slot block "
    "words ticket host path rule verdict listed key score language quality keep matches node group cells kept "
    "n_bytes spans coverage count first limit source_key weight"
).split()


def generate_text(seed: int, num_words: int, lang: str = "kal") -> str:
    """Generate sentences of synthetic words. Texts from different seeds have no long passages in common."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", "."]) for word in words
    ).capitalize()


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow corpus table from tuples, filling omitted columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) for row in rows], pa.schema(SCHEMAS[name])
    )


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition corpus DataFrame with extra columns that collide with the operators' internal names."""
    df = spark.createDataFrame(make_arrow_table(name, rows)).repartition(3)
    return df.withColumns(
        {
            column: lit("clash")
            for column in CONFLICTING_COLUMNS
            if column not in df.columns
        }
    )


def write_corpus(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables to `output_dir`; tables that are not provided are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_stored_rows(data_dir: Path | str, name: str) -> list[tuple]:
    return tuples(pq.read_table(f"{data_dir}/{name}.parquet"))


def tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    rows = (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()
    return [tuple(row[column] for column in columns or row) for row in rows]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def run_duckdb_query(data_dir: Path | str, sql: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).fetchall()


def components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node, including the node itself."""
    members = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if members[a] is not members[b]:
            members[a] |= members[b]
            for node in members[b]:
                members[node] = members[a]
    return members


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
