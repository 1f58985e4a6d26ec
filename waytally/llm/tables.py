"""Corpus table readers and row key helpers. Each table is a file or directory at `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, struct, to_json

from waytally.llm.columns import row_key

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding", "label"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table and select its expected columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*COLUMNS[name])


def with_row_key(docs: DataFrame, *columns: str) -> DataFrame:
    """Add a `row_key` from the text and `columns`, nesting the input in a `row` struct to avoid name collisions."""
    return docs.select(row_key(*columns).alias("row_key"), struct("*").alias("row"))


def deduplicate_by_key(keyed_df: DataFrame) -> DataFrame:
    """Keep one row per key from `with_row_key` output. Non-text columns break ties, so retries are deterministic."""
    tiebreaker = to_json(col("row").dropFields("text"))
    return keyed_df.groupBy("row_key").agg(min_by("row", tiebreaker).alias("row"))
