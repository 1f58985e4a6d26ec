"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` holds the corpus tables. It processes the full
output of the previous stage, and every stage but the last returns the `documents` schema; extra columns are dropped.
Empty input produces an empty result. Each stage's docstring describes how it handles nulls and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from waytally.llm.decontamination import drop_contaminated, find_leaks
from waytally.llm.jobs import plan_training_mix
from waytally.llm.language_id import drop_unidentified, train_language_model
from waytally.llm.packing import pack_documents
from waytally.llm.simhash import drop_near_duplicates
from waytally.llm.tables import COLUMNS, read_corpus_table
from waytally.session import work_folder
from waytally.sinks.folder import Folder


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labels in `docs` and drop texts it cannot classify confidently.

    Null texts and texts without letters are dropped, as are all texts if none has a language label. A null `lang`,
    `source` or `doc_id` does not exclude a row, and duplicate rows are either all kept or all dropped.
    """
    docs = _select_document_columns(docs)
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash over four-word shingles, keeping the lowest `doc_id` in each near-duplicate group.

    Groups are connected components of fingerprints within a Hamming distance of four. Null and blank texts form a
    single group, and duplicate rows collapse to one.
    """
    return drop_near_duplicates(
        _select_document_columns(docs), shingle_words=4, max_distance=4
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least half of a benchmark item. Null texts and clean duplicate rows are kept."""
    docs = _select_document_columns(docs)
    return drop_contaminated(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix, emitting one row each time a document is selected, in full or as an excerpt.

    Texts without words are never sampled, a null source is its own source, and duplicate rows count as one document.
    """
    docs = _select_document_columns(docs)
    return (
        plan_training_mix(docs)
        .excerpts(docs)
        .withColumn("n_chars", length("text").cast("long"))
    )


def pack_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, into sequences of 2,048 ids. A null text yields only the end token."""
    return pack_documents(docs, length=2048)


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_id_output", pack_token_ids),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply the stages to `documents` and return the packed sequences.

    Each stage's output is written atomically as Parquet and read back by the next stage. A rerun with the same
    `work_dir` resumes after the last completed stage, and fails if any `documents` or `benchmark` file has since been
    added, removed or rewritten.
    """
    folder = Folder(spark, work_folder(spark, work_dir))
    docs = read_corpus_table(spark, sf_dir, "documents")
    if work_dir:
        _record_or_validate_inputs(folder, _list_input_files(spark, sf_dir))
    for name, stage in STAGES:
        if name not in folder:
            folder.publish(name, stage(spark, docs, sf_dir).write)
        docs = spark.read.parquet(folder / name)
    return docs


def _list_input_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return metadata for the pipeline's input files without reading their contents."""
    paths = [f"{sf_dir}/{name}.parquet" for name in ("documents", "benchmark")]
    return spark.read.load(paths, "binaryFile", recursiveFileLookup=True).select(
        "path", "length", "modificationTime"
    )


def _record_or_validate_inputs(folder: Folder, files: DataFrame) -> None:
    """Write the input file manifest on the first run, or validate the current files against it when resuming."""
    if "input_files" not in folder:
        folder.publish("input_files", files.write)
        return
    manifest = files.sparkSession.read.schema(files.schema).parquet(
        folder / "input_files"
    )
    if changed := files.exceptAll(manifest).union(manifest.exceptAll(files)).first():
        raise ValueError(
            f"{changed.path} has changed since the run in {folder.path} began; use a new folder"
        )


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*COLUMNS["documents"])
