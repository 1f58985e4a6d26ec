"""Test the pipeline end to end, its stages on edge-case rows, and all jobs on empty tables."""

from __future__ import annotations

import runpy

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col

import corpus_pipeline
from tests.llm.corpus import (
    SCHEMAS,
    SYLLABLES,
    make_arrow_table,
    generate_text,
    table,
    tuples,
    sort_rows,
    write_corpus,
)
from tests.llm.test_packing import validate_and_unpack
from waytally.catalog import discover_jobs
from waytally.llm import jobs

BENCHMARK_ITEM = generate_text(999, 30)
CLEAN_DOCS = [
    (n, text, lang, [None, "a", "b", "b"][n % 4], len(text))
    for n, lang in enumerate([*SYLLABLES] * 12)
    for text in [generate_text(n, 30_000 if n == 5 else 600, lang)]
]
EDGE_CASE_DOCS = [
    (100, None, None, None, None),
    (101, "", "", "", 0),
    (None, generate_text(70, 90), None, "b", None),
    CLEAN_DOCS[0],
]


def test_each_stage_removes_expected_documents(spark, tmp_path):
    words = BENCHMARK_ITEM.split()
    unknown_language = [
        (50, "12345 !!!", "kal", "a"),
        (51, "ελληνικά κείμενα", None, "a"),
        (52, None, "kal", "a"),
    ]
    duplicates = [
        (60, CLEAN_DOCS[3][1], "kal", "a"),
        (61, CLEAN_DOCS[5][1] + " ещё", "вед", "b"),
    ]
    contaminated = [
        (
            70,
            " ".join(
                [
                    *words[20:],
                    generate_text(70, 200),
                    *words[10:20],
                    "kalo",
                    *words[:10],
                ]
            ),
            "kal",
            "a",
        )
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=CLEAN_DOCS + unknown_language + duplicates + contaminated,
        benchmark=[(1, BENCHMARK_ITEM)],
    )
    sequences = corpus_pipeline.run(spark, data_dir, str(tmp_path / "work")).toArrow()

    stage_outputs = [
        pq.read_table(tmp_path / "work" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        output.column_names == list(SCHEMAS["documents"]) for output in stage_outputs
    )
    identified, deduplicated, decontaminated, mixed = map(tuples, stage_outputs)
    assert sorted(doc[0] for doc in identified) == [
        doc[0] for doc in CLEAN_DOCS + duplicates + contaminated
    ]
    assert sorted(doc[0] for doc in deduplicated) == [
        doc[0] for doc in CLEAN_DOCS + contaminated
    ]
    assert sorted(decontaminated) == CLEAN_DOCS
    clean_word_count = sum(len(doc[1].split()) for doc in CLEAN_DOCS)
    assert sum(len(doc[1].split()) for doc in mixed) == pytest.approx(
        1.5 * clean_word_count, abs=3
    )
    assert all(
        text in CLEAN_DOCS[doc_id][1] and n_chars == len(text)
        for doc_id, text, _, _, n_chars in mixed
    )
    assert sorted(validate_and_unpack(sequences, 2048)) == sorted(
        doc[:2] for doc in mixed
    )

    output_paths = sorted((tmp_path / "work").rglob("*"))
    assert corpus_pipeline.run(spark, data_dir, str(tmp_path / "work")).count() == len(
        sequences
    )
    assert sorted((tmp_path / "work").rglob("*")) == output_paths


def test_interrupted_run_resumes_only_if_input_is_unchanged(
    spark, tmp_path, monkeypatch
):
    calls = []
    data_dir = write_corpus(tmp_path, documents=CLEAN_DOCS)
    work_dir = str(tmp_path / "work")

    def flaky_stage(spark, docs, sf_dir):
        calls.append(docs)
        return (
            docs.filter(assert_true(col("doc_id") < 9, "power cut").isNull())
            if len(calls) == 2
            else docs
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", flaky_stage), ("second", flaky_stage)]
    )
    with pytest.raises(Exception, match="power cut"):
        corpus_pipeline.run(spark, data_dir, work_dir)
    assert (
        sorted(tuples(corpus_pipeline.run(spark, data_dir, work_dir))) == CLEAN_DOCS
        and len(calls) == 3
    )

    pq.write_table(
        make_arrow_table("benchmark", [(1, BENCHMARK_ITEM)]),
        tmp_path / "benchmark.parquet",
    )
    with pytest.raises(ValueError, match="benchmark.parquet has changed"):
        corpus_pipeline.run(spark, data_dir, work_dir)


@pytest.mark.parametrize(
    ("stage", "odd_rows_kept"),
    [
        (corpus_pipeline.keep_identified_languages, EDGE_CASE_DOCS[2:]),
        (
            corpus_pipeline.keep_one_of_near_copies,
            [EDGE_CASE_DOCS[0], EDGE_CASE_DOCS[2]],
        ),
        (corpus_pipeline.remove_benchmark_leaks, EDGE_CASE_DOCS),
    ],
)
def test_filters_handle_edge_case_rows(spark, tmp_path, stage, odd_rows_kept):
    filtered_df = stage(
        spark,
        table(spark, "documents", CLEAN_DOCS + EDGE_CASE_DOCS),
        write_corpus(tmp_path, benchmark=[(1, BENCHMARK_ITEM)]),
    )
    assert sort_rows(tuples(filtered_df)) == sort_rows(CLEAN_DOCS + odd_rows_kept)


def test_mixing_and_packing_handle_edge_case_rows(spark, tmp_path):
    docs = table(spark, "documents", [*EDGE_CASE_DOCS, CLEAN_DOCS[0]])
    mixed_df = corpus_pipeline.mix_sources(spark, docs, str(tmp_path))
    assert mixed_df.columns == list(SCHEMAS["documents"])
    word_counts = [
        (doc_id, len(text.split()))
        for doc_id, text in tuples(mixed_df, "doc_id", "text")
    ]
    assert sort_rows(word_counts) == sort_rows(
        [(None, 90), (None, 90), (0, 600), (0, 255)]
    )
    sequences = corpus_pipeline.pack_token_ids(spark, docs, str(tmp_path)).toArrow()
    assert sort_rows(validate_and_unpack(sequences, 2048)) == sort_rows(
        (doc[0], doc[1] or "") for doc in [*EDGE_CASE_DOCS, CLEAN_DOCS[0]]
    )


@pytest.mark.parametrize("job", [*discover_jobs(jobs).values(), corpus_pipeline.run])
def test_empty_tables_produce_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("job", discover_jobs(jobs).values())
def test_all_null_row_produces_one_row(spark, tmp_path, job):
    assert (
        len(
            job(spark, write_corpus(tmp_path, **dict.fromkeys(SCHEMAS, [()]))).collect()
        )
        == 1
    )


def test_cli_runs_corpus_job(spark, tmp_path, monkeypatch):
    data_dir = write_corpus(tmp_path, documents=[(1, "All rights reserved.")])
    monkeypatch.setattr(
        "sys.argv",
        ["llm", "run", "document_licenses", data_dir, "--out", f"{tmp_path}/out"],
    )
    runpy.run_module("waytally.llm", run_name="__main__")
    assert tuples(pq.read_table(tmp_path / "out"), "family") == [("proprietary",)]
