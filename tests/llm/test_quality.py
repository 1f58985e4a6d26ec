"""Test quality scoring using held-out accuracy and plain Python reference calculations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import generate_text, read_stored_rows, table, tuples
from waytally.llm.jobs import document_quality, page_quality
from waytally.llm.quality import (
    MOST_STRENGTH,
    train_quality_classifier,
    estimate_prior_strength,
    score_quality,
    shrink_by_site,
)
from waytally.llm.tables import read_corpus_table


def test_accuracy_on_held_out_sample_labels(spark, data_root):
    docs, labels = (
        read_corpus_table(spark, str(data_root / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    classifier = train_quality_classifier(
        docs, labels.filter("doc_id % 3 > 0"), max_examples=250
    )
    predictions = dict(
        tuples(
            score_quality(docs, classifier, col("source"), col("lang")),
            "doc_id",
            "keep",
        )
    )
    correct = [
        predictions[doc_id] == is_good
        for doc_id, is_good, _ in tuples(labels.filter("doc_id % 3 = 0"))
    ]
    assert sum(correct) / len(correct) >= 0.96


def test_job_keeps_high_quality_and_drops_low_quality_documents(spark, data_root):
    predictions = dict(
        tuples(document_quality(spark, str(data_root / "sf0.01")), "doc_id", "keep")
    )
    assert len(predictions) == len(read_stored_rows(data_root / "sf0.01", "documents"))
    labels = read_stored_rows(data_root / "sf0.01", "labels")
    assert (
        np.mean([predictions[doc_id] for doc_id, is_good, _ in labels if is_good])
        >= 0.99
    )
    assert (
        np.mean([predictions[doc_id] for doc_id, is_good, _ in labels if not is_good])
        <= 0.1
    )


def test_pages_are_scored_by_text_and_grouped_by_url(spark, data_root):
    scores_by_id = {
        row[0]: row[1:]
        for row in tuples(page_quality(spark, str(data_root / "sf0.01")))
    }
    pages = read_stored_rows(data_root / "sf0.01", "pages")
    assert all(
        f"://{scores_by_id[page_id][0]}{scores_by_id[page_id][1]}" in url.lower()
        for page_id, url, _ in pages
    )
    assert {row[1] for row in scores_by_id.values()} == {"/de/", "/en/", "/es/", "/fr/"}
    noisy_keep_flags = [
        scores_by_id[page_id][-1]
        for page_id, _, html in pages
        if html.count("###") > 20
    ]
    assert (
        noisy_keep_flags
        and not any(noisy_keep_flags)
        and np.mean([row[-1] for row in scores_by_id.values()]) > 0.75
    )


def test_recovers_strength_of_known_beta_prior(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 80, 3000)

    def estimate_strength(rates: np.ndarray) -> float:
        rows = [
            (0, int(size), float(n_good))
            for size, n_good in zip(sizes, rng.binomial(sizes, rates))
        ]
        return estimate_prior_strength(
            spark.createDataFrame(rows, "parent int, size long, good double")
        )

    assert estimate_strength(rng.beta(7, 3, len(sizes))) == pytest.approx(10, rel=0.15)
    assert estimate_strength(np.full(len(sizes), 0.7)) > 300
    assert estimate_strength(np.ones(len(sizes))) == MOST_STRENGTH


def test_ambiguous_texts_use_site_prior_and_sparse_sites_are_smoothed(
    spark, as_if_large
):
    sites = {
        ("good", "a"): (95, 5),
        ("good", "ads"): (2, 40),
        ("bad", "a"): (5, 95),
        ("tiny", "a"): (0, 1),
    }
    sites |= {
        ("bad", "new"): (0, 0),
        ("new", "a"): (0, 0),
        (None, None): (30, 3),
        (None, "a"): (3, 3),
    }
    rows = [
        (0, *site, log_odds)
        for site, (n_good, n_bad) in sites.items()
        for log_odds in [9.0] * n_good + [-9.0] * n_bad
    ]
    rows += [(1, *site, 0.0) for site in sites]
    log_odds_df = spark.createDataFrame(
        rows, "doc_id long, host string, path string, log_odds double"
    )
    scored_rows = tuples(shrink_by_site(log_odds_df, base_log_odds=0))
    ambiguous_scores = {
        (host, path): quality
        for doc_id, host, path, *_, quality in scored_rows
        if doc_id == 1
    }

    corpus_rate = (sum(1 / (1 + math.exp(-row[-1])) for row in rows) + 0.5) / (
        len(rows) + 1
    )
    assert len(scored_rows) == len(rows)
    assert ambiguous_scores["new", "a"] == pytest.approx(corpus_rate)
    assert (
        ambiguous_scores["bad", "a"]
        < 0.1
        < ambiguous_scores["tiny", "a"]
        < corpus_rate
        < 0.85
        < ambiguous_scores["good", "a"]
    )
    assert (
        ambiguous_scores["good", "ads"] < 0.15
        and ambiguous_scores["bad", "new"] < 0.1
        and ambiguous_scores[None, None] > 0.8
    )
    assert all(
        (quality > 0.5) == (text_score > 0.5)
        for doc_id, _, _, text_score, *_, quality in scored_rows
        if doc_id == 0
    )


def test_handles_edge_case_rows_and_labels(spark):
    docs = [
        (
            n,
            (
                generate_text(n, 80)
                if n % 2
                else generate_text(n, 80).upper().replace(" ", "!!! ")
            ),
            "kal",
            "a",
        )
        for n in range(60)
    ]
    labels = [(n, n % 2) for n in range(60)] + [
        (1, 1),
        (3, 0),
        (5, None),
        (7, 9),
        (None, 1),
        (999, 0),
    ]
    docs += [
        (100, None),
        (101, ""),
        (None, generate_text(1, 80)),
        (103, generate_text(2, 100_000)),
        docs[1],
        docs[1],
    ]
    docs_df = table(spark, "documents", docs)
    classifier = train_quality_classifier(docs_df, table(spark, "labels", labels))
    scored_rows = tuples(
        score_quality(docs_df, classifier, col("source"), col("lang")),
        "doc_id",
        "quality",
        "keep",
    )
    scores_by_id = {doc_id: rest for doc_id, *rest in scored_rows}
    assert len(scored_rows) == len(docs) and len(set(scored_rows)) == len(scores_by_id)
    assert all(0 <= quality <= 1 for _, quality, _ in scored_rows)
    assert [scores_by_id[n][1] for n in range(60)] == [n % 2 == 1 for n in range(60)]
    assert scores_by_id[100] == scores_by_id[101] and scores_by_id[None][1]


@pytest.mark.parametrize(
    ("labels", "keep"),
    [([], True), ([(1, 1), (2, 1)], True), ([(1, 0), (2, 0)], False)],
)
def test_handles_empty_or_single_class_labels(spark, labels, keep):
    docs = table(
        spark, "documents", [(1, generate_text(1, 30)), (2, generate_text(2, 30))]
    )
    scored_df = score_quality(
        docs,
        train_quality_classifier(docs, table(spark, "labels", labels)),
        col("source"),
        col("lang"),
    )
    assert tuples(scored_df, "keep") == [(keep,), (keep,)]
