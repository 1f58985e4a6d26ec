"""Tests for language identification, evaluated by accuracy on held-out texts."""

from __future__ import annotations

import zlib

import pytest

from tests.llm.corpus import (
    SYLLABLES,
    generate_text,
    read_stored_rows,
    table,
    tuples,
    write_corpus,
)
from waytally.llm import language_id
from waytally.llm.jobs import language_identification
from waytally.llm.language_id import (
    LanguageModel,
    drop_unidentified,
    identify_languages,
    train_language_model,
)

LABELLED_DOCS = [
    (100 * n + m, generate_text(m, 60, lang), lang)
    for n, lang in enumerate(SYLLABLES)
    for m in range(60)
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    invalid_docs = [
        (900, None, "nil"),
        (901, "123 ...", "num"),
        (902, generate_text(1, 50), None),
        (None, "", ""),
    ]
    return train_language_model(
        table(spark, "documents", LABELLED_DOCS + invalid_docs), texts_per_language=40
    )


def predict_languages(spark, model: LanguageModel, texts: list) -> list[tuple]:
    return [
        row[1:]
        for row in sorted(
            tuples(
                identify_languages(table(spark, "documents", enumerate(texts)), model)
            )
        )
    ]


def test_training_ignores_row_order_and_duplicates(spark, model):
    assert set(model.dictionaries) == set(SYLLABLES)
    assert (
        train_language_model(
            table(spark, "documents", LABELLED_DOCS[::-1] + LABELLED_DOCS[:1] * 500), 40
        )
        == model
    )


def test_prediction_uses_full_text_and_ignores_case_and_symbols(spark, model):
    texts = [generate_text(1000, 20, lang) for lang in SYLLABLES]
    texts += [
        generate_text(1001, 20, "örz").upper().replace(" ", "!! | "),
        generate_text(1, 2000) + generate_text(2, 90_000, "вед"),
    ]
    results = predict_languages(spark, model, texts)
    assert [language for language, _, _ in results] == [*SYLLABLES, "örz", "вед"]
    assert all(0.01 < score <= 1 and not rejected for _, score, rejected in results)


def test_texts_without_letters_are_undetermined(spark, model):
    assert set(
        predict_languages(spark, model, [None, "", " \n", "12 + 3 = 15!", "😀́"])
    ) == {("und", 0.0, True)}


def test_rejects_low_margin_and_breaks_ties_by_first_language(spark, model):
    assert predict_languages(spark, model, ["ελληνικά κείμενα χωρίς λεξικό"]) == [
        ("kal", 0.0, True)
    ]
    docs = table(
        spark,
        "documents",
        [
            (1, generate_text(7, 30)),
            (1, generate_text(7, 30)),
            (2, "漢字"),
            (3, None),
            (None, generate_text(8, 30)),
        ],
    )
    identified_docs = drop_unidentified(docs, model)
    assert identified_docs.columns == docs.columns
    assert sorted(tuples(identified_docs, "doc_id"), key=str) == [(1,), (1,), (None,)]


def test_single_language_and_empty_models(spark, model):
    monolingual = LanguageModel({"kal": model.dictionaries["kal"]})
    results = predict_languages(
        spark, monolingual, [generate_text(1000, 30), generate_text(1000, 30, "вед")]
    )
    assert [(language, rejected) for language, _, rejected in results] == [
        ("kal", False),
        ("kal", True),
    ]
    assert predict_languages(
        spark, train_language_model(table(spark, "documents", [])), ["word"]
    ) == [("und", 0.0, True)]


def test_raises_if_model_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(
        language_id, "MAX_MODEL_CHARACTERS", 2 * 512 * language_id.EXCERPT_CHARACTERS
    )
    with pytest.raises(ValueError, match="over 2 languages"):
        train_language_model(table(spark, "documents", LABELLED_DOCS))


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    docs = [
        (n, text, "secret" if zlib.crc32(str(n).encode()) % 5 == 0 else lang)
        for n, text, lang in LABELLED_DOCS
    ]
    result = tuples(
        language_identification(spark, write_corpus(tmp_path, documents=docs)),
        "doc_id",
        "lang_pred",
    )
    assert dict(result) == {doc_id: lang for doc_id, _, lang in LABELLED_DOCS}


def test_accuracy_on_held_out_sample_documents(spark, data_root):
    labels = {
        doc[0]: doc[2] for doc in read_stored_rows(data_root / "sf0.01", "documents")
    }
    result = tuples(language_identification(spark, str(data_root / "sf0.01")))
    assert sorted(row[:2] for row in result) == [
        (n, zlib.crc32(str(n).encode()) % 5 == 0) for n in sorted(labels)
    ]
    correct = [
        language == labels[doc_id]
        for doc_id, held_out, language, _, _ in result
        if held_out
    ]
    assert sum(correct) / len(correct) >= 0.98
    assert sum(row[-1] for row in result) <= 0.01 * len(result)
