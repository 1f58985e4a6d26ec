"""Tests for benchmark decontamination, checked against brute-force greedy string tiling."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    get_physical_plan,
    generate_text,
    read_stored_rows,
    table,
    tuples,
    sort_rows,
)
from waytally.llm import decontamination
from waytally.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from waytally.llm.jobs import benchmark_contamination
from waytally.llm.tiling import greedy_tiles
from waytally.llm.words import WORD_CHARACTER, split_words


def tokenize_words(text: str | None) -> list[str]:
    return regex.findall(f"{WORD_CHARACTER}+", (text or "").lower())


def brute_force_tiles(pattern: list, text: list, min_length: int) -> list[tuple]:
    pattern, text, tiles = [*pattern, "end"], [*text, "other end"], []

    def match_length(i: int, j: int) -> int:
        return next(
            length
            for length in range(len(pattern))
            if pattern[i + length] != text[j + length]
        )

    while True:
        starts = [
            (i, j)
            for i, left in enumerate(pattern)
            for j, right in enumerate(text)
            if left == right
        ]
        i, j = max(starts, key=lambda start: match_length(*start), default=(-1, -1))
        if (length := match_length(i, j)) < min_length:
            return tiles
        pattern[i : i + length], text[j : j + length] = ["end"] * length, [
            "other end"
        ] * length
        tiles.append((i, j, length))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=25),
    st.integers(1, 4),
)
def test_greedy_tiles_matches_brute_force(pattern, text, min_length):
    tiles = greedy_tiles(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_length
    )
    assert tiles == brute_force_tiles(pattern, text, min_length)


@settings(deadline=None)
@given(st.lists(st.text(st.sampled_from(list("aAéÉЖж1 ,’\xa0\n😀́")))))
def test_split_words_matches_regex_tokenizer(texts):
    words = split_words(pa.array(texts, pa.string()))
    tokens = [
        texts[row][start:end].lower()
        for row, start, end in zip(words.rows, words.starts, words.ends)
    ]
    assert tokens == [word for text in texts for word in tokenize_words(text)]
    assert (
        len(set(tokens))
        == len(set(words.hashes))
        == len(set(zip(tokens, words.hashes)))
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 900])
def test_detects_fragmented_benchmark_items(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(1)
    items = [(n, generate_text(n, 24, "örz")) for n in range(6)] + [
        (6, "la " * 12),
        (7, "a b c"),
    ]
    docs = []
    for doc_id in range(80):
        words = rng.choice(items)[1].split()
        spans = [
            words[(start := rng.randrange(len(words))) : start + rng.randint(3, 12)]
            for _ in range(4)
        ]
        docs.append(
            (
                doc_id,
                " ".join(
                    " ".join(span) + rng.choice([" — ", " filler "]) for span in spans
                ).upper(),
            )
        )
    expected = []
    for (doc_id, text), (item_id, item) in (
        (doc, item) for doc in docs for item in items
    ):
        covered = sum(
            tile[2]
            for tile in brute_force_tiles(tokenize_words(item), tokenize_words(text), 4)
        )
        expected += [
            (doc_id, item_id, ratio)
            for ratio in [covered / len(tokenize_words(item))]
            if ratio >= 0.5
        ]
    leaks = find_leaks(
        table(spark, "documents", docs), table(spark, "benchmark", items)
    )
    assert 10 < len(expected) < len(docs) - 10
    assert sorted(tuples(leaks, "doc_id", "item_id", "coverage")) == expected


def test_edge_case_rows_are_flagged_and_dropped_consistently(spark, as_if_large):
    first = "Öne two three four five"
    second = "six seven eight nine ten"
    items = [
        (2, f"{first} {second}"),
        (1, f"{first}, {second}"),
        (1, f"{first}, {second}"),
        (3, None),
        (None, ""),
    ]
    swapped = f"😀 {second}; {first}"
    rows = [(1, None), (2, ""), (3, swapped), (3, swapped), (3, "clean"), (None, first)]
    rows.append((4, "two three four five " * 9))
    docs = table(
        spark, "documents", [*rows, (5, f"{generate_text(1, 100_000)} {second}")]
    )
    leaks = find_leaks(docs, table(spark, "benchmark", items))
    assert get_physical_plan(leaks).count("ArrowEvalPython") == 1

    flagged = tuples(flag_contaminated(docs, leaks))
    clean = [(n, False, 0, None, None) for n in (1, 2, 3, 4)]
    contaminated = [
        (3, True, 2, 1, 1.0),
        (3, True, 2, 1, 1.0),
        (None, True, 2, 1, 0.5),
        (5, True, 2, 1, 0.5),
    ]
    assert sort_rows(row[:5] for row in flagged) == sort_rows(clean + contaminated)
    tiles = next(row[5] for row in flagged if row[4] == 1)
    assert [swapped[tile["start"] : tile["end"]] for tile in tiles] == [first, second]

    clean_docs = drop_contaminated(docs, leaks)
    assert clean_docs.columns == docs.columns
    assert sort_rows(tuples(clean_docs, "doc_id", "text")) == sort_rows(
        [rows[0], rows[1], rows[4], rows[6]]
    )


def test_empty_benchmark_flags_nothing(spark):
    assert (
        find_leaks(
            table(spark, "documents", [(1, generate_text(1, 50))]),
            table(spark, "benchmark", []),
        ).count()
        == 0
    )


def test_flags_exactly_the_contaminated_sample_documents(spark, data_root):
    items = [
        " ".join(tokenize_words(text))
        for _, text in read_stored_rows(data_root / "sf0.01", "benchmark")
    ]
    docs = [
        (doc[0], " ".join(tokenize_words(doc[1])))
        for doc in read_stored_rows(data_root / "sf0.01", "documents")
    ]
    expected = {doc_id: any(item in text for item in items) for doc_id, text in docs}
    result = benchmark_contamination(spark, str(data_root / "sf0.01"))
    assert (
        sum(expected.values()) > 10
        and dict(tuples(result, "doc_id", "contaminated")) == expected
    )
