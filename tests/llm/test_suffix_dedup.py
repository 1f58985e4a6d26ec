"""Test substring deduplication against a brute-force index of all byte windows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text, read_stored_rows, table, tuples, sort_rows
from waytally.llm import suffix_dedup, suffix_sort
from waytally.llm.jobs import suffix_array_dedup
from waytally.llm.suffix_dedup import remove_repeated_passages
from waytally.llm.suffix_sort import sort_suffixes


def brute_force_dedup(docs: list[tuple], min_length: int) -> list[tuple]:
    encoded_docs = [
        (doc_id, 2**63 - 1 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text, *_ in docs
    ]
    min_rank_by_window, results = {}, []
    for _, rank, data in sorted(encoded_docs, key=lambda doc: doc[1]):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                min_rank_by_window.setdefault(data[start : start + min_length], rank)
                < rank
            ):
                duplicate_mask[start : start + min_length] = b"x" * min_length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        results.append(
            (
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return [
        (doc[0], *result)
        for doc, result in zip(sorted(encoded_docs, key=lambda doc: doc[1]), results)
    ]


def make_edge_case_documents() -> list[tuple]:
    rng = random.Random(1)
    passage = generate_text(1, 60)
    line = generate_text(2, 9)
    texts = [
        None,
        "",
        "short",
        passage[:49],
        passage[:50],
        passage[:51],
        passage[49:99],
        "a" * 3000,
        "a" * 60,
    ]
    texts += [
        "ab" * 900,
        "ba" * 40,
        "é€😀" * 50,
        "x" + "€😀é" * 30,
        passage * 3,
        generate_text(3, 30_000),
        generate_text(3, 31_000),
    ]
    texts += [
        f"{generate_text(10 + n, rng.randint(0, 12))}{line}{generate_text(500 + n, rng.randint(0, 12))}"
        for n in range(150)
    ]
    texts += [
        passage[:pos] + "#" + passage[pos + 1 :] for pos in range(0, len(passage), 7)
    ]
    texts += [
        "".join(rng.choices(["abcdefghijklmnop", "q", "abcdefgh"], k=40))
        for _ in range(40)
    ]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    same_id_text = generate_text(4, 40)
    split_text = generate_text(5, 40)
    docs += [
        (600, same_id_text * 2),
        (600, same_id_text * 2),
        (600, same_id_text + "!"),
        (None, passage),
        (None, generate_text(6, 30)),
    ]
    return [
        *docs,
        (701, split_text[:30]),
        (702, split_text[30:60]),
        (703, split_text[:60]),
    ]


@pytest.mark.parametrize("length", [50, 17])
def test_edge_case_documents_match_brute_force(spark, length):
    docs = make_edge_case_documents()
    result = remove_repeated_passages(table(spark, "documents", docs), length)
    assert sort_rows(tuples(result)) == sort_rows(brute_force_dedup(docs, length))


def test_result_is_unchanged_with_small_shards_low_fan_out_and_split_anchors(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 30_000)
    monkeypatch.setattr(suffix_dedup, "FAN_OUT", 3)
    monkeypatch.setattr(suffix_dedup, "FREQUENT_ANCHOR", 5)
    docs = make_edge_case_documents()
    result = remove_repeated_passages(table(spark, "documents", docs))
    assert sort_rows(tuples(result)) == sort_rows(brute_force_dedup(docs, 50))


def test_deduplicates_megabyte_run_of_one_character(spark):
    result = remove_repeated_passages(
        table(spark, "documents", [(1, "z" * 1_200_000), (2, "<" + "z" * 1_200_000)])
    )
    assert {
        doc_id: len(retained_bytes)
        for doc_id, retained_bytes in tuples(result, "doc_id", "kept")
    } == {1: 1_200_000, 2: 1}


def test_sample_documents_match_brute_force(spark, data_root):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
            spans,
        )
        for doc_id, size, spans, retained_bytes in brute_force_dedup(
            read_stored_rows(data_root / "sf0.01", "documents"), 50
        )
    ]
    assert sum(row[2] > 0 for row in expected) > 100
    assert sort_rows(
        tuples(suffix_array_dedup(spark, str(data_root / "sf0.01")))
    ) == sort_rows(expected)


def assert_sorted(
    suffixes: np.ndarray, groups: np.ndarray, order: np.ndarray, lcp: np.ndarray
) -> None:
    rows = [(group, bytes(suffix)) for group, suffix in zip(groups, suffixes)]
    sorted_rows = [rows[i] for i in order]
    assert sorted(order) == list(range(len(rows))) and sorted_rows == sorted(rows)
    expected_lcp = [
        len(os.path.commonprefix([a[1], b[1]])) if a[0] == b[0] else 0
        for a, b in zip(sorted_rows, sorted_rows[1:])
    ]
    assert lcp[1:].tolist() == expected_lcp


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2),
            st.lists(st.sampled_from([0, 1, 255]), min_size=6, max_size=6),
        )
    )
)
def test_suffixes_are_sorted_within_their_groups(rows):
    rows.sort(key=lambda row: row[0])
    suffixes = np.array([row[1] for row in rows], np.uint8).reshape(-1, 6)
    groups = np.array([row[0] for row in rows])
    assert_sorted(suffixes, groups, *sort_suffixes(suffixes, groups))


def test_sort_retries_on_hash_collision(monkeypatch):
    attempts = []
    original_mergesort = suffix_sort._mergesort
    monkeypatch.setattr(
        suffix_sort,
        "_mergesort",
        lambda *args: attempts.append(1) or original_mergesort(*args),
    )
    for seed in range(10):
        suffixes = np.random.default_rng(seed).integers(0, 256, (24, 8), np.uint8)
        groups = np.zeros(24)
        assert_sorted(suffixes, groups, *sort_suffixes(suffixes, groups, modulus=257))
    assert len(attempts) > 10
