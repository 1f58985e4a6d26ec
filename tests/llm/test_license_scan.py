"""Test license scanning on injected notices and banded alignment against a full scoring matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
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
from waytally.llm.alignment import GAP, MATCH, MISMATCH, banded_local_alignment
from waytally.llm.jobs import document_licenses
from waytally.llm.license_scan import LicenseIndex, scan_licenses, winnow
from waytally.llm.license_templates import Template, default_templates

INDEX = LicenseIndex(default_templates(), min_coverage=0.8)
MIT = next(
    template.text for template in default_templates() if template.license == "MIT"
)

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "all-rights-reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def scan(text: str) -> list[dict]:
    return INDEX.scan(pa.array([text]))[0].as_py()


def test_each_template_matches_only_its_own_license():
    for template in default_templates():
        text = f"{generate_text(1, 20, 'вед')}\n{template.text}\n{generate_text(2, 20)}"
        [match] = scan(text)
        assert (match["license"], match["coverage"]) == (
            template.license,
            1.0,
        ), template.text
        assert text[match["start"] : match["end"]] == template.text.rstrip("./")


def test_coverage_of_reformatted_and_edited_license():
    words = MIT.replace("/", " ").split()
    edited = (
        words[:20]
        + generate_text(1, 6).split()
        + words[20:40]
        + words[44:60]
        + ["changed"]
        + words[61:]
    )
    [match] = scan("\n * ".join(edited).upper())
    assert (match["license"], match["coverage"]) == (
        "MIT",
        (len(words) - 5) / len(words),
    )


def test_repeated_licenses_get_separate_spans():
    assert [match["start"] for match in scan(f"{MIT} " * 5)] == [
        n * (len(MIT) + 1) for n in range(5)
    ]
    assert len(scan("All rights reserved. " * 300)) == 300


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Beerware License.",
        "Some rights reserved, all others waived.",
        MIT[:250],
        generate_text(1, 900),
    ],
)
def test_similar_or_unrelated_text_does_not_match(text):
    assert scan(text) == []


def test_scan_handles_edge_case_rows(spark):
    dual_license_text = (
        generate_text(1, 100_000)
        + " Released under the MIT License. ALL RIGHTS RESERVED"
    )
    docs = [
        (1, None),
        (2, ""),
        (3, "all rights"),
        (4, "reserved"),
        (5, dual_license_text),
        (None, MIT),
        (6, MIT),
        (6, MIT),
    ]
    expected = [(n, [], None) for n in (1, 2, 3, 4)] + [
        (n, ["MIT"], "permissive") for n in (None, 6, 6)
    ]
    result = tuples(
        scan_licenses(table(spark, "documents", docs)), "doc_id", "licenses", "family"
    )
    assert sort_rows(result) == sort_rows(
        [*expected, (5, ["MIT", "all-rights-reserved"], "proprietary")]
    )


def test_index_prefers_first_duplicate_template_and_rejects_short_templates():
    index = LicenseIndex(
        [Template(name, "restricted", "for house use only") for name in "ba"], 0.8
    )
    assert [
        match["license"]
        for match in index.scan(pa.array(["For house use only!"]))[0].as_py()
    ] == ["b"]
    with pytest.raises(ValueError, match="needs 3 words"):
        LicenseIndex([Template("short", "restricted", "two words")], 0.8)


def test_sample_documents_are_scanned_in_one_pass(spark, data_root):
    docs = read_stored_rows(data_root / "sf0.1", "documents")
    expected = {
        doc[0]: sorted(name for notice, name in NOTICES.items() if notice in doc[1])
        for doc in docs
    }
    result = document_licenses(spark, str(data_root / "sf0.1"))
    rows = tuples(result, "doc_id", "matches")
    full_matches = {
        n: sorted({match["license"] for match in matches if match["coverage"] == 1})
        for n, matches in rows
    }
    assert sum(map(bool, expected.values())) > 200 and full_matches == expected
    assert get_physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result)


SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=14)


@settings(deadline=None, max_examples=200)
@given(SEQUENCES, SEQUENCES, st.integers(-14, 5), st.integers(0, 28))
def test_alignment_is_optimal_within_band(pattern, text, low, width):
    scores = np.zeros((len(pattern) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(pattern), len(text)):
        if low <= j - i <= low + width:
            diagonal = scores[i, j] + (MATCH if pattern[i] == text[j] else MISMATCH)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    score, pattern_indices, text_indices = banded_local_alignment(
        np.array(pattern), np.array(text), low, low + width
    )
    assert score == scores.max() <= MATCH * len(text_indices)
    assert [pattern[pos] for pos in pattern_indices] == [
        text[pos] for pos in text_indices
    ]
    assert pattern_indices == sorted(set(pattern_indices)) and text_indices == sorted(
        set(text_indices)
    )


@given(st.lists(st.integers(0, 9), min_size=4))
def test_winnowing_selects_minimum_hash_in_every_window(hashes):
    selected = winnow(np.array(hashes), 4).tolist()
    for start in range(len(hashes) - 3):
        assert min(hashes[start : start + 4]) in [
            hashes[pos] for pos in selected if start <= pos < start + 4
        ]
