"""Detect license texts and notices in documents, including reflowed, abridged or filled-in copies.

Each template's word trigrams are winnowed (Schleimer, Wilkerson and Aiken, SIGMOD 2003) into an inverted index, which
is probed with every trigram of a document. Hits that cluster around one diagonal and cover enough of a template's
fingerprints form a candidate, which is scored by banded local alignment. The scan requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_intersect, array_sort, get, lit

from waytally.llm.alignment import banded_local_alignment
from waytally.llm.arrays import runs
from waytally.llm.columns import apply_in_chunks, sanitize_text
from waytally.llm.license_templates import FAMILIES, Template, default_templates
from waytally.llm.words import InvertedIndex, RollingHash, Words, split_words
from waytally.session import ship_library

NGRAM_WORDS = 3
MAX_TEMPLATE_CHARACTERS = 16 << 20

# Keep one trigram per window. Short templates use a smaller window so that a single edit cannot prevent a match.
WINNOWING_WINDOW = 4
MIN_WINDOWS = 8

# A candidate needs this fraction of its template's fingerprints. Its band extends this far beyond their diagonals.
MIN_FINGERPRINT_FRACTION = 0.2
BAND_MARGIN = 8

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "family": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_MATCHES_SCHEMA = "array<struct<license: string, family: string, coverage: double, start: long, end: long>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Scan each row's full `text`, returning `doc_id`, distinct `licenses`, the strictest `family` and `matches`.

    Each match has a `license`, its `family`, its `coverage` of the template's words (at least `min_coverage`), and
    zero-based character offsets `start` and `end` (exclusive). Overlaps are resolved by highest alignment score minus
    unmatched template words, then highest coverage, then template order. Null or empty text has no matches and a null
    family. Rows are scanned independently. Empty input returns no rows, and extra columns are ignored.
    """
    ship_library(docs.sparkSession)
    index = LicenseIndex(
        default_templates() if templates is None else templates, min_coverage
    )
    index_bc = docs.sparkSession.sparkContext.broadcast(index)
    matches = apply_in_chunks(
        lambda texts: index_bc.value.scan(texts), sanitize_text(), _MATCHES_SCHEMA
    )
    return docs.select("doc_id", matches.alias("matches")).select(
        "doc_id",
        array_sort(array_distinct("matches.license")).alias("licenses"),
        get(array_intersect(lit(list(FAMILIES)), "matches.family"), 0).alias("family"),
        "matches",
    )


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct indices of the minimum hash in each sliding window, choosing the rightmost on ties."""
    windows = sliding_window_view(hashes, window_size)
    return np.unique(
        np.arange(len(windows)) + window_size - 1 - windows[:, ::-1].argmin(axis=1)
    )


class _LicenseMatch(NamedTuple):
    score: int
    coverage: float
    template: int
    first: int
    end: int


class LicenseIndex:
    """Tokenized license templates and an inverted index of their fingerprints."""

    def __init__(self, templates: Sequence[Template], min_coverage: float) -> None:
        if (
            not 0
            < sum(len(template.text) for template in templates)
            <= MAX_TEMPLATE_CHARACTERS
        ):
            raise ValueError(
                f"the templates must have between 1 and {MAX_TEMPLATE_CHARACTERS} characters"
            )
        self._templates = list(templates)
        self._min_coverage = min_coverage
        self._words = split_words(pa.array([template.text for template in templates]))
        required_words = split_words(
            pa.array([template.required for template in templates])
        )
        hashes, positions, self._required = [], [], []
        for template_id, template in enumerate(templates):
            words = self._words.of(template_id)
            if len(words) < NGRAM_WORDS or template.family not in FAMILIES:
                raise ValueError(
                    f"{template.license} needs {NGRAM_WORDS} words and one of the families {FAMILIES}"
                )
            ngrams = RollingHash(words).windows(NGRAM_WORDS)
            selected = winnow(
                ngrams, min(WINNOWING_WINDOW, max(1, len(ngrams) // MIN_WINDOWS))
            )
            hashes.append(ngrams[selected])
            positions.append(self._words.offsets[template_id] + selected)
            self._required.append(
                set(required_words.of(template_id).tolist()) & set(words.tolist())
            )
        self._index = InvertedIndex(np.concatenate(hashes), np.concatenate(positions))
        self._least_hits = [
            MIN_FINGERPRINT_FRACTION * len(selected) for selected in positions
        ]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return a list of matches for each text, ordered by position."""
        words = split_words(texts)
        ngrams, ngram_starts = words.grams(NGRAM_WORDS)
        hits = self._index.hits(ngrams)
        rows = words.rows[ngram_starts[hits]]
        matches = [[] for _ in range(len(texts))]
        for start, end in runs(rows):
            row, row_hits = rows[start], hits[start:end]
            matches[row] = self._matches(
                words,
                row,
                ngrams[row_hits],
                ngram_starts[row_hits] - words.offsets[row],
            )
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    def _matches(
        self, words: Words, row: int, ngrams: np.ndarray, text_indices: np.ndarray
    ) -> list[tuple]:
        text, (hit_indices, positions) = words.of(row), self._index.join(ngrams)
        template_ids = self._words.rows[positions]
        diagonals = text_indices[hit_indices] - (
            positions - self._words.offsets[template_ids]
        )
        order = np.lexsort((diagonals, template_ids))
        candidates = set()
        for start, end in runs(template_ids[order]):
            hits = order[start:end]
            template_id = int(template_ids[order[start]])
            if len(hits) >= self._least_hits[template_id]:
                candidates.update(
                    self._align_candidates(
                        template_id, text, diagonals[hits], positions[hits]
                    )
                )

        covered, matches = np.zeros(len(text), bool), []
        for match in sorted(
            candidates,
            key=lambda match: (
                -match.score,
                -match.coverage,
                match.template,
                match.first,
            ),
        ):
            if not covered[match.first : match.end].any():
                covered[match.first : match.end] = True
                template = self._templates[match.template]
                span = words.span(row, match.first, match.end)
                matches.append(
                    (template.license, template.family, match.coverage, *span)
                )
        return sorted(matches, key=lambda match: match[-1])

    def _align_candidates(
        self,
        template_id: int,
        text: np.ndarray,
        diagonals: np.ndarray,
        fingerprints: np.ndarray,
    ) -> Iterator[_LicenseMatch]:
        """Align the template once per cluster of hits. Hits must be sorted by diagonal.

        Insertions shift the diagonal within one occurrence, while the next occurrence is nearly a template length
        away, so a cluster spans half that length. Clusters that are a suffix of the previous cluster are skipped.
        """
        pattern = self._words.of(template_id)
        required_words = self._required[template_id]
        cluster_ends = np.searchsorted(
            diagonals, diagonals + len(pattern) // 2, "right"
        ).tolist()
        diagonals = diagonals.tolist()
        fingerprints = fingerprints.tolist()
        prev_end = 0
        for start, end in enumerate(cluster_ends):
            if (
                end == prev_end
                or len(set(fingerprints[start:end])) < self._least_hits[template_id]
            ):
                continue
            prev_end = end
            margin = min(BAND_MARGIN, len(pattern) // 4)
            low = diagonals[start] - margin
            high = diagonals[end - 1] + margin
            if not required_words.issubset(
                text[max(low, 0) : high + len(pattern)].tolist()
            ):
                continue
            score, pattern_indices, text_indices = banded_local_alignment(
                pattern, text, low, high
            )
            coverage = len(pattern_indices) / len(pattern)
            if (
                text_indices
                and coverage >= self._min_coverage
                and required_words.issubset(pattern[pattern_indices].tolist())
            ):
                yield _LicenseMatch(
                    score - len(pattern) + len(pattern_indices),
                    coverage,
                    template_id,
                    text_indices[0],
                    text_indices[-1] + 1,
                )
