"""Local alignment of two sequences within a band of diagonals (banded Smith-Waterman)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The best alignment's score and the indices of its matching elements in the pattern and the text."""

    score: int
    in_pattern: list[int]
    in_text: list[int]


def banded_local_alignment(
    pattern: np.ndarray, text: np.ndarray, low: int, high: int
) -> Alignment:
    """Find the best local alignment within the band `low <= text index - pattern index <= high`."""
    band = np.arange(high - low + 1)
    positions = low + np.arange(len(pattern))[:, None] + band
    is_match = (
        (text.take(positions, mode="clip") == pattern[:, None])
        & (positions >= 0)
        & (positions < len(text))
    )
    match_scores = np.where(is_match, MATCH, MISMATCH)
    gap_scores = GAP * band

    # Each column stores one diagonal, so a cell's predecessors are its upper, upper-right and left neighbours.
    scores = np.zeros((len(pattern) + 1, len(band) + 1), np.int64)
    for prev_row, row, row_match_scores in zip(scores, scores[1:], match_scores):
        candidate_scores = np.maximum(
            np.maximum(prev_row[:-1] + row_match_scores, prev_row[1:] + GAP), 0
        )
        row[:-1] = np.maximum.accumulate(candidate_scores - gap_scores) + gap_scores

    row, column = divmod(int(scores.argmax()), scores.shape[1])
    best_score = int(scores[row, column])
    pattern_indices = []
    text_indices = []
    while (score := scores[row, column]) > 0:
        if score == scores[row - 1, column] + match_scores[row - 1, column]:
            row -= 1
            if is_match[row, column]:
                pattern_indices.append(row)
                text_indices.append(low + row + column)
        elif score == scores[row - 1, column + 1] + GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return Alignment(best_score, pattern_indices[::-1], text_indices[::-1])
