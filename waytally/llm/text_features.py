"""Language-agnostic text features that distinguish prose from menus, all-caps text, symbol noise and repetition."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

from waytally.llm.arrays import is_run_start
from waytally.llm.words import character_class_mask, code_points, split_words

# Uppercase letters, other letters, digits, newlines, other whitespace and prose punctuation.
# All remaining characters fall into one additional class.
CHARACTER_CLASSES = (r"\p{Lu}", r"[\p{L}\p{M}]", r"\p{N}", r"\n", r"\s", r"[.,;:]")
FEATURE_COUNT = len(CHARACTER_CLASSES) + 7

_ROW_BITS = 20


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURE_COUNT` features per text, computed over the full text."""
    num_texts = len(texts)
    num_classes = len(CHARACTER_CLASSES) + 1
    chars, text_offsets = code_points(texts)
    lengths = np.diff(text_offsets)
    bins = np.repeat(
        num_classes * np.arange(num_texts), lengths
    ) + _character_class_table().take(chars)
    class_ratios = (
        np.bincount(bins, minlength=num_classes * num_texts).reshape(
            num_texts, num_classes
        )
        / np.maximum(lengths, 1)[:, None]
    )

    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    word_lengths = words.ends - words.starts
    ngram_hashes, ngram_starts = words.grams(3)
    row_ngram_keys = np.sort(
        words.rows[ngram_starts].astype(np.uint64) << (64 - _ROW_BITS)
        | ngram_hashes >> _ROW_BITS
    )
    duplicate_ngram_rows = (
        row_ngram_keys[~is_run_start(row_ngram_keys)] >> (64 - _ROW_BITS)
    ).astype(np.int64)
    consecutive_duplicate_rows = words.rows[
        ~(is_run_start(words.hashes) | is_run_start(words.rows))
    ]

    def average_per_word(
        rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, num_texts) / np.maximum(word_counts, 1)

    return np.column_stack(
        [
            np.sqrt(class_ratios),
            np.log1p(word_counts),
            1 / np.sqrt(1 + word_counts),
            np.log1p(average_per_word(words.rows, word_lengths)),
            average_per_word(words.rows, word_lengths <= 3),
            average_per_word(duplicate_ngram_rows),
            average_per_word(consecutive_duplicate_rows),
        ]
    )


@cache
def _character_class_table() -> np.ndarray:
    masks = [
        character_class_mask(character_class) for character_class in CHARACTER_CLASSES
    ]
    return np.select(masks, list(range(len(masks))), len(masks)).astype(np.uint8)
