"""64-bit word hashes, Karp-Rabin hashes of word n-grams, and an inverted index over those hashes.

A word is a run of letters, digits and combining marks in any script. Case, whitespace and punctuation are ignored.
"""

from __future__ import annotations

import sys
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from waytally.llm.arrays import (
    GOLDEN_RATIO_64,
    isin_sorted,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    find_true_runs,
)

WORD_CHARACTER = r"[\p{L}\p{N}\p{M}]"

# Hashing uses about 40 bytes of memory per character, so very long texts are hashed in batches.
WORD_BATCH_SIZE = 1 << 15


class Words(NamedTuple):
    """Flattened words for a batch of texts. The words of text `i` are at `offsets[i]:offsets[i + 1]`."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray

    def of(self, row: int) -> np.ndarray:
        """Return the word hashes of the text at `row`."""
        return self.hashes[self.offsets[row] : self.offsets[row + 1]]

    def span(self, row: int, start: int, end: int) -> tuple[int, int]:
        """Return the zero-based, end-exclusive character span of words `[start, end)` in the text at `row`."""
        return int(self.starts[self.offsets[row] + start]), int(
            self.ends[self.offsets[row] + end - 1]
        )

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of each n-gram of `size` words that lies within a single text."""
        hashes = RollingHash(self.hashes).windows(size)
        ngram_starts = np.flatnonzero(self.rows[: len(hashes)] == self.rows[size - 1 :])
        return hashes[ngram_starts], ngram_starts


class RollingHash:
    """Polynomial rolling hash modulo 2^64 that uses prefix sums to hash any range in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        powers, self._inverse_powers = _powers(max(19, len(values).bit_length()))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each `[start, end)` range."""
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]

    def windows(self, size: int) -> np.ndarray:
        """Return the hashes of all sliding windows of `size` values, in order."""
        sums = self._sums[size:] - self._sums[:-size]
        return sums * self._inverse_powers[: len(sums)]


class InvertedIndex:
    """Index from hashes to their positions, with a boolean prefilter that quickly rejects most absent hashes."""

    def __init__(self, hashes: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(hashes, kind="stable")
        self._hashes = hashes[order]
        self._places = positions[order]
        self._shift = 64 - max(16, len(hashes).bit_length() + 3)
        self._flags = np.zeros(1 << (64 - self._shift), bool)
        self._flags[self._hashes >> self._shift] = True

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the `hashes` that are present in the index."""
        candidates = np.flatnonzero(self._flags[(hashes >> self._shift).view(np.int64)])
        return candidates[isin_sorted(hashes[candidates], self._hashes)]

    def join(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as parallel arrays of indices into `hashes` and the positions where those hashes occur."""
        starts = np.searchsorted(self._hashes, hashes)
        counts = np.searchsorted(self._hashes, hashes, "right") - starts
        return (
            np.repeat(np.arange(len(hashes)), counts),
            self._places[concat_ranges(starts, counts)],
        )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of all texts and the text boundary offsets."""
    chars = np.frombuffer(
        str(flatten_to_bytes(texts)[0].data, "utf-8").encode("utf-32-le"), "<u4"
    )
    return chars, lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())


def split_words(texts: pa.Array) -> Words:
    """Split a batch of texts into words and hash each word."""
    chars, text_offsets = code_points(texts)
    lowercased = lower_case_of(WORD_CHARACTER).take(chars)
    starts, ends = find_true_runs(lowercased != 0, text_offsets)
    word_offsets = np.searchsorted(starts, text_offsets)
    rows = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), WORD_BATCH_SIZE):
        batch = slice(batch_start, batch_start + WORD_BATCH_SIZE)
        base_offset = starts[batch_start]
        rolling_hash = RollingHash(lowercased[base_offset : ends[batch][-1]])
        hashes[batch] = mix64(
            rolling_hash.between(starts[batch] - base_offset, ends[batch] - base_offset)
        )
    return Words(
        hashes,
        starts - text_offsets[rows],
        ends - text_offsets[rows],
        rows,
        word_offsets,
    )


def character_class_mask(character_class: str) -> np.ndarray:
    """Return a boolean mask, indexed by code point, of the characters that match a regex character class."""
    mask = np.zeros(sys.maxunicode + 1, bool)
    all_chars = (
        np.arange(len(mask), dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    for match in regex.finditer(f"{character_class}+", all_chars):
        mask[match.start() : match.end()] = True
    return mask


@cache
def lower_case_of(character_class: str) -> np.ndarray:
    """Return a lookup table mapping each code point to its lowercase form, or to 0 if it is outside the class."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase = np.flatnonzero(character_class_mask(r"[\p{Lu}\p{Lt}]"))
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table * character_class_mask(character_class)


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first 2^`bits` powers of the hash base and of its modular inverse."""
    powers, inverses = (
        np.full(1 << bits, base, np.uint64)
        for base in (GOLDEN_RATIO_64, pow(GOLDEN_RATIO_64, -1, 1 << 64))
    )
    return np.cumprod(powers, out=powers), np.cumprod(inverses, out=inverses)
