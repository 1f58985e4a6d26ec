"""Lossless byte-level BPE tokenization with a published vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from waytally.llm.arrays import to_binary_array, flatten_to_bytes, lengths_to_offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 64 << 20

# GPT-2 pre-tokenization pattern, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Delimiter for batch-encoding words. It cannot occur inside a word, because text is always split between an ASCII
# letter and a following ASCII non-letter.
_SEPARATOR = "a\0"

# The pre-tokenizer's regex engine fails on runs of a million characters, so very long words are split first.
MAX_WORD_LENGTH = 100_000


def read_vocabulary(path: str | None = None) -> bytes:
    """Read a `.tiktoken` rank file, defaulting to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large to be a vocabulary")
    return file.read_bytes()


class Tokenizer:
    """Tokenizer for text columns. The end-of-document ID follows the last vocabulary ID, and no text encodes to it."""

    def __init__(self, vocabulary: bytes) -> None:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocabulary.splitlines())
        }
        self.end_id = max(ranks.values()) + 1
        self.dtype = np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")
        self.encoding = tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={_SEPARATOR: self.end_id},
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with `end_id` after each text, and per-text counts that include it.

        Each distinct word is encoded once, which yields the same IDs as encoding full texts, several times faster.
        """
        data, text_offsets = flatten_to_bytes(texts)
        split_offsets = _find_split_offsets(data, text_offsets)
        words = to_binary_array(data, split_offsets).dictionary_encode()
        joined, _ = flatten_to_bytes(
            pc.binary_join_element_wise(words.dictionary, b"", _SEPARATOR.encode())
        )
        word_tokens = self.encoding.encode_to_numpy(
            str(joined.data, "utf-8"), allowed_special="all"
        ).astype(self.dtype)
        sizes = np.diff(np.flatnonzero(word_tokens == self.end_id), prepend=-1) - 1
        word_tokens = to_binary_array(
            word_tokens[word_tokens != self.end_id],
            self.dtype.itemsize * lengths_to_offsets(sizes),
        )

        token_bytes, byte_offsets = flatten_to_bytes(
            word_tokens.cast(pa.large_binary()).take(words.indices)
        )
        counts = (
            np.diff(byte_offsets[np.searchsorted(split_offsets, text_offsets)])
            // self.dtype.itemsize
        )
        return (
            np.insert(
                token_bytes.view(self.dtype),
                lengths_to_offsets(counts)[1:],
                self.end_id,
            ),
            counts + 1,
        )


@lru_cache(maxsize=1)
def tokenizer_for(vocabulary: bytes) -> Tokenizer:
    """Return the tokenizer for a vocabulary, cached per worker for reuse across tasks."""
    return Tokenizer(vocabulary)


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where `SPLIT_PATTERN` always splits, so the segments can be encoded independently.

    Splits occur before a space adjacent to a printable ASCII character, after a newline between two such characters,
    and between an ASCII letter and a following ASCII non-letter.
    """
    is_printable = np.pad((data > 32) & (data < 127), 1)
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    is_split = np.append((data == 32) & (is_printable[:-2] | is_printable[2:]), True)
    is_split[1:] |= (data == 10) & is_printable[:-2] & is_printable[2:]
    is_split[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    is_split[text_offsets] = True
    split_offsets = np.flatnonzero(is_split)
    oversized_words = np.flatnonzero(np.diff(split_offsets) > MAX_WORD_LENGTH)
    for start, end in zip(
        split_offsets[oversized_words], split_offsets[oversized_words + 1]
    ):
        char_starts = start + np.flatnonzero(data[start:end] & 0xC0 != 0x80)
        is_split[char_starts[::MAX_WORD_LENGTH]] = True
    return np.flatnonzero(is_split) if len(oversized_words) else split_offsets
