"""Compression-based language identification.

Each language is modeled as a Zstandard raw-content dictionary built from excerpts of its documents. A text is
compressed with every dictionary and assigned the language with the smallest output. If the margin over the second-best
language is too small, the text is rejected as too short, mixed-language or in an unknown language.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    greatest,
    least,
    length,
    lit,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from waytally.llm.arrays import lengths_to_offsets
from waytally.llm.columns import apply_in_chunks, sanitize_text
from waytally.llm.tasks import prepare_text_tasks
from waytally.llm.words import code_points, lower_case_of

UNDETERMINED = "und"
MIN_MARGIN = 0.01

EXCERPT_CHARACTERS = 128
MAX_MODEL_CHARACTERS = 32 << 20

# Compress in segments, since a long text would otherwise act as its own dictionary.
SEGMENT_BYTES = 2048

# Zstandard stores a block raw unless compression saves enough bytes. This padding makes short texts compress too.
_COMPRESSIBLE_TAIL = bytes(32)
_SAMPLING_BUCKETS = 1 << 40


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier that holds the raw content of each language's compression dictionary."""

    dictionaries: Mapping[str, bytes]

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's predicted language and the fraction of bytes saved relative to the second best."""
        languages, scores = zip(*map(self._classify, _normalize_texts(texts)))
        return pa.StructArray.from_arrays([languages, scores], ["lang_pred", "score"])

    def _classify(self, normalized_text: bytes) -> tuple[str, float]:
        if not normalized_text or not self.dictionaries:
            return UNDETERMINED, 0.0
        padded = normalized_text + _COMPRESSIBLE_TAIL
        segments = [
            padded[start : start + SEGMENT_BYTES]
            for start in range(0, len(padded), SEGMENT_BYTES)
        ]
        sizes = sorted(
            (_compressed_size(compressor, segments), lang)
            for lang, compressor in self._compressors.items()
        )
        best_size, language = sizes[0]
        second_best_size = (
            sizes[1][0]
            if len(sizes) > 1
            else _compressed_size(_make_compressor(b" "), segments)
        )
        return language, max(0.0, 1 - best_size / second_best_size)

    @cached_property
    def _compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        return {
            language: _make_compressor(content)
            for language, content in self.dictionaries.items()
        }

    def __reduce__(self) -> tuple:
        return LanguageModel, (self.dictionaries,)


def train_language_model(
    docs: DataFrame, texts_per_language: int = 512
) -> LanguageModel:
    """Build a dictionary per `lang` from up to `texts_per_language` distinct `text` values, using one excerpt of each.

    Sampling is based on a hash of the text, so it is unaffected by row order and duplicates. Rows with a null language
    or no letters are ignored. Raises ValueError if there are more languages than fit in `MAX_MODEL_CHARACTERS`
    (512 at the default sample size).
    """
    bucket = pmod(xxhash64("text"), lit(_SAMPLING_BUCKETS))
    valid_docs = docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).withColumn("ticket", bucket)
    valid_docs = valid_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )

    # Downsample each language to about twice its sample size to avoid skew from a dominant language.
    fraction = least(lit(1.0), 2 * texts_per_language / approx_count_distinct("ticket"))
    limits = valid_docs.groupBy("lang").agg(
        greatest((fraction * _SAMPLING_BUCKETS).cast("long"), F.min("ticket")).alias(
            "limit"
        )
    )
    max_languages = MAX_MODEL_CHARACTERS // (texts_per_language * EXCERPT_CHARACTERS)
    limits = limits.limit(max_languages + 1).toArrow()
    if len(limits) > max_languages:
        raise ValueError(f"over {max_languages} languages; lower texts_per_language")

    # Start excerpts at a pseudorandom offset, since the first and last lines of documents are often boilerplate.
    start = 1 + pmod(
        "ticket", greatest(length("text") - EXCERPT_CHARACTERS, lit(0)) + 1
    )
    sample = (
        valid_docs.join(broadcast(docs.sparkSession.createDataFrame(limits)), "lang")
        .filter(col("ticket") <= col("limit"))
        .groupBy("lang", "ticket")
        .agg(
            F.min(substring("text", start.cast("int"), lit(EXCERPT_CHARACTERS))).alias(
                "excerpt"
            )
        )
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("ticket"))
        )
        .filter(col("place") <= texts_per_language)
        .toArrow()
        .sort_by("place")
    )
    excerpts: dict[str, list[bytes]] = {}
    for language, excerpt in zip(
        sample["lang"].to_pylist(), _normalize_texts(sample["excerpt"].combine_chunks())
    ):
        excerpts.setdefault(language, []).append(excerpt)
    return LanguageModel(
        {language: b"".join(parts) + b" " for language, parts in excerpts.items()}
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Predict the language of each row's full `text`, returning `doc_id`, `lang_pred`, `score` and `rejected`.

    `score` is the margin, between 0 and 1. Texts scoring below `min_margin` are rejected. Ties go to the language that
    sorts first. If the text is null or has no letters, or the model is empty, the row is rejected as 'und' with score
    0. A single-language model is compared against a no-dictionary baseline. Rows are classified independently. Empty
    input returns no rows, and extra columns are ignored.
    """
    predictions = docs.select(
        "doc_id", _predict_language(docs.sparkSession, model).alias("language")
    )
    return predictions.select(
        "doc_id",
        "language.*",
        _is_rejected(col("language"), min_margin).alias("rejected"),
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Filter out rows whose `text` is rejected by `identify_languages`, leaving the other rows unchanged."""
    return docs.filter(
        ~_is_rejected(_predict_language(docs.sparkSession, model), min_margin)
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    prepare_text_tasks(spark)
    model_bc = spark.sparkContext.broadcast(model)
    return apply_in_chunks(
        lambda texts: model_bc.value.classify(texts),
        sanitize_text(),
        "lang_pred string, score double",
    )


def _is_rejected(prediction: Column, min_margin: float) -> Column:
    return (prediction["score"] < min_margin) | (
        prediction["lang_pred"] == UNDETERMINED
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase each text and collapse word separators to a single space. Texts with no letters become empty."""
    points, offsets = code_points(texts)
    has_letter = (
        np.diff(lengths_to_offsets(lower_case_of(r"\p{L}").take(points) != 0)[offsets])
        > 0
    )
    lowercased = np.insert(
        lower_case_of(r"[\p{L}\p{M}]").take(points), offsets[:-1], ord("\n")
    )
    keep_mask = lowercased != 0
    keep_mask[1:] |= lowercased[:-1] > ord(" ")
    lines = (
        lowercased[keep_mask]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
        .encode()
        .replace(b"\0", b" ")
        .split(b"\n")
    )
    return [
        b" " + line if is_valid else b""
        for line, is_valid in zip(lines[1:], has_letter)
    ]


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    frame_options = {
        "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
        "write_content_size": False,
    }
    params = zstandard.ZstdCompressionParameters.from_level(
        5, source_size=SEGMENT_BYTES, dict_size=1 << 16, min_match=4, **frame_options
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_size(
    compressor: zstandard.ZstdCompressor, segments: list[bytes]
) -> int:
    return sum(len(compressor.compress(segment)) for segment in segments)
