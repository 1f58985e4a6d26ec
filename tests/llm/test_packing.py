"""Test that sequence packing round-trips exactly and best-fit bin packing matches a linear search."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    get_physical_plan,
    generate_text,
    read_stored_rows,
    table,
    sort_rows,
)
from waytally.llm import packing
from waytally.llm.jobs import packed_token_ids
from waytally.llm.packing import as_matrix, best_fit_decreasing, pack_documents
from waytally.llm.tokenizer import read_vocabulary, tokenizer_for


def validate_and_unpack(sequences: pa.Table, length: int) -> list[tuple]:
    """Validate the layout of each sequence and reconstruct (doc_id, text) for every input row."""
    tokenizer = tokenizer_for(read_vocabulary())
    chunks_by_doc = defaultdict(dict)
    matrices = as_matrix(sequences["input_ids"], length), as_matrix(
        sequences["position_ids"], length
    )
    for row, ids, positions in zip(sequences.to_pylist(), *matrices, strict=True):
        boundaries = row["cu_seqlens"]
        n_tokens = row["n_tokens"]
        assert boundaries[0] == 0 and boundaries[-1] == n_tokens
        assert (ids[n_tokens:] == tokenizer.end_id).all() and not positions[
            n_tokens:
        ].any()
        segments = zip(
            row["doc_ids"],
            row["doc_rows"],
            row["doc_offsets"],
            boundaries[:-1],
            boundaries[1:],
            strict=True,
        )
        for doc_id, row_number, offset, start, end in segments:
            assert positions[start:end].tolist() == list(range(end - start))
            assert (
                offset % length == 0
                and offset not in chunks_by_doc[row["shard"], row_number, doc_id]
            )
            chunks_by_doc[row["shard"], row_number, doc_id][offset] = ids[
                start:end
            ].tolist()
    documents = [
        (key[2], [token for pos in sorted(chunks) for token in chunks[pos]])
        for key, chunks in chunks_by_doc.items()
    ]
    assert all(ids[-1] == tokenizer.end_id for _, ids in documents)
    return [
        (doc_id, tokenizer.encoding.decode(ids[:-1], "strict"))
        for doc_id, ids in documents
    ]


@pytest.mark.parametrize("length", [16, 70_000])
def test_edge_case_documents_round_trip(spark, monkeypatch, length):
    monkeypatch.setattr(packing, "POOL_TOKENS", 2000)
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "😀é\x00\r\n\t  x",
        " a" * 15,
        " a" * 16,
        " " * 1_100_000,
        generate_text(1, 30_000),
    ]
    texts += [generate_text(n, n % 9, "вед") for n in range(300)]
    docs = [*enumerate(texts), (3, "twice"), (3, "twice"), (None, "no id")]
    sequences = pack_documents(table(spark, "documents", docs), length).toArrow()
    assert sort_rows(validate_and_unpack(sequences, length)) == sort_rows(
        (doc_id, text or "") for doc_id, text in docs
    )
    assert len(sequences.group_by(["shard", "sequence"]).aggregate([])) == len(
        sequences
    )


def test_sample_documents_are_written_with_minimal_padding(spark, data_root, tmp_path):
    result = packed_token_ids(spark, str(data_root / "sf0.01"), str(tmp_path))
    stored = pq.read_table(tmp_path / "sequences")
    assert sorted(validate_and_unpack(stored, 2048)) == sorted(
        doc[:2] for doc in read_stored_rows(data_root / "sf0.01", "documents")
    )
    assert (
        result.count()
        == len(stored)
        <= 1.01 * sum(stored["n_tokens"].to_pylist()) / 2048
    )


def test_packing_does_not_shuffle(spark, data_root):
    assert "Exchange" not in get_physical_plan(
        pack_documents(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"))
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(
            st.sampled_from(list("ab's 1  \n\t.é\xa0 \x85\x1c漢"))
            | st.characters(codec="utf-8")
        )
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    tokenizer = tokenizer_for(read_vocabulary())
    ids, counts = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [
        [*tokenizer.encoding.encode_ordinary(text), tokenizer.end_id] for text in texts
    ]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@settings(deadline=None)
@given(
    st.integers(1, 33).flatmap(
        lambda max_size: st.tuples(
            st.just(max_size), st.lists(st.integers(1, max_size))
        )
    )
)
def test_best_fit_assigns_each_chunk_to_fullest_sequence_with_capacity(case):
    capacity, sizes = case
    sequences, starts = best_fit_decreasing(np.array(sizes, int), capacity)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(range(len(sizes)), key=lambda chunk: -sizes[chunk]):
        best_fit_length = max(
            (
                length
                for length in sequence_lengths.values()
                if length + sizes[chunk] <= capacity
            ),
            default=0,
        )
        assert starts[chunk] == sequence_lengths[sequences[chunk]] == best_fit_length
        sequence_lengths[sequences[chunk]] += sizes[chunk]
