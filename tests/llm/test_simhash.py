"""Test SimHash grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random
import re

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    components,
    generate_text,
    read_stored_rows,
    table,
    tuples,
    sort_rows,
)
from waytally.llm import simhash
from waytally.llm.jobs import simhash_near_duplicates
from waytally.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    simhash_groups,
)


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles]
    return int(
        "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes))
        or "0",
        2,
    )


def group_fingerprints(fingerprints: list[int], max_distance: int) -> list[set[int]]:
    pairs = itertools.combinations(range(len(fingerprints)), 2)
    return components(
        len(fingerprints),
        [
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ],
    )


def brute_force_groups(docs: list[tuple]) -> list[tuple]:
    fingerprints = [fingerprint(doc[1]) for doc in docs]
    component_ids = [
        min({docs[member][0] for member in group} - {None}, default=None)
        for group in group_fingerprints(fingerprints, 4)
    ]
    return [
        (doc[0], fp, component_id)
        for doc, fp, component_id in zip(docs, fingerprints, component_ids)
    ]


def make_edge_case_documents() -> list[tuple]:
    base_words = generate_text(1, 400).split()
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "ONE ",
        "a b c",
        "a\tb\n\nc",
        "a b c d",
    ]
    texts += ["É è", "é è", "a\xa0b", "\x1c"]
    texts += [
        "x y z w " * 50,
        generate_text(2, 70_000),
        generate_text(2, 70_050),
        *(generate_text(10 + n, 50) for n in range(30)),
    ]
    texts += [
        " ".join(base_words[:pos] + base_words[pos + pos % 7 :])
        for pos in range(0, 400, 5)
    ]
    docs = list(zip(random.Random(1).sample(range(-200, 200), len(texts)), texts))
    return [
        *docs,
        (300, generate_text(3, 20)),
        (300, generate_text(3, 20)),
        (300, generate_text(4, 20)),
        (None, "a b c"),
        (None, generate_text(5, 9)),
    ]


def test_edge_case_documents_match_brute_force_on_large_data_code_paths(
    spark, as_if_large
):
    docs = make_edge_case_documents()
    result = tuples(
        simhash_groups(table(spark, "documents", docs)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert sort_rows(
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in result
    ) == sort_rows(brute_force_groups(docs))


def test_sample_documents_match_brute_force(spark, data_root):
    expected = brute_force_groups(read_stored_rows(data_root / "sf0.01", "documents"))
    result = tuples(simhash_near_duplicates(spark, str(data_root / "sf0.01")))
    assert sort_rows(result) == sort_rows(
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, generate_text(1, 500)),
        (2, generate_text(1, 501)),
        (7, "other"),
        (7, "other"),
        (8, None),
        (9, ""),
        (None, "alone"),
    ]
    docs = table(spark, "documents", rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(tuples(deduplicated_df, "doc_id", "row_key")) == [
        (2, "clash"),
        (7, "clash"),
        (8, "clash"),
        (None, "clash"),
    ]


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_dedup_keeps_same_rows_with_and_without_broadcast(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr("waytally.operators.joins.MAX_BROADCAST_ROWS", most_broadcast)
    unique_id_rows = [
        (5, generate_text(1, 500)),
        (2, generate_text(1, 501)),
        (6, generate_text(1, 500)),
        (8, None),
        (9, ""),
        (1, "alone"),
    ]
    assert sorted(
        tuples(
            drop_near_duplicates(table(spark, "documents", unique_id_rows)), "doc_id"
        )
    ) == [(1,), (2,), (8,)]

    rows = [
        (5, generate_text(1, 500)),
        (2, generate_text(1, 501)),
        (5, "other"),
        (None, "other"),
        (8, None),
        (9, ""),
        (None, "alone"),
    ]
    deduplicated = tuples(
        drop_near_duplicates(table(spark, "documents", rows)), "doc_id", "text"
    )
    assert sort_rows(deduplicated) == sort_rows(
        [(2, generate_text(1, 501)), (5, "other"), (8, None), (None, "alone")]
    )


def test_dedup_with_duplicate_or_null_ids_is_order_independent(spark):
    rows = [
        (doc_id, generate_text(seed, size))
        for doc_id, seed in [(1, 1), (1, 2), (None, 3)]
        for size in range(500, 520)
    ]
    rows += [
        (4, "Same words"),
        (4, "same  WORDS"),
        *((5, "one text", None, source) for source in "abc"),
    ]
    fingerprints = [fingerprint(row[1]) for row in rows]
    assert (
        len(set(fingerprints))
        > len(set(map(frozenset, group_fingerprints(fingerprints, 4))))
        == 5
    )

    forward_result, reverse_result = (
        tuples(drop_near_duplicates(table(spark, "documents", rows[::step])))
        for step in (1, -1)
    )
    assert sort_rows(row[:1] for row in forward_result) == sort_rows(
        [(1,), (1,), (None,), (4,), (5,)]
    )
    assert sort_rows(forward_result) == sort_rows(reverse_result)


@pytest.mark.parametrize(("distance", "fold_bits"), [(0, 11), (3, 5), (4, 11), (4, 20)])
def test_edges_connect_fingerprints_within_hamming_distance(
    spark, monkeypatch, distance, fold_bits
):
    monkeypatch.setattr(simhash, "LEAST_FOLD_BITS", fold_bits)
    rng, fingerprints = random.Random(distance), set()
    for _ in range(40):
        current_fp = rng.getrandbits(64)
        for _ in range(8):
            current_fp ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 6))
            )
            fingerprints.add(current_fp)
    fingerprints = sorted(
        fingerprints | {rng.getrandbits(18) << 20 for _ in range(120)}
    )
    fingerprints_df = spark.createDataFrame(
        [((fp + 2**63) % 2**64 - 2**63,) for fp in fingerprints], "fingerprint long"
    )
    edges = [
        [fingerprints.index(vertex.fingerprint % 2**64) for vertex in row]
        for row in find_near_duplicate_edges(fingerprints_df, distance).collect()
    ]
    assert len(set(map(frozenset, edges))) == len(edges)
    assert all(
        (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance for a, b in edges
    )
    assert components(len(fingerprints), edges) == group_fingerprints(
        fingerprints, distance
    )
