"""Tests for near-duplicate embedding groups, checked against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import count, count_distinct, lit

from tests.llm.corpus import (
    components,
    run_duckdb_query,
    table,
    tuples,
    sort_rows,
    write_corpus,
)
from waytally.llm import embedding_dedup
from waytally.llm.embedding_dedup import embedding_groups
from waytally.llm.jobs import embedding_near_duplicates, load_reference_sql

FORCE_GRID_OVERRIDES = {
    "TILES_WITHOUT_GRID": 0,
    "_copies_on_grid": lambda tile_count: lit(0),
}


def generate_test_vectors(dimensions: int, min_cosine: float) -> list[tuple]:
    """Generate clusters and chains near the cosine threshold, a dense cluster, and exact and scaled duplicates."""
    rng = np.random.default_rng(dimensions)
    vectors = []
    noise = math.sqrt((1 - min_cosine) / dimensions)
    for size, spread in [(150, 0.5), (60, 1), *[(5, 1)] * 30, *[(1, 0)] * 40]:
        centre = rng.normal(size=dimensions)
        vectors += list(
            centre / np.linalg.norm(centre)
            + rng.normal(0, noise * spread, (size, dimensions))
        )
    vectors += list(
        vectors[-1] + np.cumsum(rng.normal(0, 1.3 * noise, (40, dimensions)), axis=0)
    )
    vectors += [vectors[160]] * 20 + [vectors[215] * 1e30, vectors[215] * 1e-30]
    ids = rng.permutation(len(vectors)).tolist()
    labels = rng.choice([1, 2], len(vectors), p=[0.9, 0.1]).tolist()
    return list(zip(ids, np.array(vectors, np.float32).tolist(), labels))


def brute_force_groups(rows: list[tuple], min_cosine: float) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (vectors @ vectors.T >= min_cosine) & (labels[:, None] == labels)
    roots = [
        int(ids[list(group)].min())
        for group in components(len(rows), zip(*np.nonzero(adjacency)))
    ]
    return [
        (row[0], int(degree) - 1, root, row[0] == root)
        for row, degree, root in zip(rows, adjacency.sum(axis=1), roots)
    ]


@pytest.mark.parametrize(
    ("dimensions", "min_cosine", "limits"),
    [
        (
            64,
            0.98,
            {
                **FORCE_GRID_OVERRIDES,
                "TILE_FILL": 0.3,
                "VECTORS_PER_TILE": 64,
                "CROWD": 64,
            },
        ),
        (
            5,
            0.999,
            {**FORCE_GRID_OVERRIDES, "TILE_FILL": 1e-5, "VECTORS_PER_TILE": 300},
        ),
        (100, 0.7, {"VECTORS_PER_TILE": 200, "CROWD": 200}),
        (64, 0.98, {"NUMBERS_PER_TILE": 64 * 90}),
    ],
)
def test_counts_each_similar_pair_exactly_once(
    spark, monkeypatch, dimensions, min_cosine, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(embedding_dedup, name, value)
    rows = generate_test_vectors(dimensions, min_cosine)
    result = embedding_groups(table(spark, "embeddings", rows), min_cosine)
    assert sorted(tuples(result)) == sorted(brute_force_groups(rows, min_cosine))


@pytest.mark.parametrize(
    "limits",
    [{"CROWD": 500}, {**FORCE_GRID_OVERRIDES, "TILE_FILL": 2, "VECTORS_PER_TILE": 900}],
)
def test_pairs_across_cell_boundaries_within_a_task_count_once(
    spark, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(embedding_dedup, name, value)
    rng = np.random.default_rng(7)
    triples = np.repeat(rng.normal(size=(1200, 64)), 3, axis=0) + rng.normal(
        0, 0.14, (3600, 64)
    )
    cluster = rng.normal(size=64) + rng.normal(0, 0.09, (800, 64))
    rows = [
        (n, vector, 1)
        for n, vector in enumerate(
            np.vstack([triples, cluster]).astype(np.float32).tolist()
        )
    ]
    assert sorted(
        tuples(embedding_groups(table(spark, "embeddings", rows)))
    ) == brute_force_groups(rows, 0.98)


def test_large_label_uses_grid_only_if_it_shuffles_less_than_tile_pairing(
    spark, monkeypatch
):
    pair_tiles = embedding_dedup._in_tile_pairs
    shuffled_dfs = []

    def capture_tile_pairs(df):
        shuffled_dfs.append(pair_tiles(df))
        return shuffled_dfs[-1]

    monkeypatch.setattr(embedding_dedup, "_in_tile_pairs", capture_tile_pairs)
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_TILE", 20)
    low_dim, high_dim = (
        [(n, vector, 1) for n, vector, _ in generate_test_vectors(dim, 0.98)[-400:]]
        for dim in (8, 128)
    )
    result = tuples(embedding_groups(table(spark, "embeddings", low_dim + high_dim)))
    assert sorted(result) == sorted(
        brute_force_groups(low_dim, 0.98) + brute_force_groups(high_dim, 0.98)
    )
    replication = dict(
        tuples(
            shuffled_dfs[0]
            .groupBy("group.length")
            .agg(count("*") / count_distinct("node"))
        )
    )
    tile_count = math.ceil(len({tuple(vector) for _, vector, _ in high_dim}) / 20)
    assert (
        replication[8]
        < replication[128]
        == tile_count
        > embedding_dedup.TILES_WITHOUT_GRID
    )


def test_counts_dense_cluster_without_comparing_all_pairs(spark):
    jittered_vector = "transform(sequence(1, 8), axis -> float(axis + (id * id * axis + id) % 1009 / 1e4 + id / 1e6))"
    cluster_df = spark.range(60_000).selectExpr(
        "id AS vec_id", f"{jittered_vector} AS embedding", "1 AS label"
    )
    assert tuples(
        embedding_groups(cluster_df).groupBy("n_links", "component_id").count()
    ) == [(59_999, 0, 60_000)]


def test_handles_invalid_vectors_nulls_and_duplicates(spark, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    rows += [(24, [-1.0, 0.0], 1), (None, [1.0, 0.0], 1)]
    duplicates = [(31, [1.0, 0.0], 1), (31, [1.0, 0.0], 1), (30, [5.0, -0.0], 1)]
    expected = (
        [(row[0], 0, row[0], True) for row in rows]
        + [(31, 2, 30, False)] * 2
        + [(30, 2, 30, True)]
    )
    assert sort_rows(
        tuples(embedding_groups(table(spark, "embeddings", rows + duplicates)))
    ) == sort_rows(expected)


def test_job_matches_reference_sql(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        embeddings=[
            *generate_test_vectors(64, 0.98),
            (900, None, 1),
            (901, [0.0] * 64, 1),
        ],
    )
    expected = run_duckdb_query(
        data_dir, load_reference_sql("embedding_near_duplicates")
    )
    assert sorted(tuples(embedding_near_duplicates(spark, data_dir))) == sorted(
        expected
    )
