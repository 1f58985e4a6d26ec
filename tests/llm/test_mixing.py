"""Test source mixing against iteratively computed targets and trace sampled words to their documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, create_map, explode, lit, sequence

from tests.hardships import lower_size_limits
from tests.llm.corpus import (
    get_physical_plan,
    read_stored_rows,
    table,
    tuples,
    sort_rows,
)
from waytally.llm.jobs import source_mix
from waytally.llm.mixing import (
    WORD_PATTERN,
    permute_index,
    plan_mix,
    cyclic_weights,
    allocate_slots_to_shards,
)
from waytally.session import overridden


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source, weight in weights.items()
            if scale * weight > 2 * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(scale * weights.pop(source), 2 * sizes[source])
    return targets


def assert_meets_targets(usage: list[tuple], docs: list[tuple]) -> None:
    word_counts = [
        (doc[0], len(re.findall(WORD_PATTERN, doc[1] or "")), doc[3])
        for doc in set(docs)
    ]
    assert sort_rows((row[0], row[1], row[5]) for row in usage) == sort_rows(
        word_counts
    )
    sizes = {
        source: sum(size for _, size, doc_source in word_counts if doc_source == source)
        for _, _, source in word_counts
    }
    targets = compute_expected_targets(sizes)
    sampled_by_source = Counter()
    for _, size, source_size, target, sampled_count, source in usage:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        passes = target / max(source_size, 1)
        assert (
            size * math.floor(passes)
            <= sampled_count
            <= size * math.ceil(passes)
            <= 2 * size
        )
        sampled_by_source[source] += sampled_count
    assert all(
        abs(sampled_by_source[source] - target) <= 1
        for source, target in targets.items()
    )


def make_traceable_documents() -> list[tuple]:
    """Build documents whose unique words encode their document and position, so samples can be traced."""
    rng = random.Random(1)
    sources = (
        ["B"] * 5
        + ["a"] * 150
        + ["b"] * 40
        + ["￿"] * 20
        + ["😀"] * 30
        + [None] * 25
        + [""] * 30
    )
    sizes = [3000, *(rng.choice([1, 7, 16, 16, 40, 90]) for _ in sources[1:])]
    docs = [
        (
            n,
            " " + "".join(f"{n}\xa0{pos}{rng.choice(' \n\t')}" for pos in range(size)),
            "kal",
            source,
        )
        for n, (size, source) in enumerate(zip(sizes, sources))
    ]
    edge_cases = [
        (900, None, None, "a"),
        (901, "", None, "void"),
        (None, "x\xa00", None, "b"),
        (7, "y\xa00", None, "a"),
    ]
    return [*docs, *edge_cases, docs[9], docs[9]]


@pytest.fixture(scope="module")
def planned(spark):
    docs = table(spark, "documents", make_traceable_documents())
    mix = plan_mix(
        docs, cyclic_weights([3, 1, 2]), 1.5, 2, block_words=16, shard_blocks=50
    )
    return docs, mix, tuples(mix.usage())


def test_mix_meets_targets_with_edge_case_documents(planned):
    assert_meets_targets(planned[2], make_traceable_documents())


def test_mix_is_deterministic_across_partitionings(spark, planned, monkeypatch):
    lower_size_limits(monkeypatch)
    monkeypatch.setattr("waytally.llm.mixing.DOCS_PER_RANGE", 1)
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        docs = table(spark, "documents", make_traceable_documents()[::-1])
        rerun_mix = plan_mix(
            docs, cyclic_weights([3, 1, 2]), 1.5, 2, block_words=16, shard_blocks=50
        )
        assert sort_rows(tuples(rerun_mix.usage())) == sort_rows(planned[2])


def test_blocks_and_excerpts_contain_sampled_words(planned):
    docs, mix, usage = planned
    blocks = tuples(mix.blocks(docs), "source", "words")
    excerpts = mix.excerpts(docs)
    word_counts = Counter(word for _, words in blocks for word in words)
    assert (
        word_counts.total() == sum(row[4] for row in usage)
        and max(word_counts.values()) == 2
    )
    assert (
        max(Counter(source for source, words in blocks if len(words) != 16).values())
        <= 2
    )

    texts = tuples(excerpts, "doc_id", "text")
    originals = [doc[:2] for doc in make_traceable_documents()]
    assert excerpts.columns == docs.columns
    assert (
        Counter(word for _, text in texts for word in re.findall(WORD_PATTERN, text))
        == word_counts
    )
    assert all(
        any(n == doc_id and text in full_text for n, full_text in originals)
        for doc_id, text in texts
    )
    assert texts.count(originals[0]) >= 1


def test_excerpts_use_shuffled_hash_join_unless_task_limit_is_exceeded(
    spark, planned, monkeypatch
):
    docs = table(spark, "documents", dict.fromkeys(make_traceable_documents()))
    mix = plan_mix(
        docs, cyclic_weights([3, 1, 2]), 1.5, 2, block_words=16, shard_blocks=50
    )
    expected = sort_rows(tuples(planned[1].excerpts(planned[0])))
    hash_join_df = mix.excerpts(docs)
    assert "ShuffledHashJoin [row_key" in get_physical_plan(
        hash_join_df
    ) and "min_by" not in get_physical_plan(hash_join_df)
    monkeypatch.setattr("waytally.llm.mixing.MAX_TASK_PIECES", 1)
    merge_join_df = mix.excerpts(docs)
    assert "ShuffledHashJoin" not in get_physical_plan(merge_join_df)
    assert (
        sort_rows(tuples(hash_join_df)) == sort_rows(tuples(merge_join_df)) == expected
    )


def test_non_positive_weights_get_zero_target_and_max_passes_caps_volume(spark):
    docs = table(
        spark,
        "documents",
        [(n, "w " * 10, None, source) for n, source in enumerate("abcd")],
    )
    weights = create_map(*map(lit, ["a", 1, "b", 0, "c", -1]))
    usage = plan_mix(
        docs, lambda source: weights[source], volume=9, max_passes=2.5
    ).usage()
    assert sorted(tuples(usage, "target", "taken")) == [
        (0, 0),
        (0, 0),
        (0, 0),
        (25, 25),
    ]


def test_sample_documents_are_mixed_without_python_udfs(spark, data_root):
    usage = source_mix(spark, str(data_root / "sf0.01"))
    assert_meets_targets(
        tuples(usage), read_stored_rows(data_root / "sf0.01", "documents")
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(usage)
    )


def test_permutations_are_bijective_and_differ_by_key(spark):
    sizes = spark.range(1, 70).select(
        col("id").alias("size"), explode(sequence(lit(0), col("id") - 1))
    )
    rows = tuples(
        sizes.select(
            "*",
            *(
                permute_index(col("col"), col("size"), lit(key)).alias(key)
                for key in "ab"
            ),
        )
    )
    assert sorted((size, a) for size, _, a, _ in rows) == sorted(
        row[:2] for row in rows
    )
    assert sum(index == a or a == b for _, index, a, b in rows) < 0.1 * len(rows)


def test_shard_counts_have_multinomial_variance_and_sum_to_quotas(spark):
    quotas = {1: 30_000, 2: 9_999, 3: 1, 4: 0}
    sources = spark.createDataFrame(quotas.items(), "source_key long, quota long")
    allocations = tuples(allocate_slots_to_shards(sources, 4, 40_000, 100, 0))
    for source, quota in quotas.items():
        slots = [
            slot
            for source_key, _, start, end in allocations
            if source_key == source
            for slot in range(start, end)
        ]
        assert sorted(slots) == list(range(quota))
    largest_source_counts = [
        end - start for source, _, start, end in allocations if source == 1
    ]
    assert len(largest_source_counts) == 400 and np.var(
        largest_source_counts
    ) == pytest.approx(100 * 0.75 * 0.25, rel=0.25)
