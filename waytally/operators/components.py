"""Connected components by iterative graph contraction.

Each iteration splits the edges into partitions of bounded size and runs union-find within each partition. Every node
is then relabelled with the lowest-hash node that any partition connected it to, using a hash that is reseeded on
each iteration. In expectation this removes a constant fraction of the nodes regardless of topology, so even long
chains converge in a logarithmic number of iterations (see Bögeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020). Edges of high-degree nodes are spread across partitions like any others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from waytally.operators.joins import lookup_join
from waytally.session import cut_lineage, ship_library

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int | None = None
) -> DataFrame:
    """Return each `node` of the edges (`a`, `b`) with its `component` (minimum node id) and the component's `size`.

    Node ids may be numbers or strings. Add a self-loop to include an isolated node in the result.
    """
    ship_library(edges.sparkSession)
    edges = cut_lineage(edges.select("a", "b"))
    label_history = []
    while True:
        edge_count = edges.count()
        num_partitions = max(
            1, math.ceil(edge_count / (links_per_task or LINKS_PER_TASK))
        )
        labels = cut_lineage(
            _contract_graph(edges, num_partitions, seed=len(label_history))
        )
        max_nodes = 2 * edge_count
        label_history.append((labels, max_nodes))
        if num_partitions == 1:
            break
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "a", "b", labels, max_nodes),
            "b",
            "a",
            labels,
            max_nodes,
        )
        non_loops = relabelled.filter(col("a") != col("b"))
        edges = cut_lineage(
            non_loops.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )

    members, max_nodes = label_history.pop()
    for prev_labels, prev_max_nodes in reversed(label_history):
        members = cut_lineage(
            _relabel_nodes(prev_labels, "name", "node", members, max_nodes)
        )
        max_nodes = prev_max_nodes
    summary = members.groupBy("name").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(members, summary, ["name"], max_nodes, "node").drop("name")


def _contract_graph(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Run one contraction step, mapping each `node` to a representative (`name`) in the same component."""
    node_type = edges.schema["a"].dataType.simpleString()
    hash_cols = {f"{side}_ticket": xxhash64(lit(seed), side) for side in "ab"}
    partitioned = edges.repartition(num_partitions, "a", "b").withColumns(hash_cols)
    local_labels = partitioned.mapInArrow(
        _contract_partition, f"node {node_type}, ticket long, name {node_type}"
    )
    if num_partitions == 1:
        return local_labels.drop("ticket")
    return local_labels.groupBy("node").agg(
        F.min(struct("ticket", "name"))["name"].alias("name")
    )


def _relabel_nodes(
    df: DataFrame, column: str, spread_by: str, labels: DataFrame, label_count: int
) -> DataFrame:
    """Replace the node ids in `column` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("name").alias("new_name"))
    joined = lookup_join(df, lookup, [column], label_count, spread_by, "left")
    return joined.withColumn(column, coalesce("new_name", column)).select(*df.columns)


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the node with the lowest hash (`ticket`) in its partition-local component."""
    non_empty = [batch for batch in batches if len(batch)]
    if not non_empty:
        return
    endpoints = pa.concat_arrays(
        [batch[side] for side in "ab" for batch in non_empty]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
    hashes[codes] = np.concatenate(
        [batch[f"{side}_ticket"].to_numpy() for side in "ab" for batch in non_empty]
    )

    hash_order = np.argsort(hashes)
    nodes = endpoints.dictionary.take(hash_order)
    roots = union_find_roots(*np.split(np.argsort(hash_order)[codes], 2), len(nodes))
    yield pa.record_batch(
        {"node": nodes, "ticket": hashes[hash_order][roots], "name": nodes.take(roots)}
    )


def union_find_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return each node's root using vectorized union-find with path compression. The lowest index becomes the root."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
