"""Find near-duplicate embeddings with a subspace pigeonhole join (see `pigeonhole`), which has no false negatives.

Each task returns per-vector link counts and a spanning forest instead of the matching pairs. Exact duplicates are
collapsed into one weighted vector. A task holds at most two tiles of vectors: larger labels or cells are split into
tiles, and the tile pairs are distributed across tasks. In a dense cluster, the vectors within half the threshold angle
of the centre form a core. They all match each other, so links within a core are counted without pairwise comparisons.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    forall,
    greatest,
    hypot,
    inline_outer,
    least,
    length,
    lit,
    log,
    log2,
    md5,
    nvl,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from waytally.llm.groups import node_key_content, assign_components, node_key
from waytally.llm.pigeonhole import (
    BLOCK_DIMENSIONS,
    CELLS_SCHEMA,
    MAX_SPLITS,
    NO_CORE,
    LOAD_REDUCTION_PER_SPLIT,
    PigeonholeJoin,
)
from waytally.operators.joins import lookup_join
from waytally.session import cut_lineage, ship_library, shuffle_tasks

# Both limits cap the tile size. A label's grid is split until the expected cell size is TILE_FILL of a tile.
VECTORS_PER_TILE = 1 << 15
NUMBERS_PER_TILE = 1 << 22
TILE_FILL = 0.75

# Labels with up to this many tiles compare all tile pairs. Larger labels use a grid if it reduces replication.
TILES_WITHOUT_GRID = 16

# A cell is dense if it exceeds this many vectors on a grid sized for half as many per cell.
CROWD = 4096

_CELL_KEYS = ["group", "block", "cell"]


def embedding_groups(
    vectors: DataFrame, min_cosine: float = 0.98, seed: int = 0
) -> DataFrame:
    """Link all rows with the same `label` whose `embedding` values have a cosine similarity of at least `min_cosine`.

    Returns one row per row of `vectors`, with `vec_id`, `n_links` (the number of links to other rows), `component_id`
    (the minimum id in its connected component) and `kept` (whether `vec_id` equals `component_id`).

    A row has no links if its id or label is null, or its vector is null, empty or zero, or has a null or non-finite
    element. Vectors of different lengths never link. Duplicate rows link with each other, and rows that share an id
    are otherwise evaluated independently, each by its own vector. Empty input returns no rows, and extra columns are
    ignored.
    """
    if not -1 < min_cosine <= 1:
        raise ValueError("min_cosine must lie above -1 and be at most 1")
    ship_library(vectors.sparkSession)
    inputs = vectors.select(
        "vec_id",
        "embedding",
        struct("label", size("embedding").alias("length")).alias("group"),
    )
    digest = unhex(md5(to_json(struct("group", "embedding"))))
    hashed = inputs.withColumn(
        "content",
        when(col("vec_id").isNotNull() & _is_comparable(), digest).otherwise(b""),
    )
    aggs = F.count("*").alias("copies"), F.min("vec_id").alias("least_id")
    nodes = (
        hashed.filter(length("content") > 0)
        .groupBy("content", "group", "embedding")
        .agg(*aggs)
    )
    nodes = cut_lineage(
        nodes.withColumn("node", node_key(col("least_id"), col("content")))
    )
    edges = cut_lineage(_find_edges(nodes, PigeonholeJoin(min_cosine, seed)))

    forests = edges.filter(col("node") != col("root")).select(
        col("node").alias("a"), col("root").alias("b")
    )
    exact_duplicates = nodes.filter(col("copies") > 1).select(
        "content", "least_id", col("copies") - 1
    )
    link_stats = cut_lineage(
        assign_components(forests)
        .select("content", "component_id", lit(0).alias("links"))
        .union(edges.select(node_key_content(col("node")), lit(None), "links"))
        .union(exact_duplicates)
        .groupBy("content")
        .agg(
            F.sum("links").alias("n_links"), F.min("component_id").alias("component_id")
        )
    )
    result = lookup_join(
        hashed.select("vec_id", "content"),
        link_stats,
        ["content"],
        link_stats.count(),
        "vec_id",
        "left",
    )
    result = (
        result.drop("content")
        .fillna({"n_links": 0})
        .withColumn("component_id", nvl("component_id", "vec_id"))
    )
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _is_comparable() -> Column:
    all_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return (
        col("group.label").isNotNull()
        & all_finite
        & exists("embedding", lambda value: value != 0)
    )


def _find_edges(nodes: DataFrame, join: PigeonholeJoin) -> DataFrame:
    """Return rows of a `node`, a partial `links` count and a connected `root`, which together cover all links."""

    @arrow_udf(CELLS_SCHEMA)
    def cells_udf(embeddings: pa.Array, loads: pa.Array) -> pa.Array:
        return join.cells(embeddings, loads)

    def assign_cells(df: DataFrame, load: Column) -> DataFrame:
        return df.select(
            "node",
            "copies",
            "embedding",
            "group",
            "core",
            inline_outer(cells_udf("embedding", load)),
        )

    def compare_tile_pairs(df: DataFrame) -> DataFrame:
        tile_count = col("size") / _tile_size()
        pair_keys = [*_CELL_KEYS, "low_tile", "high_tile"]
        use_grid = (tile_count > TILES_WITHOUT_GRID) & (
            _copies_on_grid(tile_count) < tile_count
        )
        tiles = _in_tile_pairs(
            assign_cells(df, when(use_grid, tile_count / TILE_FILL).otherwise(1.0))
        )
        tiles = tiles.select(
            *pair_keys, "tile", "core", "guest_axes", "node", "copies", "embedding"
        )
        by_pair = tiles.repartition(
            shuffle_tasks(nodes.sparkSession), *pair_keys
        ).groupBy(*pair_keys)
        return by_pair.applyInArrow(
            lambda table: join.compare(table), "node binary, links long, root binary"
        )

    large_groups = _find_oversized_groups(
        nodes, ["group"], least(_tile_size(), lit(CROWD))
    )
    sized_nodes = _join_lookup_table(nodes, large_groups, ["group"], "left").fillna(
        {"size": 1}
    )
    non_core_nodes = sized_nodes.withColumn("core", lit(NO_CORE))
    fine_grid_rows = assign_cells(
        non_core_nodes.filter(col("size") > CROWD), 2 * col("size") / CROWD
    )
    dense_cells = _find_oversized_groups(fine_grid_rows, _CELL_KEYS, lit(CROWD))
    if dense_cells.isEmpty():
        return compare_tile_pairs(non_core_nodes)

    members = cut_lineage(
        _find_core_members(
            nodes,
            _join_lookup_table(fine_grid_rows, dense_cells, _CELL_KEYS),
            join.min_cosine,
        )
    )
    cores = cut_lineage(
        members.groupBy("core").agg(
            F.sum("copies").alias("weight"), F.min("node").alias("root")
        )
    )
    core_edges = _join_lookup_table(members, cores, ["core"]).select(
        "node", col("weight") - col("copies"), "root"
    )
    return compare_tile_pairs(
        _join_lookup_table(
            sized_nodes, members.drop("copies"), ["node"], "left"
        ).fillna({"core": NO_CORE})
    ).union(core_edges)


def _tile_size() -> Column:
    return least(lit(VECTORS_PER_TILE), ceil(NUMBERS_PER_TILE / col("group.length")))


def _copies_on_grid(tile_count: Column) -> Column:
    """Estimate a vector's shuffle replication factor on a grid: blocks * cells reached per block * tiles per cell."""
    num_blocks = ceil(F.pow(2, ceil(log2("group.length"))) / BLOCK_DIMENSIONS)
    num_splits = least(
        ceil(log(LOAD_REDUCTION_PER_SPLIT, tile_count / TILE_FILL)), lit(MAX_SPLITS)
    )
    return (
        num_blocks
        * F.pow(2 / LOAD_REDUCTION_PER_SPLIT, num_splits)
        * ceil(tile_count / F.pow(LOAD_REDUCTION_PER_SPLIT, num_splits))
    )


def _find_core_members(
    nodes: DataFrame, dense_cell_rows: DataFrame, min_cosine: float
) -> DataFrame:
    """Cluster vectors by their largest cell and return `node`, `copies` and `core` for those near the cluster median."""
    largest_cell_id = F.max(
        struct("size", xxhash64(*_CELL_KEYS).bitwiseOR(1).alias("core"))
    )["core"]
    clusters = cut_lineage(
        nodes.join(
            dense_cell_rows.groupBy("node").agg(largest_cell_id.alias("core")), "node"
        )
    )
    clusters = clusters.withColumn("vector", col("embedding").cast("array<double>"))
    centres = cut_lineage(
        clusters.select("core", _l2_norm("vector").alias("norm"), "vector")
        .select("core", "norm", posexplode("vector"))
        .groupBy("core", "pos")
        .agg(percentile_approx(col("col") / col("norm"), 0.5, 100).alias("value"))
        .groupBy("core")
        .agg(array_sort(collect_list(struct("pos", "value")))["value"].alias("centre"))
    )
    dot_product = aggregate(
        zip_with("vector", "centre", lambda a, b: a * b),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    cosine = try_divide(dot_product, _l2_norm("vector") * _l2_norm("centre"))
    num_elements = centres.select(F.sum(size("centre"))).first()[0]
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9
    members = lookup_join(clusters, centres, ["core"], num_elements, "node").filter(
        cosine.between(half_angle_cosine, 2)
    )
    return members.select("node", "copies", "core")


def _in_tile_pairs(placed: DataFrame) -> DataFrame:
    """Replicate each row once per tile pair in its cell that includes the row's own `tile`.

    The largest core in an oversized cell gets dedicated tiles with negative ids, which are not paired with each other.
    """
    core, count = col("core"), col("count")
    largest_core = F.max(
        struct(when(core != NO_CORE, count).otherwise(0).alias("size"), "core")
    ).alias("largest")
    cell_stats = (
        placed.groupBy(*_CELL_KEYS, "core")
        .count()
        .groupBy(*_CELL_KEYS)
        .agg(F.sum(count).alias("size"), largest_core)
    )
    joined = _join_lookup_table(
        placed,
        cut_lineage(cell_stats.filter(col("size") > _tile_size())),
        _CELL_KEYS,
        "left",
    )

    core_tiles = coalesce(ceil(col("largest.size") / _tile_size()), lit(0))
    other_tiles = coalesce(
        ceil((col("size") - col("largest.size")) / _tile_size()), lit(1)
    )
    in_largest_core = (core != NO_CORE) & (core == col("largest.core"))
    node_hash = xxhash64(lit(1), "node")
    tile = when(in_largest_core, -1 - pmod(node_hash, core_tiles)).otherwise(
        pmod(node_hash, other_tiles)
    )
    partners = when(
        other_tiles > 0,
        sequence(when(in_largest_core, 0).otherwise(-core_tiles), other_tiles - 1),
    )
    paired = joined.withColumn("tile", tile).withColumn("partner", explode(partners))
    return paired.withColumns(
        {"low_tile": least("tile", "partner"), "high_tile": greatest("tile", "partner")}
    )


def _find_oversized_groups(
    df: DataFrame, keys: list[str], max_size: Column
) -> DataFrame:
    return cut_lineage(
        df.groupBy(*keys).agg(F.count("*").alias("size")).filter(col("size") > max_size)
    )


def _join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    return lookup_join(df, lookup_df, keys, lookup_df.count(), "node", how)


def _l2_norm(vector_col: str) -> Column:
    return aggregate(vector_col, lit(0.0), lambda acc, x: hypot(acc, x))
