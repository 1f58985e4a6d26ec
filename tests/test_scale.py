"""Scalability tests for predicate pushdown, column pruning, broadcast limits and data skew handling."""

from __future__ import annotations

import io
import re
from collections import Counter
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, repeat, spark_partition_id

from tests.support import (
    assert_same_table,
    make_message,
    to_sorted_rows,
    run_sql,
    write_tables,
)
from waytally.catalog import jobs, load_reference_sql
from waytally.functions.geo import KM_PER_DEGREE
from waytally.operators.components import connected_components
from waytally.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    lookup_join,
    salted_join,
    weighted_count,
)
from waytally.operators.meetings import convoy_links, stands
from waytally.operators.sequence import with_previous
from waytally.plans.encounters import convoy_groups
from waytally.plans.geofences import (
    geofence_missed_crossings,
    geofence_zones,
    nearest_geofences,
)
from waytally.session import compact_if_small, overridden
from waytally.sources.tables import read_table

ROW_COUNT = 60_000
FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def max_group_fraction(df: DataFrame, *group_cols) -> float:
    return df.groupBy(*group_cols).count().select(F.max("count")).first()[0] / ROW_COUNT


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame where a third of the rows have the hot key -1 and all rows have the same time."""
    return spark.range(ROW_COUNT).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 5000) AS key", "0 AS time"
    )


def test_with_previous_splits_hot_key_and_preserves_lag_across_chunks(
    skewed, monkeypatch
):
    monkeypatch.setattr("waytally.operators.sequence.PIECE_ROWS", 200)
    lagged_df = with_previous(skewed, ["key"], ["time", "id"])
    assert max_group_fraction(lagged_df, "key", "piece") < 0.03
    assert (
        lagged_df.filter("key = -1 AND id - previous.id = 3").count()
        == ROW_COUNT // 3 - 1
    )


def test_chunks_stay_small_when_split_points_exceed_broadcast_limit(
    skewed, as_if_large, monkeypatch
):
    monkeypatch.setattr("waytally.operators.sequence.MAX_CUTS", 20)
    monkeypatch.setattr("waytally.operators.sequence.LONG_PIECE_ROWS", 50)
    lagged_df = with_previous(
        skewed.union(skewed.filter("id % 7 = 0")), ["key"], ["time", "id"]
    ).filter("key = -1")
    ids, previous_ids, chunk_ids = zip(
        *to_sorted_rows(lagged_df.selectExpr("id", "previous.id AS before", "piece")),
        strict=True,
    )
    assert ids == tuple(range(0, ROW_COUNT, 3)) and previous_ids == (None, *ids[:-1])
    assert (
        list(chunk_ids) == sorted(chunk_ids) and max(Counter(chunk_ids).values()) < 500
    )


def test_with_previous_shuffles_no_duplicate_columns(skewed):
    plan = get_query_plan(
        with_previous(skewed.withColumn("time", col("id") % 7), ["key"], ["time", "id"])
    )
    (shuffle_input,) = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(key#\w+, piece#",
        plan,
    )
    assert sorted(re.findall(r"(\w+)#", shuffle_input)) == [
        "id",
        "key",
        "lead_in",
        "piece",
        "time",
    ]


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(-1, 5000).toDF("key")
    with overridden(spark, FORCE_SHUFFLE_CONF):
        assert (
            max_group_fraction(skewed.join(lookup_df, "key"), spark_partition_id())
            > 1 / 3
        )
        joined_df = salted_join(skewed, lookup_df, ["key"], "id", rows_per_salt=300)
        assert max_group_fraction(joined_df, spark_partition_id()) < 1 / 8
        assert joined_df.count() == ROW_COUNT


def test_dense_vehicle_cluster_forms_one_convoy_without_all_pairs_comparison(
    spark, tmp_path
):
    messages_df = spark.range(5 * 40_000).selectExpr(
        "id AS message_id",
        "string(id div 5) AS vehicleid",
        "1709078400000 + id % 5 * 5000 AS ts_ms",
        "timestamp_millis(ts_ms) AS arrived_at",
        "string(34 + (id div 5) % 200 / 1e5) AS latitude",
        "string(-96 + id div 1000 / 1e5) AS longitude",
    )
    messages_df.write.parquet(f"{tmp_path}/sensor_messages.parquet")
    convoys_df = (
        convoy_groups(spark, str(tmp_path)).groupBy("convoy_id", "convoy_size").count()
    )
    assert to_sorted_rows(convoys_df) == [("0", 40_000, 40_000)]


def test_dense_geofence_cluster_forms_one_zone_without_all_pairs_comparison(
    spark, tmp_path
):
    geofences_df = spark.range(100_000).selectExpr(
        "id AS geofence_id",
        "34 + id % 317 / 1e5 AS latitude",
        "id div 317 / 1e5 AS longitude",
        "0.1 + id / 1e6 AS radius",
    )
    geofences_df.write.parquet(f"{tmp_path}/geofences.parquet")
    zones_df = (
        geofence_zones(spark, str(tmp_path)).groupBy("zone_id", "zone_size").count()
    )
    assert to_sorted_rows(zones_df) == [(0, 100_000, 100_000)]


def test_vehicle_clusters_in_same_cell_stay_separate_without_all_pairs_comparison(
    spark, tmp_path
):
    messages_df = spark.range(5 * 40_000).selectExpr(
        "id AS message_id",
        "string(id div 5) AS vehicleid",
        "1709078400000 + id % 5 * 5000 AS ts_ms",
        "timestamp_millis(ts_ms) AS arrived_at",
        "string(34 + (id div 5) % 100 / 2e5 + id div 100000 * 0.0027) AS latitude",
        "string(-96 + id % 100000 div 500 / 4e5) AS longitude",
    )
    messages_df.write.parquet(f"{tmp_path}/sensor_messages.parquet")
    edges_df = convoy_links(
        stands(read_table(spark, str(tmp_path), "sensor_messages"), 5), 0.2, 5
    )
    assert edges_df.count() < 2 * 40_000
    convoys_df = connected_components(edges_df).groupBy("component", "size").count()
    assert to_sorted_rows(convoys_df) == [
        ("0", 20_000, 20_000),
        ("20000", 20_000, 20_000),
    ]


@pytest.mark.parametrize(
    ("widest", "zones"),
    [(0.55, [(0, 50_000), (50_000, 50_000)]), (0.58, [(0, 100_000)])],
)
def test_geofence_clusters_merge_only_on_overlap_without_all_pairs_comparison(
    spark, tmp_path, widest, zones
):
    # The clusters are 1.112 km apart, and only one circle at the edge of the second can bridge the gap.
    geofences_df = spark.range(100_000).selectExpr(
        "id AS geofence_id",
        "34 + id % 250 / 25e4 + id div 50000 * 0.011 AS latitude",
        "id % 50000 div 250 / 2e5 AS longitude",
        f"double(if(id = 75000, {widest}, 0.55)) AS radius",
    )
    geofences_df.write.parquet(f"{tmp_path}/geofences.parquet")
    assert (
        to_sorted_rows(geofence_zones(spark, str(tmp_path)).groupBy("zone_id").count())
        == zones
    )


def test_lookup_is_broadcast_only_within_row_limit(spark, skewed):
    lookup_df = spark.range(10).toDF("key")
    with overridden(spark, FORCE_SHUFFLE_CONF):
        assert "SortMergeJoin" not in get_query_plan(
            lookup_join(skewed, lookup_df, ["key"], MAX_BROADCAST_ROWS, "id")
        )
        assert "SortMergeJoin" in get_query_plan(
            lookup_join(skewed, lookup_df, ["key"], MAX_BROADCAST_ROWS + 1, "id")
        )
        assert "SortMergeJoin" not in get_query_plan(
            skewed.join(broadcast_if_small(lookup_df, MAX_BROADCAST_ROWS), "key")
        )
        assert "SortMergeJoin" in get_query_plan(
            skewed.join(broadcast_if_small(lookup_df, MAX_BROADCAST_ROWS + 1), "key")
        )


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_large_lookup_exploded_from_few_rows_uses_sort_merge_join(spark, skewed, how):
    lookup_df = spark.range(1000).selectExpr(
        "explode(sequence(1000 * id, 1000 * id + 999)) AS key"
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], lookup_df.count(), "id", how)
    assert "SortMergeJoin" in get_query_plan(joined_df)
    assert (
        joined_df.count()
        == {"inner": 2 * ROW_COUNT // 3, "left": ROW_COUNT, "anti": ROW_COUNT // 3}[how]
    )


def test_max_radius_search_does_not_broadcast_large_geofence_index(spark, tmp_path):
    # The file is small, but at a 30 km search radius each geofence is indexed in about 70 grid cells.
    geofences = [
        {
            "geofence_id": i,
            "latitude": 34.0 + i % 100 / 5,
            "longitude": i // 100,
            "radius": 12.0,
        }
        for i in range(10_000)
    ]
    messages = [make_message(1, 0, latitude="34.18", longitude="0")]
    nearest_df = nearest_geofences(
        spark, write_tables(tmp_path, sensor_messages=messages, geofences=geofences)
    )
    assert re.findall(
        r"\) (\w+Join).*\nLeft keys.*cell#.*salt#", get_query_plan(nearest_df)
    ) == ["SortMergeJoin"]
    assert to_sorted_rows(nearest_df, "rank", "geofence_id", "inside") == [
        (1, 1, True),
        (2, 0, False),
        (3, 2, False),
    ]


@pytest.mark.parametrize(("radius", "levels"), [(5.0, "0"), (100.0, "0,2")])
def test_leg_is_shuffled_for_second_grid_level_only_if_it_saves_many_cells(
    spark, tmp_path, as_if_large, radius, levels
):
    small_circles = [(i % 50 / 100, i // 50, 0.1) for i in range(500)]
    # The leg runs north along longitude 0, through one small geofence and a metre into the large one.
    large_circle = (0.01, (radius - 0.001) / KM_PER_DEGREE, radius)
    geofences = [
        {"geofence_id": i, "latitude": lat, "longitude": lng, "radius": radius_km}
        for i, (lat, lng, radius_km) in enumerate(
            [*small_circles, large_circle, (0.01, 0, None), (None, 0, 1.0)]
        )
    ]
    messages = [
        make_message(
            first_id + step, 60 * step, vehicle_id, latitude=lat, longitude="0"
        )
        for first_id, vehicle_id in [(0, "v1"), (10, None)]
        for step, lat in enumerate(["0.002", None, "0.018"])
    ]
    data_dir = write_tables(tmp_path, sensor_messages=messages * 2, geofences=geofences)
    crossings_df = geofence_missed_crossings(spark, data_dir)
    assert set(
        re.findall(r"explode\(\[([\d,]+)\]\).*\[level#", get_query_plan(crossings_df))
    ) == {levels}
    assert to_sorted_rows(
        crossings_df, "geofence_id", "message_id", "next_message_id"
    ) == [(1, 0, 2), (500, 0, 2)]
    assert_same_table(
        crossings_df,
        run_sql(data_dir, load_reference_sql()["geofence_missed_crossings"]),
    )


def test_long_ids_count_towards_broadcast_limit_by_byte_size(spark):
    ids_df = spark.range(1000).selectExpr("id", "if(id = 0, NULL, uuid()) AS vehicleid")
    assert (weighted_count(ids_df), weighted_count(ids_df.limit(0))) == (1000, 0)
    assert (
        weighted_count(ids_df.withColumn("vehicleid", repeat("vehicleid", 2000)))
        > MAX_BROADCAST_ROWS
    )


def test_only_small_shuffle_results_are_compacted_into_fewer_partitions(spark, skewed):
    with overridden(
        spark, {**FORCE_SHUFFLE_CONF, "spark.sql.shuffle.partitions": "64"}
    ):
        counts_df = skewed.groupBy("key").count()
        compacted_df = compact_if_small(counts_df, ROW_COUNT).withColumn(
            "file", spark_partition_id()
        )
        assert compacted_df.select(count_distinct("file"), F.sum("count")).first() == (
            8,
            ROW_COUNT,
        )
        assert compact_if_small(counts_df, 1000 * ROW_COUNT) is counts_df


@pytest.mark.parametrize(
    "name",
    [
        "poi_traffic_many",
        "geofence_hits",
        "geofence_traffic_daily",
        "vehicle_encounters",
    ],
)
def test_spatial_joins_are_equi_joins_without_python_udfs(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr("waytally.plans.geofences.cut_lineage", lambda df: df)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython",
        get_query_plan(jobs()[name](spark, awkward_dir)),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = get_query_plan(jobs()["poi_traffic_route_type"](spark, awkward_dir))
    assert (
        "EqualTo(routeid,Route-1)" in plan and "StringContains(vehicletype,Bus)" in plan
    )
    assert "fuellevel" not in plan


def test_admission_and_ranking_reduce_rows_before_shuffle(spark, awkward_dir):
    plan = get_query_plan(jobs()["busiest_routes_hourly"](spark, awkward_dir))
    assert plan.index("partial_min") < plan.index("hashpartitioning(vehicleid")
    assert re.search(r"row_number\(\), 6, Partial", plan)
    assert plan.count("ReadSchema") == 1
