"""Test the distributed operators against simple reference implementations."""

import tracemalloc
from math import asin, cos, nan, radians, sin, sqrt
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_list, spark_partition_id

from entrymart.functions.geo import EARTH_RADIUS_KM
from entrymart.operators.components import connected_components
from entrymart.operators.copies import deduplicate_by_fingerprint, with_fingerprint
from entrymart.operators.edge_batches import find_pieces
from entrymart.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    filter_by_keys,
    fits_broadcast,
    join_lookup,
)
from entrymart.operators.latest import get_latest_per_key, get_latest_with_ties
from entrymart.operators.nearest import find_nearest_other_site
from entrymart.operators.raking import rake
from entrymart.storage.scratch import create_workspace
from entrymart.streaming.run import StreamRun, read_parquet_stream
from tests.compare import assert_rows
from tests.samples import LARGE_SCALE_OPTIONS, FIXED_PARTITION_OPTIONS, table


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, configure, how):
    configure(LARGE_SCALE_OPTIONS)
    df = spark.range(0, 90, 1, 6).selectExpr(
        "IF(id % 3 = 0, 1, nullif(id % 10, 9)) AS key", "id % 2 AS payload"
    )
    lookup_df = table(
        spark,
        "key bigint, name string",
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (50, "e")],
    )
    assert_rows(
        join_lookup(df, lookup_df, ["key"], how, small=False),
        df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("key", ["id div 10000", "nullif(id div 10000, 0)"])
def test_salted_join_distributes_skewed_and_null_keys_across_partitions(
    spark, configure, key
):
    configure(FIXED_PARTITION_OPTIONS)
    df = spark.range(0, 3200, 1, 32).selectExpr(f"{key} AS key")
    lookup_df = spark.range(5).toDF("key")
    partition_counts_df = (
        join_lookup(df, lookup_df, ["key"], "left", small=False)
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) <= 3200 / 4


def test_salted_join_distributes_streaming_rows_across_partitions(
    spark, configure, tmp_path
):
    configure({**FIXED_PARTITION_OPTIONS, "spark.sql.files.minPartitionNum": "32"})
    df = spark.range(0, 3200, 1, 32).selectExpr("id div 10000 AS key")
    output_path = str(tmp_path / "joined")
    df.write.parquet(str(tmp_path / "landing"))
    stream_df = read_parquet_stream(spark, str(tmp_path / "landing"), df.schema)
    partition_ids_df = join_lookup(
        stream_df, spark.range(5).toDF("key"), ["key"], small=False
    ).select(spark_partition_id())
    writer = (
        partition_ids_df.toDF("task")
        .writeStream.format("parquet")
        .option("path", output_path)
    )
    StreamRun(spark, str(tmp_path / "checkpoint")).start(writer).awaitTermination()
    partition_counts = [
        row["count"]
        for row in spark.read.parquet(output_path).groupBy("task").count().collect()
    ]
    assert sum(partition_counts) == 3200 and max(partition_counts) <= 3200 / 4


def test_broadcast_check_accounts_for_string_size(spark, configure):
    configure({BROADCAST_LIMIT_SETTING: "1000"})
    assert fits_broadcast(table(spark, "text string", [("short",), (None,)]))
    assert not fits_broadcast(table(spark, "text string", [("x" * 1000,)]))


@pytest.mark.parametrize("small", [True, False])
def test_filter_by_keys_is_null_safe(spark, small):
    df = table(spark, "a string, b int", [("x", 1), ("x", None), (None, None)])
    keys_df = table(spark, "a string, b int", [("x", None), ("x", None), (None, None)])
    assert_rows(
        filter_by_keys(df, keys_df, present=True, small=small),
        [("x", None), (None, None)],
    )
    assert_rows(filter_by_keys(df, keys_df, present=False, small=small), [("x", 1)])


def test_fingerprint_deduplication_matches_distinct(spark):
    string_pairs = [
        ("a", None),
        (None, "a"),
        ("", "a"),
        ("a", ""),
        (None, None),
        ("", None),
    ]
    numbers = [0.0, -0.0, nan, -nan, None]
    df = table(
        spark,
        "a string, b string, n double",
        [(*pair, number) for pair in string_pairs for number in numbers],
    )
    assert_rows(
        deduplicate_by_fingerprint(with_fingerprint(df), *df.columns), df.distinct()
    )
    assert_rows(
        deduplicate_by_fingerprint(with_fingerprint(df), "a"), df.distinct().select("a")
    )


def test_latest_rows_keep_ties_and_treat_null_as_earliest(spark):
    tied_rows = [(1, 5, "a"), (1, 5, "b")]
    null_day_rows = [(3, None, "f"), (3, None, "g")]
    older_rows = [(1, 4, "c"), (2, None, "d")]
    df = table(
        spark,
        "key int, day int, value string",
        [*tied_rows, *null_day_rows, *older_rows, (2, -1, None)],
    )
    assert_rows(
        get_latest_with_ties(df, "key", "day"),
        [*tied_rows, *null_day_rows, (2, -1, None)],
    )
    assert_rows(
        get_latest_per_key(df, ["key"], ["day"]),
        [(1, 5, "b"), (2, -1, None), (3, None, "g")],
    )


def _reference_components(edges):
    components = {}
    for edge in edges:
        merged = frozenset().union(*(components.get(node, {node}) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


@pytest.mark.parametrize("edges_at_once", [64, 1_000_000])
def test_connected_components(spark, edges_at_once):
    rng = Random(3)
    chain_edges = [(node, node + 1) for node in range(400)]
    hub_edges = [(node, 2**63 - 1) for node in range(1000, 1200)] + [
        (-(2**63), node) for node in range(1199, 1400)
    ]
    random_edges = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    edges = [*chain_edges, *hub_edges, *random_edges, *random_edges[:20], (9000, 9000)]
    rng.shuffle(edges)
    labels_df = connected_components(
        table(spark, "a bigint, b bigint", edges),
        create_workspace(spark, "graph"),
        edges_at_once,
    )
    components = [
        sorted(nodes)
        for _, nodes in labels_df.groupBy("label").agg(collect_list("node")).collect()
    ]
    assert sorted(components) == sorted(map(sorted, _reference_components(edges)))


@pytest.mark.parametrize("batch_length", [9_999, 1_200_000])
def test_find_pieces_uses_bounded_memory_on_large_edge_lists(batch_length):
    even_ids = 2 * np.arange(1_200_000)
    batches = pa.table(
        {"a": even_ids, "b": even_ids + 1, "a_rank": even_ids, "b_rank": even_ids + 1}
    ).to_batches(batch_length)
    node_count = 0
    tracemalloc.start()
    try:
        for output_batch in find_pieces(iter(batches)):
            assert np.array_equal(
                output_batch["node"],
                np.arange(node_count, node_count + len(output_batch)),
            )
            assert np.array_equal(
                output_batch["root"], output_batch["node"].to_numpy() & ~1
            )
            node_count += len(output_batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert node_count == 2 * len(even_ids) and peak_bytes < 50 << 20


def _brute_force_nearest(point, sites, radius_km):
    def compute_distance_km(site):
        lat_a, lon_a, lat_b, lon_b = map(radians, (*point[1:], *site[1:]))
        haversine = (
            sin((lat_b - lat_a) / 2) ** 2
            + cos(lat_a) * cos(lat_b) * sin((lon_b - lon_a) / 2) ** 2
        )
        return 2 * EARTH_RADIUS_KM * asin(sqrt(min(haversine, 1.0)))

    distance_km, nearest_id = min(
        (compute_distance_km(site), site[0]) for site in sites if site[0] != point[0]
    )
    return (
        (*point, nearest_id, distance_km)
        if distance_km <= radius_km
        else (*point, None, None)
    )


def test_nearest_site_handles_clusters_pole_and_antimeridian(spark):
    uniform = Random(5).uniform
    coordinates = [
        *((uniform(-90, 90), uniform(-180, 180)) for _ in range(60)),
        *((uniform(88, 90), uniform(-180, 180)) for _ in range(60)),
        *((uniform(-2, 2), (uniform(178, 182) + 180) % 360 - 180) for _ in range(60)),
        *((40 + uniform(0, 1) ** 4, 10 + uniform(0, 1) ** 4) for _ in range(400)),
        *[(40.5, 10.5)] * 60,
    ]
    points = [
        (f"id{index % 600}", *lat_lon) for index, lat_lon in enumerate(coordinates)
    ]
    sites = points[::2]
    schema = "id string, lat double, lon double"
    nearest_df = find_nearest_other_site(
        table(spark, schema, points), table(spark, schema, sites), 250.0
    )
    assert_rows(
        nearest_df, [_brute_force_nearest(point, sites, 250.0) for point in points]
    )


def test_raking_uniform_weights_yields_product_of_marginals(spark):
    cells = [
        (row, column, 1.0, float(row), float(column))
        for row in (30, 70)
        for column in (10, 90)
    ]
    seed_df = table(
        spark,
        "row int, col int, weight double, row_total double, col_total double",
        cells,
    )
    fitted_df = rake(
        seed_df, "weight", {"row": "row_total", "col": "col_total"}, sweeps=4
    ).select("row", "col", "weight")
    assert_rows(
        fitted_df, [(row, column, row * column / 100) for row, column, *_ in cells]
    )
