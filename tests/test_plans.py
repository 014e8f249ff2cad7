import re
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, desc, spark_partition_id

from pointstream.plans import checkpoints, components, curve, joins, pruning, ranking
from pointstream.plans.small_frames import create_small_df
from pointstream.plans.tiles import Tiling
from tests import brute_force
from tests.support import get_physical_plan, make_points_df, rows


def make_skewed_df(spark, n):
    """Return ``n`` rows in which about a third have key 0 and some have a null key."""
    return spark.range(n).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 50, 7)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_huge, how):
    left_df = make_skewed_df(spark, 3000)
    right_df = spark.range(60).selectExpr("id % 30 AS key", "id AS tag")
    assert rows(joins.salted_join(left_df, right_df, ["key"], how)) == rows(
        left_df.join(right_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = make_skewed_df(spark, 900_000).selectExpr(
        "*", "xxhash64(id) AS payload"
    )
    joined_df = joins.salted_join(skewed_df, spark.range(50).toDF("key"), ["key"])
    hot_key_df = joined_df.select(
        "key", "payload", spark_partition_id().alias("task")
    ).filter("key = 0")
    partition_sizes = [
        n
        for _, n, _ in rows(
            hot_key_df.groupBy("task").agg(count("*"), F.max("payload"))
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_salted_join_spreads_null_keys_across_partitions(spark, uncoalesced):
    skewed_df = spark.range(3000).selectExpr("id", "nullif(id % 3, 0) AS key")
    joined_df = joins.salted_join(
        skewed_df, spark.range(3).toDF("key"), ["key"], "left"
    )
    key_partitions = rows(joined_df.select("key", spark_partition_id().alias("task")))
    partition_sizes = np.bincount(
        [partition_id for key, partition_id in key_partitions if key is None]
    )
    assert partition_sizes.sum() == 1000 and partition_sizes.max() < 250


def test_lookup_join_broadcasts_only_within_row_limit(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    for size, expect_shuffle in ((10, False), (11, True)):
        joined_df = joins.lookup_join(
            make_skewed_df(spark, 100), spark.range(size).toDF("key"), ["key"]
        )
        assert (
            "SortMergeJoin" in get_physical_plan(joined_df, capsys)
        ) == expect_shuffle


@pytest.mark.parametrize("k", [2, 1200])
def test_top_rows_per_group(spark, k):
    df = spark.range(4000).selectExpr("id", "int(id < 10) AS key")
    expected = [(0, rank, 4000 - rank) for rank in range(1, k + 1)]
    expected += [(1, rank, 10 - rank) for rank in range(1, min(k, 10) + 1)]
    assert (
        rows(ranking.top_rows(df, [desc("id")], k, ["key"]), "key", "rank", "id")
        == expected
    )


def test_positions_are_consecutive_across_range_partitions(spark):
    df = spark.range(600_000).selectExpr(
        "(id * 7919) % 600000 AS value", "xxhash64(id) AS payload"
    )
    numbered_df, metrics = ranking.with_positions(df, ["value"], after=10)
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert (
        metrics["n_rows"] == numbered_df.filter("pos = value + 11").count() == 600_000
    )


@pytest.mark.parametrize("start", [-5000, 2**63 - 50_000])
def test_values_at_ranks_are_exact(spark, start):
    df = spark.range(9000).selectExpr(f"{start} + 5 * id AS seq")
    ranks = [1, 2, 4500, 4503, 9000]
    assert ranking.values_at_ranks(df, "seq", ranks, 9000) == {
        r: start + 5 * (r - 1) for r in ranks
    }


def test_connected_components_with_edges_scattered_across_zones(
    spark, monkeypatch, small_batches
):
    monkeypatch.setattr(components, "LINKS_PER_CHUNK", 1)
    edges = [(i, i + 1) for i in range(-200, 200)] + [
        (1000, i) for i in range(1000, 1100)
    ]
    edges += map(
        tuple, np.random.default_rng(0).integers(2000, 2300, (200, 2)).tolist()
    )
    edges_df = create_small_df(spark, edges, "a bigint, b bigint").selectExpr(
        "*", "xxhash64(a, b) AS zone"
    )
    components_df = (
        components.connected_components(edges_df)
        .groupBy("component")
        .agg(collect_list("node"))
    )
    expected = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(sorted(nodes) for _, nodes in components_df.collect()) == expected


def test_zone_filter_keeps_nearby_cells_and_is_pushed_down(spark, tmp_path, capsys):
    tiling = Tiling(("i", "j"), bits=4, margin=2)
    path = str(tmp_path / "cells")
    tiling.with_zone(
        spark.range(-100, 100).selectExpr("id AS i", "0L AS j")
    ).write.parquet(path)
    batch_df = create_small_df(spark, [(7, 0)], "i bigint, j bigint")
    nearby_df = spark.read.parquet(path).filter(tiling.zones_around(batch_df))
    assert rows(nearby_df, "i") == [(i,) for i in range(-8, 24)]
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(zone" in get_physical_plan(
        nearby_df, capsys
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 1000), st.sampled_from([1e-17, 1e-9, 1.0, 1e8]))
def test_clearance_is_lower_bound_on_distance_to_points_outside_z_order_range(
    spark, seed, scale
):
    coords = np.random.default_rng(seed).integers(-40, 40, (600, 2)) * scale / 8
    points_df = make_points_df(spark, [(i, *coord) for i, coord in enumerate(coords)])
    sorted_coords = np.array(
        curve.sort_by_z_order(points_df).select("x", "y").collect()
    )
    inside = sorted_coords[100:400]
    outside = np.delete(sorted_coords, range(100, 400), axis=0)
    clearance = curve.clearance(*inside.T)
    assert clearance.any()
    assert (
        clearance**2 <= brute_force.squared_distances(inside, outside).min(axis=1)
    ).all()


def test_size_estimates_do_not_compound_in_iterative_joins(spark, capsys):
    ids_df = spark.range(100)
    for _ in range(4):
        ids_df = checkpoints.materialize_table(ids_df.join(ids_df.distinct(), "id"))
    ids_df.explain("cost")
    assert set(re.findall(r"sizeInBytes=[\d.]+ (\w+)", capsys.readouterr().out)) in (
        {"B"},
        {"KiB"},
    )
    assert ids_df.count() == 100


def test_work_dir_is_under_session_checkpoint_dir(spark):
    assert checkpoints.new_work_dir(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoints.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_skipped_rows_get_ordinal_but_null_position(spark, uncoalesced):
    numbered_df, _ = ranking.with_positions(
        spark.range(300), ["id"], after=10, skip="id % 3 = 0"
    )
    assert rows(numbered_df, "id", "ordinal", "pos") == [
        (i, i + 1, 10 + i - i // 3 if i % 3 else None) for i in range(300)
    ]


def test_range_filter_covers_all_values_and_excludes_widest_gaps(spark, monkeypatch):
    monkeypatch.setattr(pruning, "MAX_RANGES", 3)
    values_df = create_small_df(
        spark, [(v,) for v in (-(2**63), 3, 5, 9, 2**63 - 1)], "id bigint"
    )
    filtered_df = values_df.union(spark.range(20)).filter(
        pruning.build_range_filter(values_df, "id")
    )
    assert {value for (value,) in rows(filtered_df)} == {
        -(2**63),
        *range(3, 10),
        2**63 - 1,
    }
    assert pruning.build_range_filter(values_df.limit(0), "id") == "false"
