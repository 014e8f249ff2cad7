"""Test density clusters, local outlier factors (LOF) and silhouettes against brute force."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from pointstream.operators import (
    density_clusters,
    kcenter,
    local_factors,
    scores,
    silhouette,
)
from pointstream.plans.checkpoints import get_checkpoint_dir
from pointstream.queries import clustering, outliers
from pointstream.sources.tables import read_points
from tests import brute_force
from tests.support import make_points_df, rows

POINTS = brute_force.make_edge_case_points()


@pytest.fixture
def small_tables(data_dir):
    return str(data_dir / "sf0.001")


def clusters(points, d, m):
    points = sorted(points)
    ids = [point[0] for point in points]
    sq_distances = brute_force.squared_distances(points)
    core_mask = (sq_distances <= d * d).sum(axis=1) > m
    sq_dist_to_core = np.where(
        core_mask & (sq_distances <= d * d), sq_distances, np.inf
    )
    labels = np.arange(len(points))
    while (
        labels
        != (
            min_labels := np.where(sq_dist_to_core < np.inf, labels, len(labels)).min(
                axis=1
            )
        )
    )[core_mask].any():
        labels = min_labels
    cluster_ids = [
        ids[labels[row.argmin()]] if row.min() < np.inf else None
        for row in sq_dist_to_core
    ]
    sizes = Counter(cluster_id for cluster_id in cluster_ids if cluster_id is not None)
    return [
        (
            point_id,
            "core" if is_core else "noise" if cluster_id is None else "border",
            cluster_id,
            sizes.get(cluster_id),
        )
        for point_id, is_core, cluster_id in zip(ids, core_mask, cluster_ids)
    ]


def reference_outlier_factors(points, k):
    locations = list(dict.fromkeys(point[1:] for point in sorted(points)))
    sq_distances = brute_force.squared_distances(locations)
    np.fill_diagonal(sq_distances, np.inf)
    neighbors = sq_distances.argsort(axis=1, kind="stable")[:, :k]
    distances = np.sqrt(np.take_along_axis(sq_distances, neighbors, axis=1))
    mean_reach_dist = np.maximum(distances, distances[:, -1][neighbors]).mean(axis=1)
    lof_by_location = dict(
        zip(
            locations,
            (mean_reach_dist[:, None] / mean_reach_dist[neighbors]).mean(axis=1),
        )
    )
    return {point[0]: lof_by_location[point[1:]] for point in points}


def reference_silhouettes(points, centers):
    labels = brute_force.squared_distances(points, centers).argmin(axis=1)
    is_member = labels[:, None] == np.arange(len(centers))
    sizes = is_member.sum(axis=0)
    distance_sums = np.sqrt(brute_force.squared_distances(points)) @ is_member
    a = distance_sums[is_member] / np.maximum(sizes[labels] - 1, 1)
    b = np.where(is_member, np.inf, distance_sums / sizes).min(axis=1)
    means = (
        np.where(sizes[labels] > 1, (b - a) / np.maximum(a, b), 0) @ is_member / sizes
    )
    return [
        (i + 1, sizes[i], pytest.approx(mean, abs=0.01)) for i, mean in enumerate(means)
    ]


def test_clusters_match_brute_force_when_boxes_are_split(spark, monkeypatch):
    monkeypatch.setattr(density_clusters, "MAX_DIRECT_PAIRS", 40)
    # Three diagonal strips. Only the ends of the first two are within distance d of each other.
    strips = [
        (70 + t + shift, 70.6 - t + shift)
        for shift in (0, 0.72, 1.44)
        for t in np.arange(30) / 50
    ]
    strips.append((71.29, 70.73))
    points = (
        POINTS
        + [(5_000 + i, x, y) for i, (x, y) in enumerate(strips)]
        + [(6_000, 71.28, 70.72)]
    )
    result_df = density_clusters.density_clusters(make_points_df(spark, points), 1.0, 5)
    assert rows(result_df) == clusters(points, 1.0, 5)


def test_points_are_compared_only_where_components_are_close(spark, monkeypatch):
    compared_xs = set()
    original_paired = density_clusters._paired

    def paired_spy(pairs_df, members_df, *args):
        compared_xs.update(x for (x,) in rows(members_df, "x"))
        return original_paired(pairs_df, members_df, *args)

    monkeypatch.setattr(density_clusters, "_paired", paired_spy)
    # Two long lines of points, separated by a gap of exactly 1 between x=20 and x=21.
    points = [(i, i / 8, 0.0) for i in range(330) if not 160 < i < 168]
    actual = rows(
        density_clusters.density_clusters(make_points_df(spark, points), 1.0, 5)
    )
    assert actual == [(point_id, "core", 0, len(points)) for point_id, *_ in points]
    assert {20, 21} <= compared_xs and all(19 < x < 22 for x in compared_xs)


def test_duplicate_ids_keep_all_core_rows_and_one_row_per_outlier(spark):
    near_points = [
        (1, 0.0, 0.0),
        (2, -0.0, 0.0),
        (3, 0.5, 0.0),
        (0, 1.5, 0.0),
        (4, 9.0, 9.0),
    ] * 2
    far_points = [(point_id, 50.0, 50.0) for point_id in (1, 5, 6, 7, 8, 9)]
    result_df = density_clusters.density_clusters(
        make_points_df(spark, near_points + far_points), 1.0, 5
    )
    core_rows = [
        (point_id, "core", 1, 13) for point_id in (1, 1, 1, 2, 2, 3, 3, 5, 6, 7, 8, 9)
    ]
    assert rows(result_df) == sorted(
        [(0, "border", 1, 13), *core_rows, (4, "noise", None, None)]
    )


def test_skewed_box_is_distributed_across_partitions(spark, as_if_huge, uncoalesced):
    members_df = spark.range(1000).selectExpr(
        "greatest(id - 997, 0) AS box", "double(id) AS x"
    )
    pairs_df = spark.createDataFrame([(1, 0), (1, 2)], "box bigint, near_box bigint")
    paired_df = density_clusters._paired(pairs_df, members_df)
    actual = rows(paired_df.selectExpr("x", "near_x", "spark_partition_id()"))
    assert [row[:2] for row in actual] == [(998, x) for x in range(1000) if x != 998]
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 400


def test_lof_matches_brute_force_across_chunk_boundaries(
    spark, monkeypatch, small_batches
):
    monkeypatch.setattr(scores, "POINTS_PER_CHUNK", 100)
    result_df = local_factors.local_outlier_factors(make_points_df(spark, POINTS), 4)
    assert dict(rows(result_df)) == pytest.approx(
        reference_outlier_factors(POINTS, 4), rel=1e-12
    )


def test_lof_matches_brute_force_when_chunks_split_duplicates_and_ties(
    spark, monkeypatch, small_batches, either_size
):
    monkeypatch.setattr(scores, "POINTS_PER_CHUNK", 400)
    rng = np.random.default_rng(0)
    locations = rng.uniform(-16, 16, (1_200, 2)).tolist() + [[3.3, 5.1]] * 900
    locations += [
        [i / 2, j / 2] for i in range(-8, 12) for j in range(-8, 12)
    ] + locations[:100]
    points = [
        (point_id, x, y)
        for point_id, (x, y) in zip(rng.permutation(len(locations)).tolist(), locations)
    ]
    actual = rows(local_factors.local_outlier_factors(make_points_df(spark, points), 5))
    assert len(actual) == len(points)
    assert dict(actual) == pytest.approx(
        reference_outlier_factors(sorted(points), 5), rel=1e-12
    )


def test_lof_checkpoints_are_smaller_than_neighbor_graph(spark):
    def list_checkpoint_files():
        return {
            path
            for path in Path(get_checkpoint_dir(spark)).rglob("*")
            if path.is_file()
        }

    n = 50_000
    k = 10
    files_before = list_checkpoint_files()
    points_df = spark.range(n).selectExpr(
        "id AS point_id", "rand(1) AS x", "rand(2) AS y"
    )
    result_df = local_factors.local_outlier_factors(points_df, k)
    assert (
        sum(path.stat().st_size for path in list_checkpoint_files() - files_before)
        < 16 * k * n
    )
    assert result_df.filter("factor > 0").count() == n


@pytest.mark.parametrize("points", [[], [(1, 0.0, 0.0), (2, -0.0, 0.0)]])
def test_handles_too_few_distinct_locations(spark, points):
    points_df = make_points_df(spark, points)
    assert rows(local_factors.local_outlier_factors(points_df, 1)) == [
        (p[0], None) for p in points
    ]
    noise_rows = [(point[0], "noise", None, None) for point in points]
    assert rows(density_clusters.density_clusters(points_df, 1.0, 5)) == noise_rows
    silhouettes_df = silhouette.cluster_silhouettes(
        points_df, kcenter.kcenter_centers(points_df, 3)
    )
    assert rows(silhouettes_df) == [(1, 2, None)][: len(points)]


def test_density_clusters_query_matches_brute_force(spark, small_tables):
    points = rows(read_points(spark, small_tables))
    assert rows(clustering.density_clusters(spark, small_tables)) == clusters(
        points, 1.0, 5
    )


def test_lof_query_matches_brute_force(spark, small_tables):
    expected = reference_outlier_factors(rows(read_points(spark, small_tables)), 10)
    result_df = outliers.local_outlier_factors(spark, small_tables)
    assert dict(rows(result_df)) == pytest.approx(expected, rel=1e-12)


def test_silhouette_query_matches_brute_force(spark, small_tables):
    points_df = read_points(spark, small_tables)
    expected = reference_silhouettes(
        rows(points_df), rows(kcenter.kcenter_centers(points_df, clustering.K))
    )
    assert rows(clustering.kcenter_silhouette(spark, small_tables)) == expected
