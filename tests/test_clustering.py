import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from pointstream.jobs import kcenter_model
from pointstream.operators import (
    covering,
    kcenter,
    kcenter_outliers,
    kmeans,
    layouts,
    nearest,
    point_sets,
    robust,
    traversal,
)
from pointstream.plans import joins
from pointstream.queries import clustering as queries
from pointstream.sources.tables import read_centers, read_points
from tests import brute_force
from tests.support import make_points_df, rows, make_table_df

POINTS = brute_force.make_edge_case_points()
NEARBY_POINTS = [point for point in POINTS if abs(point[1]) < 100]
LATTICE_POINTS = [(97 * i % 400, float(i // 20), float(i % 20)) for i in range(400)]
THREE_LOCATION_POINTS = [(i, float(i % 3), -0.0 if i % 2 else 0.0) for i in range(12)]


def make_centers_df(spark, centers):
    return make_points_df(spark, centers).withColumnRenamed("point_id", "center_id")


@pytest.mark.parametrize(
    "points", [POINTS, LATTICE_POINTS, THREE_LOCATION_POINTS, POINTS[:1], []]
)
def test_traversal_matches_brute_force_with_few_candidates(spark, monkeypatch, points):
    monkeypatch.setattr(traversal, "CONTENDERS_PER_STEP", 2)
    centers_df = kcenter.farthest_first_centers(make_points_df(spark, points), 12)
    assert rows(centers_df) == brute_force.farthest_first(points, 12)


@pytest.mark.parametrize("n_groups", [1, 4, 9])
def test_two_round_kcenter_matches_brute_force_for_any_partitioning(spark, n_groups):
    shuffled_df = make_points_df(spark, POINTS).repartition(n_groups + 2)
    assert rows(
        kcenter.kcenter_centers(shuffled_df, 8, n_groups)
    ) == brute_force.two_round_centers(POINTS, 8, n_groups)


def test_distributed_traversal_of_oversized_groups_matches_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(traversal, "SIZABLE_GROUP_ROWS", 10)
    centers_df = kcenter.kcenter_centers(make_points_df(spark, POINTS), 8, 6)
    assert rows(centers_df) == brute_force.two_round_centers(POINTS, 8, 6)


def test_coreset_handles_hundreds_of_oversized_groups(spark, monkeypatch):
    monkeypatch.setattr(traversal, "SIZABLE_GROUP_ROWS", 8)
    monkeypatch.setattr(traversal, "MAX_GROUP_ROWS", 8)
    monkeypatch.setattr(traversal, "CONTENDERS_PER_STEP", 2)
    coords = np.random.default_rng(0).integers(0, 9, (3_000, 2)).astype(float).tolist()
    points = [(point_id, x, y) for point_id, (x, y) in enumerate(coords)]
    assert rows(kcenter.kcenter_coreset(make_points_df(spark, points), 4, 200)) == [
        (group, *center[:4])
        for group in range(200)
        for center in brute_force.farthest_first(points[group::200], 4)
    ]


def test_radii_are_within_approximation_bounds(spark):
    points = NEARBY_POINTS[:18]
    optimal_radius = min(
        brute_force.radius(points, centers) for centers in combinations(points, 3)
    )
    points_df = make_points_df(spark, points)
    one_round_centers = rows(
        kcenter.farthest_first_centers(points_df, 3, seed=5), "x", "y"
    )
    two_round_centers = rows(kcenter.kcenter_centers(points_df, 3, 4, seed=5), "x", "y")
    assert brute_force.radius(points, one_round_centers) <= 2 * optimal_radius
    assert brute_force.radius(points, two_round_centers) <= 4 * optimal_radius


def test_each_restart_is_determined_by_its_first_center(spark):
    points_df = make_points_df(spark, NEARBY_POINTS)
    actual = rows(kcenter.kcenter_random_restarts(points_df, 6, 5, seed=1))
    points_by_id = {point[0]: point for point in NEARBY_POINTS}
    first_centers = [points_by_id[row[2]] for row in actual if row[1] == 1]
    runs = [
        brute_force.farthest_first(NEARBY_POINTS, 6, first=center)
        for center in first_centers
    ]
    best_index = min(range(5), key=lambda index: runs[index][-1][-1])
    assert len(set(first_centers)) > 1
    assert actual == [
        (index + 1, rank, point_id, run[-1][-1], index == best_index)
        for index, run in enumerate(runs)
        for rank, point_id, *_ in run
    ]
    assert (
        rows(kcenter.kcenter_random_restarts(points_df.repartition(3), 6, 5, seed=1))
        == actual
    )


def test_kcenter_per_set_uses_k_of_each_set(spark, monkeypatch):
    monkeypatch.setattr(traversal, "SIZABLE_GROUP_ROWS", 100)
    records = [
        (point_id, (1, 2, 2, 2, 3, None)[i % 6], x, y)
        for i, (point_id, x, y) in enumerate(POINTS)
    ]
    k_by_set = {1: 3, 2: 7, 3: 0, 4: 5}
    sets_df = make_table_df(
        spark, "point_sets", [(s, None, None, None, k) for s, k in k_by_set.items()]
    )
    assert rows(
        point_sets.kcenter_per_set(
            make_table_df(spark, "plane_points", records), sets_df
        )
    ) == [
        (set_id, *center)
        for set_id, k in k_by_set.items()
        for center in brute_force.farthest_first(
            [(r[0], *r[2:]) for r in records if r[1] == set_id], k
        )
    ]


@pytest.mark.parametrize("existing", [[], LATTICE_POINTS[:5]])
def test_extend_layout_matches_brute_force(spark, existing):
    new_centers_df = layouts.extend_center_layout(
        make_points_df(spark, POINTS), make_centers_df(spark, existing), 6
    )
    assert rows(new_centers_df) == brute_force.farthest_first(POINTS, 6, existing)


def test_layout_covering_all_locations_is_not_extended(spark):
    points_df = make_points_df(spark, THREE_LOCATION_POINTS)
    assert (
        rows(
            layouts.extend_center_layout(
                points_df, make_centers_df(spark, THREE_LOCATION_POINTS[:3]), 4
            )
        )
        == []
    )


def test_nearest_center_pruning_preserves_tie_breaking(spark):
    points = [(i, (i % 60) / 2 - 5, (i // 60) / 2 - 5) for i in range(3600)]
    centers = [*LATTICE_POINTS, (-7, 3.0, 3.0), (900, 3.0, 4.0)]
    assigned_df = nearest.nearest_center(
        make_points_df(spark, points).coalesce(1), make_centers_df(spark, centers)
    )
    assert rows(
        assigned_df, "point_id", "center_id", "dist_sq"
    ) == brute_force.nearest_centers(points, centers)


def test_nearest_center_falls_back_to_join_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(nearest, "MAX_SHIPPED_CENTERS", 3)
    points = [(i, 1.5 * x, y - 3) for i, x, y in LATTICE_POINTS]
    corners = [
        (5, 0.0, 0.0),
        (4, 0.0, 0.0),
        (3, 30.0, 0.0),
        (2, 0.0, 10.0),
        (1, 400.0, 10.0),
    ]
    centers_by_layout = {"four": corners, "one": [(9, 1.0, 1.0)]}
    sites = [
        (center_id, name, x, y)
        for name, centers in centers_by_layout.items()
        for center_id, x, y in centers
    ]
    assigned_df = nearest.nearest_center(
        make_points_df(spark, points),
        make_table_df(spark, "center_sites", sites),
        by=["layout"],
    )
    assert rows(assigned_df, "layout", "point_id", "center_id", "dist_sq") == [
        (name, *row)
        for name, centers in centers_by_layout.items()
        for row in brute_force.nearest_centers(points, centers)
    ]


def test_center_join_salts_skewed_location_across_partitions(
    spark, monkeypatch, as_if_huge, uncoalesced
):
    joined_dfs = []

    def spy_salted_join(*args):
        joined_dfs.append(joins.salted_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(nearest, "MAX_SHIPPED_CENTERS", 1)
    monkeypatch.setattr(nearest, "salted_join", spy_salted_join)
    points_df = spark.range(4_000).selectExpr("id AS point_id", "0D AS x", "0D AS y")
    centers_df = make_centers_df(spark, [(1, 0.0, 0.0), (2, 9.0, 9.0)])
    clusters_df = kcenter.profile_clusters(points_df, centers_df, "center_id")
    assert rows(clusters_df, "center_id", "n_points") == [(1, 4_000), (2, 0)]
    partition_sizes = dict(
        joined_dfs[0].groupBy(spark_partition_id()).count().collect()
    )
    assert max(partition_sizes.values()) < 4_000 / 3


def test_points_are_unassigned_without_centers(spark):
    points_df = make_points_df(spark, THREE_LOCATION_POINTS[:2])
    empty_centers_df = make_centers_df(spark, [])
    assert (
        rows(
            nearest.nearest_center(points_df, empty_centers_df), "center_id", "dist_sq"
        )
        == [(None, None)] * 2
    )
    assert rows(layouts.outliers_by_center(points_df, empty_centers_df, 1.0, 5)) == []


def test_clustering_radius_handles_ties_and_invalid_sites(spark):
    sites = [
        (1, "a", 1.0, 0.0),
        (2, "a", 1.0, 0.0),
        (3, "a", None, 0.0),
        (4, "A", math.nan, 0.0),
    ]
    radii_df = layouts.clustering_radius(
        make_points_df(spark, THREE_LOCATION_POINTS[1:]),
        make_table_df(spark, "center_sites", sites),
    )
    assert rows(radii_df) == [("A", 0, None, None), ("a", 2, 1.0, 2)]


def test_distance_quantiles_are_within_rank_error_bound(spark, any_tables):
    points = rows(read_points(spark, any_tables))
    actual = rows(
        queries.center_distance_quantiles(spark, any_tables).filter(
            "layout = 'regional'"
        )
    )
    squared_distances = brute_force.squared_distances(
        points, rows(read_centers(spark, any_tables, "regional"))
    )
    sorted_distances = np.sqrt(np.sort(squared_distances.min(axis=1)))
    assert [row[1:3] for row in actual] == [
        (q, len(points)) for q in (0.5, 0.9, 0.99, 0.999)
    ]
    for _, q, n, distance in actual:
        assert (
            np.abs(np.flatnonzero(sorted_distances == distance) + 1 - q * n).min()
            <= 0.0005 * n + 1
        )


def test_zero_radius_gives_null_grid_counts_but_exact_outliers(spark, any_density):
    points_df = make_points_df(spark, THREE_LOCATION_POINTS[:7])
    assert rows(kcenter_outliers.kcenter_outliers(points_df, 2, 5)) == [
        (7, 0.0, None, None)
    ]
    assert rows(kcenter_outliers.kcenter_sweep(points_df, [4], [1], 2)) == [
        (4, 1, 2, 0.0, None, None)
    ]
    outliers_df = kcenter_outliers.kcenter_exact_outliers(points_df, 2, 5)
    assert rows(outliers_df, "point_id", "n_neighbors", "radius") == [
        (point_id, 2, 0.0) for point_id in (1, 2, 4, 5)
    ]


def test_target_radius_centers_satisfy_coverage_and_separation(spark, either_size):
    actual = rows(
        covering.centers_for_target_radius(make_points_df(spark, POINTS), 2.0)
    )
    centers = [row[:3] for row in actual]
    assignments = brute_force.nearest_centers(POINTS, centers)
    assert set(centers) <= set(POINTS)
    assert (
        brute_force.radius(POINTS, centers)
        <= 2.0
        < brute_force.min_center_distance(centers)
    )
    assert {row[0]: row[3] for row in actual} == Counter(
        center for _, center, _ in assignments
    )
    for center_id, *_, radius in actual:
        assert radius == math.sqrt(
            max(d for _, center, d in assignments if center == center_id)
        )


def test_kmeans_matches_lloyd_and_keeps_center_of_empty_cluster(spark):
    initial_centers = [
        *(row[:4] for row in brute_force.farthest_first(NEARBY_POINTS, 4)),
        (5, 77, 9e5, 9e5),
    ]
    xy = np.array([p[1:] for p in NEARBY_POINTS])
    centers = np.array([center[2:] for center in initial_centers])
    for _ in range(10):
        labels = brute_force.squared_distances(xy, centers).argmin(axis=1)
        centers[:4] = [xy[labels == index].mean(axis=0) for index in range(4)]
    initial_df = spark.createDataFrame(
        initial_centers, "center_rank bigint, point_id bigint, x double, y double"
    )
    fitted = rows(
        kmeans.kmeans_from_centers(make_points_df(spark, NEARBY_POINTS), initial_df)
    )
    np.testing.assert_allclose([row[2:4] for row in fitted], centers)
    expected_sse = brute_force.squared_distances(xy, centers).min(axis=1).sum()
    assert sum(row[5] for row in fitted) == pytest.approx(expected_sse)
    assert fitted[-1] == (5, 77, 9e5, 9e5, 0, 0.0, 0.0)


def test_robust_kcenter_ignores_exactly_the_injected_outliers(spark):
    rng = np.random.default_rng(3)
    clusters = np.concatenate(
        [rng.uniform(-1, 1, (n, 2)) + 50 * i for i, n in enumerate((300, 40, 9))]
    )
    outliers = [(-i, 1e3 * i, -7e2 * i) for i in range(1, 6)]
    points = outliers + [(i, x, y) for i, (x, y) in enumerate(clusters)]
    actual = rows(robust.robust_kcenter(make_points_df(spark, points), 3, 5))
    centers = [row for row in actual if row[0] == "center"]
    assert sorted(row[2:5] for row in actual if row[0] == "ignored") == sorted(outliers)
    assert sorted(row[5] for row in centers) == [9, 40, 300]
    radius = brute_force.radius(points, [row[3:5] for row in centers], ignored=5)
    assert max(row[6] for row in centers) == radius < 2


def test_robust_kcenter_finds_clusters_among_thousands_of_outliers(spark):
    rng = np.random.default_rng(4)
    clusters = np.concatenate(
        [rng.uniform(-1, 1, (1_500, 2)) + 500 * i for i in range(3)]
    )
    coords = np.concatenate([clusters, rng.uniform(2e3, 1e5, (2_100, 2))])
    points_df = make_points_df(
        spark, [(point_id, x, y) for point_id, (x, y) in enumerate(coords)]
    )
    result_df = robust.robust_kcenter(points_df, 3, 2_100)
    assert rows(result_df.filter("role = 'ignored'"), "point_id") == [
        (i,) for i in range(4_500, 6_600)
    ]
    for n_points, radius in rows(
        result_df.filter("role = 'center'"), "n_points", "distance"
    ):
        assert n_points == 1_500 and radius < 1.7
    coreset_df, _ = robust.build_weighted_coreset(points_df, 2_103)
    assert (
        2_103
        <= coreset_df.count()
        < len(coords)
        == coreset_df.agg(F.sum("weight")).first()[0]
    )


@pytest.mark.parametrize(
    "points", [[], THREE_LOCATION_POINTS[:1], THREE_LOCATION_POINTS]
)
def test_robust_kcenter_returns_all_distinct_locations_when_fewer_than_k(spark, points):
    result_df = robust.robust_kcenter(make_points_df(spark, points), 4, 1)
    assert rows(result_df, "role", "x", "distance") == sorted(
        {("center", p[1], 0) for p in points}
    )


def test_robust_query_has_smaller_radius_than_farthest_first(spark, tables):
    points = rows(read_points(spark, tables))
    result_df = queries.robust_kcenter(spark, tables)
    centers = rows(
        result_df.filter("role = 'center'"), "n_points", "distance", "x", "y"
    )
    radius = brute_force.radius(points, centers, ignored=100)
    assert (len(centers), sum(center[0] for center in centers)) == (
        16,
        len(points) - 100,
    )
    assert max(center[1] for center in centers) == radius
    baseline_centers = [row[1:4] for row in brute_force.farthest_first(points, 16)]
    assert radius < brute_force.radius(points, baseline_centers, ignored=100)


def test_restart_query_flags_trial_with_smallest_radius(spark, tables):
    points = rows(read_points(spark, tables))
    actual = rows(queries.kcenter_random_restarts(spark, tables))
    points_by_id = {point[0]: point for point in points}
    radii = {row[0]: row[3] for row in actual}
    for trial in range(1, 9):
        center_ids = [row[2] for row in actual if row[0] == trial]
        run = brute_force.farthest_first(points, 16, first=points_by_id[center_ids[0]])
        assert (center_ids, radii[trial]) == ([row[1] for row in run], run[-1][-1])
    assert {row[0] for row in actual if row[4]} == {min(radii, key=radii.get)}
    assert max(radii.values()) <= 2 * min(radii.values())


def test_target_radius_query_satisfies_coverage_and_separation(spark, data_dir):
    tables_dir = str(data_dir / "sf0.001")
    points = rows(read_points(spark, tables_dir))
    actual = rows(queries.centers_for_target_radius(spark, tables_dir))
    centers = [row[:3] for row in actual]
    assert (
        brute_force.radius(points, centers)
        <= 250
        < brute_force.min_center_distance(centers)
    )
    cluster_sizes = Counter(
        center for _, center, _ in brute_force.nearest_centers(points, centers)
    )
    assert {row[0]: row[3] for row in actual} == cluster_sizes


def test_kmeans_query_sse_is_within_tolerance_of_ten_lloyd_iterations(spark, tables):
    points = rows(read_points(spark, tables))
    xy = np.array([point[1:] for point in points])
    centers = np.array([row[2:4] for row in brute_force.farthest_first(points, 16)])
    for _ in range(10):
        labels = brute_force.squared_distances(xy, centers).argmin(axis=1)
        for index in set(labels):
            centers[index] = xy[labels == index].mean(axis=0)
    fitted = rows(queries.kmeans_from_centers(spark, tables), "sse", "x", "y")
    sse = brute_force.squared_distances(xy, fitted).min(axis=1).sum()
    assert sum(row[0] for row in fitted) == pytest.approx(sse)
    assert sse <= 1.02 * brute_force.squared_distances(xy, centers).min(axis=1).sum()


def test_robust_radius_is_near_optimal(spark):
    points = NEARBY_POINTS[:30]
    optimal_radius = min(
        brute_force.radius(points, centers, ignored=4)
        for centers in combinations(points, 3)
    )
    centers_df = robust.robust_kcenter(make_points_df(spark, points), 3, 4).filter(
        "role = 'center'"
    )
    assert (
        brute_force.radius(points, rows(centers_df, "x", "y"), ignored=4)
        <= 1.5 * optimal_radius
    )


def test_saved_model_scores_new_points_without_training_data(spark, tmp_path):
    new_points = [
        (1, None, 0.0, 1.0),
        (1, None, 0.0, 1.0),
        (2, None, 2.0, 0.5),
        (3, None, math.inf, 0.0),
    ]
    new_points = make_table_df(spark, "point_arrivals", new_points)
    with pytest.raises(FileNotFoundError):
        kcenter_model.score_new_points(new_points, str(tmp_path))
    kcenter_model.fit_model(
        make_points_df(spark, THREE_LOCATION_POINTS), str(tmp_path), 2, 1
    )
    scored_df = kcenter_model.score_new_points(new_points, str(tmp_path))
    assert rows(scored_df) == [(1, 1, 1.0, False), (2, 2, 0.25, True)]
