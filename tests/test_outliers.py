import math
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from pointstream.functions.geometry import Ball
from pointstream.operators import (
    density,
    links,
    outliers,
    peeling,
    point_sets,
    regions,
    scores,
)
from pointstream.operators.tiled import TiledLocations
from pointstream.plans import joins
from pointstream.queries import outliers as queries
from pointstream.queries import outliers_sql
from pointstream.sources.tables import read_points
from tests import brute_force
from tests.support import (
    get_physical_plan,
    make_points_df,
    rows,
    run_sql,
    make_table_df,
)

POINTS = brute_force.make_edge_case_points()
HAND_CHECKED_POINTS = [
    (1, 0.0, 0.0),
    (2, 0.25, 0.25),
    (3, 0.25, 0.25),
    (4, 0.5, 0.0),
    (5, 1.5, 0.0),
    (6, -0.25, -0.25),
    (7, 5.0, 5.0),
    (8, 5.0, 6.0),
    (9, -9.0, 9.0),
    (10, 0.0, 1.0),
]


def test_top_outliers_match_hand_checked_ranking(spark):
    ranked_df = outliers.top_outliers(
        make_points_df(spark, HAND_CHECKED_POINTS), 1.0, 2, 3
    )
    assert rows(ranked_df, "rank", "point_id", "n_neighbors") == [
        (1, 9, 1),
        (2, 5, 2),
        (3, 7, 2),
    ]


@pytest.mark.parametrize(("d", "m"), [(1.0, 5), (0.1, 1), (3.0, 1500)])
def test_exact_outliers_match_brute_force(spark, any_density, d, m):
    outliers_df = outliers.exact_outliers(make_points_df(spark, POINTS), d, m)
    assert rows(outliers_df, "point_id", "n_neighbors") == sorted(
        brute_force.outliers(POINTS, d, m).items()
    )


def test_zero_neighbor_threshold_finds_no_outliers(spark):
    assert rows(
        outliers.exact_outlier_count(make_points_df(spark, POINTS), 1.0, 0)
    ) == [(0,)]


def test_exact_outliers_with_distance_near_float_precision(spark, any_density):
    ulp = math.ulp(9e8)
    offsets = np.random.default_rng(1).integers(0, 12, (60, 2))
    points = [(i, 9e8 + a * ulp, -9e8 + b * ulp) for i, (a, b) in enumerate(offsets)]
    outliers_df = outliers.exact_outliers(make_points_df(spark, points), 2 * ulp, 4)
    assert dict(rows(outliers_df, "point_id", "n_neighbors")) == brute_force.outliers(
        points, 2 * ulp, 4
    )


def test_exact_outliers_use_single_shuffle_and_prune_columns(spark, tables, capsys):
    plan = get_physical_plan(queries.exact_outliers(spark, tables), capsys)
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<point_id:bigint,x:double,y:double>" in plan


def test_exact_outliers_survive_executor_loss(spark, any_density):
    outliers_df = outliers.exact_outliers(make_points_df(spark, POINTS), 1.0, 5)
    expected = rows(outliers_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert spark._jsc.getPersistentRDDs().isEmpty()
    assert rows(outliers_df) == expected


def test_outliers_and_neighbor_counts_handle_spatial_skew(spark):
    hotspot_df = spark.range(60_000).selectExpr(
        "id AS point_id", "id * 1e-9D AS x", "0D AS y"
    )
    sparse_df = spark.range(60_000, 180_000).selectExpr("id", "3D * id", "50D")
    nearby_df = make_points_df(spark, [(-1, -1.0, 0.0), (-2, 0.5, 0.5)])
    points_df = joins.union_all(
        [hotspot_df, sparse_df.toDF(*hotspot_df.columns), nearby_df]
    )
    outliers_df = outliers.exact_outliers(points_df, 1.0, 5)
    assert rows(outliers_df.groupBy("n_neighbors").count()) == [(1, 120_000), (2, 1)]
    counts_df = density.neighbor_counts(points_df, 1.0).groupBy("n_neighbors").count()
    assert rows(counts_df) == [(1, 120_000), (2, 1), (60_001, 60_000), (60_002, 1)]


def test_neighbor_counts_match_brute_force(spark, any_density):
    counts_df = density.neighbor_counts(make_points_df(spark, POINTS), 1.0)
    assert rows(counts_df, "point_id", "n_neighbors") == sorted(
        brute_force.neighbor_counts(POINTS, 1.0).items()
    )


@pytest.mark.parametrize("d", [1.0, 8.0])
def test_approx_neighbor_counts_are_within_bounds(spark, either_size, d):
    estimates = rows(
        density.approx_neighbor_counts(make_points_df(spark, POINTS), d),
        "point_id",
        "est_neighbors",
    )
    lower, upper = (
        brute_force.neighbor_counts(POINTS, factor * d) for factor in (0.9, 1.1)
    )
    assert len(estimates) == len(POINTS)
    assert all(lower[key] <= estimate <= upper[key] for key, estimate in estimates)


def test_approx_neighbor_counts_query_is_within_bounds(spark, data_dir):
    tables_dir = str(data_dir / "sf0.001")
    points = rows(read_points(spark, tables_dir))
    lower, upper = (brute_force.neighbor_counts(points, d) for d in (180, 220))
    estimates = rows(queries.approx_neighbor_counts(spark, tables_dir))
    assert [key for key, n in estimates if lower[key] <= n <= upper[key]] == [
        p[0] for p in points
    ]


def test_neighbor_pairs_match_brute_force(spark, any_density):
    min_id_by_location = {(x, y): key for key, x, y in sorted(POINTS, reverse=True)}
    distances = brute_force.squared_distances(POINTS)
    expected = Counter(
        (
            *sorted(
                (min_id_by_location[POINTS[a][1:]], min_id_by_location[POINTS[b][1:]])
            ),
            distances[a, b],
        )
        for a, b in np.argwhere(np.triu(distances <= 1.0, 1))
    )
    pairs_df = links.neighbor_pairs(make_points_df(spark, POINTS), 1.0)
    assert rows(pairs_df) == sorted(
        (*edge, n_pairs) for edge, n_pairs in expected.items()
    )


@pytest.mark.parametrize("m", [1, 5, 60])
def test_scores_match_brute_force(spark, either_size, small_batches, monkeypatch, m):
    monkeypatch.setattr(scores, "POINTS_PER_CHUNK", 1)
    expected = np.sqrt(np.sort(brute_force.squared_distances(POINTS), axis=1)[:, m])
    scores_df = scores.distance_scores(make_points_df(spark, POINTS), m)
    assert rows(scores_df, "point_id", "score") == sorted(
        zip((p[0] for p in POINTS), expected)
    )


def test_scoring_memory_stays_low_with_loose_bounds():
    """Random ordering simulates points whose neighbors in Z-order are all far away."""
    x, y = np.random.default_rng(0).random((2, 3_000))
    tracemalloc.start()
    try:
        actual = scores._squared_scores(x, y, np.ones(len(x), np.int64), 5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected = np.sort((x - x[:, None]) ** 2 + (y - y[:, None]) ** 2, axis=1)[:, 5]
    assert actual.tolist() == expected.tolist()
    assert peak_bytes < 20e6


def test_scores_with_too_few_points_or_single_location(spark):
    colocated = [(i, 2.0, 2.0) for i in range(3)]
    assert (
        rows(scores.distance_scores(make_points_df(spark, colocated), 3), "score")
        == [(None,)] * 3
    )
    assert (
        rows(scores.distance_scores(make_points_df(spark, colocated), 2), "score")
        == [(0.0,)] * 3
    )
    assert (
        rows(scores.choose_outlier_distance(make_points_df(spark, colocated), 3, [0.1]))
        == []
    )


def test_chosen_distances_yield_target_outlier_fractions(spark, any_tables):
    exact_scores = run_sql(any_tables, outliers_sql.OUTLIER_DISTANCE_SCORES)[
        "score"
    ].to_numpy()
    thresholds = rows(queries.choose_outlier_distance(spark, any_tables))
    assert [row[:2] for row in thresholds] == [
        (fraction, len(exact_scores)) for fraction in (0.01, 0.05, 0.1)
    ]
    for fraction, n, d in thresholds:
        assert (exact_scores > d).sum() <= (fraction + 0.001) * n + 1
        assert (exact_scores >= d).sum() >= (fraction - 0.001) * n - 1


def test_peeling_matches_brute_force(spark, any_density):
    assert rows(
        peeling.peel_outliers(make_points_df(spark, POINTS), 1.0, 4)
    ) == brute_force.peel_outliers(POINTS, 1.0, 4)


def test_peeling_long_chain_across_tiles_and_passes(spark):
    chain = [(i, 100.0 + i, 0.0) for i in range(200)]
    removed = rows(peeling.peel_outliers(make_points_df(spark, chain), 1.0, 2))
    assert removed == brute_force.peel_outliers(chain, 1.0, 2)
    assert max(step for _, step, _ in removed) == 100


def test_outlier_groups_match_brute_force(spark, either_size):
    points = POINTS + [
        (10_000 + (37 * i) % 900, -400 + 0.9 * i, 90.0) for i in range(900)
    ]
    outliers_by_id = brute_force.outliers(points, 1.0, 5)
    outlier_points = [point for point in points if point[0] in outliers_by_id]
    edges = np.argwhere(brute_force.squared_distances(outlier_points) <= 1.0)
    groups = brute_force.connected_components(
        outliers_by_id, [(outlier_points[a][0], outlier_points[b][0]) for a, b in edges]
    )
    expected = sorted((key, group[0], len(group)) for group in groups for key in group)
    assert (
        rows(regions.outlier_groups(make_points_df(spark, points), 1.0, 5)) == expected
    )


def test_dense_regions_match_brute_force(spark):
    points = POINTS + [(10_000 + i, 60 + 0.1 * i, 60 + 0.1 * i) for i in range(1500)]
    dense_cells = {
        row[:2]: row[2]
        for row in brute_force.grid(points, 1.0, 5)
        if row[-1] == "inlier"
    }
    adjacent_pairs = [
        (a, b) for a, b in combinations(dense_cells, 2) if math.dist(a, b) < 2
    ]
    expected = [
        (*cells[0], len(cells), sum(map(dense_cells.get, cells)))
        for cells in brute_force.connected_components(dense_cells, adjacent_pairs)
    ]
    regions_df = regions.dense_regions(make_points_df(spark, points), 1.0, 5)
    assert rows(regions_df, "cell_i", "cell_j", "n_cells", "n_points") == expected


def test_point_sets_are_evaluated_independently_with_per_set_params(spark, any_density):
    params_by_set = {1: (1.0, 3), 2: (2.5, 8)}
    records = [
        (key, (1, 2, 2, 3, None, 9)[i % 6], x, y)
        for i, (key, x, y) in enumerate(POINTS)
    ]
    set_records = [(s, None, d, m, 2) for s, (d, m) in params_by_set.items()]
    set_records += [
        (3, "no distance", math.nan, 3, 2),
        (4, "no points", 1.0, 3, 2),
        (5, "no limit", 1.0, None, 2),
    ]
    expected = [
        (3, sum(r[1] == 3 for r in records), None, None, None),
        (4, 0, 0, 0, 0),
        (5, 0, None, None, None),
    ]
    for set_id, (d, m) in params_by_set.items():
        set_points = [(key, x, y) for key, s, x, y in records if s == set_id]
        cells = brute_force.grid(set_points, d, m)
        class_counts = [
            sum(c[2] for c in cells if c[-1] == label)
            for label in ("sure", "uncertain")
        ]
        expected.append(
            (
                set_id,
                len(set_points),
                len(brute_force.outliers(set_points, d, m)),
                *class_counts,
            )
        )
    input_dfs = make_table_df(spark, "plane_points", records), make_table_df(
        spark, "point_sets", set_records
    )
    assert rows(point_sets.outlier_counts_per_set(*input_dfs)) == sorted(expected)


def test_large_threshold_in_one_set_does_not_affect_pruning_in_another(
    spark, any_density
):
    dense_points = [(i, 1, 5, i * 1e-4, 0.0) for i in range(300)]
    points_df = spark.createDataFrame(
        [*dense_points, (-1, 1, 5, 50.0, 50.0), (-2, 2, 100_000, 0.0, 0.0)],
        "point_id bigint, set_id bigint, m int, x double, y double",
    )
    candidates_df = outliers.count_neighbors_pruned(
        points_df, Ball.of(1.0), "m", TiledLocations.fewest_neighbors, ["set_id", "m"]
    )
    assert rows(candidates_df, "point_id") == [(-2,), (-1,)]
