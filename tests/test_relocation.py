import math
from itertools import combinations

import pytest

from pointstream import cli
from pointstream.jobs.center_layout import save_relocated_layout
from pointstream.operators import layouts, relocation
from pointstream.queries import clustering
from pointstream.sources.tables import read_centers, read_points
from tests import brute_force
from tests.support import make_points_df, rows


def make_centers_df(spark, centers):
    return make_points_df(spark, centers).withColumnRenamed("point_id", "center_id")


def min_enclosing_radius(coords):
    """Return the minimum enclosing circle radius: the maximum over all pairs and triples."""

    def enclosing_radius(triangle):
        a, b, c = sorted(math.dist(*side) for side in combinations(triangle, 2))
        if c * c >= a * a + b * b or a < 1e-6 * c:
            return c / 2
        return (
            a * b * c / math.sqrt((a + b + c) * (a + b - c) * (a - b + c) * (b - a + c))
        )

    return max(map(enclosing_radius, combinations([*coords, *coords[:1] * 2], 3)))


def assert_optimal_relocation(actual, points, centers):
    coords_by_id = {key: (x, y) for key, x, y in points}
    clusters = {key: [] for key, *_ in centers}
    for key, center_id, _ in brute_force.nearest_centers(points, centers):
        clusters[center_id].append(coords_by_id[key])
    assert [row[:2] for row in actual] == sorted(
        (key, len(cluster)) for key, cluster in clusters.items()
    )
    for (key, n_points, old_radius, x, y, new_radius), old_center in zip(
        actual, sorted(centers)
    ):
        if not n_points:
            assert (old_radius, x, y, new_radius) == (None, *old_center[1:], None)
            continue
        assert old_radius == brute_force.radius(clusters[key], [old_center])
        assert new_radius == brute_force.radius(clusters[key], [(x, y)])
        farthest_coords = sorted(
            set(clusters[key]), key=lambda coord: -math.dist(coord, (x, y))
        )[:12]
        assert new_radius <= 1.000001 * min_enclosing_radius(farthest_coords) + 0.000001


def test_centers_move_to_min_enclosing_circle_center(
    spark, either_size, small_batches, monkeypatch
):
    monkeypatch.setattr(relocation, "POINTS_PER_CHUNK", 20)
    collinear_points = [(5_000 + i, 900.0, 900.0 + i * i) for i in range(9)]
    collinear_points += [(6_000 + i, -900.0 - i, 900.0 + i) for i in range(9)]
    points = brute_force.make_edge_case_points() + collinear_points
    center_coords = [
        (0, 0),
        (0, 0),
        (11, -11),
        (33, 31),
        (-21, 7),
        (499, 499),
        (900, 900),
        (-900, 900),
    ]
    center_coords += [(1e9, -1e9), (0, -900)]
    centers = [(7 - i, *map(float, coord)) for i, coord in enumerate(center_coords)]
    relocated_df = relocation.relocate_centers(
        make_points_df(spark, points), make_centers_df(spark, centers)
    )
    assert_optimal_relocation(rows(relocated_df), points, centers)


def test_relocation_query_is_optimal_for_every_center(spark, tables):
    points_df = read_points(spark, tables)
    centers_df = read_centers(spark, tables, "current")
    assert_optimal_relocation(
        rows(clustering.relocate_centers(spark, tables)),
        rows(points_df),
        rows(centers_df),
    )


def test_approx_convex_hull_size_is_bounded_for_points_on_circle(spark):
    circle_df = spark.range(300_000, numPartitions=2).selectExpr(
        "1L AS center_id", "5000 + 800 * cos(id) AS x", "800 * sin(id) - 70 AS y"
    )
    assert relocation.approx_convex_hulls(circle_df).count() <= 2 * 4_096
    ((_, x, y),) = rows(relocation.enclosing_circle_centers(circle_df))
    assert math.dist((x, y), (5_000, -70)) < 800 * 3e-7


def test_saved_layout_is_reusable_as_input(spark, tmp_path):
    points_df = make_points_df(spark, [(1, 0.0, 0.0), (2, 6.0, 8.0), (3, 3.0, 3.0)])
    centers_df = make_centers_df(spark, [(1, 0.0, 0.0), (2, 99.0, 0.0)])
    relocated_df = save_relocated_layout(points_df, centers_df, str(tmp_path), "better")
    assert rows(relocated_df) == [(1, 3, 10, 3, 4, 5), (2, 0, None, 99, 0, None)]
    layout_df = spark.read.parquet(str(tmp_path / "layout"))
    assert rows(layouts.clustering_radius(points_df, layout_df)) == [
        ("better", 2, 5, 1)
    ]

    (tmp_path / "points.csv").write_text("90,0\n")
    cli.main(
        [
            "relocate",
            f"{tmp_path}/points.csv",
            f"{tmp_path}/layout",
            "--out",
            str(tmp_path),
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path / "layout")), "x", "y") == [
        (3, 4),
        (90, 0),
    ]


@pytest.mark.parametrize(
    ("points", "centers"),
    [([], [(1, 2.0, 3.0)]), ([(1, 2.0, 3.0)], [])],
    ids=["points", "centers"],
)
def test_relocation_handles_empty_input(spark, points, centers):
    relocated_df = relocation.relocate_centers(
        make_points_df(spark, points), make_centers_df(spark, centers)
    )
    assert rows(relocated_df) == [(key, 0, None, x, y, None) for key, x, y in centers]
