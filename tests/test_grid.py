import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from pointstream.operators import grid
from tests import brute_force
from tests.support import get_physical_plan, make_points_df, rows

POINTS = brute_force.make_edge_case_points()


@pytest.mark.parametrize("d", [0.02, 0.1, 0.3, 1.0, 7.5])
def test_cell_assignment_is_exact_at_boundaries(spark, d):
    boundaries = [k * d / math.sqrt(8) for k in range(-200, 201)]
    values = [
        v
        for b in boundaries
        for v in (b, math.nextafter(b, -1e9), math.nextafter(b, 1e9))
    ]
    points = [(i, value, -value) for i, value in enumerate(values)]
    assigned_df = grid.assign_cells(make_points_df(spark, points), d)
    expected = [(i, *brute_force.cell(x, y, d)) for i, x, y in points]
    assert rows(assigned_df, "point_id", "cell_i", "cell_j") == expected


def test_point_stays_in_lower_cell_when_quotient_rounds_up(spark):
    points_df = make_points_df(
        spark, [(1, 0.17677669529663687, 0.35355339059327373), (2, -0.0, -1e-9)]
    )
    assert rows(grid.assign_cells(points_df, 0.1), "cell_i", "cell_j") == [
        (0, -1),
        (4, 9),
    ]


@pytest.mark.parametrize(("x", "d"), [(math.nan, 1.0), (math.inf, 1.0), (1e9, 1e-9)])
def test_rejects_non_finite_or_out_of_range_coordinate(spark, x, d):
    with pytest.raises(PySparkException, match="too large for a grid"):
        grid.assign_cells(make_points_df(spark, [(1, x, 0.0)]), d).collect()


@pytest.mark.parametrize("d", [0, -1, math.nan, math.inf])
def test_rejects_invalid_distance(spark, d):
    with pytest.raises(ValueError, match="positive, finite"):
        grid.cell_counts(make_points_df(spark, POINTS), d)


@pytest.mark.parametrize(("d", "m"), [(1.0, 5), (0.25, 1), (40.0, 60), (1.0, 0)])
def test_cell_classes_match_brute_force(spark, d, m):
    assert rows(
        grid.classified_grid(make_points_df(spark, POINTS), d, m)
    ) == brute_force.grid(POINTS, d, m)


def test_neighborhood_counts_span_tiles_and_batches(spark):
    side = 300
    cells_df = spark.range(side * side).selectExpr(
        f"id DIV {side} - 150 AS cell_i", f"id % {side} - 150 AS cell_j", "2L AS size"
    )

    def build_expected_count_expr(radius):
        spans = [
            f"(least({c} + {radius}, 149) - greatest({c} - {radius}, -150) + 1)"
            for c in grid.CELL
        ]
        return f"2 * {' * '.join(spans)}"

    neighborhoods_df = grid.cell_neighborhoods(cells_df)
    match_count_expr = f"count_if(n3 = {build_expected_count_expr(1)} AND n7 = {build_expected_count_expr(3)})"
    assert rows(neighborhoods_df.selectExpr("count(*)", match_count_expr)) == [
        (side * side, side * side)
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.floats(-3, 3), st.floats(-3, 3)), max_size=40),
    st.integers(0, 6),
)
def test_approximate_counts_bound_exact_outlier_count(spark, coords, m):
    points = [(i, x, y) for i, (x, y) in enumerate(coords)]
    n_sure, n_uncertain = grid.approx_outliers(
        make_points_df(spark, points), 1.0, m
    ).first()
    assert n_sure <= len(brute_force.outliers(points, 1.0, m)) <= n_sure + n_uncertain


def test_candidate_outliers_are_labeled_with_cell_class(spark, either_size):
    class_by_cell = {row[:2]: row[-1] for row in brute_force.grid(POINTS, 1.0, 5)}
    expected = [
        (point_id, class_by_cell[brute_force.cell(x, y, 1.0)])
        for point_id, x, y in sorted(POINTS)
    ]
    candidates_df = grid.approx_outlier_points(make_points_df(spark, POINTS), 1.0, 5)
    assert rows(candidates_df, "point_id", "cell_class") == [
        row for row in expected if row[1] != "inlier"
    ]


def test_sweep_of_empty_input_returns_zeros_for_every_parameter_pair(spark):
    sweep_df = grid.approx_outlier_sweep(make_points_df(spark, []), [0.5, 2], [3])
    assert rows(sweep_df) == [(0.5, 3, 0, 0, 0), (2.0, 3, 0, 0, 0)]


def test_frequent_cells_threshold_is_exclusive(spark):
    coords = [
        (0.0, 0.0),
        (-0.0, 0.0),
        (0.1, 0.1),
        (5.0, 5.0),
        (5.0, 5.0),
        (7.0, 0.0),
        (8.0, 0.0),
        (9.0, 0.0),
    ]
    points_df = make_points_df(spark, [(i, *xy) for i, xy in enumerate(coords)])
    assert rows(grid.frequent_cells(points_df, 1.0, 0.25)) == [(0, 0, 3, 0.375, 2, 2)]


def test_grid_plan_has_two_shuffles_and_no_join(spark, capsys):
    plan = get_physical_plan(
        grid.classified_grid(make_points_df(spark, POINTS), 1.0, 5), capsys
    )
    assert plan.count("Exchange") == 2
    assert "Join" not in plan
