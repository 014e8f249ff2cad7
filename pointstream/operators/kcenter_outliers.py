"""Outlier detection at the k-center radius, and k-center clustering with outliers removed."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from pointstream.arguments import require_at_least
from pointstream.functions.geometry import Ball
from pointstream.functions.literals import double
from pointstream.operators import grid, kcenter
from pointstream.operators.nearest import nearest_center
from pointstream.operators.outliers import exact_outliers, flag_outliers
from pointstream.plans.checkpoints import materialize
from pointstream.plans.joins import lookup_join
from pointstream.plans.small_frames import pinned


def outliers_at_radius(points: DataFrame, centers: DataFrame, m: int) -> DataFrame:
    """Count approximate outliers, using the clustering radius of ``centers`` as the distance.

    Returns one row: ``n_points, radius, n_sure, n_uncertain``. The last two are null if the radius
    is 0, because the grid needs a positive cell size.
    """
    require_at_least(0, m=m)
    radius_sq = kcenter.squared_radius(points, centers)
    if not radius_sq:
        return points.selectExpr(
            "count(*) AS n_points",
            "max(0D) AS radius",
            "bigint(NULL) AS n_sure",
            "bigint(NULL) AS n_uncertain",
        )
    radius = math.sqrt(radius_sq)
    totals = grid.class_totals(grid.classified_grid(points, radius, m))
    return totals.selectExpr(
        "n_points", f"{double(radius)} AS radius", "n_sure", "n_uncertain"
    )


def kcenter_outliers(
    points: DataFrame,
    m: int,
    k: int,
    n_groups: int | None = None,
    seed: int | None = None,
) -> DataFrame:
    """Count approximate outliers at the radius of two-round k-center."""
    require_at_least(0, m=m)
    return outliers_at_radius(
        points, kcenter.kcenter_centers(points, k, n_groups, seed), m
    )


def kcenter_exact_outliers(
    points: DataFrame, m: int, k: int, n_groups: int | None = None
) -> DataFrame:
    """Return the exact outliers at the two-round radius, with ``n_neighbors`` and that ``radius``."""
    radius_sq = (
        kcenter.squared_radius(points, kcenter.kcenter_centers(points, k, n_groups))
        or 0.0
    )
    outliers = exact_outliers(points, Ball.from_squared(radius_sq), m)
    return outliers.withColumn("radius", lit(math.sqrt(radius_sq)))


def kcenter_without_outliers(points: DataFrame, d: float, m: int, k: int) -> DataFrame:
    """Cluster the inliers farthest-first: ``center_rank, point_id, x, y, n_points, radius``."""
    inliers = materialize(
        flag_outliers(points, d, m).filter("NOT is_outlier").drop("is_outlier")
    )
    centers = kcenter.farthest_first_centers(inliers, k).drop("radius")
    return kcenter.profile_clusters(inliers, centers).select(
        *centers.columns, "n_points", "radius"
    )


def kcenter_sweep(
    points: DataFrame, k_values: Sequence[int], group_factors: Sequence[int], m: int
) -> DataFrame:
    """Return ``k, l_factor, n_groups, radius, n_sure, n_uncertain`` for each ``k`` and group factor.

    Each factor multiplies the balanced group count for the largest ``k``. One scan computes all
    the radii, and a second builds all the grids.
    """
    base_groups = kcenter.balanced_group_count(points.count(), max(k_values))
    centers = kcenter.kcenter_variants(
        points, k_values, [factor * base_groups for factor in group_factors]
    )
    assigned = nearest_center(
        points, centers, "center_rank", ["k", "n_groups"], keep=()
    )
    radii = pinned(
        assigned.groupBy("k", "n_groups").agg(expr("sqrt(max(dist_sq)) AS d"))
    )

    distances = [row.d for row in radii.collect() if row.d > 0]
    if distances:
        outlier_counts = grid.approx_outliers(
            grid.for_each_distance(points, distances), "d", m, ["d"]
        )
        radii = lookup_join(radii, outlier_counts, ["d"], "left", rows=len(distances))
    else:
        radii = radii.selectExpr(
            "*", "bigint(NULL) AS n_sure", "bigint(NULL) AS n_uncertain"
        )
    return radii.selectExpr(
        "k",
        f"n_groups DIV {base_groups} AS l_factor",
        "n_groups",
        "d AS radius",
        "n_sure",
        "n_uncertain",
    )
