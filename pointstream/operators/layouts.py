"""Coverage metrics for a given set of centers over a point set.

``centers`` are rows with a unique ``center_id`` and finite ``x, y``. ``sites`` holds several
alternative sets of centers, keyed by ``layout``; sites with invalid coordinates are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit, percentile_approx

from pointstream.arguments import require_at_least
from pointstream.functions.geometry import is_valid_point
from pointstream.operators.nearest import nearest_center
from pointstream.operators.outliers import flag_outliers
from pointstream.operators.traversal import TraversalSpec, traverse
from pointstream.plans.checkpoints import materialize
from pointstream.plans.joins import union_all
from pointstream.plans.ranking import top_rows

_QUANTILE_ACCURACY = 10_000


def clustering_radius(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute ``layout, n_centers, radius, farthest_point_id`` for all layouts in one scan."""
    points = points.select("point_id", "x", "y")
    valid_sites = sites.filter(is_valid_point())
    assigned = nearest_center(points, valid_sites, by=["layout"], farthest_only=True)
    farthest = top_rows(
        assigned.drop("x", "y", "center_id"),
        [desc("dist_sq"), "point_id"],
        1,
        ["layout"],
    )
    return (
        union_all(
            [sites.selectExpr("layout", f"{is_valid_point()} AS usable"), farthest]
        )
        .groupBy("layout")
        .agg(
            expr("count_if(usable) AS n_centers"),
            expr("sqrt(max(dist_sq)) AS radius"),
            expr("max(point_id) AS farthest_point_id"),
        )
    )


def center_distance_quantiles(
    points: DataFrame, sites: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Approximate the quantiles of nearest-center distance: ``layout, q, n_points, distance``."""
    probabilities = [float(q) for q in probabilities]
    quantiles = percentile_approx("dist_sq", probabilities, _QUANTILE_ACCURACY)
    return (
        nearest_center(points, sites.filter(is_valid_point()), by=["layout"], keep=())
        .groupBy("layout")
        .agg(
            expr("count(*) AS n_points"),
            lit(probabilities).alias("q"),
            quantiles.alias("dist_sq"),
        )
        .selectExpr("layout", "n_points", "inline(arrays_zip(q, dist_sq))")
        .selectExpr("layout", "q", "n_points", "sqrt(dist_sq) AS distance")
    )


def outliers_by_center(
    points: DataFrame, centers: DataFrame, d: float, m: int
) -> DataFrame:
    """Return ``center_id, n_points, n_outliers, radius, inlier_radius``, including unused centers."""
    assigned = nearest_center(flag_outliers(points, d, m), centers, keep=["is_outlier"])
    return (
        union_all([centers.select("center_id"), assigned])
        .groupBy("center_id")
        .agg(
            expr("count(dist_sq) AS n_points"),
            expr("count_if(is_outlier) AS n_outliers"),
            expr("sqrt(max(dist_sq)) AS radius"),
            expr("sqrt(max(dist_sq) FILTER (WHERE NOT is_outlier)) AS inlier_radius"),
        )
        .filter("center_id IS NOT NULL")
    )


def extend_center_layout(points: DataFrame, centers: DataFrame, k: int) -> DataFrame:
    """Select up to ``k`` more centers farthest-first: ``center_rank, point_id, x, y, radius``."""
    require_at_least(1, k=k)
    assigned = nearest_center(points.select("point_id", "x", "y"), centers)
    distances = assigned.selectExpr(
        "point_id", "x", "y", "coalesce(dist_sq, double('inf')) AS dist_sq"
    )
    return traverse(materialize(distances), {0: TraversalSpec(k)}).drop("group_id")
