"""Clustering queries over ``plane_points`` and the layouts in ``center_sites``."""

from pyspark.sql import DataFrame, SparkSession

from pointstream.jobs import center_layout, cluster_labels, kcenter_model
from pointstream.operators import (
    covering,
    kcenter,
    kmeans,
    layouts,
    nearest,
    point_sets,
    robust,
)
from pointstream.operators import kcenter_outliers as combined
from pointstream.operators.silhouette import cluster_silhouettes
from pointstream.plans.checkpoints import new_work_dir
from pointstream.sources.tables import (
    read_centers,
    read_points,
    read_set_points,
    read_table,
)

K = 32
SMALL_K = 16
SEED = 42

# Outlier detection uses either the small distance D with neighbor threshold M, or a clustering
# radius, which is much larger and so needs a higher threshold.
D, M = 1.0, 5
M_AT_RADIUS = 50


def farthest_first_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select K farthest-first centers and report the radius after each, to help choose K."""
    return kcenter.farthest_first_centers(read_points(spark, sf_dir), K)


def kcenter_coreset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and save a coreset with K centers from each group of points."""
    return kcenter_model.save_coreset(
        read_points(spark, sf_dir), new_work_dir(spark, "coreset"), K
    )


def kcenter_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the two-round k-center clusters with their size and distance statistics."""
    points = read_points(spark, sf_dir)
    clusters = kcenter.profile_clusters(points, kcenter.kcenter_centers(points, K))
    return clusters.drop("reach_sq", "sse")


def kcenter_silhouette(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each two-round cluster's silhouette, since the radius does not show separation."""
    points = read_points(spark, sf_dir)
    return cluster_silhouettes(points, kcenter.kcenter_centers(points, K))


def density_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run density-based clustering and label each point as core, border or noise."""
    output_dir = new_work_dir(spark, "density-clusters")
    return cluster_labels.save_density_clusters(
        read_points(spark, sf_dir), output_dir, D, M
    )


def kcenter_per_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select farthest-first centers for each point set, using that set's K."""
    sets = read_table(spark, sf_dir, "point_sets")
    return point_sets.kcenter_per_set(read_set_points(spark, sf_dir), sets)


def kcenter_random_restarts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run eight traversals from random starts and flag the one with the smallest radius."""
    return kcenter.kcenter_random_restarts(read_points(spark, sf_dir), SMALL_K, 8, SEED)


def kcenter_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the two-round radius and the approximate outlier counts at that distance."""
    return combined.kcenter_outliers(read_points(spark, sf_dir), M_AT_RADIUS, K)


def kcenter_exact_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the exact outliers, using the two-round radius as the distance threshold."""
    return combined.kcenter_exact_outliers(read_points(spark, sf_dir), M_AT_RADIUS, K)


def kcenter_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sweep the numbers of centers and groups, reporting the radius and outlier counts."""
    return combined.kcenter_sweep(
        read_points(spark, sf_dir), (8, 16, 32, 64), (1, 4), M_AT_RADIUS
    )


def kcenter_without_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster only the inliers, so outliers neither become centers nor determine the radius."""
    return combined.kcenter_without_outliers(read_points(spark, sf_dir), D, M, SMALL_K)


def robust_kcenter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select centers while allowing 100 points to remain uncovered as outliers."""
    return robust.robust_kcenter(read_points(spark, sf_dir), SMALL_K, 100)


def centers_for_target_radius(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select enough well-separated centers to cover every point within a radius of 250."""
    return covering.centers_for_target_radius(read_points(spark, sf_dir), 250.0)


def kmeans_from_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refine farthest-first centers with k-means and report the effect on each cluster's radius."""
    points = read_points(spark, sf_dir)
    return kmeans.kmeans_from_centers(
        points, kcenter.farthest_first_centers(points, SMALL_K)
    )


def kcenter_model_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign new points to a saved model's clusters, flagging those beyond the fitted radius."""
    model_dir = new_work_dir(spark, "kcenter-model")
    kcenter_model.fit_model(read_points(spark, sf_dir), model_dir, K)
    return kcenter_model.score_new_points(
        read_table(spark, sf_dir, "point_arrivals"), model_dir
    )


def nearest_center(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each point to its nearest site in the current layout."""
    centers = read_centers(spark, sf_dir, "current")
    return nearest.nearest_center(read_points(spark, sf_dir), centers).drop("x", "y")


def nearest_center_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each point's two-round cluster and its squared distance to the center."""
    points = read_points(spark, sf_dir)
    centers = kcenter.kcenter_centers(points, K)
    return nearest.nearest_center(points, centers, "center_rank").drop("x", "y")


def clustering_radius(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the radius each layout needs to cover all points."""
    sites = read_table(spark, sf_dir, "center_sites")
    return layouts.clustering_radius(read_points(spark, sf_dir), sites)


def center_distance_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the radius each layout needs to cover 50%, 90%, 99% and 99.9% of the points."""
    points = read_points(spark, sf_dir)
    sites = read_table(spark, sf_dir, "center_sites")
    return layouts.center_distance_quantiles(points, sites, (0.5, 0.9, 0.99, 0.999))


def outliers_by_center(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the outliers at each current site and report its radius with and without them."""
    centers = read_centers(spark, sf_dir, "current")
    return layouts.outliers_by_center(read_points(spark, sf_dir), centers, D, M)


def extend_center_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select new sites for the regional layout and report the radius after each addition."""
    centers = read_centers(spark, sf_dir, "regional")
    return layouts.extend_center_layout(read_points(spark, sf_dir), centers, SMALL_K)


def relocate_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Relocate each current site to minimize its covering radius and report the improvement."""
    points = read_points(spark, sf_dir)
    centers = read_centers(spark, sf_dir, "current")
    return center_layout.save_relocated_layout(
        points, centers, new_work_dir(spark, "layout")
    )
