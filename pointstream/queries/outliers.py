"""Outlier analyses of ``plane_points``."""

from pyspark.sql import DataFrame, SparkSession

from pointstream.operators import (
    density,
    grid,
    links,
    local_factors,
    outliers,
    peeling,
    point_sets,
    regions,
    scores,
)
from pointstream.sources.tables import read_points, read_set_points, read_table

# An outlier has at most M points within distance D. Top-K queries return K rows.
D, M, K = 1.0, 5, 8


def count_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the points with valid coordinates."""
    return outliers.count_points(read_points(spark, sf_dir))


def assign_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each point to its grid cell for distance 0.1, handling cell boundaries exactly."""
    return grid.assign_cells(read_points(spark, sf_dir), 0.1).drop("x", "y")


def cell_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the points into a sparse density grid for distance 4."""
    return grid.cell_counts(read_points(spark, sf_dir), 4.0)


def cell_neighborhoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the points in the 3x3 and 7x7 blocks around each non-empty cell."""
    return grid.cell_neighborhoods(grid.cell_counts(read_points(spark, sf_dir), D))


def classify_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each non-empty cell with its block counts and class: sure, uncertain or inlier."""
    return grid.classified_grid(read_points(spark, sf_dir), D, M)


def approx_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the points that the grid classifies as sure outliers and as uncertain."""
    return grid.approx_outliers(read_points(spark, sf_dir), D, M)


def approx_outlier_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the points that the grid classifies as sure outliers or as uncertain."""
    return grid.approx_outlier_points(read_points(spark, sf_dir), D, M)


def approx_outlier_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count sure and uncertain points over a range of D and M, for cheap parameter tuning."""
    points = read_points(spark, sf_dir)
    return grid.approx_outlier_sweep(points, (0.25, 0.5, 1, 2, 4, 8), (3, 5, 10, 20))


def smallest_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the K non-empty cells with the fewest points."""
    return grid.smallest_cells(grid.cell_counts(read_points(spark, sf_dir), D), K)


def frequent_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hot spots (cells with over 0.05% of all points) and their top location's point count."""
    return grid.frequent_cells(read_points(spark, sf_dir), D, 0.0005)


def exact_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the points that have at most M points within distance D."""
    return outliers.exact_outliers(read_points(spark, sf_dir), D, M)


def exact_outlier_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the exact outliers."""
    return outliers.exact_outlier_count(read_points(spark, sf_dir), D, M)


def top_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the K exact outliers with the fewest neighbors."""
    return outliers.top_outliers(read_points(spark, sf_dir), D, M, K)


def exact_outlier_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the exact outliers over a range of D and M."""
    return outliers.exact_outlier_sweep(
        read_points(spark, sf_dir), (0.5, 1, 2, 4), range(1, 11)
    )


def grid_class_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the exact outliers in each cell class."""
    return outliers.grid_class_accuracy(read_points(spark, sf_dir), D, M)


def neighbor_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each point's exact neighbor count within distance D."""
    return density.neighbor_counts(read_points(spark, sf_dir), D).drop("x", "y")


def approx_neighbor_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each point's neighbor count within distance 200, with a 10% distance tolerance."""
    return density.approx_neighbor_counts(read_points(spark, sf_dir), 200.0).drop(
        "x", "y"
    )


def neighbor_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the graph of locations within 0.25 of each other, weighted by point pair count."""
    return links.neighbor_pairs(read_points(spark, sf_dir), 0.25)


def outlier_distance_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the smallest distance at which each point is no longer an outlier."""
    return scores.distance_scores(read_points(spark, sf_dir), M)


def local_outlier_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each point's local outlier factor (LOF) from its ten nearest locations."""
    return local_factors.local_outlier_factors(read_points(spark, sf_dir), 10)


def choose_outlier_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the distances at which 1%, 5% and 10% of the points are outliers."""
    return scores.choose_outlier_distance(
        read_points(spark, sf_dir), M, (0.01, 0.05, 0.1)
    )


def outlier_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group nearby outliers into connected components, so each group can be reviewed once."""
    return regions.outlier_groups(read_points(spark, sf_dir), D, M)


def dense_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find dense regions, the connected components of inlier cells."""
    return regions.dense_regions(read_points(spark, sf_dir), D, M)


def peel_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Iteratively remove outliers until none remain, and return the removed points."""
    return peeling.peel_outliers(read_points(spark, sf_dir), D, M)


def outlier_counts_per_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each dataset's exact and approximate outliers, using its own D and M."""
    set_params = read_table(spark, sf_dir, "point_sets")
    return point_sets.outlier_counts_per_set(read_set_points(spark, sf_dir), set_params)


def top_outliers_per_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each dataset's outliers with the fewest neighbors, using its own D, M and K."""
    set_params = read_table(spark, sf_dir, "point_sets")
    return point_sets.top_outliers_per_set(read_set_points(spark, sf_dir), set_params)


def smallest_cells_per_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each dataset's non-empty cells with the fewest points, using its own grid."""
    set_params = read_table(spark, sf_dir, "point_sets")
    return point_sets.smallest_cells_per_set(read_set_points(spark, sf_dir), set_params)
