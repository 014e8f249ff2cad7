"""k-means clustering (Lloyd's algorithm) from given initial centers."""

from pyspark.sql import DataFrame

from pointstream.arguments import require_at_least
from pointstream.operators.kcenter import profile_clusters
from pointstream.operators.nearest import nearest_center
from pointstream.plans.small_frames import create_small_df

_FITTED_SCHEMA = "center_rank bigint, start_point_id bigint, x double, y double"


def kmeans_from_centers(
    points: DataFrame, initial_centers: DataFrame, iterations: int = 10
) -> DataFrame:
    """Move each center to the mean of its assigned points, up to ``iterations`` times.

    An empty cluster keeps its center. Each iteration is one scan that shuffles only partial sums.
    Columns: ``center_rank, start_point_id, x, y, n_points, sse, radius``.
    """
    require_at_least(0, iterations=iterations)
    spark = points.sparkSession
    centers = [
        tuple(row)
        for row in initial_centers.select("center_rank", "point_id", "x", "y").collect()
    ]
    for _ in range(iterations):
        centers_df = create_small_df(spark, centers, _FITTED_SCHEMA)
        assigned = nearest_center(points, centers_df, "center_rank", keep=())
        centroids = {
            rank: xy
            for rank, *xy in assigned.groupBy("center_rank").avg("x", "y").collect()
        }
        new_centers = [
            (rank, start_id, *centroids.get(rank, xy))
            for rank, start_id, *xy in centers
        ]
        if new_centers == centers:
            break
        centers = new_centers
    fitted = create_small_df(spark, centers, _FITTED_SCHEMA)
    clusters = profile_clusters(points, fitted)
    return clusters.select(*fitted.columns, "n_points", "sse", "radius")
