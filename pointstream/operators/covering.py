"""Fixed-radius variant of k-center: select enough well-separated centers to cover all points."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pointstream.functions.geometry import CELLS_PER_DISTANCE, Ball
from pointstream.operators.grid import CELL, assign_cells
from pointstream.operators.kcenter import POINT_COLUMNS, profile_clusters
from pointstream.operators.proximity import (
    BUCKET,
    DISTANCE_SQ,
    with_bucket,
    with_touched_buckets,
)
from pointstream.plans.checkpoints import materialize_counted, scratch_dir
from pointstream.plans.joins import lookup_join, union_all


def centers_for_target_radius(points: DataFrame, radius: float) -> DataFrame:
    """Select centers more than ``radius`` apart so that every point is within ``radius`` of one.

    Points are assigned to grid cells of side ``0.7 * radius``, so any point covers its whole cell.
    Cells are processed in nine rounds following a 3x3 pattern. Cells in the same round are too far
    apart to conflict, so each selects its uncovered point with the smallest id in parallel. Each
    point is read in only one round.

    Returns ``point_id, x, y`` for each center, with its cluster's ``n_points`` and ``radius``.
    """
    ball, spark = Ball.of(radius), points.sparkSession
    cell_points = assign_cells(
        points.select(*POINT_COLUMNS), 0.7 * radius * CELLS_PER_DISTANCE
    )
    cell_points = cell_points.selectExpr(
        "*", "3 * pmod(cell_i, 3) + pmod(cell_j, 3) AS turn"
    )
    center_dfs, n_centers = [], 0
    with scratch_dir(spark, "turns") as temp_dir:
        cell_points.write.partitionBy("turn").parquet(temp_dir)
        cell_points = with_bucket(
            spark.read.schema(cell_points.schema).parquet(temp_dir), ball
        )
        for round_index in range(9):
            candidates = cell_points.filter(f"turn = {round_index}")
            if n_centers:
                candidates = _filter_uncovered(
                    candidates, union_all(center_dfs), n_centers, ball
                )
            first_per_cell = candidates.groupBy(*CELL).agg(
                expr("min(struct(point_id, x, y)) AS center")
            )
            new_centers, n_new_centers = materialize_counted(
                first_per_cell.select("center.*")
            )
            center_dfs.append(new_centers)
            n_centers += n_new_centers
    clusters = profile_clusters(points, union_all(center_dfs), "point_id")
    return clusters.select(*POINT_COLUMNS, "n_points", "radius")


def _filter_uncovered(
    points: DataFrame, centers: DataFrame, n_centers: int, ball: Ball
) -> DataFrame:
    center_buckets = with_touched_buckets(centers, ball).selectExpr(
        *BUCKET, "x AS near_x", "y AS near_y"
    )
    is_covered = f"{DISTANCE_SQ} <= {ball.squared}"
    return lookup_join(
        points,
        center_buckets,
        BUCKET,
        "left_anti",
        is_covered,
        n_centers * Ball.MAX_BUCKETS,
    )
