"""Exact distance-based outliers: points with at most M points within distance D.

A point is its own neighbor, a point at exactly D is a neighbor, and points with equal
coordinates count separately. Points are rows with a unique ``point_id`` and finite ``x, y``.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from pointstream.arguments import require_at_least
from pointstream.functions.geometry import Ball
from pointstream.functions.literals import Parameter
from pointstream.operators import grid
from pointstream.operators.proximity import locations, near_pairs, prune_dense_points
from pointstream.operators.tiled import TiledLocations, point_tiling
from pointstream.plans.checkpoints import materialize_counted
from pointstream.plans.joins import can_broadcast, lookup_join, union_all
from pointstream.plans.ranking import top_rows
from pointstream.plans.tiles import Lattice

MAX_TILE_POINTS = 50_000

DensityBound = Callable[[TiledLocations], np.ndarray]


def count_points(points: DataFrame) -> DataFrame:
    """Return a single row with ``n_points``, including duplicates."""
    return points.agg(expr("count(*) AS n_points"))


def exact_outliers(
    points: DataFrame, d: Parameter | Ball, m: int | str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the outliers with their ``n_neighbors``, in time linear in the number of points.

    With ``by``, each group is a separate dataset, and ``d`` and ``m`` may be column names.
    """
    counted = count_neighbors_pruned(
        points, Ball.of(d), m, TiledLocations.fewest_neighbors, by
    )
    return counted.filter(f"n_neighbors <= {m}")


def count_neighbors_pruned(
    points: DataFrame,
    ball: Ball,
    m: int | str,
    crowd: DensityBound,
    by: Sequence[str] = (),
    keep_crowded: bool = False,
) -> DataFrame:
    """Add the exact ``n_neighbors``, pruning points whose lower bound ``crowd`` exceeds ``m``.

    Pruned points are dropped, or get a count of 0 with ``keep_crowded``. Regular tiles are
    processed in one shuffle. A tile too large for one task goes through a salted distance join
    instead, which distributes it across the cluster.
    """
    if not isinstance(m, str):
        require_at_least(0, m=m)
    tiling = point_tiling(ball, by)
    regular, oversized = tiling.split_by_size(points, MAX_TILE_POINTS)
    kernel = partial(_count_in_tiles, m=m, crowd=crowd, keep_crowded=keep_crowded)
    counted = tiling.apply(regular, kernel, ["n_neighbors"])
    if oversized is None:
        return counted

    sparse_points = prune_dense_points(oversized, ball, m, tiling.keys).filter(
        tiling.at_home
    )
    probes, n_probes = materialize_counted(sparse_points)
    # Deduplicating the targets only pays off if the join has to shuffle them.
    if can_broadcast(n_probes * Ball.MAX_BUCKETS):
        targets = oversized.selectExpr(*tiling.keys, "x", "y", "1L AS weight")
    else:
        targets = locations(oversized, tiling.keys)
    pairs = near_pairs(probes, targets, ball, tiling.keys, n_probes=n_probes)
    joined = pairs.groupBy(*points.columns).agg(expr("sum(near_weight) AS n_neighbors"))
    if keep_crowded:
        owned_points = oversized.filter(tiling.at_home)
        joined = lookup_join(
            owned_points, joined, points.columns, "left", rows=n_probes
        )
    return counted.union(
        joined.select(*points.columns, expr("coalesce(n_neighbors, 0)"))
    )


def _count_in_tiles(
    tiles: pa.Table,
    lattice: Lattice,
    m: int | str,
    crowd: DensityBound,
    keep_crowded: bool,
) -> tuple[np.ndarray | bool, dict[str, np.ndarray]]:
    tile_locations = TiledLocations(tiles, lattice)
    is_sparse = crowd(tile_locations) <= (
        tile_locations.column(m) if isinstance(m, str) else m
    )
    counts = tile_locations.neighbor_counts(
        tile_locations.column("at_home") & is_sparse
    )[tile_locations.of_row]
    return keep_crowded or counts > 0, {"n_neighbors": counts}


def exact_outlier_count(points: DataFrame, d: float, m: int) -> DataFrame:
    """Return a single row with ``n_outliers``."""
    return exact_outliers(points, d, m).agg(expr("count(*) AS n_outliers"))


def top_outliers(points: DataFrame, d: float, m: int, k: int) -> DataFrame:
    """Return up to ``k`` outliers with their ``rank``: fewest neighbors first, then smallest id."""
    require_at_least(0, k=k)
    ranked = top_rows(exact_outliers(points, d, m), ["n_neighbors", "point_id"], k)
    return ranked.select("rank", *points.columns, "n_neighbors")


def flag_outliers(points: DataFrame, d: float, m: int) -> DataFrame:
    """Return ``point_id, x, y, is_outlier`` for every point."""
    points = points.select("point_id", "x", "y")
    density_bound = TiledLocations.fewest_neighbors
    counted = count_neighbors_pruned(
        points, Ball.of(d), m, density_bound, keep_crowded=True
    )
    return counted.selectExpr(
        *points.columns, f"n_neighbors BETWEEN 1 AND {m} AS is_outlier"
    )


def exact_outlier_sweep(
    points: DataFrame, ds: Sequence[float], ms: Sequence[int]
) -> DataFrame:
    """Return ``d, m, n_outliers`` for every parameter combination, using a single join."""
    require_at_least(0, m=min(ms))
    outliers = exact_outliers(grid.for_each_distance(points, ds), "d", max(ms), ["d"])
    histogram = outliers.groupBy("d", "n_neighbors").agg(expr("count(*) AS n"))
    default_rows = grid.for_each_distance(
        points.sparkSession.range(1, numPartitions=1), ds
    )
    return (
        grid.for_each_limit(histogram.union(default_rows.selectExpr("d", "0", "0")), ms)
        .filter("n_neighbors <= m")
        .groupBy("d", "m")
        .agg(expr("sum(n) AS n_outliers"))
    )


def grid_class_accuracy(points: DataFrame, d: float, m: int) -> DataFrame:
    """Return ``n_cells, n_points, n_outliers, outlier_share`` for each cell class."""
    cell_counts = (
        grid.assign_cells(flag_outliers(points, d, m), d)
        .groupBy(*grid.CELL)
        .agg(expr("count(*) AS size"), expr("count_if(is_outlier) AS found"))
    )
    cells = grid.classify_cells(grid.cell_neighborhoods(cell_counts), m)
    classes = points.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(grid.CELL_CLASSES))).alias("cell_class")
    )
    return (
        union_all([cells, classes])
        .groupBy("cell_class")
        .agg(
            expr("count(size) AS n_cells"),
            expr("coalesce(sum(size), 0) AS n_points"),
            expr("coalesce(sum(found), 0) AS n_outliers"),
        )
        .selectExpr("*", "try_divide(n_outliers, n_points) AS outlier_share")
    )
