"""k-center with outliers: choose K centers while ignoring up to z points.

The points are aggregated into a weighted coreset on a grid fine enough to have well over K + z
occupied cells, so outliers cannot displace the clusters. Centers are selected from the coreset with
the greedy disk cover of Charikar et al. (2001): K times, pick the disk with the most uncovered
weight. All candidate radii are evaluated in the same K Spark jobs, and only the selected centers
are collected to the driver. The outliers and the radii are then computed on the full dataset.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, posexplode, struct

from pointstream.arguments import require_at_least
from pointstream.functions.literals import double
from pointstream.operators.grid import CELL
from pointstream.operators.kcenter import POINT_COLUMNS, profile_clusters
from pointstream.operators.nearest import nearest_center
from pointstream.plans.checkpoints import materialize, materialize_counted
from pointstream.plans.joins import lookup_join, union_all
from pointstream.plans.ranking import with_positions
from pointstream.plans.small_frames import create_small_df
from pointstream.plans.tiles import Lattice, Tiling

# With this many grid cells per center, plus one per outlier, the cell size is at most a seventh of
# the optimal radius.
SQUARES_PER_CENTER = 256

# Candidate coreset cell sizes are 2**level. If all are too coarse, exact locations are used.
_LEVELS = range(30, -37, -1)
_LEVELS_PER_STRIDE = 6

_GUESSES_PER_SEARCH = 40
_MIN_RADIUS_RATIO = 1.2
_CELLS_PER_RADIUS = 6
# Radius multipliers for the area that a selected disk covers. A factor of 3 gives the approximation
# guarantee, but 1 often does better in practice.
_SLACK_FACTORS = (1, 3)
_TILING = Tiling(CELL, bits=7, margin=_CELLS_PER_RADIUS, by=["trial"])
_CENTER_SCHEMA = "trial int, center_rank bigint, point_id bigint, x double, y double"


def robust_kcenter(points: DataFrame, k: int, z: int) -> DataFrame:
    """Return one row per center and one per ignored outlier, distinguished by ``role``.

    A 'center' row has ``center_rank, point_id, x, y``, the cluster size as ``n_points`` and the
    cluster radius as ``distance``. An 'ignored' row has the point, the rank of its nearest center
    and its ``distance`` to that center. The largest cluster radius is within a constant factor of
    the optimum for any ``k`` and ``z``.
    """
    require_at_least(1, k=k)
    require_at_least(0, z=z)
    points = points.select(*POINT_COLUMNS)
    centers = _select_centers(
        *build_weighted_coreset(points, z + SQUARES_PER_CENTER * k), k, z
    )

    assigned = nearest_center(points, centers, "center_rank").filter("dist_sq > 0")
    outliers = _select_farthest_points(assigned, z)
    inliers = lookup_join(
        points, outliers.select("point_id"), ["point_id"], "left_anti", rows=z
    )
    center_rows = profile_clusters(inliers, centers).selectExpr(
        "'center' AS role",
        "center_rank",
        *POINT_COLUMNS,
        "n_points",
        "radius AS distance",
    )
    outlier_rows = outliers.selectExpr(
        "'ignored' AS role", "center_rank", *POINT_COLUMNS, "sqrt(dist_sq) AS distance"
    )
    return union_all([center_rows, outlier_rows])


def build_weighted_coreset(
    points: DataFrame, min_cells: int
) -> tuple[DataFrame, float]:
    """Return ``point_id, x, y, weight`` for at least ``min_cells`` grid cells, and the cell size.

    If there are too few distinct locations, each gets its own row and the cell size is 0.
    """

    def cell_exprs(level: int) -> list[str]:
        return [f"rint({axis} / {double(2.0**level)}) + 0D" for axis in "xy"]

    def count_coarse_levels(levels: range) -> int:
        counts = [
            f"approx_count_distinct(xxhash64({', '.join(cell_exprs(n))}))"
            for n in levels
        ]
        return sum(
            count < 1.1 * min_cells for count in points.selectExpr(*counts).first()
        )

    start = (
        max(count_coarse_levels(_LEVELS[::_LEVELS_PER_STRIDE]) - 1, 0)
        * _LEVELS_PER_STRIDE
    )
    start += count_coarse_levels(_LEVELS[start : start + _LEVELS_PER_STRIDE])
    for level in [*_LEVELS[start:], None]:
        keys = ["x", "y"] if level is None else map(expr, cell_exprs(level))
        coreset, n_cells = materialize_counted(
            points.groupBy(*keys)
            .agg(
                F.min(struct(*POINT_COLUMNS)).alias("first"),
                F.count("*").alias("weight"),
            )
            .select("first.*", "weight")
        )
        if level is None or n_cells >= min_cells:
            return coreset, 0.0 if level is None else 2.0**level


def _select_centers(coreset: DataFrame, cell_size: float, k: int, z: int) -> DataFrame:
    """Return the centers of the best cover, using a coarse-to-fine search over the radius."""
    high, max_abs_coord = coreset.selectExpr(
        "hypot(max(x) - min(x), max(y) - min(y))", "max(greatest(abs(x), abs(y)))"
    ).first()
    # A smaller radius cannot cover the coreset, or is indistinguishable from rounding error.
    min_radius = max(5 * cell_size, (max_abs_coord or 0.0) * 2.0**-48, 1e-300)
    low = min_radius
    high = max(high or 0.0, min_radius)
    covers = []
    while True:
        n_radii = min(math.ceil(math.log(high / low, 1.1)) + 2, _GUESSES_PER_SEARCH)
        ratio = (high / low) ** (1 / (n_radii - 1))
        trial_centers = _compute_greedy_covers(
            coreset, np.geomspace(low, high, n_radii), k
        )
        covers.append(_select_best_cover(coreset, trial_centers, z))
        radius, centers = min(covers)
        if ratio <= _MIN_RADIUS_RATIO or radius <= min_radius:
            return create_small_df(coreset.sparkSession, centers, _CENTER_SCHEMA).drop(
                "trial"
            )
        low = max(radius / (5 * ratio), min_radius)
        high = radius


def _compute_greedy_covers(
    coreset: DataFrame, radii: np.ndarray, k: int
) -> list[tuple]:
    """Return the greedy cover for each radius and slack factor as ``_CENTER_SCHEMA`` rows."""
    cell_sizes = lit((radii / _CELLS_PER_RADIUS).tolist())
    max_weight_expr = "max(struct(weight, point_id, x, y)) AS point"
    cells = materialize(
        coreset.select("*", posexplode(cell_sizes).alias("guess", "side"))
        .groupBy(
            "guess",
            expr("floor(x / side) AS cell_i"),
            expr("floor(y / side) AS cell_j"),
        )
        .agg(expr(max_weight_expr), expr("sum(weight) AS weight"))
        .select("*", explode(lit(list(_SLACK_FACTORS))).alias("slack"))
        .selectExpr(
            "* EXCEPT (guess)", f"guess * {max(_SLACK_FACTORS)} + slack AS trial"
        )
    )
    centers = []
    selected_cells = np.full((k, (len(radii) + 1) * max(_SLACK_FACTORS), 2), np.inf)
    for step in range(k):
        kernel = partial(_compute_disk_gains, taken=selected_cells[:step])
        gains = _TILING.apply(_TILING.copies(cells), kernel, ["gain", "gap"])
        best = gains.groupBy("trial").agg(
            expr("max(struct(gain, gap, point, cell_i, cell_j))")
        )
        for trial, (_, _, point, *cell) in best.collect():
            centers.append((trial, step + 1, point.point_id, point.x, point.y))
            selected_cells[step, trial] = cell
    return centers


def _compute_disk_gains(
    tiles: pa.Table, lattice: Lattice, taken: np.ndarray
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Compute the uncovered weight around each unselected cell, keeping each trial's maximum.

    Ties are broken by ``gap``, the distance in cells to the nearest selected cell in ``taken``.
    """
    trial, i, j, slack, weight, in_home_tile = (
        tiles[name].to_numpy()
        for name in ("trial", *CELL, "slack", "weight", "at_home")
    )
    gap = np.full(len(trial), 2.0**62)
    for cells in taken:
        gap = np.minimum(gap, np.hypot(i - cells[trial, 0], j - cells[trial, 1]))
    gain = lattice.disk_sums(
        weight * (gap > slack * _CELLS_PER_RADIUS), _CELLS_PER_RADIUS
    )
    gain[(gap == 0) | ~in_home_tile] = -1
    max_gain = np.zeros(trial.max() + 1, gain.dtype)
    np.maximum.at(max_gain, trial, gain)
    return gain == max_gain[trial], {"gain": gain, "gap": gap.astype(np.int64)}


def _select_best_cover(
    coreset: DataFrame, trial_centers: list[tuple], z: int
) -> tuple[float, list[tuple]]:
    """Return the smallest trial radius that covers all but a weight of ``z``, and its centers."""
    centers = create_small_df(coreset.sparkSession, trial_centers, _CENTER_SCHEMA)
    bins = _distance_histogram(
        nearest_center(coreset, centers, "center_rank", ["trial"]), "trial"
    )
    radii = bins.groupBy("trial").agg(
        expr(f"sqrt(max(if(beyond > {z}, outer, 0D))) AS radius")
    )
    center_counts = np.bincount([center[0] for center in trial_centers])
    sort_keys = [
        (radius, -center_counts[trial], trial) for trial, radius in radii.collect()
    ]
    radius, _, best_trial = min(sort_keys, default=(0.0, 0, None))
    return radius, [center for center in trial_centers if center[0] == best_trial]


def _distance_histogram(assigned: DataFrame, *by: str) -> DataFrame:
    """Build a weighted histogram of ``dist_sq``, with log-spaced bins to bound its size.

    Each bin spans ``inner`` to ``outer``. ``beyond`` is the total weight in it and all later bins.
    """
    bins = assigned.groupBy(*by, expr("floor(64 * log2(dist_sq))")).agg(
        F.min("dist_sq").alias("inner"),
        F.max("dist_sq").alias("outer"),
        F.sum("weight").alias("n"),
    )
    window = Window.partitionBy(*by).orderBy(desc("outer"))
    return bins.withColumn("beyond", F.sum("n").over(window))


def _select_farthest_points(assigned: DataFrame, z: int) -> DataFrame:
    """Return the ``z`` farthest points, using a distributed sort of only the top histogram bins."""
    bins = _distance_histogram(assigned.selectExpr("dist_sq", "1L AS weight"))
    (cutoff,) = (
        bins.filter(f"beyond >= {z}").selectExpr("coalesce(max(inner), 0D)").first()
    )
    candidates = materialize(assigned.filter(col("dist_sq") >= cutoff))
    return with_positions(candidates, [desc("dist_sq"), "point_id"])[0].filter(
        f"pos <= {z}"
    )
