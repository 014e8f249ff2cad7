"""k-center clustering: choose K points to minimize the maximum distance to the nearest center.

Farthest-first traversal is a 2-approximation of the optimal radius (Gonzalez, 1985). The
two-round variant needs a single shuffle and is a 4-approximation (Malkomes et al., 2015).
Points are rows with a unique ``point_id`` and finite ``x, y``. Results are deterministic given the
ids and the ``seed``, regardless of how the input is stored or partitioned.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, inline, lit, struct

from pointstream.arguments import require_at_least
from pointstream.functions.draws import uniform
from pointstream.operators.nearest import nearest_center
from pointstream.operators.traversal import TraversalSpec, traverse, traverse_groups
from pointstream.plans.checkpoints import materialize_counted
from pointstream.plans.joins import union_all
from pointstream.plans.small_frames import pinned

POINT_COLUMNS = ("point_id", "x", "y")


def farthest_first_centers(
    points: DataFrame, k: int, seed: int | None = None
) -> DataFrame:
    """Select centers farthest-first: ``center_rank, point_id, x, y`` and the ``radius`` at each rank.

    The first center is the smallest ``point_id``, or a random point if a ``seed`` is given.
    """
    require_at_least(1, k=k)
    (start,) = [None] if seed is None else _sample_points(points, 1, seed)
    return traverse(
        points.select(*POINT_COLUMNS), {0: TraversalSpec(k, first=start)}
    ).drop("group_id")


def kcenter_random_restarts(
    points: DataFrame, k: int, trials: int, seed: int
) -> DataFrame:
    """Run traversals from random starts: ``trial, center_rank, point_id, radius, is_best``."""
    require_at_least(1, k=k, trials=trials)
    starts = _sample_points(points, trials, seed)
    specs = {
        trial: TraversalSpec(k, first=start)
        for trial, start in enumerate(starts, start=1)
    }
    runs = (
        traverse(points.select(*POINT_COLUMNS), specs)
        .groupBy(expr("group_id AS trial"))
        .agg(
            expr("min(radius) AS radius"),
            expr("collect_list(struct(center_rank, point_id)) AS centers"),
        )
    )
    is_best = (
        col("trial") == runs.selectExpr("min_by(trial, struct(radius, trial))").scalar()
    )
    return runs.select("trial", inline("centers"), "radius", is_best.alias("is_best"))


def balanced_group_count(n_points: int, k: int) -> int:
    """Return the group count at which each group is about as large as the combined coreset."""
    return max(1, math.ceil(math.sqrt(n_points / k)))


def kcenter_coreset(
    points: DataFrame,
    k: int,
    n_groups: int | None = None,
    seed: int | None = None,
    n_points: int | None = None,
) -> DataFrame:
    """Select ``k`` farthest-first centers per group: ``group_id, center_rank, point_id, x, y``.

    Points are grouped by id modulo ``n_groups``, or randomly if a ``seed`` is given. Pass
    ``n_points``, if known, to avoid counting the input.
    """
    require_at_least(1, k=k)
    if n_groups is None:
        n_points = points.count() if n_points is None else n_points
        n_groups = balanced_group_count(n_points, k)
    require_at_least(1, n_groups=n_groups)
    if seed is None:
        group_id = expr(f"pmod(point_id, {n_groups})")
    else:
        group_id = floor(uniform(seed, "group", "point_id") * n_groups)
    grouped = points.select(
        *POINT_COLUMNS, group_id.alias("group_id"), lit(k).alias("k")
    )
    return traverse_groups(grouped, n_points).drop("radius")


def centers_of_coreset(coreset: DataFrame, k: int) -> DataFrame:
    """Traverse the combined coreset to select the final centers: ``center_rank, point_id, x, y``."""
    merged, n_rows = materialize_counted(
        coreset.selectExpr(*POINT_COLUMNS, "0L AS group_id", f"{k} AS k")
    )
    return pinned(traverse_groups(merged, n_rows).select("center_rank", *POINT_COLUMNS))


def kcenter_centers(
    points: DataFrame,
    k: int,
    n_groups: int | None = None,
    seed: int | None = None,
    n_points: int | None = None,
) -> DataFrame:
    """Run two-round k-center and return ``center_rank, point_id, x, y``."""
    return centers_of_coreset(kcenter_coreset(points, k, n_groups, seed, n_points), k)


def with_location_id(points: DataFrame, seed: int) -> DataFrame:
    """Derive ``point_id`` from a hash of the coordinates, for points without stable ids.

    Duplicate points share an id, which a traversal treats the same as if their ids were distinct.
    """
    return points.selectExpr(
        f"xxhash64({seed}L, x, y) AS point_id", "x + 0D AS x", "y + 0D AS y"
    )


def kcenter_variants(
    points: DataFrame, k_values: Sequence[int], group_counts: Sequence[int]
) -> DataFrame:
    """Compute two-round centers for every combination of ``k`` and ``n_groups``.

    The traversal for a smaller ``k`` is a prefix of the one for a larger ``k``, so each grouping of
    the points is traversed only once, for the largest ``k``.
    """
    require_at_least(1, k=min(k_values))
    stride = max(k_values) + 1
    explode_k = f"explode(array({', '.join(f'{k}L' for k in set(k_values))})) AS k"
    coresets = union_all(
        kcenter_coreset(points, max(k_values), n_groups)
        .selectExpr("center_rank", *POINT_COLUMNS, explode_k)
        .filter("center_rank <= k")
        .selectExpr(*POINT_COLUMNS, "k", f"{n_groups * stride} + k AS group_id")
        for n_groups in set(group_counts)
    )
    return traverse_groups(*materialize_counted(coresets)).selectExpr(
        f"group_id % {stride} AS k",
        f"group_id DIV {stride} AS n_groups",
        "center_rank",
        *POINT_COLUMNS,
    )


def squared_radius(
    points: DataFrame, centers: DataFrame, key: str = "center_rank"
) -> float | None:
    """Return the maximum squared distance to the nearest center, or None if there are no points."""
    assigned = nearest_center(points, centers, key, farthest_only=True, keep=())
    return assigned.agg(F.max("dist_sq")).first()[0]


def profile_clusters(
    points: DataFrame, centers: DataFrame, key: str = "center_rank"
) -> DataFrame:
    """Add summary statistics of the points assigned to each center.

    Columns: ``n_points``, ``reach_sq`` (maximum squared distance), ``radius`` (maximum distance),
    ``mean_distance`` and ``sse`` (sum of squared distances). All are 0 for an empty cluster.
    """
    assigned = nearest_center(points, centers, key, keep=()).select(key, "dist_sq")
    passthrough_aggs = [
        expr(f"max({name}) AS {name}") for name in centers.columns if name != key
    ]
    return (
        union_all([centers, assigned])
        .groupBy(key)
        .agg(
            *passthrough_aggs,
            expr("count(dist_sq) AS n_points"),
            expr("coalesce(max(dist_sq), 0D) AS reach_sq"),
            expr("coalesce(sqrt(max(dist_sq)), 0D) AS radius"),
            expr("coalesce(avg(sqrt(dist_sq)), 0D) AS mean_distance"),
            expr("coalesce(sum(dist_sq), 0D) AS sse"),
        )
    )


def _sample_points(points: DataFrame, n: int, seed: int) -> list[tuple | None]:
    """Sample ``n`` points uniformly with replacement, in one scan."""
    sample_aggs = [
        F.min(struct(uniform(seed, f"start {index}", "point_id"), *POINT_COLUMNS))
        for index in range(n)
    ]
    return [sample and tuple(sample[1:]) for sample in points.agg(*sample_aggs).first()]
