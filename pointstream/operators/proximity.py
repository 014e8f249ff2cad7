"""The distance join and two optimizations that reduce its input.

Duplicate points are aggregated into one weighted location before any join, and points in dense
areas are pruned without computing any distances.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from pointstream.functions.geometry import Ball, squared_norm
from pointstream.functions.literals import Parameter
from pointstream.plans.joins import can_broadcast, lookup_join, salted_join

BUCKET = ("bucket_i", "bucket_j")
DISTANCE_SQ = squared_norm("x - near_x", "y - near_y")

# Up to this many probes can be exploded cheaply into finer buckets, which cover a ball more tightly.
_SMALL_PROBE_COUNT = 2_000


def locations(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct ``x, y`` locations with the number of points at each as ``weight``."""
    return points.groupBy(*by, "x", "y").agg(expr("count(*) AS weight"))


def with_bucket(points: DataFrame, ball: Ball) -> DataFrame:
    """Add the bucket that contains each point."""
    return points.selectExpr(
        "*", f"{ball.bucket('x')} AS bucket_i", f"{ball.bucket('y')} AS bucket_j"
    )


def with_touched_buckets(points: DataFrame, ball: Ball) -> DataFrame:
    """Explode each point into one row per bucket that its ball overlaps."""
    exploded_x = points.selectExpr(
        "*", f"explode({ball.buckets_touched('x')}) AS bucket_i"
    )
    return exploded_x.selectExpr(
        "*", f"explode({ball.buckets_touched('y')}) AS bucket_j"
    )


def near_pairs(
    probes: DataFrame,
    targets: DataFrame,
    d: Parameter | Ball,
    by: Sequence[str] = (),
    *,
    n_probes: int | None = None,
    n_targets: int | None = None,
) -> DataFrame:
    """Join each probe to the targets in its ``by`` group that lie within ``d`` of it.

    The result has the probe's columns, the target's prefixed with ``near_``, and ``dist_sq``.
    Buckets with many targets are salted to avoid skew. A side is broadcast only if its row count
    is given and small, in which case the other side is not shuffled.
    """
    ball, join_keys = Ball.of(d), [*by, *BUCKET]
    if n_probes is not None and n_probes <= _SMALL_PROBE_COUNT:
        ball = ball.with_finer_buckets(5)
    target_aliases = [
        f"{name} AS near_{name}" for name in targets.columns if name not in by
    ]
    bucketed_probes = with_touched_buckets(probes, ball)
    bucketed_targets = with_bucket(targets, ball).selectExpr(
        *join_keys, *target_aliases
    )
    if can_broadcast(n_targets):
        joined = bucketed_probes.join(broadcast(bucketed_targets), join_keys)
    elif n_probes is not None and can_broadcast(n_probes * Ball.MAX_BUCKETS):
        joined = bucketed_targets.join(broadcast(bucketed_probes), join_keys)
    else:
        joined = salted_join(bucketed_targets, bucketed_probes, join_keys)
    candidates = joined.selectExpr(
        "* EXCEPT (bucket_i, bucket_j)", f"{DISTANCE_SQ} AS dist_sq"
    )
    return candidates.filter(f"dist_sq <= {ball.squared}")


def prune_dense_points(
    points: DataFrame,
    d: Parameter | Ball,
    m: int | str,
    by: Sequence[str] = (),
    n_points: int | None = None,
) -> DataFrame:
    """Return the points that may have at most ``m`` neighbors within ``d``.

    The plane is divided into squares whose points are all mutual neighbors, and squares with more
    than ``m`` points are dropped. At most ``m`` points remain per square, so any location is near
    only O(``m``) of them. A distance join that probes from these points is therefore linear in the
    size of its other side, however dense that side is.
    """
    ball = Ball.of(d)
    keys = [*by, "_square_x", "_square_y"]
    binned = points.selectExpr(
        "*", f"{ball.clique('x')} AS _square_x", f"{ball.clique('y')} AS _square_y"
    )
    sparse_squares = (
        binned.groupBy(*keys).agg(expr("count(*) AS size")).filter(f"size <= {m}")
    )
    return lookup_join(binned, sparse_squares, keys, "left_semi", rows=n_points).select(
        *points.columns
    )
