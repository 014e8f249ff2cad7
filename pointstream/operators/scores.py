"""k-NN outlier scores: the distance from each point to its M-th nearest neighbor.

A point is an outlier exactly when D is below its score, so scores rank outliers without fixing D.
They are exact regardless of how far away the neighbors are, and are computed in two steps:

1. Sort the points along a Z-order curve and score each chunk locally. The local score is final for
   every point whose distance to the chunk boundary exceeds that score.
2. For the few remaining points, the local score is an upper bound used as the radius of a distance
   join. The bucket size depends on the bound, and only points near a boundary are joined.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, percentile_approx

from pointstream.arguments import require_at_least
from pointstream.functions.geometry import MAX_COORDINATE, Ball
from pointstream.operators.proximity import near_pairs
from pointstream.plans import curve
from pointstream.plans.batches import iter_chunks
from pointstream.plans.checkpoints import materialize_measured
from pointstream.plans.joins import can_broadcast, union_all
from pointstream.plans.ranking import top_rows

# Task memory depends on the chunk size and the number of bounding boxes expanded at once.
POINTS_PER_CHUNK = 150_000
_BOXES_PER_STEP = 20_000
_PROBES_PER_SLICE = 1_000
_FANOUT = 8
_PLANE_DIAMETER_SQ = 8 * MAX_COORDINATE**2
SCORED_SCHEMA = "point_id bigint, x double, y double, weight bigint, bound_sq double, clearance double"

# Buckets at level L have side 4**L, at least twice the search radius of the probes at that level.
_LEVEL_EXPR = "int(ceil(log2(2.001D * sqrt(bound_sq)) / 2))"
_BOUND_BALL = Ball(
    radius="sqrt(bound_sq)", squared="bound_sq", bucket_side="power(4D, level)"
)


def distance_scores(points: DataFrame, m: int) -> DataFrame:
    """Return ``point_id, score``. Scores are null if there are at most ``m`` points in total."""
    require_at_least(1, m=m)
    score_locally = partial(_score_locally, m=m, chunk_size=POINTS_PER_CHUNK)
    ordered = curve.sort_by_z_order(points.select("point_id", "x", "y"))
    local_scores = with_pending_levels(
        ordered.mapInPandas(score_locally, SCORED_SCHEMA)
    )
    scored, metrics = materialize_measured(
        local_scores, n_points="count(*)", n_open="count(level)"
    )
    if metrics["n_points"] <= m:
        return scored.selectExpr("point_id", "double(NULL) AS score")
    resolved = scored.where("level IS NULL").selectExpr(
        "point_id", "sqrt(bound_sq) AS score"
    )
    if not metrics["n_open"]:
        return resolved
    return resolved.union(_score_across_chunks(scored, m))


def choose_outlier_distance(
    points: DataFrame, m: int, shares: Sequence[float]
) -> DataFrame:
    """Return ``target_share, n_points, d``, where ``d`` yields roughly that share of outliers."""
    quantiles = percentile_approx("score", [1.0 - share for share in shares], 10_000)
    targets = lit([float(share) for share in shares])
    return (
        distance_scores(points, m)
        .agg(
            expr("count(*) AS n_points"),
            targets.alias("target_share"),
            quantiles.alias("d"),
        )
        .selectExpr("n_points", "inline(arrays_zip(target_share, d))")
        .select("target_share", "n_points", "d")
    )


def find_local_neighbors(
    ids: np.ndarray, x: np.ndarray, y: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each location's ``k`` nearest neighbors (step 1).

    Locations must be distinct. Neighbors are ordered by distance, then by id. If the chunk has too
    few locations, each gets its own index and the maximum possible distance as placeholders.
    """
    knn_idx = np.arange(len(x)).repeat(k).reshape(-1, k)
    knn_dist_sq = np.full(knn_idx.shape, _PLANE_DIAMETER_SQ)
    if len(x) > k:
        for probe, neighbor, dist_sq in _find_knn_candidates(
            x, y, np.arange(len(x)), k
        ):
            rows, starts = np.unique(probe, return_index=True)
            order = np.lexsort(
                (ids[neighbor], np.where(neighbor == probe, np.inf, dist_sq), probe)
            )
            top_k = order[starts[:, None] + np.arange(k)]
            knn_idx[rows], knn_dist_sq[rows] = neighbor[top_k], dist_sq[top_k]
    return knn_idx, knn_dist_sq


def find_cross_chunk_neighbors(locations: DataFrame, k: int) -> DataFrame:
    """Return ``x, y, neighbors`` for the distinct scored locations that have a ``level`` (step 2).

    ``neighbors`` holds the ``dist_sq, near_x, near_y`` of the ``k`` nearest neighbors, with ties
    broken by the smaller id.
    """
    pairs = _find_cross_chunk_pairs(locations).where("x != near_x OR y != near_y")
    nearest = top_rows(pairs, ["dist_sq", "near_point_id"], k, ["x", "y"])
    neighbors_agg = expr("collect_list(struct(dist_sq, near_x, near_y)) AS neighbors")
    return nearest.groupBy("x", "y").agg(neighbors_agg)


def with_pending_levels(local_scores: DataFrame) -> DataFrame:
    """Add the bucket ``level`` for local scores that may not be final, and null for the rest."""
    return local_scores.selectExpr(
        "*", f"if(bound_sq >= clearance * clearance, {_LEVEL_EXPR}, NULL) AS level"
    )


def _find_cross_chunk_pairs(scored: DataFrame) -> DataFrame:
    # Coarse levels join against nearly all points but have few probes, so broadcast the probes.
    level_sizes = dict(
        scored.where("level IS NOT NULL").groupBy("level").count().collect()
    )
    broadcast_levels, n_broadcast = [], 0
    for level in sorted(level_sizes, reverse=True):
        if can_broadcast((n_broadcast + level_sizes[level]) * Ball.MAX_BUCKETS):
            broadcast_levels.append(level)
            n_broadcast += level_sizes.pop(level)
    searches = [(broadcast_levels, n_broadcast), (list(level_sizes), None)]
    return union_all(
        _find_pairs_within_bounds(scored, levels, size)
        for levels, size in searches
        if levels
    )


def _score_across_chunks(scored: DataFrame, m: int) -> DataFrame:
    nearest = top_rows(
        _find_cross_chunk_pairs(scored), ["dist_sq"], m + 1, ["point_id"]
    )
    window = Window.partitionBy("point_id").orderBy("dist_sq")
    return (
        nearest.withColumn("n_neighbors", F.sum("near_weight").over(window))
        .where(f"n_neighbors > {m}")
        .groupBy("point_id")
        .agg(expr("sqrt(min(dist_sq)) AS score"))
    )


def _find_pairs_within_bounds(
    scored: DataFrame, levels: list[int], n_probes: int | None
) -> DataFrame:
    levels_sql = ", ".join(map(str, levels))
    probes = scored.where(f"level IN ({levels_sql})").select(
        "point_id", "x", "y", "bound_sq", "level"
    )
    targets = (
        scored.where("weight > 0")
        .selectExpr(
            "point_id",
            "x",
            "y",
            "weight",
            "clearance",
            f"explode(array({levels_sql})) level",
        )
        .where(f"clearance <= {_BOUND_BALL.bucket_side}")
        .drop("clearance")
    )
    return near_pairs(probes, targets, _BOUND_BALL, ["level"], n_probes=n_probes)


def _score_locally(
    batches: Iterator[pd.DataFrame], m: int, chunk_size: int
) -> Iterator[pd.DataFrame]:
    """Score each Z-order chunk independently. Only a location's first row carries its weight."""
    for chunk in iter_chunks(batches, chunk_size):
        x = chunk["x"].to_numpy()
        y = chunk["y"].to_numpy()
        is_first, location_idx = curve.index_distinct_locations(x, y)
        x = x[is_first]
        y = y[is_first]
        weight = np.bincount(location_idx)
        yield chunk.assign(
            weight=weight[location_idx] * is_first,
            bound_sq=_squared_scores(x, y, weight, m)[location_idx],
            clearance=curve.clearance(x, y)[location_idx],
        )


def _squared_scores(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray, m: int
) -> np.ndarray:
    """Return the squared distance within which each location has more than ``m`` points."""
    if weight.sum() <= m:
        return np.full(len(x), _PLANE_DIAMETER_SQ)
    scores = np.zeros(len(x))
    for probe, neighbor, dist_sq in _find_knn_candidates(
        x, y, np.flatnonzero(weight <= m), m
    ):
        rows, starts = np.unique(probe, return_index=True)
        order = np.lexsort((dist_sq, probe))
        cum_weight = np.concatenate([[0], np.cumsum(weight[neighbor[order]])])
        scores[rows] = dist_sq[
            order[cum_weight.searchsorted(cum_weight[starts] + m + 1) - 1]
        ]
    return scores


def _find_knn_candidates(
    x: np.ndarray, y: np.ndarray, probes: np.ndarray, m: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bound each probe's ``m``-NN distance by its Z-order neighbors, then search that radius."""
    half_window, tree = m + 4, _build_box_tree(x, y)
    window_x, window_y = (
        sliding_window_view(
            np.pad(values, half_window, constant_values=np.inf), 2 * half_window + 1
        )
        for values in (x, y)
    )
    for start in range(0, len(probes), _PROBES_PER_SLICE):
        rows = probes[start : start + _PROBES_PER_SLICE]
        dx = window_x[rows] - x[rows, None]
        dy = window_y[rows] - y[rows, None]
        bound_sq = np.sort(dx * dx + dy * dy, axis=1)[:, m]
        for probe, neighbor, dist_sq in _search_box_tree(
            tree, x[rows], y[rows], bound_sq
        ):
            yield rows[probe], neighbor, dist_sq


def _search_box_tree(
    tree: list[list[np.ndarray]], x: np.ndarray, y: np.ndarray, bound_sq: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (probe, location, squared distance) within each bound, in probe order.

    A loose bound can match the whole chunk, so a batch of probes that hits too many boxes is split
    in half. All pairs for a given probe are yielded in the same batch.
    """

    def axis_dist_sq(
        values: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> np.ndarray:
        values = values[probe].repeat(_FANOUT)
        low = lows.take(node, axis=0).ravel()
        high = highs.take(node, axis=0).ravel()
        return (np.minimum(np.maximum(values, low), high) - values) ** 2

    stack = [(0, np.arange(len(x)), np.zeros(len(x), dtype=np.int64))]
    while stack:
        depth, probe, node = stack.pop()
        if len(probe) > _BOXES_PER_STEP and probe[0] < probe[-1]:
            split = probe.searchsorted((probe[0] + probe[-1]) // 2, side="right")
            stack += [
                (depth, probe[split:], node[split:]),
                (depth, probe[:split], node[:split]),
            ]
            continue
        min_x, max_x, min_y, max_y = tree[depth]
        dist_sq = axis_dist_sq(x, min_x, max_x) + axis_dist_sq(y, min_y, max_y)
        matches = np.flatnonzero(dist_sq <= bound_sq[probe].repeat(_FANOUT))
        parent = matches // _FANOUT
        probe, node = probe[parent], node[parent] * _FANOUT + matches % _FANOUT
        if depth + 1 < len(tree):
            stack.append((depth + 1, probe, node))
        else:
            yield probe, node, dist_sq[matches]


def _build_box_tree(x: np.ndarray, y: np.ndarray) -> list[list[np.ndarray]]:
    """Build a bounding-box tree over consecutive points, listing its levels from root to leaves."""
    levels, edges = [], [x, x, y, y]
    while not levels or len(edges[0]) > 1:
        padded = (
            np.pad(edge, (0, -len(edge) % _FANOUT), constant_values=np.nan)
            for edge in edges
        )
        levels.insert(0, [edge.reshape(-1, _FANOUT) for edge in padded])
        edges = [
            ufunc.reduce(edge, axis=1)
            for ufunc, edge in zip((np.fmin, np.fmax) * 2, levels[0])
        ]
    return levels
