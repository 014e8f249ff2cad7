"""Local outlier factor (LOF; Breunig et al., 2000), for data where no single radius fits.

The k-nearest-neighbor graph is ``k`` times the size of the input, so it is never stored or shuffled
in full. A single Z-order sort resolves every factor whose neighbors, and their neighbors, lie well
inside one chunk of the sorted data. Only the rest are marked *pending* and computed with joins.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pointstream.arguments import require_at_least
from pointstream.operators import scores
from pointstream.operators.scores import (
    find_cross_chunk_neighbors,
    find_local_neighbors,
)
from pointstream.plans import curve
from pointstream.plans.batches import iter_chunks
from pointstream.plans.checkpoints import materialize_table
from pointstream.plans.joins import lookup_join, union_all

_PLACE, _NEAR = ["x", "y"], ["near_x", "near_y"]
_NEAR_ALIASES = ("x AS near_x", "y AS near_y")
_LOCAL_FACTOR_SCHEMA = (
    f"{scores.SCORED_SCHEMA}, spread double, factor double, is_pending boolean,"
    " neighbors array<struct<dist_sq: double, near_x: double, near_y: double>>"
)


def local_outlier_factors(points: DataFrame, k: int) -> DataFrame:
    """Return the local outlier factor of each point as ``point_id, factor``.

    Duplicate points count as one location. A location's k-distance is the distance to the farthest
    of its ``k`` nearest neighbors, excluding itself. Its ``spread`` is its mean reachability
    distance: the mean distance to those neighbors, each clamped to at least that neighbor's
    k-distance. The factor is the mean ratio of its spread to theirs, so it is about 1 inside a
    cluster of any density and higher where a point's neighborhood is sparser than its neighbors'.
    It is null if there are at most ``k`` locations or a neighbor's spread is 0.
    """
    require_at_least(1, k=k)
    score_fn = partial(_compute_local_factors, k=k, chunk_size=scores.POINTS_PER_CHUNK)
    ordered = curve.sort_by_z_order(points.select("point_id", *_PLACE))
    scored = materialize_table(
        scores.with_pending_levels(ordered.mapInArrow(score_fn, _LOCAL_FACTOR_SCHEMA))
    )
    locations = _aggregate_locations(scored)
    n_locations, n_pending = locations.selectExpr(
        "count(*)", "count_if(is_pending)"
    ).first()
    if n_locations <= k:
        return points.selectExpr("point_id", "double(NULL) AS factor")
    pending = scored.where("is_pending").select("point_id", *_PLACE)
    joined = lookup_join(
        pending, _compute_pending_factors(locations, k), _PLACE, rows=n_pending
    )
    resolved = scored.where("NOT is_pending")
    return union_all(df.select("point_id", "factor") for df in (resolved, joined))


def _aggregate_locations(scored: DataFrame) -> DataFrame:
    """Deduplicate to one row per location.

    A location whose duplicates span several chunks has zero clearance in all of them.
    """
    first_rows = scored.where("weight > 0")
    agg_cols = ("point_id", "weight", "bound_sq", "clearance", "level", "is_pending")
    on_boundary = first_rows.where("clearance = 0").groupBy(*_PLACE)
    merged = materialize_table(
        on_boundary.agg(*[F.min(name).alias(name) for name in agg_cols])
    )
    return union_all([first_rows.where("clearance > 0"), merged])


def _compute_pending_factors(locations: DataFrame, k: int) -> DataFrame:
    """Return ``x, y, factor`` for the pending locations."""
    local_graph = locations.where("is_pending AND level IS NULL").select(
        *_PLACE, "neighbors"
    )
    graph = materialize_table(
        local_graph.union(find_cross_chunk_neighbors(locations, k))
    )
    # In 2D a location is among the k nearest neighbors of at most 6k others, so there is no skew.
    edges = graph.selectExpr(*_PLACE, "inline(neighbors)")
    external_neighbors = edges.select(*_NEAR).subtract(graph.select(*_PLACE))
    resolved = locations.where("NOT is_pending").selectExpr(
        *_NEAR_ALIASES, "bound_sq", "spread"
    )
    frontier = materialize_table(
        lookup_join(resolved, external_neighbors, _NEAR, "left_semi")
    )

    k_distances = graph.selectExpr(
        *_NEAR_ALIASES, "array_max(neighbors.dist_sq) AS reach_sq"
    )
    spreads = materialize_table(
        edges.join(
            k_distances.union(frontier.select(*_NEAR, "bound_sq")).hint("merge"), _NEAR
        )
        .groupBy(*_PLACE)
        .agg(expr("avg(sqrt(greatest(dist_sq, reach_sq))) AS spread"))
    )
    near_spreads = spreads.selectExpr(*_NEAR_ALIASES, "spread").union(
        frontier.select(*_NEAR, "spread")
    )
    return (
        edges.join(near_spreads.hint("merge"), _NEAR)
        .groupBy(*_PLACE)
        .agg(
            expr(
                "if(min(spread) > 0, avg(try_divide(1D, spread)), NULL) AS near_density"
            )
        )
        .join(spreads.hint("merge"), _PLACE)
        .selectExpr(*_PLACE, "spread * near_density AS factor")
    )


def _compute_local_factors(
    batches: Iterator[pa.RecordBatch], k: int, chunk_size: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, chunk_size):
        yield _compute_chunk_factors(chunk, k)


def _compute_chunk_factors(chunk: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Compute factors within one chunk, returning one row per point.

    The first row of a pending location includes its neighbor list if that list is final.
    """
    x = chunk["x"].to_numpy()
    y = chunk["y"].to_numpy()
    is_first, location_idx = curve.index_distinct_locations(x, y)
    ids = chunk["point_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    ids = ids[is_first]
    x = x[is_first]
    y = y[is_first]
    neighbor_idx, dist_sq = find_local_neighbors(ids, x, y, k)
    k_dist_sq = dist_sq[:, -1]
    clearance = curve.clearance(x, y)
    spread = np.sqrt(np.maximum(dist_sq, k_dist_sq[neighbor_idx])).mean(axis=1)
    density = 1 / np.where(spread > 0, spread, np.nan)
    factor = spread * density[neighbor_idx].mean(axis=1)

    has_exact_knn = k_dist_sq < clearance * clearance
    has_exact_spread = has_exact_knn & has_exact_knn[neighbor_idx].all(axis=1)
    is_pending = ~(has_exact_spread & has_exact_spread[neighbor_idx].all(axis=1))
    # Distances between distinct locations can underflow to 0, and a bound of 0 has no search level.
    bound_sq = np.where(
        has_exact_knn, k_dist_sq, np.maximum(k_dist_sq, np.finfo(float).tiny)
    )

    emit_neighbors = has_exact_knn & is_pending
    emitted_idx = neighbor_idx[emit_neighbors].ravel()
    neighbor_structs = pa.StructArray.from_arrays(
        [dist_sq[emit_neighbors].ravel(), x[emitted_idx], y[emitted_idx]],
        ["dist_sq", *_NEAR],
    )
    end_offsets = k * np.cumsum(emit_neighbors[location_idx] & is_first)
    new_cols = {
        "weight": is_first.astype(np.int64),
        "bound_sq": bound_sq[location_idx],
        "clearance": clearance[location_idx],
        "spread": spread[location_idx],
        "factor": pa.array(factor[location_idx], from_pandas=True),
        "is_pending": is_pending[location_idx],
        "neighbors": pa.ListArray.from_arrays(
            np.append(0, end_offsets), neighbor_structs
        ),
    }
    return pa.record_batch(
        [*chunk.columns, *new_cols.values()], [*chunk.column_names, *new_cols]
    )
