"""Assign points to their nearest center.

Up to ``MAX_SHIPPED_CENTERS`` centers are serialized in the task closure, so the points are neither
shuffled nor compared with every center. Larger sets of centers fall back to a distance join.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, expr, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from pointstream.operators.proximity import near_pairs
from pointstream.plans.batches import iter_chunks
from pointstream.plans.checkpoints import (
    materialize,
    materialize_counted,
    materialize_measured,
)
from pointstream.plans.joins import salted_join, union_all

MAX_SHIPPED_CENTERS = 50_000
_POINTS_PER_CHUNK = 100_000
_DISTANCES_PER_BLOCK = 32_000


class _Layout(NamedTuple):
    """One set of centers sorted by id, with the ``by`` column values that identify it."""

    name: tuple
    ids: np.ndarray
    x: np.ndarray
    y: np.ndarray


def nearest_center(
    points: DataFrame,
    centers: DataFrame,
    key: str = "center_id",
    by: Sequence[str] = (),
    farthest_only: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the ``key`` of each point's nearest center and ``dist_sq``; ties go to the smaller key.

    Both are null if there are no centers. The ``by`` columns group ``centers`` into alternative
    layouts: every point then appears once per layout, with those columns added. With
    ``farthest_only``, points that cannot determine a layout's radius may be dropped.

    To return only some columns besides ``x, y``, list them in ``keep`` instead of dropping the
    others first: the fallback join uses the ids of duplicate points to salt their location.
    """
    centers = centers.select(*by, key, "x", "y")
    center_rows = centers.limit(MAX_SHIPPED_CENTERS + 1).collect()
    drop_cols = [] if keep is None else set(points.columns) - {"x", "y", *keep}
    if len(center_rows) > MAX_SHIPPED_CENTERS:
        keep_cols = [name for name in points.columns if name not in drop_cols]
        assigned = salted_join(
            points, _search_expanding_radius(points, centers, key, by), ["x", "y"]
        )
        by_cols = [f"_layout.{name}" for name in by]
        return assigned.selectExpr(
            *keep_cols, *by_cols, f"_best.near_center AS {key}", "_best.dist_sq"
        )
    points = points.drop(*drop_cols)
    if not center_rows and not by:
        return points.selectExpr(
            "*", f"bigint(NULL) AS {key}", "double(NULL) AS dist_sq"
        )

    by_layout = defaultdict(list)
    for row in center_rows:
        by_layout[tuple(row[: len(by)])].append(tuple(row[len(by) :]))
    layouts = [
        _Layout(name, *map(np.array, zip(*sorted(rows))))
        for name, rows in by_layout.items()
    ]
    new_fields = [StructField(key, LongType()), StructField("dist_sq", DoubleType())]
    schema = StructType(
        [*points.schema, *centers.schema.fields[: len(by)], *new_fields]
    )
    assign_fn = partial(
        _assign_batches, layouts, to_arrow_schema(schema), farthest_only
    )
    return points.mapInArrow(assign_fn, schema)


def _assign_batches(
    layouts: list[_Layout],
    schema: pa.Schema,
    farthest_only: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, _POINTS_PER_CHUNK):
        x = batch["x"].to_numpy()
        y = batch["y"].to_numpy()
        for layout in layouts:
            by_cols = [pa.repeat(value, len(batch)) for value in layout.name]
            ids, dist_sq = _find_nearest(x, y, layout)
            assigned = pa.record_batch(
                [*batch.columns, *by_cols, ids, dist_sq], schema=schema
            )
            yield (
                assigned.filter(dist_sq == dist_sq.max()) if farthest_only else assigned
            )


def _find_nearest(
    x: np.ndarray, y: np.ndarray, layout: _Layout
) -> tuple[np.ndarray, np.ndarray]:
    """Return the id of each point's nearest center and the squared distance to it.

    Splits the points into blocks at the median, k-d tree style, and prunes the centers that cannot
    be nearest to any point in a block.
    """
    ids = np.empty(len(x), dtype=np.int64)
    dist_sq = np.empty(len(x))
    stack = [(np.arange(len(x)), np.arange(len(layout.ids)))]
    while stack:
        rows, candidates = stack.pop()
        block_x, block_y = x[rows], y[rows]
        min_dx_sq, max_dx_sq = _axis_dist_sq_bounds(block_x, layout.x[candidates])
        min_dy_sq, max_dy_sq = _axis_dist_sq_bounds(block_y, layout.y[candidates])
        candidates = candidates[min_dx_sq + min_dy_sq <= (max_dx_sq + max_dy_sq).min()]
        if len(rows) * len(candidates) > _DISTANCES_PER_BLOCK and (
            mid := len(rows) // 2
        ):
            rows = rows[np.argpartition(max(block_x, block_y, key=np.ptp), mid)]
            stack += [(rows[:mid], candidates), (rows[mid:], candidates)]
            continue
        dx = block_x[:, None] - layout.x[candidates]
        dy = block_y[:, None] - layout.y[candidates]
        pairwise_dist_sq = dx * dx + dy * dy
        nearest_idx = pairwise_dist_sq.argmin(axis=1)
        ids[rows] = layout.ids[candidates[nearest_idx]]
        dist_sq[rows] = pairwise_dist_sq[np.arange(len(rows)), nearest_idx]
    return ids, dist_sq


def _axis_dist_sq_bounds(
    coords: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each center's min and max squared distance to the range of ``coords`` on one axis."""
    below = coords.min() - centers
    above = centers - coords.max()
    return np.maximum(np.maximum(below, above), 0) ** 2, np.minimum(below, above) ** 2


def _search_expanding_radius(
    points: DataFrame, centers: DataFrame, key: str, by: Sequence[str]
) -> DataFrame:
    """Return ``x, y, _layout, _best``, doubling the radius until all locations are matched."""
    layout = struct(*by or [lit(0)]).alias("_layout")
    distinct_centers, metrics = materialize_measured(
        centers.groupBy(layout, "x", "y").agg(expr(f"min({key}) AS center")),
        spacing="greatest(max(x) - min(x), max(y) - min(y)) / sqrt(count(*))",
    )
    radius = metrics["spacing"] / 16 or 1.0
    keys = ["_layout", "x", "y"]
    layouts = distinct_centers.agg(collect_set("_layout")).scalar()
    locations = points.select("x", "y").distinct().withColumn("_layout", layouts)
    unmatched = materialize(locations.withColumn("_layout", explode("_layout")))
    matches = []
    while True:
        pairs = near_pairs(unmatched, distinct_centers, radius, ["_layout"])
        nearest = pairs.groupBy(*keys).agg(
            expr("min(struct(dist_sq, near_center)) AS _best")
        )
        matches.append(materialize(nearest))
        unmatched, n_unmatched = materialize_counted(
            unmatched.join(matches[-1], keys, "left_anti")
        )
        if not n_unmatched:
            return union_all(matches)
        radius *= 2
