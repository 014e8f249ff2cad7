"""A fixed-size, mergeable sketch for solving k-center over any number of points.

The sketch uses the finest power-of-two grid with at most ``capacity`` occupied cells. It has one
row per occupied cell, holding a representative input point and the bounding box of the cell's
points. The grids are nested, so merging sketches does not accumulate error, and the result is
independent of how the points are ordered or partitioned.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pointstream.operators.traversal import TraversalSpec, pick_centers

SKETCH_SCHEMA = "x double, y double, min_x double, max_x double, min_y double, max_y double, level bigint"
SKETCH_COLUMNS = [field.split()[0] for field in SKETCH_SCHEMA.split(",")]
CENTER_SCHEMA = "center_no bigint, x double, y double, radius_bound double"

# A full sketch has over capacity / 4 cells, and a ball one cell diagonal wide intersects at most 16.
# With 64 or more cells per center, a diagonal is thus shorter than the distance between any two
# centers.
SQUARES_PER_CENTER = 128

# The cell size is 2**level. Even at the finest level, every coordinate has a finite cell index.
_LEVELS = range(-990, 32)
_SQUARE_AGGS = dict(
    x="first", y="first", min_x="min", max_x="max", min_y="min", max_y="max"
)


def build_partition_sketches(points: DataFrame, k: int) -> DataFrame:
    """Build one sketch per partition of a batch or streaming DataFrame."""
    bbox_exprs = ("x AS min_x", "x AS max_x", "y AS min_y", "y AS max_y")
    cells = points.selectExpr("x", "y", *bbox_exprs, f"{_LEVELS.start}L AS level")
    return cells.mapInPandas(partial(merge_sketches, k=k), SKETCH_SCHEMA)


def merge_sketches(sketches: Iterable[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Merge any number of sketches into one. Yield nothing if there are no input rows."""
    merged = []
    for batch in filter(len, sketches):
        rows = pd.concat([*merged, batch[SKETCH_COLUMNS]]).sort_values(["x", "y"])
        level = _find_finest_level(rows, SQUARES_PER_CENTER * k)
        merged = [
            rows.groupby(_square_indices(rows, level))
            .agg(_SQUARE_AGGS)
            .assign(level=level)
        ]
    yield from merged


def sketch_centers(sketch: pd.DataFrame, k: int) -> pd.DataFrame:
    """Return ``center_no, x, y`` and a ``radius_bound`` that holds for every point ever added.

    The bound is at most twice the minimum distance between centers, and therefore within four
    times the optimal radius.
    """
    cells = sketch.sort_values(["x", "y"], ignore_index=True)
    centers = pick_centers(cells.assign(point_id=cells.index), TraversalSpec(k))
    bound_sq = np.full(len(cells), np.inf)
    for x, y in zip(centers["x"], centers["y"]):
        dx = np.maximum(x - cells["min_x"], cells["max_x"] - x)
        dy = np.maximum(y - cells["min_y"], cells["max_y"] - y)
        bound_sq = np.minimum(bound_sq, (dx * dx + dy * dy).to_numpy())
    numbered = centers.rename(columns={"center_rank": "center_no"})[
        ["center_no", "x", "y"]
    ]
    return numbered.assign(radius_bound=_sqrt_round_up(bound_sq.max(initial=0.0)))


def _sqrt_round_up(squared: float) -> float:
    """Return the square root, rounded up to the next float if it would be an underestimate."""
    root = np.sqrt(squared)
    return root if root * root >= squared else np.nextafter(root, np.inf)


def _find_finest_level(rows: pd.DataFrame, capacity: int) -> int:
    def fits(level: int) -> bool:
        return _square_indices(rows, level).max() < capacity

    levels = range(rows["level"].max(), _LEVELS.stop)
    return levels[0] if fits(levels[0]) else levels[bisect_left(levels, True, key=fits)]


def _square_indices(rows: pd.DataFrame, level: int) -> np.ndarray:
    i, j = (np.floor(np.ldexp(rows[axis].to_numpy(), -level)) for axis in "xy")
    return np.unique(i + 1j * j, return_inverse=True)[1]
