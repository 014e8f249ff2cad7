"""Move each center to the center of the minimum enclosing circle of its points.

A center's points are reduced to an approximate convex hull: the extreme points in 4,096 fixed
directions, usually about a dozen. From any position, this underestimates the distance to the
farthest point by a relative error below 3e-7. The hull of a union is the hull of its parts' hulls,
so each task pre-aggregates its own points, and a center with most of the points causes no skew.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pointstream.functions.geometry import squared_norm
from pointstream.operators.nearest import nearest_center
from pointstream.plans.batches import iter_chunks
from pointstream.plans.checkpoints import materialize
from pointstream.plans.joins import lookup_join

POINTS_PER_CHUNK = 200_000

_DIRECTION_BITS = 12
# Number of salt buckets in which a center's partial hulls are merged before the final aggregation.
_LANES = 32
_TOLERANCE = 1e-9


def relocate_centers(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Return ``center_id, n_points, old_radius, new_x, new_y, new_radius`` for every center.

    Each point stays assigned to its nearest input center, with ties going to the smaller id. Both
    radii are computed over all of the center's points, and the new one is at most 1.000001 times
    the optimum. A center without points keeps its position and has null radii.
    """
    assigned = nearest_center(points.select("point_id", "x", "y"), centers)
    assigned = materialize(assigned.where("center_id IS NOT NULL"))
    relocated = (
        lookup_join(assigned, enclosing_circle_centers(assigned), ["center_id"])
        .groupBy("center_id", "new_x", "new_y")
        .agg(
            expr("count(*) AS n_points"),
            expr("sqrt(max(dist_sq)) AS old_radius"),
            expr(f"sqrt(max({squared_norm('x - new_x', 'y - new_y')})) AS new_radius"),
        )
    )
    input_centers = centers.select("center_id", "x", "y")
    return input_centers.join(relocated.hint("merge"), "center_id", "left").selectExpr(
        "center_id",
        "coalesce(n_points, 0) AS n_points",
        "old_radius",
        "coalesce(new_x, x) AS new_x",
        "coalesce(new_y, y) AS new_y",
        "new_radius",
    )


def enclosing_circle_centers(assigned: DataFrame) -> DataFrame:
    """Return the center of each id's minimum enclosing circle as ``center_id, new_x, new_y``."""
    salted = approx_convex_hulls(assigned).repartition(
        "center_id", expr(f"pmod(xxhash64(x, y), {_LANES})")
    )
    hulls = approx_convex_hulls(salted.sortWithinPartitions("center_id")).groupBy(
        "center_id"
    )
    return hulls.applyInArrow(
        _fit_enclosing_circle, "center_id bigint, new_x double, new_y double"
    )


def approx_convex_hulls(assigned: DataFrame) -> DataFrame:
    """Return the extreme points of each center within each partition as ``center_id, x, y``."""
    points = assigned.select("center_id", "x", "y")
    return points.mapInPandas(
        partial(_partition_hulls, chunk_size=POINTS_PER_CHUNK), points.schema
    )


def _partition_hulls(
    batches: Iterator[pd.DataFrame], chunk_size: int
) -> Iterator[pd.DataFrame]:
    buffer = []
    for chunk in iter_chunks(batches, chunk_size):
        buffer = [_find_extreme_points(pd.concat([*buffer, chunk], ignore_index=True))]
        if len(buffer[0]) > chunk_size:
            yield buffer.pop()
    yield from buffer


def _find_extreme_points(points: pd.DataFrame) -> pd.DataFrame:
    """Find the extreme points of all centers at once by repeatedly bisecting angular sectors.

    The extreme points at the two ends of a sector, ``low`` and ``high``, define a chord. Only points
    outside it can be extreme within the sector, so few candidates survive the first iterations.
    """
    coords = points["x"].to_numpy() + 1j * points["y"].to_numpy()
    rows = np.arange(len(points))
    group = pd.factorize(points["center_id"])[0]
    extremes = [
        _argmax_by_group((coords / 1j**quadrant).real, group) for quadrant in range(4)
    ]
    low = np.concatenate(extremes)
    high = np.concatenate([*extremes[1:], extremes[0]])
    rows = np.tile(rows, 4)
    sector = np.concatenate([4 * group + quadrant for quadrant in range(4)])
    is_extreme = np.zeros(len(points), bool)
    is_extreme[low] = True
    for bits in range(2, _DIRECTION_BITS):
        outside = (
            (coords[rows] - coords[low]) * (coords[high] - coords[low]).conj()
        ).imag < 0
        rows = rows[outside]
        sector = sector[outside]
        low = low[outside]
        high = high[outside]
        if not len(rows):
            break
        rotation = np.exp(-2j * np.pi * (sector % 2**bits + 0.5) / 2**bits)
        farthest = rows[
            _argmax_by_group(((coords[rows] - coords[low]) * rotation).real, sector)
        ]
        candidates = np.array([low, high, farthest])
        mid = (
            ((coords[candidates] - coords[low]) * rotation)
            .real.argmax(axis=0)
            .choose(candidates)
        )
        is_extreme[mid] = True
        rows = np.tile(rows, 2)
        sector = np.append(2 * sector, 2 * sector + 1)
        low = np.append(low, mid)
        high = np.append(mid, high)
    return points[is_extreme]


def _argmax_by_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return, for each row, the index of the largest value in its group."""
    return pd.Series(values).groupby(groups).transform("idxmax").to_numpy()


def _fit_enclosing_circle(outline: pa.Table) -> pa.Table:
    """Repeatedly add the farthest point to a coreset until its circle encloses the whole hull."""
    coords = outline["x"].to_numpy() + 1j * outline["y"].to_numpy()
    coreset, center = coords[:1], coords[0]
    while True:
        farthest = coords[np.abs(coords - center).argmax()]
        if abs(farthest - center) <= (np.abs(coreset - center).max() + _TOLERANCE) * (
            1 + _TOLERANCE
        ):
            break
        center = farthest + _center_through_origin(coreset - farthest)
        coreset = np.append(coreset, farthest)
    new_position = {"new_x": [center.real], "new_y": [center.imag]}
    return pa.table({"center_id": outline["center_id"][:1], **new_position})


def _center_through_origin(coreset: np.ndarray) -> complex:
    """Return the center of the smallest circle through the origin that encloses ``coreset``.

    That circle also passes through one or two of the points, so only those cases are checked.
    """
    a, b = (coreset[index] for index in np.triu_indices(len(coreset), 1))
    cross = (a.conj() * b).imag
    a, b, cross = (values[np.abs(cross) > _TOLERANCE**3] for values in (a, b, cross))
    centers = np.append(
        coreset / 2, (np.abs(a) ** 2 * b - np.abs(b) ** 2 * a) / (2j * cross)
    )
    return centers[
        np.abs(centers[:, None] - np.append(coreset, 0)).max(axis=1).argmin()
    ]
