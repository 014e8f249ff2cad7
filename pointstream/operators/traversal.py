"""Exact distributed farthest-first traversal (Gonzalez, 1985).

The traversal starts at the smallest ``point_id`` and repeatedly adds the point farthest from its
nearest center, breaking ties by the smaller id, until it has K centers or covers every location.

A naive implementation scans the points once per center. ``traverse`` needs about five scans in
total by using fixed-point iteration. Each scan finds the farthest points from every prefix of a
tentative center sequence, and traversing those few candidates gives the next sequence. Once the
sequence stops changing, each of its centers has been verified against every point. Each scan
verifies at least one more center, so the worst case is no slower than the naive approach.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from pointstream.plans.batches import iter_chunks
from pointstream.plans.checkpoints import materialize, materialize_counted
from pointstream.plans.joins import lookup_join, union_all
from pointstream.plans.ranking import top_rows
from pointstream.plans.small_frames import create_small_df

CENTER_SCHEMA = "group_id bigint, center_rank bigint, point_id bigint, x double, y double, radius double"

# A group is traversed in a single task unless it is too big for task memory, or is skewed: both
# large and a significant share of all rows.
MAX_GROUP_ROWS = 8_000_000
SIZABLE_GROUP_ROWS = 250_000
_OVERSIZED_GROUP_SHARE = 1 / 16

CONTENDERS_PER_STEP = 256
_CANDIDATES_PER_SCAN = 40_000
_POINTS_PER_CHUNK = 100_000
_POINT_COLUMNS = ["point_id", "x", "y", "dist_sq"]
_CANDIDATE_SCHEMA = "point_id bigint, x double, y double, dist_sq double, walk bigint, step bigint, gap_sq double"


@dataclass(frozen=True)
class TraversalSpec:
    """Parameters for a traversal of ``k`` centers, starting at ``first`` or the smallest id."""

    k: int
    first: tuple[int, float, float] | None = None


# One entry per traversal: (key, spec, coordinates of its tentative centers).
_TraversalChecks = list[tuple[int, TraversalSpec, np.ndarray]]


def traverse(points: DataFrame, specs: Mapping[int, TraversalSpec]) -> DataFrame:
    """Run several traversals with shared scans, using each key of ``specs`` as the ``group_id``.

    ``radius`` is the maximum nearest-center distance after the row's center is added. If ``points``
    has a ``dist_sq`` column, the traversals resume from existing centers at that squared distance.
    """
    columns = [name for name in _POINT_COLUMNS if name in points.columns]
    pools = {key: _initial_candidate_pool(spec) for key, spec in specs.items()}
    centers = {key: pick_centers(pools[key], spec) for key, spec in specs.items()}
    pending = dict(specs)
    while pending:
        candidates = _scan_candidates(points.select(*columns), pending, centers)
        changed = {}
        for key, group in candidates.groupby("walk"):
            pools[key] = pd.concat([pools[key], group[_POINT_COLUMNS]]).drop_duplicates(
                "point_id"
            )
            previous, centers[key] = centers[key], pick_centers(pools[key], specs[key])
            if not np.array_equal(previous["point_id"], centers[key]["point_id"]):
                changed[key] = specs[key]
        pending = changed
    rows = [
        (key, *row)
        for key, pdf in centers.items()
        for row in pdf.itertuples(index=False)
    ]
    return create_small_df(points.sparkSession, rows, CENTER_SCHEMA)


def traverse_groups(points: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Traverse each ``group_id`` independently, reading the number of centers from column ``k``.

    Regular groups run in one task each. Oversized groups stay distributed, however many there are.
    They are detected with a row count, which is skipped if ``max_rows`` rules them out.
    """
    points = points.select("group_id", "k", "point_id", "x", "y")
    if max_rows is not None and max_rows <= SIZABLE_GROUP_ROWS:
        return _traverse_in_tasks(points)
    oversized, n_oversized = materialize_counted(_find_oversized_groups(points))
    if not n_oversized:
        return _traverse_in_tasks(points)
    joined = lookup_join(points, oversized, ["group_id"], "left", rows=n_oversized)
    parts = joined.where("n_parts IS NOT NULL").selectExpr(
        *points.columns, "pmod(xxhash64(x, y), n_parts) AS part"
    )
    regular_centers = _traverse_in_tasks(
        joined.where("n_parts IS NULL").select(*points.columns)
    )
    return regular_centers.union(_traverse_in_parts(parts, oversized, n_oversized))


def _find_oversized_groups(points: DataFrame) -> DataFrame:
    """Return each oversized ``group_id`` and the number of partitions (``n_parts``) it needs."""
    sizes = points.groupBy("group_id").agg(expr("count(*) AS size"))
    limit = f"least(greatest(sum(size) * {_OVERSIZED_GROUP_SHARE}, {SIZABLE_GROUP_ROWS}), {MAX_GROUP_ROWS})"
    oversized = sizes.where(col("size") > sizes.selectExpr(limit).scalar())
    return oversized.selectExpr(
        "group_id", f"ceil(size / {SIZABLE_GROUP_ROWS}) AS n_parts"
    )


def _traverse_in_parts(parts: DataFrame, groups: DataFrame, n_groups: int) -> DataFrame:
    """Run the same iteration as `traverse`, but keep the centers and candidates in DataFrames.

    A group's tentative centers are replicated to each of its partitions, which selects its own
    candidates.
    """
    columns = ["group_id", "k", "point_id", "x", "y"]
    max_candidates = CONTENDERS_PER_STEP
    schema = parts.select(*columns).schema.add("step", "long").add("gap_sq", "double")
    # Only a location's smallest id can be selected, so deduplicate to shrink hot keys to one row.
    by_location = parts.groupBy("group_id", "k", "part", "x", "y")
    parts = materialize(by_location.agg(F.min("point_id").alias("point_id")))
    pool = parts.select(*columns).limit(0)
    converged = []
    centers = create_small_df(parts.sparkSession, [], CENTER_SCHEMA)
    while n_groups:
        join_pending = partial(
            lookup_join, small=groups, keys=["group_id"], rows=n_groups
        )
        replicas = join_pending(centers).selectExpr(
            "group_id",
            "center_rank",
            "x",
            "y",
            "explode(sequence(0L, n_parts - 1)) AS part",
        )
        grouped = union_all([join_pending(parts, how="left_semi"), replicas]).groupBy(
            "group_id", "part"
        )
        farthest = top_rows(
            grouped.applyInArrow(
                lambda rows: _select_part_candidates(rows, max_candidates), schema
            ),
            [desc("gap_sq"), "point_id"],
            max_candidates,
            ["group_id", "step"],
        )
        pool = join_pending(pool, how="left_semi").unionByName(
            farthest.select(*columns)
        )
        pool = materialize(pool.distinct())
        previous = centers
        centers = materialize(_traverse_in_tasks(pool))
        changed = centers.join(
            previous, ["group_id", "center_rank", "point_id"], "left_anti"
        )
        groups, n_groups = materialize_counted(
            groups.join(changed, "group_id", "left_semi")
        )
        converged.append(centers.join(groups, "group_id", "left_anti"))
    return union_all(converged)


def _select_part_candidates(rows: pa.Table, max_candidates: int) -> pa.Table:
    is_center = pc.is_valid(rows["center_rank"])
    centers = (
        rows.filter(is_center)
        .sort_by("center_rank")
        .select(["x", "y"])
        .to_pandas()
        .to_numpy()
    )
    members = rows.filter(pc.invert(is_center)).drop_columns(["part", "center_rank"])
    members = members.sort_by("point_id")
    if not len(members):
        return pa.table({})
    x = members["x"].to_numpy()
    y = members["y"].to_numpy()
    k = members["k"][0].as_py()
    indices, step, gap_sq = _find_farthest_candidates(
        x, y, np.full(len(x), np.inf), k, centers, max(1, max_candidates // 4)
    )
    return (
        members.take(indices)
        .append_column("step", [step])
        .append_column("gap_sq", [gap_sq])
    )


def _traverse_in_tasks(points: DataFrame) -> DataFrame:
    return points.groupBy("group_id", "k").applyInArrow(_traverse_group, CENTER_SCHEMA)


def _traverse_group(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Traverse one group, keeping only the ids and coordinates from its batches in memory."""
    group_id, k = (value.as_py() for value in key)
    points = pa.Table.from_batches(
        batch.select(["point_id", "x", "y"]) for batch in batches
    )
    centers = pick_centers(
        points.to_pandas(split_blocks=True, self_destruct=True), TraversalSpec(k)
    )
    yield pa.RecordBatch.from_pandas(centers.assign(group_id=group_id))


def _initial_candidate_pool(walk: TraversalSpec) -> pd.DataFrame:
    pool = pd.DataFrame(
        [(*walk.first, np.inf)] if walk.first else [], columns=_POINT_COLUMNS
    )
    return pool.astype(dict.fromkeys(_POINT_COLUMNS, "float64") | {"point_id": "int64"})


def _columns_sorted_by_id(points: pd.DataFrame) -> list[np.ndarray]:
    """Return the ``_POINT_COLUMNS`` arrays, sorted so ``argmax`` breaks ties by the smaller id."""
    if "dist_sq" not in points:
        points = points.assign(dist_sq=np.inf)
    order = np.argsort(points["point_id"].to_numpy())
    return [points[name].to_numpy()[order] for name in _POINT_COLUMNS]


def _iter_traversal_steps(
    x: np.ndarray,
    y: np.ndarray,
    gap_sq: np.ndarray,
    k: int,
    initial_centers: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the farthest point's index and every point's squared distance to its nearest center.

    Yields before each center is added and once after the last. Centers are taken from
    ``initial_centers`` until it is exhausted, and from the farthest points after that.
    """
    for step in range(k + 1 if len(x) else 0):
        farthest = gap_sq.argmax()
        yield farthest, gap_sq
        if step == k or gap_sq[farthest] == 0:
            return
        center_x, center_y = (
            initial_centers[step]
            if step < len(initial_centers)
            else (x[farthest], y[farthest])
        )
        dx, dy = x - center_x, y - center_y
        gap_sq = np.minimum(gap_sq, dx * dx + dy * dy)


def pick_centers(points: pd.DataFrame, walk: TraversalSpec) -> pd.DataFrame:
    """Run an in-memory traversal of a bounded point set: a group, a candidate pool or a sketch."""
    ids, x, y, dist_sq = _columns_sorted_by_id(points)
    initial_centers = np.array([walk.first[1:]] if walk.first else [])
    steps = [
        (row, gap_sq[row])
        for row, gap_sq in _iter_traversal_steps(x, y, dist_sq, walk.k, initial_centers)
    ]
    rows = np.array([row for row, _ in steps[:-1]], dtype=np.int64)
    if walk.first:
        rows[0] = np.searchsorted(ids, walk.first[0])
    return pd.DataFrame(
        {
            "center_rank": np.arange(1, len(rows) + 1),
            "point_id": ids[rows],
            "x": x[rows],
            "y": y[rows],
            "radius": np.sqrt([radius_sq for _, radius_sq in steps[1:]]),
        }
    )


def _scan_candidates(
    points: DataFrame,
    specs: Mapping[int, TraversalSpec],
    centers: Mapping[int, pd.DataFrame],
) -> pd.DataFrame:
    """Collect the points farthest from each prefix of each traversal's tentative centers.

    The number of rows collected to the driver depends only on K, not on the input size.
    """
    n_steps = sum(spec.k + 1 for spec in specs.values())
    keep = min(CONTENDERS_PER_STEP, max(1, _CANDIDATES_PER_SCAN // n_steps))
    checks = [
        (key, spec, centers[key][["x", "y"]].to_numpy()) for key, spec in specs.items()
    ]
    select_candidates = partial(
        _select_partition_candidates, checks=checks, keep=max(1, keep // 4)
    )
    candidates = points.mapInPandas(select_candidates, _CANDIDATE_SCHEMA)
    farthest = top_rows(
        candidates, [desc("gap_sq"), "point_id"], keep, ["walk", "step"]
    )
    return farthest.select("walk", *_POINT_COLUMNS).toArrow().to_pandas()


def _select_partition_candidates(
    batches: Iterator[pd.DataFrame], checks: _TraversalChecks, keep: int
) -> Iterator[pd.DataFrame]:
    """Yield the partition's ``keep`` farthest points for each step of each traversal."""
    best = []
    for chunk in iter_chunks(batches, _POINTS_PER_CHUNK):
        if candidates := [*best, *_select_chunk_candidates(chunk, checks, keep)]:
            rows = pd.concat(candidates).sort_values(
                ["gap_sq", "point_id"], ascending=[False, True]
            )
            best = [rows.groupby(["walk", "step"]).head(keep)]
    yield from best


def _select_chunk_candidates(
    chunk: pd.DataFrame, checks: _TraversalChecks, keep: int
) -> Iterator[pd.DataFrame]:
    columns = _columns_sorted_by_id(chunk)
    for key, spec, centers in checks:
        rows, step, gap_sq = _find_farthest_candidates(
            *columns[1:], spec.k, centers, keep
        )
        candidates = {
            name: values[rows] for name, values in zip(_POINT_COLUMNS, columns)
        }
        yield pd.DataFrame(dict(candidates, walk=key, step=step, gap_sq=gap_sq))


def _find_farthest_candidates(
    x: np.ndarray,
    y: np.ndarray,
    dist_sq: np.ndarray,
    k: int,
    centers: np.ndarray,
    keep: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the ``keep`` points farthest from each prefix of ``centers``.

    Returns their row indices, traversal steps and squared distances to the nearest center.
    """
    indices = []
    distances_sq = []
    cutoff = max(0, len(x) - keep)
    for farthest, gap_sq in _iter_traversal_steps(x, y, dist_sq, k, centers):
        indices.append(np.union1d(np.argpartition(gap_sq, cutoff)[cutoff:], farthest))
        distances_sq.append(gap_sq[indices[-1]])
    steps = np.repeat(
        np.arange(len(indices)), [len(step_indices) for step_indices in indices]
    )
    return np.concatenate(indices), steps, np.concatenate(distances_sq)
