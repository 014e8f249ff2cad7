"""Per-point neighbor counts that scale to dense, skewed regions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from pointstream.arguments import require_distance
from pointstream.functions.geometry import (
    BOUNDING_BOX_AGGS,
    BOX_MAX_DIST_SQ,
    BOX_MIN_DIST_SQ,
    Ball,
)
from pointstream.functions.literals import double
from pointstream.operators.proximity import (
    BUCKET,
    DISTANCE_SQ,
    locations,
    near_pairs,
    with_bucket,
    with_touched_buckets,
)
from pointstream.operators.tiled import TiledLocations, point_tiling
from pointstream.plans.checkpoints import (
    materialize,
    materialize_counted,
    materialize_measured,
    materialize_table,
)
from pointstream.plans.joins import can_broadcast, lookup_join, salted_join, union_all
from pointstream.plans.small_frames import create_small_df
from pointstream.plans.tiles import Lattice

MAX_TILE_POINTS = 16_000
MAX_BOX_LOCATIONS = 1_024

# A box is keyed by its bucket and its path in the tree, with one hexadecimal digit per split.
_BOX_KEYS = (*BUCKET, "path")
_BOX_SCHEMA = "bucket_i bigint, bucket_j bigint, path string"
MEMBER_SCHEMA = f"{_BOX_SCHEMA}, x double, y double, weight bigint"
BOX_STATS_SCHEMA = f"{_BOX_SCHEMA}, total bigint, min_x double, max_x double, min_y double, max_y double"


@dataclass(frozen=True)
class BoxIndex:
    """Spatial index of weighted locations, for counting those within ``d`` of a probe point.

    Buckets with too many distinct locations are recursively split into 16 boxes. A query sums the
    boxes fully inside the probe's ball, prunes those outside it, and descends only into those that
    cross its boundary. Dense regions are therefore never compared pairwise or held by one task.

    ``members`` holds each location with its leaf box, and ``boxes`` every box created by a split.
    """

    d: float
    members: DataFrame
    boxes: DataFrame
    boxes_per_split: Sequence[int]

    @classmethod
    def build(cls, weighted_locations: DataFrame, d: float) -> Self:
        members = with_bucket(materialize(weighted_locations), Ball.of(d)).selectExpr(
            "*", "'' AS path"
        )
        leaf_dfs = []
        box_dfs = [
            create_small_df(weighted_locations.sparkSession, [], BOX_STATS_SCHEMA)
        ]
        box_counts = []
        oversized, n_oversized = materialize_counted(
            _aggregate_boxes(members).filter("crowded")
        )
        while n_oversized:
            flagged = lookup_join(
                members, oversized, _BOX_KEYS, "left", rows=n_oversized
            )
            leaf_dfs.append(flagged.filter("crowded IS NULL").select(*members.columns))
            members = materialize_table(_subdivide_boxes(flagged.filter("crowded")))
            boxes, metrics = materialize_measured(
                _aggregate_boxes(members),
                n_boxes="count(*)",
                n_crowded="count_if(crowded)",
            )
            box_dfs.append(boxes.drop("crowded"))
            box_counts.append(metrics["n_boxes"])
            oversized = boxes.filter("crowded")
            n_oversized = metrics["n_crowded"]
        return cls(d, union_all([*leaf_dfs, members]), union_all(box_dfs), box_counts)

    def count_near(
        self, probes: DataFrame, n_probes: int, enough: int | None = None
    ) -> DataFrame:
        """Return ``x, y, n_neighbors`` for each probe that has at least one neighbor.

        ``probes`` holds ``n_probes`` distinct locations. Counting may stop early at ``enough``.
        """
        ball = Ball.of(self.d)
        frontiers = [
            with_touched_buckets(probes.selectExpr("x", "y", "'' AS path"), ball)
        ]
        n_frontier_rows = n_probes * Ball.MAX_BUCKETS
        partial_counts = []
        for depth, n_boxes in enumerate(self.boxes_per_split):
            intersecting, n_intersecting = materialize_counted(
                self._open(frontiers[-1], depth, n_boxes)
            )
            enclosed = intersecting.filter("enclosed")
            on_boundary = intersecting.filter("NOT enclosed")
            if enough is not None:
                finished_probes = enclosed.filter(f"weight >= {enough}").select(
                    "x", "y"
                )
                on_boundary = lookup_join(
                    on_boundary,
                    finished_probes,
                    ["x", "y"],
                    "left_anti",
                    rows=n_intersecting,
                )
            partial_counts.append(enclosed.select("x", "y", "weight"))
            frontiers.append(on_boundary.select("x", "y", *_BOX_KEYS))
            n_frontier_rows += n_intersecting

        members = self.members.selectExpr(
            *_BOX_KEYS, "x AS near_x", "y AS near_y", "weight"
        )
        if can_broadcast(n_frontier_rows):
            candidate_pairs = members.join(
                broadcast(union_all(frontiers)), list(_BOX_KEYS)
            )
        else:
            candidate_pairs = salted_join(union_all(frontiers), members, _BOX_KEYS)
        partial_counts.append(
            candidate_pairs.filter(f"{DISTANCE_SQ} <= {ball.squared}").select(
                "x", "y", "weight"
            )
        )
        return (
            union_all(partial_counts)
            .groupBy("x", "y")
            .agg(expr("sum(weight) AS n_neighbors"))
        )

    def _open(self, frontier: DataFrame, depth: int, n_boxes: int) -> DataFrame:
        """Return the child boxes that intersect each probe's ball, flagging those it encloses."""
        radius_sq = Ball.of(self.d).squared
        children = self.boxes.filter(f"length(path) = {depth + 1}").withColumnRenamed(
            "path", "child"
        )
        children = children.selectExpr("*", f"left(child, {depth}) AS path")
        return (
            lookup_join(frontier, children, _BOX_KEYS, rows=n_boxes)
            .filter(f"{BOX_MIN_DIST_SQ} <= {radius_sq}")
            .selectExpr("*", f"{BOX_MAX_DIST_SQ} <= {radius_sq} AS enclosed")
            .selectExpr(
                "x", "y", *BUCKET, "child AS path", "total AS weight", "enclosed"
            )
        )


def neighbor_counts(points: DataFrame, d: float) -> DataFrame:
    """Add ``n_neighbors``: the exact number of points within ``d``, including the point itself.

    Normal tiles are processed in a single shuffle. Points in oversized tiles use ``BoxIndex``.
    """
    ball = Ball.of(d)
    tiling = point_tiling(ball)
    light, heavy = tiling.split_by_size(points, MAX_TILE_POINTS)
    light_counts = tiling.apply(light, _count_in_tiles, ["n_neighbors"])
    if heavy is None:
        return light_counts
    owned_points = heavy.filter(tiling.at_home)
    probes, n_probes = materialize_counted(owned_points.select("x", "y").distinct())
    # A location replicated to several oversized tiles has the same weight in each, so deduplicate.
    weighted_locations = (
        locations(heavy, tiling.keys).select("x", "y", "weight").distinct()
    )
    heavy_counts = BoxIndex.build(weighted_locations, d).count_near(probes, n_probes)
    joined = lookup_join(owned_points, heavy_counts, ["x", "y"], rows=n_probes)
    return light_counts.union(joined.select(*light_counts.columns))


def _count_in_tiles(
    tiles: pa.Table, lattice: Lattice
) -> tuple[bool, dict[str, np.ndarray]]:
    tiled_locations = TiledLocations(tiles, lattice)
    return True, {
        "n_neighbors": tiled_locations.neighbor_counts(
            tiled_locations.column("at_home")
        )[tiled_locations.of_row]
    }


def approx_neighbor_counts(
    points: DataFrame, d: float, tolerance: float = 0.1
) -> DataFrame:
    """Add ``est_neighbors``, between the exact counts at (1 - tolerance) and (1 + tolerance) * d.

    Points are snapped to a lattice fine enough that distances change by less than
    ``tolerance * d``, and neighbors are counted between lattice nodes. The cost per node does not
    depend on ``d``.
    """
    require_distance(d)
    require_distance(tolerance, "tolerance")
    step = 0.99 * tolerance * d / math.sqrt(2)
    snapped = points.selectExpr(
        "*",
        f"floor(x / {double(step)}) AS node_x",
        f"floor(y / {double(step)}) AS node_y",
    )
    nodes, n_nodes = materialize_counted(
        locations(snapped.selectExpr("node_x x", "node_y y"))
    )
    estimates = (
        near_pairs(nodes, nodes, d / step, n_targets=n_nodes)
        .groupBy(expr("x AS node_x"), expr("y AS node_y"))
        .agg(expr("sum(near_weight) AS est_neighbors"))
    )
    joined = lookup_join(snapped, estimates, ["node_x", "node_y"], rows=n_nodes)
    return joined.select(*points.columns, "est_neighbors")


def _aggregate_boxes(members: DataFrame) -> DataFrame:
    return members.groupBy(*_BOX_KEYS).agg(
        expr(f"count(*) > {MAX_BOX_LOCATIONS} AS crowded"),
        expr("sum(weight) AS total"),
        *map(expr, BOUNDING_BOX_AGGS),
    )


def _subdivide_boxes(members: DataFrame) -> DataFrame:
    """Assign locations to a 4x4 grid over their tight bounding box, which guarantees a split."""
    x_index, y_index = (
        f"least(3, floor(4 * try_divide({axis} - min_{axis}, max_{axis} - min_{axis})))"
        for axis in "xy"
    )
    path = f"concat(path, hex(4 * {x_index} + {y_index})) AS path"
    return members.selectExpr("x", "y", "weight", *BUCKET, path)
