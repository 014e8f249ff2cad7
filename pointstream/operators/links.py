"""Build the proximity graph of a point set, with one node per distinct location."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from pointstream.functions.geometry import Ball
from pointstream.operators.proximity import near_pairs
from pointstream.operators.tiled import TiledLocations, point_tiling
from pointstream.plans.checkpoints import materialize
from pointstream.plans.tiles import Lattice, Tiling

# Low enough that a task processes even a fully connected tile in seconds.
MAX_TILE_POINTS = 10_000

_LINK_SCHEMA = (
    "id_a bigint, id_b bigint, dist_sq double, weight_a bigint, weight_b bigint"
)


def neighbor_pairs(points: DataFrame, d: float) -> DataFrame:
    """Return each pair of locations within ``d`` once, as ``id_a, id_b, dist_sq, n_pairs``.

    A location is identified by its smallest ``point_id``, and ``n_pairs`` is the number of point
    pairs that an edge represents. Pairs of duplicate points at one location form a single self-loop.
    """
    tiling = point_tiling(Ball.of(d))
    regular, oversized = tiling.split_by_size(
        points.select("point_id", "x", "y"), MAX_TILE_POINTS
    )
    edges = tiling.map(regular, _link_in_tiles, StructType.fromDDL(_LINK_SCHEMA))
    if oversized is not None:
        edges = edges.union(_link_by_join(oversized, tiling, d))
    n_pairs = "if(id_a = id_b, weight_a * (weight_a - 1) DIV 2, weight_a * weight_b) AS n_pairs"
    return edges.selectExpr("id_a", "id_b", "dist_sq", n_pairs).filter("n_pairs > 0")


def _link_in_tiles(tiles: pa.Table, lattice: Lattice) -> Iterator[pa.Table]:
    tile_locations = TiledLocations(tiles, lattice)
    ids = tile_locations.column("point_id")
    np.minimum.at(ids, tile_locations.of_row, tiles["point_id"].to_numpy())
    for a, b in tile_locations.neighbors(tile_locations.column("at_home")):
        is_ordered = ids[a] <= ids[b]
        a, b = a[is_ordered], b[is_ordered]
        yield pa.table(
            {
                "id_a": ids[a],
                "id_b": ids[b],
                "dist_sq": tile_locations.squared_distances(a, b),
                "weight_a": tile_locations.weight[a],
                "weight_b": tile_locations.weight[b],
            }
        )


def _link_by_join(tiled_points: DataFrame, tiling: Tiling, d: float) -> DataFrame:
    by_location = tiled_points.groupBy(*tiling.keys, "x", "y")
    locations = materialize(
        by_location.agg(expr("min(point_id) id"), expr("count(*) weight"))
    )
    pairs = near_pairs(locations.filter(tiling.at_home), locations, d, tiling.keys)
    return pairs.filter("id <= near_id").select(
        "id", "near_id", "dist_sq", "weight", "near_weight"
    )
