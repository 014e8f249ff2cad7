"""Iteratively remove outliers until none remain.

A removal can only affect points within D in the next step. A tile with a margin of
``STEPS_PER_PASS`` * D can therefore run that many steps independently, so one shuffle replaces
dozens. Points in a clique of more than M mutual neighbors can never be removed and are pruned up
front. This bounds the density of the remaining points, and therefore the size of a tile.
"""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pointstream.functions.geometry import Ball
from pointstream.operators.outliers import count_neighbors_pruned
from pointstream.operators.tiled import TiledLocations, point_tiling
from pointstream.plans.checkpoints import materialize_measured
from pointstream.plans.joins import union_all
from pointstream.plans.tiles import Lattice

STEPS_PER_PASS = 32
_TILE_BITS = 10


def peel_outliers(points: DataFrame, d: float, m: int) -> DataFrame:
    """Return each removed ``point_id`` with its ``round_no`` and ``n_neighbors`` at removal."""
    ball = Ball.of(d)
    tiling = point_tiling(ball, bits=_TILE_BITS, hops=STEPS_PER_PASS)
    points = points.select("point_id", "x", "y")
    remaining = count_neighbors_pruned(points, ball, m, TiledLocations.clique_sizes)
    removed = []
    for first_step in count(1, STEPS_PER_PASS):
        steps = range(first_step, first_step + STEPS_PER_PASS)
        kernel = partial(_peel_tiles, m=m, steps=steps)
        peeled, metrics = materialize_measured(
            tiling.apply(tiling.copies(remaining), kernel, ["round_no"]),
            last_step="max(round_no)",
        )
        removed.append(
            peeled.filter("round_no > 0").select("point_id", "round_no", "n_neighbors")
        )
        if metrics["last_step"] != steps[-1]:
            return union_all(removed)
        remaining = peeled.filter("round_no = 0").drop("round_no")


def _peel_tiles(
    tiles: pa.Table, lattice: Lattice, m: int, steps: range
) -> tuple[bool, dict[str, np.ndarray]]:
    tile_locations = TiledLocations(tiles, lattice)
    n_neighbors = tile_locations.column("n_neighbors")
    removal_step = np.zeros_like(n_neighbors)
    for step in steps:
        to_remove = (removal_step == 0) & (n_neighbors <= m)
        if not to_remove.any():
            break
        removal_step[to_remove] = step
        for src, dst in tile_locations.neighbors(to_remove):
            np.subtract.at(
                n_neighbors, dst, tile_locations.weight[src] * (removal_step[dst] == 0)
            )
    return True, {
        "n_neighbors": n_neighbors[tile_locations.of_row],
        "round_no": removal_step[tile_locations.of_row],
    }
