"""Neighbor counting within tiles that are not oversized.

Points are assigned to grid cells of side 0.35 D. The 3x3 block around a point's cell lies within D
of the point, and the 7x7 block contains everything within D. Both allow for rounding error.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from pointstream.functions.geometry import Ball
from pointstream.functions.literals import double
from pointstream.plans.tiles import Lattice, Tiling

NEIGHBOR_CELL_RADIUS = 3

# Cell indices are clamped to this magnitude to prevent overflow.
_MAX_CELL_INDEX = 2.0**45


def point_tiling(
    ball: Ball, by: Sequence[str] = (), bits: int = 6, hops: int = 1
) -> Tiling:
    """Build a tiling whose margin includes every point reachable within ``hops`` neighbor hops."""
    cell_size = f"(0.35D * {ball.radius})"
    limit = double(_MAX_CELL_INDEX)
    i, j = (
        f"floor(least(greatest({axis} / {cell_size}, -{limit}), {limit}))"
        for axis in "xy"
    )
    is_precise = f"{ball.resolves('x')} AND {ball.resolves('y')}"
    inputs = [f"{ball.squared} AS _limit_sq", f"{is_precise} AS _precise"]
    return Tiling((i, j), bits, NEIGHBOR_CELL_RADIUS * hops, by, inputs)


class TiledLocations:
    """Deduplicated locations in the tiles of a ``point_tiling``, weighted by their point counts."""

    def __init__(self, tiles: pa.Table, lattice: Lattice):
        x = tiles["x"].to_numpy()
        y = tiles["y"].to_numpy()
        order = np.lexsort((y, x, lattice.places))
        is_first = np.ones(len(order), dtype=bool)
        is_first[1:] = np.any(
            [np.diff(v[order]) != 0 for v in (lattice.places, x, y)], axis=0
        )
        first_idx = order[is_first]

        self.of_row = np.empty_like(order)
        self.of_row[order] = np.cumsum(is_first) - 1
        self.weight = np.bincount(self.of_row)
        self.lattice = Lattice(lattice.places[first_idx])
        self._tiles, self._first = tiles, first_idx
        self._x, self._y, self._limit_sq = (
            x[first_idx],
            y[first_idx],
            self.column("_limit_sq"),
        )

    def column(self, name: str) -> np.ndarray:
        """Return one value per location. The column must be constant within each location."""
        return self._tiles[name].to_numpy()[self._first]

    def fewest_neighbors(self) -> np.ndarray:
        """Return a lower bound on each neighbor count without computing distances."""
        return self._if_precise(self.lattice.block_sums(self.weight, 1))

    def clique_sizes(self) -> np.ndarray:
        """Return, for each location, the size of a clique of mutual neighbors that contains it."""
        return self._if_precise(self.lattice.quad_sums(self.weight))

    def neighbor_counts(self, mask: np.ndarray) -> np.ndarray:
        """Return exact neighbor counts where ``mask`` is true, and 0 elsewhere."""
        counts = np.zeros_like(self.weight)
        for probe, neighbor in self.neighbors(mask):
            np.add.at(counts, probe, self.weight[neighbor])
        return counts

    def neighbors(self, mask: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index arrays pairing each location in ``mask`` with every location within D."""
        for probe, neighbor in self.lattice.block_pairs(
            np.flatnonzero(mask), NEIGHBOR_CELL_RADIUS
        ):
            matches = np.flatnonzero(
                self.squared_distances(probe, neighbor) <= self._limit_sq[probe]
            )
            yield probe[matches], neighbor[matches]

    def squared_distances(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        dx = self._x[a] - self._x[b]
        dy = self._y[a] - self._y[b]
        return dx * dx + dy * dy

    def _if_precise(self, sums: np.ndarray) -> np.ndarray:
        return np.where(self.column("_precise"), sums, self.weight)
