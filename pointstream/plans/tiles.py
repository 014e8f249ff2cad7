"""Neighborhood computations in a single shuffle, using spatial tiling.

Rows on an integer grid are partitioned into square tiles, and rows near a border are replicated to
the adjacent tiles. Each tile then contains all neighbors of the rows it owns. The equivalent
self-join would shuffle every row once per neighboring cell.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from pointstream.plans.checkpoints import materialize, materialize_measured
from pointstream.plans.curve import with_z_order_key
from pointstream.plans.joins import estimate_group_sizes, lookup_join
from pointstream.plans.pruning import build_range_filter

TILE_KEYS = ("_tile_i", "_tile_j")

# Chunks and slices are sized to fit in the CPU cache.
ROWS_PER_CHUNK = 10_000
PAIRS_PER_SLICE = 16_000

_MOST = 0.75

# A cell key packs the tile's index within the chunk and the cell's column and row within the tile.
_COLUMN, _TILE_NUMBER = 2**16, 2**32


@dataclass(frozen=True)
class Lattice:
    """Grid index over the rows of one or more complete tiles.

    ``places`` holds their sorted cell keys, so a block of cells maps to a few contiguous ranges.
    """

    places: np.ndarray

    def block_sums(self, weights: np.ndarray, radius: int) -> np.ndarray:
        """For each row, sum the weights within a Chebyshev distance of ``radius`` cells."""
        prefix_sums = np.concatenate([[0], np.cumsum(weights)])
        return sum(
            prefix_sums[stop] - prefix_sums[start]
            for start, stop in self._ranges(self.places, radius)
        )

    def disk_sums(self, weights: np.ndarray, radius: int) -> np.ndarray:
        """For each row, sum the weights within a Euclidean distance of ``radius`` cells."""
        prefix_sums = np.concatenate([[0], np.cumsum(weights)])
        sums = 0
        for offset in range(-radius, radius + 1):
            center, half_height = self.places + offset * _COLUMN, math.isqrt(
                radius**2 - offset**2
            )
            start, stop = (
                self.places.searchsorted(center + delta)
                for delta in (-half_height, half_height + 1)
            )
            sums = sums + prefix_sums[stop] - prefix_sums[start]
        return sums

    def quad_sums(self, weights: np.ndarray) -> np.ndarray:
        """For each row, sum the weights in its aligned 2x2 block of cells."""
        quad_index = np.unique(self.places & ~(_COLUMN + 1), return_inverse=True)[1]
        return np.bincount(quad_index, weights)[quad_index]

    def block_pairs(
        self, rows: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded-length index arrays pairing each of ``rows`` with each row in its block."""
        for start, stop in self._ranges(self.places[rows], radius):
            sizes = stop - start
            splits = np.flatnonzero(np.diff(np.cumsum(sizes) // PAIRS_PER_SLICE)) + 1
            for row, end, size in zip(
                *(np.split(values, splits) for values in (rows, stop, sizes))
            ):
                yield row.repeat(size), (end - np.cumsum(size)).repeat(
                    size
                ) + np.arange(size.sum())

    def _ranges(
        self, cell_keys: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for offset in range(-radius, radius + 1):
            min_key = cell_keys + offset * _COLUMN - radius
            yield self.places.searchsorted(min_key), self.places.searchsorted(
                min_key + 2 * radius + 1
            )


# Both receive complete tiles sorted by cell key. A kernel returns a row mask and bigint columns.
TileFunction = Callable[[pa.Table, Lattice], Iterator[pa.Table]]
Kernel = Callable[[pa.Table, Lattice], tuple[np.ndarray | bool, dict[str, np.ndarray]]]


@dataclass(frozen=True)
class Tiling:
    """Partitioning of each ``by`` group into tiles ``2**bits`` cells wide, with a halo ``margin``.

    ``cell`` holds the SQL expressions for a row's two grid coordinates, and ``inputs`` those for
    any extra columns the tile function needs. The ``by`` columns must not be null.
    """

    cell: tuple[str, str]
    bits: int
    margin: int
    by: Sequence[str] = ()
    inputs: Sequence[str] = ()

    @property
    def keys(self) -> list[str]:
        return [*self.by, *TILE_KEYS]

    @property
    def at_home(self) -> str:
        """SQL predicate that selects exactly one replica of each row: the one in its own tile."""
        return " AND ".join(
            f"{self._tile_of(c, 0)} = {tile}" for c, tile in zip(self.cell, TILE_KEYS)
        )

    def with_tile(self, df: DataFrame) -> DataFrame:
        """Add the key columns of the tile that owns each row."""
        exprs = [
            f"{self._tile_of(cell, 0)} AS {tile}"
            for cell, tile in zip(self.cell, TILE_KEYS)
        ]
        return df.selectExpr("*", *exprs)

    def copies(self, df: DataFrame) -> DataFrame:
        """Replicate each row to its own tile and to every tile whose margin contains it."""
        for cell, tile in zip(self.cell, TILE_KEYS):
            low = self._tile_of(cell, -self.margin)
            high = self._tile_of(cell, self.margin)
            df = df.selectExpr("*", f"explode(sequence({low}, {high})) AS {tile}")
        return df

    def with_zone(self, df: DataFrame) -> DataFrame:
        """Add ``zone``, the Z-order key of each row's tile, which preserves spatial locality."""
        return with_z_order_key(
            df, *(self._tile_of(cell, 0) for cell in self.cell), "zone"
        )

    def zones_around(self, df: DataFrame) -> str:
        """Build a ``zone`` predicate covering everything within the margin of the rows of ``df``."""
        affected_tiles = self.copies(df).select(*TILE_KEYS)
        return build_range_filter(
            with_z_order_key(affected_tiles, *TILE_KEYS, "zone"), "zone"
        )

    def split_by_size(
        self, df: DataFrame, max_rows: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split the replicated rows into small tiles (up to about ``max_rows``) and large tiles.

        The second result is None if there are no large tiles. Splitting materializes the large
        tiles, which is not worthwhile if they hold most of the rows. In that case, all tiles are
        treated as large.
        """
        large_tiles, metrics = materialize_measured(
            estimate_group_sizes(df, self.keys, self.copies),
            keep=f"_size > {max_rows}",
            n_large=f"count_if(_size > {max_rows})",
            share=f"sum(if(_size > {max_rows}, _size, 0)) / sum(_size)",
        )
        replicas = self.copies(df)
        if not metrics["n_large"]:
            return replicas, None
        if metrics["share"] > _MOST:
            return replicas.limit(0), replicas
        small_tile_rows, large_tile_rows = (
            lookup_join(
                replicas, large_tiles, self.keys, how, rows=metrics["n_large"]
            ).select(*replicas.columns)
            for how in ("left_anti", "left_semi")
        )
        return small_tile_rows, materialize(large_tile_rows)

    def apply(
        self, replicas: DataFrame, kernel: Kernel, added_cols: Sequence[str]
    ) -> DataFrame:
        """Run ``kernel`` and return the non-halo rows it selects, with ``added_cols`` appended."""
        fields = [field for field in replicas.schema if field.name not in TILE_KEYS]
        schema = StructType(
            [*fields, *(StructField(name, LongType()) for name in added_cols)]
        )
        return self.map(
            replicas, partial(_apply_kernel, kernel=kernel, names=schema.names), schema
        )

    def map(
        self, replicas: DataFrame, function: TileFunction, schema: StructType
    ) -> DataFrame:
        """Run ``function`` on chunks of complete tiles. Tiles must be bounded in size.

        The function also receives ``at_home`` and the ``inputs``, computed after the shuffle.
        """
        local_i, local_j = (
            f"({cell} + {self._half + self.margin + _COLUMN // 4} - shiftleft({tile}, {self.bits}))"
            for cell, tile in zip(self.cell, TILE_KEYS)
        )
        process_partition = partial(
            _run, function=function, keys=self.keys, schema=to_arrow_schema(schema)
        )
        return (
            replicas.repartition(expr(self._digest))
            .sortWithinPartitions(expr(self._digest))
            .selectExpr(
                "*",
                f"{self._digest} AS _digest",
                f"{local_i} * {_COLUMN} + {local_j} AS _place",
                f"{self.at_home} AS at_home",
                *self.inputs,
            )
            .mapInArrow(process_partition, schema)
        )

    @property
    def _digest(self) -> str:
        return f"xxhash64({', '.join(self.keys)})"

    @property
    def _half(self) -> int:
        return 2 ** (self.bits - 1)

    def _tile_of(self, cell: str, offset: int) -> str:
        # Shift by half a tile so the origin, a common default position, is not on a tile corner.
        return f"shiftright({cell} + {self._half + offset}, {self.bits})"


def _run(
    batches: Iterator[pa.RecordBatch],
    function: TileFunction,
    keys: list[str],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_complete_tiles(batches):
        tile_ids = (
            chunk.select(keys)
            .to_pandas()
            .groupby(keys, sort=False, dropna=False)
            .ngroup()
        )
        cell_keys = tile_ids.to_numpy() * _TILE_NUMBER + chunk["_place"].to_numpy()
        order = np.argsort(cell_keys)
        for result in function(chunk.take(order), Lattice(cell_keys[order])):
            yield from result.cast(schema).to_batches()


def _apply_kernel(
    tiles: pa.Table, lattice: Lattice, kernel: Kernel, names: list[str]
) -> Iterator[pa.Table]:
    mask, columns = kernel(tiles, lattice)
    result = pa.table(
        {name: columns[name] if name in columns else tiles[name] for name in names}
    )
    yield result.filter(mask & tiles["at_home"].to_numpy())


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        tile_hashes = batch["_digest"].to_numpy()
        last_tile_start = tile_hashes.searchsorted(tile_hashes[-1])
        if buffered_rows >= ROWS_PER_CHUNK and last_tile_start > 0:
            yield pa.Table.from_batches([*buffer, batch[:last_tile_start]])
            buffer = []
            buffered_rows = 0
            batch = batch[last_tile_start:]
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffered_rows:
        yield pa.Table.from_batches(buffer)
