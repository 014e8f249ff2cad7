"""Z-order (Morton) sorting of points, which makes each partition spatially compact.

Partitions hold equal numbers of points at any density, so no distance has to be known in advance.
"""

import numpy as np
from pyspark.sql import DataFrame

# The key has three 31-bit words per axis, covering quadtree cell sizes from 2**30 down to 2**-62.
_WORD_RANGE = 2**31
_FINEST_LEVEL, _COARSEST_LEVEL = -62, 30

# Shifts and masks that spread the bits of a 31-bit integer to even positions for interleaving.
_BIT_SPREAD_MASKS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def sort_by_z_order(points: DataFrame) -> DataFrame:
    """Range-partition and sort ``point_id, x, y`` rows in Z-order.

    Ties are broken by ``point_id``, so even duplicate locations can be split across partitions.
    """
    word_exprs = {}
    for axis in "xy":
        scaled = f"({axis} * {_WORD_RANGE})"
        word_exprs[f"{axis}0"] = f"floor({axis}) + {_WORD_RANGE // 2}"
        word_exprs[f"{axis}1"] = f"floor({scaled}) & {_WORD_RANGE - 1}"
        word_exprs[f"{axis}2"] = (
            f"floor(({scaled} - bigint({scaled})) * {_WORD_RANGE}) & {_WORD_RANGE - 1}"
        )
    spread_df = _with_spread_bits(points, word_exprs)
    key_exprs = [f"shiftleft(x{word}, 1) | y{word} AS z{word}" for word in range(3)]
    sort_cols = ["z0", "z1", "z2", "x", "y", "point_id"]
    partitioned = spread_df.selectExpr(*points.columns, *key_exprs).repartitionByRange(
        *sort_cols
    )
    return partitioned.sortWithinPartitions(*sort_cols).select(*points.columns)


def with_z_order_key(df: DataFrame, i: str, j: str, output_col: str) -> DataFrame:
    """Add the Z-order key of grid cell ``i, j``. Out-of-range indices are clamped."""
    half_range = _WORD_RANGE // 2
    word_exprs = {
        f"_digits_{axis}": f"least(greatest({index}, -{half_range}), {half_range - 1}) + {half_range}L"
        for axis, index in zip("ij", (i, j))
    }
    key_expr = f"shiftleft(_digits_i, 1) | _digits_j AS {output_col}"
    return _with_spread_bits(df, word_exprs).selectExpr(*df.columns, key_expr)


def _with_spread_bits(df: DataFrame, word_exprs: dict[str, str]) -> DataFrame:
    spread_df = df.selectExpr(
        "*", *[f"{sql} AS {name}" for name, sql in word_exprs.items()]
    )
    for shift, mask in _BIT_SPREAD_MASKS:
        exprs = [
            f"({name} | shiftleft({name}, {shift})) & {mask} AS {name}"
            for name in word_exprs
        ]
        spread_df = spread_df.selectExpr(*df.columns, *exprs)
    return spread_df


def index_distinct_locations(
    x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a first-occurrence mask and each row's location index, for Z-ordered points."""
    is_first = np.concatenate([[True], (x[1:] != x[:-1]) | (y[1:] != y[:-1])])
    return is_first, np.cumsum(is_first) - 1


def clearance(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return a lower bound on each point's distance to any point outside this Z-order range.

    Every quadtree cell is contiguous in Z-order. The largest cell around a point that contains
    neither endpoint of the range therefore contains no point from outside the range.
    """

    def cell_index(values: np.ndarray, level: np.ndarray) -> np.ndarray:
        index = np.floor(np.ldexp(values, -level))
        return np.where(values < 0, np.minimum(index, -1), index)

    def excludes_endpoints(level: np.ndarray) -> np.ndarray:
        i, j = cell_index(x, level), cell_index(y, level)
        differs = [
            (i != cell_index(x[end], level)) | (j != cell_index(y[end], level))
            for end in (0, -1)
        ]
        return differs[0] & differs[1]

    level = np.full(len(x), _FINEST_LEVEL - 1, dtype=np.int32)
    for step in (64, 32, 16, 8, 4, 2, 1):
        coarser_level = np.minimum(level + step, _COARSEST_LEVEL)
        level = np.where(excludes_endpoints(coarser_level), coarser_level, level)
    border_distances = [
        np.abs(values - np.ldexp(cell_index(values, level) + side, level))
        for values in (x, y)
        for side in (0, 1)
    ]
    return np.where(level >= _FINEST_LEVEL, np.min(border_distances, axis=0), 0.0)
