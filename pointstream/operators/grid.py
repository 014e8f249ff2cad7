"""Grid-based approximation of distance-based outliers.

Cells have side D / (2 * sqrt(2)). The 3x3 block around a cell lies within distance D of each of
its points, and the 7x7 block contains everything within D of them. The point counts of these
blocks, ``n3`` and ``n7``, are therefore lower and upper bounds on each point's neighbor count.

Points are rows with finite ``x`` and ``y``. With ``by``, each group is processed independently,
and ``d`` or ``m`` may name one of the ``by`` columns to give each group its own value.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pointstream.arguments import require_at_least, require_distance
from pointstream.functions.geometry import cell_index
from pointstream.functions.literals import Parameter, double
from pointstream.operators.frequent import frequent_candidates
from pointstream.plans.joins import lookup_join
from pointstream.plans.ranking import top_rows
from pointstream.plans.tiles import Lattice, Tiling

CELL = ("cell_i", "cell_j")
CELL_CLASSES = ("sure", "uncertain", "inlier")


def assign_cells(points: DataFrame, d: Parameter) -> DataFrame:
    """Add ``cell_i`` and ``cell_j``, on a grid anchored at the origin."""
    if not isinstance(d, str):
        require_distance(d)
    return points.selectExpr(
        "*", f"{cell_index('x', d)} AS cell_i", f"{cell_index('y', d)} AS cell_j"
    )


def cell_counts(points: DataFrame, d: Parameter, by: Sequence[str] = ()) -> DataFrame:
    """Count the points in each non-empty cell: ``cell_i, cell_j, size``."""
    return assign_cells(points, d).groupBy(*by, *CELL).agg(expr("count(*) AS size"))


def cell_neighborhoods(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``n3`` and ``n7``, the point counts of the 3x3 and 7x7 blocks centered on each cell.

    The cells are shuffled once, by tile. The number of cells per tile is bounded, so tile size
    stays bounded however skewed the points are.
    """
    tiling = Tiling(CELL, bits=8, margin=3, by=by)
    return tiling.apply(tiling.copies(cells), _sum_blocks, ["n3", "n7"])


def _sum_blocks(
    tiles: pa.Table, lattice: Lattice
) -> tuple[bool, dict[str, np.ndarray]]:
    sizes = tiles["size"].to_numpy()
    return True, {
        "n3": lattice.block_sums(sizes, 1),
        "n7": lattice.block_sums(sizes, 3),
    }


def classify_cells(neighborhoods: DataFrame, m: int | str) -> DataFrame:
    """Add ``cell_class``: 'sure' cells contain only outliers, and 'inlier' cells contain none."""
    if not isinstance(m, str):
        require_at_least(0, m=m)
    class_expr = f"CASE WHEN n7 <= {m} THEN 'sure' WHEN n3 <= {m} THEN 'uncertain' ELSE 'inlier' END"
    return neighborhoods.withColumn("cell_class", expr(class_expr))


def classified_grid(
    points: DataFrame, d: Parameter, m: int | str, by: Sequence[str] = ()
) -> DataFrame:
    """Bin points into cells and classify them: ``cell_i, cell_j, size, n3, n7, cell_class``."""
    return classify_cells(cell_neighborhoods(cell_counts(points, d, by), by), m)


def class_totals(grid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate a classified grid to ``n_cells, n_points, n_sure, n_uncertain``."""
    return grid.groupBy(*by).agg(
        expr("count(*) AS n_cells"),
        expr("coalesce(sum(size), 0) AS n_points"),
        expr("coalesce(sum(size) FILTER (WHERE cell_class = 'sure'), 0) AS n_sure"),
        expr(
            "coalesce(sum(size) FILTER (WHERE cell_class = 'uncertain'), 0) AS n_uncertain"
        ),
    )


def approx_outliers(
    points: DataFrame, d: Parameter, m: int | str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the points in 'sure' and 'uncertain' cells: ``n_sure, n_uncertain``."""
    return class_totals(classified_grid(points, d, m, by), by).select(
        *by, "n_sure", "n_uncertain"
    )


def approx_outlier_points(points: DataFrame, d: float, m: int) -> DataFrame:
    """Return the points in 'sure' and 'uncertain' cells, with their ``cell_class``."""
    candidate_cells = classified_grid(points, d, m).filter("cell_class != 'inlier'")
    labeled = lookup_join(
        assign_cells(points, d), candidate_cells.select(*CELL, "cell_class"), CELL
    )
    return labeled.select(*points.columns, "cell_class")


def approx_outlier_sweep(
    points: DataFrame, distances: Sequence[float], limits: Sequence[int]
) -> DataFrame:
    """Compute ``d, m, n_cells, n_sure, n_uncertain`` for every (d, m) combination in one scan."""
    require_at_least(0, m=min(limits))
    blocks = cell_neighborhoods(
        cell_counts(for_each_distance(points, distances), "d", ["d"]), ["d"]
    )
    # Add one empty placeholder cell per distance so every combination has a row even for empty input.
    placeholders = for_each_distance(
        points.sparkSession.range(1, numPartitions=1), distances
    )
    blocks = blocks.select("d", "size", "n3", "n7").union(
        placeholders.selectExpr("d", "0", "0", "0")
    )
    grid = classify_cells(for_each_limit(blocks, limits), "m")
    totals = class_totals(grid, ["d", "m"])
    return totals.selectExpr(
        "d", "m", "n_cells - 1 AS n_cells", "n_sure", "n_uncertain"
    )


def for_each_distance(df: DataFrame, distances: Sequence[float]) -> DataFrame:
    """Replicate every row once per distinct distance, added as column ``d``."""
    for d in distances:
        require_distance(d)
    return df.selectExpr(
        "*", f"explode(array({', '.join(map(double, sorted(set(distances))))})) AS d"
    )


def for_each_limit(df: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Replicate every row once per distinct neighbor limit, added as column ``m``."""
    literals = ", ".join(f"{m}L" for m in sorted(set(limits)))
    return df.selectExpr("*", f"explode(array({literals})) AS m")


def smallest_cells(cells: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``k`` least populated cells: ``rank, cell_i, cell_j, size``."""
    require_at_least(0, k=k)
    return top_rows(cells, ["size", *CELL], k, by).select(*by, "rank", *CELL, "size")


def frequent_cells(points: DataFrame, d: float, phi: float) -> DataFrame:
    """Return cells with more than a share ``phi`` of all points, with their location statistics.

    Columns: ``cell_i, cell_j, size, share, n_locations, top_location_size``.
    """
    candidates = frequent_candidates(assign_cells(points, d), CELL, phi)
    return (
        candidates.groupBy(*CELL, "n_items", "x", "y")
        .agg(expr("count(*) AS weight"))
        .groupBy(*CELL, "n_items")
        .agg(
            expr("sum(weight) AS size"),
            expr("sum(weight) / n_items AS share"),
            expr("count(*) AS n_locations"),
            expr("max(weight) AS top_location_size"),
        )
        .filter(f"share > {double(phi)}")
        .drop("n_items")
    )
