"""Connected components of a point set: outlier groups and dense regions."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from pointstream.arguments import require_at_least
from pointstream.functions.geometry import BOUNDING_BOX_AGGS
from pointstream.functions.literals import double
from pointstream.operators.grid import CELL, assign_cells
from pointstream.operators.outliers import exact_outliers
from pointstream.operators.proximity import near_pairs
from pointstream.plans.checkpoints import materialize, materialize_counted
from pointstream.plans.components import connected_components, min_reachable_node
from pointstream.plans.joins import lookup_join
from pointstream.plans.tiles import Lattice, Tiling

_TILING = Tiling(CELL, bits=8, margin=2)

# Half of the eight adjacent cells, so that each edge is generated once.
_FORWARD_OFFSETS = "array(struct(0, 1), struct(1, -1), struct(1, 0), struct(1, 1))"
_REGION_TOTALS = (
    "sum(n_cells) AS n_cells",
    "sum(n_points) AS n_points",
    "min(min_x) AS min_x",
    "max(max_x) AS max_x",
    "min(min_y) AS min_y",
    "max(max_y) AS max_y",
)


def outlier_groups(points: DataFrame, d: float, m: int) -> DataFrame:
    """Group outliers connected by hops of at most ``d``, as ``point_id, group_id, group_size``.

    A group is identified by its smallest ``point_id``. An outlier has at most ``m`` edges.
    """
    outlier_points = exact_outliers(points.select("point_id", "x", "y"), d, m)
    nodes, n_outliers = materialize_counted(
        outlier_points.selectExpr("point_id AS node", "x", "y")
    )
    edges = (
        near_pairs(nodes, nodes, d, n_targets=n_outliers)
        .filter("node <= near_node")
        .selectExpr("node AS a", "near_node AS b", _zone_expr("x", "y", 256 * d))
    )
    components = materialize(connected_components(edges))
    groups = components.groupBy("component").agg(
        expr("min(node) AS group_id"), expr("count(*) AS group_size")
    )
    labeled = lookup_join(components, groups, ["component"], rows=n_outliers)
    return labeled.selectExpr("node AS point_id", "group_id", "group_size")


def dense_regions(points: DataFrame, d: float, m: int) -> DataFrame:
    """Find connected regions of inlier cells, where adjacent cells share a side or a corner.

    Each tile first computes the connected components of its own cells. Only these local components
    and the boundary cells that touch other tiles enter the global connected-components step.

    Columns: the region's first ``cell_i, cell_j``, its ``n_cells`` and ``n_points``, and the
    bounding box ``min_x, max_x, min_y, max_y`` of those points.
    """
    require_at_least(0, m=m)
    local_components = materialize(
        _build_local_components(points, d, m).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    boundary_cells = local_components.selectExpr("node", "inline(seam)")
    edges = (
        boundary_cells.selectExpr("*", f"inline({_FORWARD_OFFSETS}) AS (di, dj)")
        .selectExpr("node AS a", "cell_i + di AS cell_i", "cell_j + dj AS cell_j")
        .join(boundary_cells.hint("merge"), list(CELL))
        .selectExpr("a", "node AS b", _zone_expr(*CELL, 4096))
    )
    return (
        local_components.join(connected_components(edges).hint("merge"), "node", "left")
        .groupBy(expr("coalesce(component, node) AS region"))
        .agg(
            expr("min(struct(piece_i AS cell_i, piece_j AS cell_j)) AS first_cell"),
            *map(expr, _REGION_TOTALS),
        )
        .selectExpr("first_cell.*", "* EXCEPT (region, first_cell)")
    )


def _build_local_components(points: DataFrame, d: float, m: int) -> DataFrame:
    cells = (
        assign_cells(points, d)
        .groupBy(*CELL)
        .agg(expr("count(*) AS n_points"), *map(expr, BOUNDING_BOX_AGGS))
    )
    new_cols = ["piece_i", "piece_j", "n_outside"]
    boundary_agg = (
        "collect_list(struct(cell_i, cell_j)) FILTER (WHERE n_outside > 0) AS seam"
    )
    return (
        _TILING.apply(
            _TILING.copies(cells), partial(_label_tile_components, m=m), new_cols
        )
        .selectExpr("*", "1L AS n_cells")
        .groupBy("piece_i", "piece_j")
        .agg(expr(boundary_agg), *map(expr, _REGION_TOTALS))
    )


def _label_tile_components(
    tiles: pa.Table, lattice: Lattice, m: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Label each inlier cell with its component's first cell and count its cross-tile edges."""
    is_owned = tiles["at_home"].to_numpy()
    is_dense = lattice.block_sums(tiles["n_points"].to_numpy(), 1) > m
    a, b = map(
        np.concatenate,
        zip(*lattice.block_pairs(np.flatnonzero(is_dense & is_owned), 1)),
    )
    is_internal = is_dense[b] & is_owned[b]
    is_cross_tile = is_dense[b] & ~is_owned[b]
    root_idx = min_reachable_node(a[is_internal], b[is_internal], len(tiles))
    return is_dense, {
        "piece_i": tiles["cell_i"].to_numpy()[root_idx],
        "piece_j": tiles["cell_j"].to_numpy()[root_idx],
        "n_outside": np.bincount(a[is_cross_tile], minlength=len(tiles)),
    }


def _zone_expr(x: str, y: str, cell_size: float) -> str:
    return f"xxhash64(floor({x} / {double(cell_size)}), floor({y} / {double(cell_size)})) AS zone"
