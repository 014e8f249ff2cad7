"""Density-based clustering with the outlier job's D and M (DBSCAN; Ester et al., 1996).

All core points in a small grid square are mutual neighbors, so the graph uses squares as nodes.
Two squares are linked if any pair of their points are neighbors. One representative per square is
enough to merge most squares into large partial components; the remaining points are only checked
where two of those components are close. Links between densely populated squares are found by
recursively splitting both into quadrants and pruning pairs of boxes that are too far apart.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, lit, xxhash64

from pointstream.functions.geometry import BOUNDING_BOX_AGGS, Ball, squared_norm
from pointstream.functions.literals import double
from pointstream.operators.outliers import flag_outliers
from pointstream.operators.proximity import DISTANCE_SQ, near_pairs
from pointstream.plans.checkpoints import (
    materialize,
    materialize_counted,
    materialize_measured,
    materialize_table,
)
from pointstream.plans.components import connected_components
from pointstream.plans.joins import lookup_join, salted_join, union_all

# Two boxes with at most this many point pairs are compared by brute force.
MAX_DIRECT_PAIRS = 1_024

_SQUARE_KEYS = ("square_x", "square_y")
# Use a leftmost point as the representative of each box.
_REPRESENTATIVE_AGGS = ("min(x) AS x", "min_by(y, x) AS y")
_BOX_AGGS = ("count(x) AS size", *_REPRESENTATIVE_AGGS, *BOUNDING_BOX_AGGS)
_MIN_BOX_DIST_SQ = squared_norm(
    *(
        f"greatest(min_{axis} - near_max_{axis}, near_min_{axis} - max_{axis}, 0D)"
        for axis in "xy"
    )
)


def density_clusters(points: DataFrame, d: float, m: int) -> DataFrame:
    """Run DBSCAN and return ``point_id, role, cluster_id, cluster_size`` for every point.

    A 'core' point has more than ``m`` points within ``d``. Connected core points form a cluster,
    identified by its smallest core id. Any other point is a 'border' point in the cluster of its
    nearest core neighbor (ties broken by smaller id), or 'noise' with a null cluster if it has none.
    """
    flagged, n_points = materialize_counted(flag_outliers(points, d, m))
    cores = flagged.filter("NOT is_outlier").selectExpr(
        "point_id", "x", "y", *_square_key_exprs(d)
    )
    non_cores = _attach_to_nearest_core(flagged.filter("is_outlier"), cores, d)
    members = union_all([cores.selectExpr("*", "'core' AS role"), non_cores])

    # Border points have null coordinates here, so they affect n_members but not the bounding box.
    aggs = (
        "min(point_id) FILTER (WHERE role = 'core') AS node",
        "count(*) AS n_members",
        *_BOX_AGGS,
    )
    by_square = members.filter("role != 'noise'").groupBy(*_SQUARE_KEYS)
    squares, n_squares = materialize_counted(by_square.agg(*map(expr, aggs)))
    components = materialize(_label_components(squares, cores, d))
    clusters = components.groupBy("component").agg(
        expr("min(node) AS cluster_id"), expr("sum(n_members) AS cluster_size")
    )
    labels = lookup_join(components, clusters, ["component"], rows=n_squares)
    labeled = lookup_join(
        members.drop("x", "y"), labels, _SQUARE_KEYS, "left", rows=n_points
    )
    return labeled.select("point_id", "role", "cluster_id", "cluster_size")


def _square_key_exprs(d: float, prefix: str = "") -> list[str]:
    return [f"{Ball.of(d).clique(prefix + axis)} AS square_{axis}" for axis in "xy"]


def _attach_to_nearest_core(
    outliers: DataFrame, cores: DataFrame, d: float
) -> DataFrame:
    """Return each outlier's ``point_id, role`` and its nearest core neighbor's square, if any."""
    outliers, n_outliers = materialize_counted(outliers.select("point_id", "x", "y"))
    candidates = near_pairs(outliers, cores.drop(*_SQUARE_KEYS), d, n_probes=n_outliers)
    nearest_agg = "min(struct(dist_sq, near_point_id, near_x, near_y)) FILTER (WHERE dist_sq >= 0) AS best"
    nearest = (
        union_all([outliers, candidates]).groupBy("point_id").agg(expr(nearest_agg))
    )
    role_expr = "if(best IS NULL, 'noise', 'border') AS role"
    return materialize(
        nearest.selectExpr("point_id", role_expr, *_square_key_exprs(d, "best.near_"))
    )


def _label_components(squares: DataFrame, cores: DataFrame, d: float) -> DataFrame:
    """Return each square with its ``node, n_members`` and connected ``component``."""
    # A square's node id is its smallest core id, so duplicate ids can map several squares to one node.
    bounds = [
        f"{agg}({agg}_{axis}) AS {agg}_{axis}"
        for axis in "xy"
        for agg in ("min", "max")
    ]
    nodes = squares.groupBy("node").agg(
        *map(expr, ("sum(size) AS size", *_REPRESENTATIVE_AGGS, *bounds))
    )
    nodes = materialize(nodes)
    # Each square lies within d of its representative, so a search radius of 3 * d covers every link.
    pairs = _judged(near_pairs(nodes, nodes, 3 * d).filter("node < near_node"), d)
    initial_components = connected_components(
        _pairs_to_links(pairs.filter("is_proven"))
    )
    partial_components = materialize(
        squares.join(initial_components.hint("merge"), "node", "left").selectExpr(
            *_SQUARE_KEYS, "node", "n_members", "coalesce(component, node) AS piece"
        )
    )

    # Contract the graph: each partial component becomes a node, and its squares become boxes.
    boxes = partial_components.selectExpr(*_SQUARE_KEYS, "node AS box", "piece AS node")
    candidates = pairs.filter("NOT is_proven").selectExpr(
        "node box", "near_node near_box", "is_small"
    )
    # Each square has only a few neighboring squares, so these joins have no hot key.
    for prefix in ("", "near_"):
        endpoints = boxes.selectExpr(f"box AS {prefix}box", f"node AS {prefix}node")
        candidates = candidates.join(endpoints.hint("merge"), f"{prefix}box")
    candidates, n_pairs, n_large = _materialize_pairs(
        candidates.filter("node != near_node")
    )
    candidate_boxes = materialize(
        boxes.join(_explode_box_ids(candidates), "box", "left_semi")
    )
    candidate_cores = lookup_join(
        cores, candidate_boxes, _SQUARE_KEYS, rows=2 * n_pairs
    )
    members = materialize(candidate_cores.select("node", "box", "x", "y").distinct())
    merged = connected_components(
        _resolve_candidate_links(candidates, n_pairs, n_large, members, d)
    )

    component_map = merged.withColumnRenamed("node", "piece")
    return lookup_join(
        partial_components, component_map, ["piece"], "left", rows=2 * n_pairs
    ).selectExpr(
        *_SQUARE_KEYS, "node", "n_members", "coalesce(component, piece) AS component"
    )


def _resolve_candidate_links(
    candidates: DataFrame, n_pairs: int, n_large: int, members: DataFrame, d: float
) -> DataFrame:
    """Return ``a, b, zone`` links for nodes whose candidate box pairs have members within ``d``."""
    links, boxes = [], _aggregate_boxes(members)
    while True:
        point_pairs = _paired(candidates.filter("is_small"), members, n_pairs - n_large)
        neighbor_pairs = point_pairs.filter(f"{DISTANCE_SQ} <= {Ball.of(d).squared}")
        links.append(_pairs_to_links(neighbor_pairs.selectExpr("*", _zone_expr(d))))
        if not n_large:
            return union_all(links).distinct()
        large_pairs = candidates.filter("NOT is_small")
        bounds = boxes.join(_explode_box_ids(large_pairs), "box", "left_semi").drop(
            "node", "x", "y"
        )
        split_bits = [
            f"int({axis} > min_{axis} AND {axis} >= (min_{axis} + max_{axis}) / 2)"
            for axis in "xy"
        ]
        members = materialize_table(
            lookup_join(members, bounds, ["box"], rows=2 * n_large).selectExpr(
                "node",
                f"xxhash64(box, {split_bits[0]} * 2 + {split_bits[1]}) AS box",
                "x",
                "y",
            )
        )
        for box_col in ("box", "near_box"):
            quadrant_ids = array(
                *[xxhash64(box_col, lit(quadrant)) for quadrant in range(4)]
            )
            large_pairs = large_pairs.withColumn(box_col, explode(quadrant_ids))
        boxes = materialize(_aggregate_boxes(members))
        pairs = _judged(_paired(large_pairs, boxes, 16 * n_large), d, "box", "near_box")
        proven_pairs = pairs.filter("is_proven")
        links.append(_pairs_to_links(proven_pairs))
        linked_nodes = proven_pairs.select("node", "near_node").distinct()
        unresolved = lookup_join(
            pairs, linked_nodes, linked_nodes.columns, "left_anti", rows=n_large
        )
        candidates, n_pairs, n_large = _materialize_pairs(unresolved)


def _aggregate_boxes(members: DataFrame) -> DataFrame:
    """Compute the ``size``, bounds and representative point ``x, y`` of each box."""
    return members.groupBy("node", "box").agg(*map(expr, _BOX_AGGS))


def _judged(pairs: DataFrame, d: float, *extra_cols: str) -> DataFrame:
    """Filter to box pairs that may be linked and add the ``is_proven`` and ``is_small`` flags."""
    max_dist_sq = Ball.of(d).squared
    is_proven = f"{DISTANCE_SQ} <= {max_dist_sq} AS is_proven"
    is_small = f"double(size) * near_size <= {MAX_DIRECT_PAIRS} AS is_small"
    in_range = pairs.filter(f"{_MIN_BOX_DIST_SQ} <= {max_dist_sq}")
    return materialize(
        in_range.selectExpr(
            "node", "near_node", *extra_cols, _zone_expr(d), is_proven, is_small
        )
    )


def _materialize_pairs(pairs: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize box pairs and return them with the total and large pair counts."""
    materialized, metrics = materialize_measured(
        pairs, n_pairs="count(*)", n_large="count_if(NOT is_small)"
    )
    return materialized, metrics["n_pairs"], metrics["n_large"]


def _explode_box_ids(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(box, near_box)) AS box")


def _zone_expr(d: float) -> str:
    return f"xxhash64({', '.join(f'floor({axis} / {double(256 * d)})' for axis in 'xy')}) AS zone"


def _pairs_to_links(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("node AS a", "near_node AS b", "zone")


def _paired(pairs: DataFrame, rows: DataFrame, n_pairs: int | None = None) -> DataFrame:
    """Join the ``rows`` of each pair's ``box`` with the rows of its ``near_box``.

    One box may hold most of the rows, even if no pair references it, so every shuffle is salted.
    """
    near_rows = rows.selectExpr(*[f"{name} AS near_{name}" for name in rows.columns])
    box_rows = lookup_join(rows, pairs.select("box", "near_box"), ["box"], rows=n_pairs)
    return salted_join(near_rows, box_rows, ["near_box"])
