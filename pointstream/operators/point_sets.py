"""Process multiple datasets in one run, each with its own arguments.

``points`` has a ``set_id`` column. ``sets`` has one row per ``set_id`` with the distance ``d``, the
neighbor limit ``m`` and the count ``k``. A set with invalid arguments is skipped instead of failing
the run. Work is partitioned by both set and location, so a very large set does not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pointstream.operators import grid
from pointstream.operators.outliers import exact_outliers
from pointstream.operators.traversal import traverse_groups
from pointstream.plans.joins import lookup_join, union_all
from pointstream.plans.ranking import top_rows

_VALID_ARGUMENT_CONDITIONS = {
    "d": "d BETWEEN 0.001D AND 1e9D",
    "m": "m >= 0",
    "k": "k >= 1",
}


def outlier_counts_per_set(points: DataFrame, sets: DataFrame) -> DataFrame:
    """Return ``set_id, n_points, n_outliers, n_sure, n_uncertain`` for every set.

    The last three are null unless ``d`` and ``m`` are valid.
    """
    valid_points, by, _ = _with_arguments(points, sets, "d", "m")
    outliers = exact_outliers(valid_points, "d", "m", by)
    partial_counts = [
        sets.selectExpr(
            "set_id", f"coalesce({_valid_arguments_filter('d', 'm')}, false) AS usable"
        ),
        points.selectExpr("set_id", "1L AS n_points"),
        outliers.selectExpr("set_id", "1L AS n_outliers"),
        grid.approx_outliers(valid_points, "d", "m", by),
    ]
    count_cols = ("n_outliers", "n_sure", "n_uncertain")
    return (
        union_all(partial_counts)
        .groupBy("set_id")
        .agg(
            expr("bool_or(usable) AS usable"),
            *[
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("n_points", *count_cols)
            ],
        )
        .filter("usable IS NOT NULL")
        .selectExpr(
            "set_id", "n_points", *[f"if(usable, {n}, NULL) AS {n}" for n in count_cols]
        )
    )


def top_outliers_per_set(points: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the ``k`` outliers with the fewest neighbors in each set.

    Columns: ``set_id, rank, point_id, x, y, n_neighbors``.
    """
    valid_points, by, max_args = _with_arguments(points, sets, "d", "m", "k")
    outliers = exact_outliers(valid_points, "d", "m", by)
    ranked = top_rows(outliers, ["n_neighbors", "point_id"], max_args["k"], ["set_id"])
    return ranked.filter("rank <= k").select(
        "set_id", "rank", "point_id", "x", "y", "n_neighbors"
    )


def smallest_cells_per_set(points: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the ``k`` cells with the fewest points on each set's own grid.

    Columns: ``set_id, rank, cell_i, cell_j, size``.
    """
    valid_points, by, max_args = _with_arguments(points, sets, "d", "k")
    ranked = grid.smallest_cells(
        grid.cell_counts(valid_points, "d", by), max_args["k"], by
    )
    return ranked.filter("rank <= k").drop("d", "k")


def kcenter_per_set(points: DataFrame, sets: DataFrame) -> DataFrame:
    """Select ``k`` centers for each set by farthest-first traversal.

    Columns: ``set_id, center_rank, point_id, x, y, radius``.
    """
    valid_points, _, _ = _with_arguments(points, sets, "k")
    centers = traverse_groups(valid_points.withColumnRenamed("set_id", "group_id"))
    return centers.withColumnRenamed("group_id", "set_id")


def _valid_arguments_filter(*arguments: str) -> str:
    return " AND ".join(_VALID_ARGUMENT_CONDITIONS[name] for name in arguments)


def _with_arguments(
    points: DataFrame, sets: DataFrame, *arguments: str
) -> tuple[DataFrame, list[str], dict[str, float]]:
    """Join the points to their set's arguments, dropping sets whose arguments are invalid.

    Returns the joined points, the grouping columns and the maximum value of each argument.
    """
    by = ["set_id", *arguments]
    valid_sets = sets.filter(_valid_arguments_filter(*arguments)).select(*by)
    stats = valid_sets.selectExpr(
        "count(*)", *[f"coalesce(max({name}), 1)" for name in arguments]
    )
    n_sets, *max_args = stats.first()
    set_points = points.select("set_id", "point_id", "x", "y")
    return (
        lookup_join(set_points, valid_sets, ["set_id"], rows=n_sets),
        by,
        dict(zip(arguments, max_args)),
    )
