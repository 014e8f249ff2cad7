"""Outlier job: report exact and approximate outliers from point files."""

from pyspark.sql import DataFrame, SparkSession

from pointstream.arguments import require_at_least, require_distance
from pointstream.operators import grid
from pointstream.operators.outliers import exact_outliers
from pointstream.plans.checkpoints import materialize
from pointstream.plans.joins import union_all
from pointstream.plans.ranking import top_rows
from pointstream.plans.small_frames import create_small_df
from pointstream.sinks.folders import conform_to_schema, save_results
from pointstream.sources.point_files import read_point_files

REPORT_SCHEMA = "section string, rank bigint, n bigint, x double, y double, cell_i bigint, cell_j bigint"

# Conventional point count above which a quick report skips the exact sections.
QUICK_EXACT_LIMIT = 200_000


def outlier_report(
    spark: SparkSession,
    path: str,
    out: str,
    d: float,
    m: int,
    k: int,
    partitions: int | None = None,
    strict: bool = False,
    exact_limit: int | None = None,
) -> DataFrame:
    """Write the report on the points under ``path`` to ``<out>/report``, and return it.

    Sections 'points', 'outliers', 'sure' and 'uncertain' each contain a count ``n``. 'outlier_point'
    lists the ``k`` outliers with the fewest neighbors, and 'smallest_cell' the ``k`` cells with the
    fewest points. The two exact sections are skipped above ``exact_limit`` points. ``partitions``
    sets the number of shuffle partitions and does not affect the result. Invalid lines are written
    to ``<out>/rejected``, or fail the job if ``strict``.
    """
    require_distance(d)
    require_at_least(0, m=m, k=k)
    if partitions is not None:
        require_at_least(1, partitions=partitions)
        spark = _session_with_shuffle_partitions(spark, partitions)
    parsed = read_point_files(spark, path, strict)
    points = parsed.points
    include_exact = exact_limit is None or parsed.n_points <= exact_limit
    report_df = conform_to_schema(
        build_report_sections(points, d, m, k, include_exact), REPORT_SCHEMA
    )
    return save_results(out, report=report_df, rejected=parsed.rejected)


def _session_with_shuffle_partitions(
    spark: SparkSession, partitions: int
) -> SparkSession:
    """Return a copy of the session with a fixed number of shuffle partitions."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def build_report_sections(
    points: DataFrame, d: float, m: int, k: int, include_exact: bool = True
) -> DataFrame:
    """Build the report rows for a DataFrame of points from any source."""
    cells_df = grid.cell_counts(points, d)
    totals_df = grid.class_totals(
        grid.classify_cells(grid.cell_neighborhoods(cells_df), m)
    )
    unpivot_expr = (
        "stack(3, 'points', n_points, 'sure', n_sure, 'uncertain', n_uncertain)"
    )
    smallest_cells_df = grid.smallest_cells(cells_df, k)
    sections = [
        create_small_df(points.sparkSession, [], REPORT_SCHEMA),
        totals_df.selectExpr(f"{unpivot_expr} AS (section, n)", "1L AS rank"),
        smallest_cells_df.selectExpr(
            "'smallest_cell' AS section", "rank", "size AS n", *grid.CELL
        ),
    ]
    if include_exact:
        outliers_df = materialize(exact_outliers(points, d, m))
        top_outliers_df = top_rows(outliers_df, ["n_neighbors", "x", "y"], k)
        sections += [
            outliers_df.selectExpr(
                "'outliers' AS section", "1L AS rank", "count(*) AS n"
            ),
            top_outliers_df.selectExpr(
                "'outlier_point' AS section", "rank", "n_neighbors n", "x", "y"
            ),
        ]
    return union_all(sections)
