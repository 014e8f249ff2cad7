"""K-center job: compute centers, their radius and outlier counts at that radius from point files."""

from pyspark.sql import DataFrame, SparkSession

from pointstream.arguments import require_at_least
from pointstream.operators.kcenter import (
    balanced_group_count,
    kcenter_centers,
    with_location_id,
)
from pointstream.operators.kcenter_outliers import outliers_at_radius
from pointstream.plans.small_frames import create_small_df
from pointstream.sinks.folders import save_results
from pointstream.sources.point_files import read_point_files

REPORT_SCHEMA = (
    "center_rank bigint, x double, y double, "
    "n_points bigint, radius double, n_sure bigint, n_uncertain bigint"
)


def kcenter_outlier_report(
    spark: SparkSession,
    path: str,
    out: str,
    m: int,
    k: int,
    n_groups: int | None = None,
    strict: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Write the report on the points under ``path`` to ``<out>/report``, and return it.

    The report has one row per center. Every row repeats the point count, the overall radius, and
    the sure and uncertain outlier counts at that radius. Grouping, initial centers and tie-breaking
    depend only on the coordinates and ``seed``, not on how the files are split or ordered. Invalid
    lines are written to ``<out>/rejected``, or fail the job if ``strict``.
    """
    require_at_least(0, m=m)
    require_at_least(1, k=k, n_groups=1 if n_groups is None else n_groups)
    parsed = read_point_files(spark, path, strict)
    n_groups = n_groups or balanced_group_count(parsed.n_points, k)
    centers = kcenter_centers(
        with_location_id(parsed.points, seed), k, n_groups, n_points=parsed.n_points
    )
    summary = outliers_at_radius(parsed.points, centers, m).first()
    rows = [
        (center.center_rank, center.x, center.y, *summary)
        for center in centers.collect()
    ]
    report_df = create_small_df(spark, rows, REPORT_SCHEMA).coalesce(1)
    return save_results(out, report=report_df, rejected=parsed.rejected)
