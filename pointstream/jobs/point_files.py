"""Jobs that load, validate and split directories of point files."""

from pyspark.sql import DataFrame, SparkSession

from pointstream.arguments import require_at_least, require_distance
from pointstream.operators.outliers import flag_outliers
from pointstream.plans.checkpoints import materialize
from pointstream.plans.joins import lookup_join
from pointstream.sinks.batch_tables import BatchTable
from pointstream.sinks.folders import replace_results, save_results
from pointstream.sources import point_files
from pointstream.streaming.job import BatchJob

POINTS_SCHEMA = "point_id bigint, file_name string, x double, y double"


class PointLoader(BatchJob):
    """Appends each new file's points to a typed table and its invalid lines to a rejected table.

    ``names`` is an optional lookup table from ``file_name`` to the ``true_name`` to record, for
    files that had to be stored under a different name.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        strict: bool = False,
        names: DataFrame | None = None,
    ):
        super().__init__(spark, output_dir)
        self.strict, self.names = strict, names
        self.points = self._table("points", POINTS_SCHEMA)
        self.bad_lines = self._table("rejected", point_files.REJECTED_LINES_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.names is not None:
            joined_df = lookup_join(batch_df, self.names, ["file_name"], "left")
            batch_df = joined_df.selectExpr(
                "coalesce(true_name, file_name) AS file_name", "raw_line"
            )
        previous_batch_df = self.points.read_last(before=batch_id)
        (first_id,) = previous_batch_df.selectExpr(
            "coalesce(max(point_id) + 1, 0)"
        ).first()
        parsed = point_files.parse_point_lines(
            batch_df, self.strict, first_id, name_points=True
        )
        BatchTable.write_together(
            batch_id, (self.bad_lines, parsed.rejected), (self.points, parsed.points)
        )

    def result(self) -> DataFrame:
        return self.points.read().drop("batch")

    def rejected(self) -> DataFrame:
        return self.bad_lines.read().drop("batch")


def load_point_files(
    spark: SparkSession,
    path: str,
    out: str,
    strict: bool = False,
    names: DataFrame | None = None,
) -> DataFrame:
    """Incrementally load new files under ``path`` into the table in ``out`` and return the table.

    Columns: ``point_id, file_name, x, y``. The load is idempotent, even after an interrupted run.
    """
    loader = PointLoader(spark, out, strict, names)
    loader.catch_up(point_files.read_point_lines(spark, path, streaming=True))
    return loader.result()


def validate_point_files(
    spark: SparkSession, path: str, out: str | None = None
) -> DataFrame:
    """Return each file's line counts by outcome and whether a strict read passes; save to ``out`` if set."""
    validation_df = point_files.validate_point_lines(
        point_files.read_point_lines(spark, path)
    )
    return validation_df if out is None else save_results(out, validation=validation_df)


def split_outlier_files(
    spark: SparkSession, path: str, out: str, d: float, m: int, strict: bool = False
) -> dict[str, str]:
    """Write exact outliers and inliers as CSV, and return the two output directories by name.

    ``<out>/outliers`` and ``<out>/inliers`` contain only the latest run's CSV files, and
    ``<out>/rejected`` its invalid lines. Outputs are published only after all three are written.
    The previous run's outputs are moved to ``<out>/_replaced``, and nothing is deleted.
    """
    require_distance(d)
    require_at_least(0, m=m)
    parsed = point_files.read_point_files(spark, path, strict)
    flagged_df = materialize(flag_outliers(parsed.points, d, m))
    writers = {
        "outliers": flagged_df.filter("is_outlier")
        .select("x", "y")
        .write.format("csv"),
        "inliers": flagged_df.filter("NOT is_outlier")
        .select("x", "y")
        .write.format("csv"),
        "rejected": parsed.rejected.write.format("parquet"),
    }
    replace_results(spark, out, writers)
    return {name: f"{out.rstrip('/')}/{name}" for name in ("outliers", "inliers")}
