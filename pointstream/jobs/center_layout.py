"""Layout job: relocate centers to best cover their points, and save the result."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pointstream.operators.relocation import relocate_centers
from pointstream.plans.checkpoints import materialize, temporary_checkpoints
from pointstream.sinks.folders import save_results


def save_relocated_layout(
    points: DataFrame,
    centers: DataFrame,
    output_dir: str,
    layout_name: str = "relocated",
) -> DataFrame:
    """Write each center's move and gain to ``<output_dir>/moves`` and return the saved table.

    The relocated centers are written to ``<output_dir>/layout`` as ``center_id, layout, x, y``,
    labeled with ``layout_name``, and can be passed to any operator that takes centers or sites.
    """
    with temporary_checkpoints(points.sparkSession):
        moves_df = materialize(relocate_centers(points, centers))
        labeled_df = moves_df.withColumn("layout", lit(layout_name))
        layout_df = labeled_df.selectExpr(
            "center_id", "layout", "new_x AS x", "new_y AS y"
        )
        return save_results(output_dir, moves=moves_df, layout=layout_df)
