"""Density clustering job: cluster points and save their labels."""

from pyspark.sql import DataFrame

from pointstream.operators.density_clusters import density_clusters
from pointstream.plans.checkpoints import temporary_checkpoints
from pointstream.sinks.folders import conform_to_schema, save_results

LABELS_SCHEMA = "point_id bigint, role string, cluster_id bigint, cluster_size bigint"


def save_density_clusters(
    points: DataFrame, output_dir: str, d: float, m: int
) -> DataFrame:
    """Write each point's role and cluster to ``<output_dir>/labels`` and return the saved table."""
    with temporary_checkpoints(points.sparkSession):
        return save_results(
            output_dir,
            labels=conform_to_schema(density_clusters(points, d, m), LABELS_SCHEMA),
        )
