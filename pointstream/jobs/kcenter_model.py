"""Persisted k-center outputs: a coreset and a model for scoring new points."""

from pyspark.sql import DataFrame

from pointstream.functions.geometry import is_valid_point
from pointstream.operators import kcenter
from pointstream.operators.nearest import nearest_center
from pointstream.plans.joins import lookup_join
from pointstream.sinks.folders import conform_to_schema, read_result, save_results

CORESET_SCHEMA = (
    "group_id bigint, center_rank bigint, point_id bigint, x double, y double"
)
MODEL_SCHEMA = (
    "center_rank bigint, point_id bigint, x double, y double, reach_sq double"
)


def save_coreset(
    points: DataFrame, output_dir: str, k: int, n_groups: int | None = None
) -> DataFrame:
    """Save ``k`` centers from each group of points and return the saved table."""
    coreset_df = kcenter.kcenter_coreset(points, k, n_groups)
    return save_results(
        output_dir, coreset=conform_to_schema(coreset_df, CORESET_SCHEMA)
    )


def fit_model(
    points: DataFrame, model_dir: str, k: int, n_groups: int | None = None
) -> DataFrame:
    """Fit two-round k-center and save each center with ``reach_sq``, its squared cluster radius."""
    clusters_df = kcenter.profile_clusters(
        points, kcenter.kcenter_centers(points, k, n_groups)
    )
    return save_results(model_dir, model=conform_to_schema(clusters_df, MODEL_SCHEMA))


def score_new_points(new_points: DataFrame, model_dir: str) -> DataFrame:
    """Score valid points with the saved model as ``arrival_id, center_rank, dist_sq, is_novel``.

    A point is novel if it is farther from its nearest center than all of that center's training points.
    """
    model_df = read_result(new_points.sparkSession, model_dir, "model", MODEL_SCHEMA)
    valid_df = (
        new_points.filter(is_valid_point()).select("arrival_id", "x", "y").distinct()
    )
    assigned_df = nearest_center(valid_df, model_df, "center_rank")
    radii_df = model_df.select("center_rank", "reach_sq")
    scored_df = lookup_join(
        assigned_df, radii_df, ["center_rank"], rows=model_df.count()
    )
    return scored_df.selectExpr(
        "arrival_id", "center_rank", "dist_sq", "dist_sq > reach_sq AS is_novel"
    )
