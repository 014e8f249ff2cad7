"""Approximate mean silhouette score per cluster, without computing all pairwise distances.

Each cluster is aggregated into weighted bins on a log-polar grid around its centroid. A bin is
small relative to its distance from the centroid, and a point's mean distance to the cluster is at
least its distance to the centroid. The relative error is therefore bounded even for long-tailed
clusters, and the number of bins grows only logarithmically with the number of points.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from pointstream.functions.literals import double
from pointstream.operators.nearest import nearest_center
from pointstream.plans.checkpoints import materialize, scratch_table
from pointstream.plans.joins import lookup_join, shuffle_partitions

SECTORS = 48

_PROBES_PER_SLICE = 32


def cluster_silhouettes(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Return ``center_rank, n_points, silhouette`` per cluster, for a small set of ``centers``.

    A point's silhouette is (b - a) / max(a, b), where a is its mean distance to the rest of its
    cluster and b is its smallest mean distance to another cluster. Singleton clusters score 0. The
    estimate is accurate to about 0.01, and is null if there is only one cluster.
    """
    assigned = nearest_center(points, centers, "center_rank", keep=()).drop("dist_sq")
    with scratch_table(assigned, "clusters") as members:
        bins = materialize(_summarize_clusters(members))
    targets = bins.toArrow().to_pandas().sort_values(["center_rank", "x", "y"])
    scored = bins.repartition(shuffle_partitions(bins), "x", "y").mapInPandas(
        partial(_score_batches, targets=targets),
        "center_rank bigint, weight bigint, silhouette double",
    )
    return scored.groupBy("center_rank").agg(
        expr("sum(weight) AS n_points"),
        expr("sum(weight * silhouette) / sum(weight) AS silhouette"),
    )


def _summarize_clusters(members: DataFrame) -> DataFrame:
    """Return ``center_rank, x, y, weight, variance`` for each log-polar bin."""
    keys = ["center_rank"]
    step = double(2 * math.pi / SECTORS)
    centroids = members.groupBy(*keys).agg(
        avg("x").alias("mean_x"), avg("y").alias("mean_y")
    )
    polar = lookup_join(members, centroids, keys).selectExpr(
        "*",
        "hypot(x - mean_x, y - mean_y) AS radius",
        "atan2(y - mean_y, x - mean_x) AS angle",
    )
    core_radii = polar.groupBy(*keys).agg(expr(f"avg(radius) * {step} / 4 AS core"))
    ring = f"floor(ln(greatest(radius, core)) / {step})"
    sector = f"floor(angle / {step})"
    return (
        lookup_join(polar, core_radii, keys)
        .groupBy(*keys, expr(ring), expr(sector))
        .agg(
            expr("avg(x) AS x"),
            expr("avg(y) AS y"),
            expr("count(*) AS weight"),
            expr("var_pop(x) + var_pop(y) AS variance"),
        )
        .select(*keys, "x", "y", "weight", "variance")
    )


def _score_batches(
    batches: Iterator[pd.DataFrame], targets: pd.DataFrame
) -> Iterator[pd.DataFrame]:
    ranks, starts = np.unique(targets["center_rank"], return_index=True)
    x, y, weight, variance = (
        targets[name].to_numpy() for name in ("x", "y", "weight", "variance")
    )
    cluster_sizes = np.add.reduceat(weight, starts)
    for batch in batches:
        for start in range(0, len(batch), _PROBES_PER_SLICE):
            probes = batch[start : start + _PROBES_PER_SLICE]
            probe_x, probe_y, probe_var = (
                probes[[name]].to_numpy() for name in ("x", "y", "variance")
            )
            # Only the variance perpendicular to the line between two bins adds to their mean distance.
            distance = np.sqrt(
                (probe_x - x) ** 2 + (probe_y - y) ** 2 + (probe_var + variance) / 2
            )
            totals = np.add.reduceat(distance * weight, starts, axis=1)
            is_own_cluster = probes[["center_rank"]].to_numpy() == ranks
            n_others = is_own_cluster @ cluster_sizes - 1
            a = totals[is_own_cluster] / np.maximum(n_others, 1)
            b = np.min(
                totals / cluster_sizes,
                axis=1,
                where=~is_own_cluster,
                initial=totals.max(),
            )
            score = np.where(
                n_others > 0, (b - a) / np.maximum(np.maximum(a, b), 1e-300), 0.0
            )
            yield probes[["center_rank", "weight"]].assign(
                silhouette=score if len(ranks) > 1 else None
            )
