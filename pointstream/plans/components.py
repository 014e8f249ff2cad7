"""Connected components by iterative graph contraction.

Each task contracts its edges into local components. A node that appears in several tasks connects
their components, and those edges form a much smaller graph, which is contracted at the next level.
A long path therefore converges in a few levels instead of one iteration per edge.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pointstream.plans.batches import iter_chunks
from pointstream.plans.checkpoints import materialize_counted, materialize_table
from pointstream.plans.joins import lookup_join

LINKS_PER_CHUNK = 1_000_000
_ROOT_SCHEMA = "node bigint, root bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node in ``edges``, using a member's id as the label.

    ``edges`` has bigint endpoints ``a`` and ``b`` and a ``zone``. Edges are partitioned by zone,
    so zones should be spatially compact and bounded in size. They never affect the result.
    """
    levels, max_nodes = [], None
    for level in count():
        partitioned = (
            edges.repartition("zone").sortWithinPartitions("zone").select("a", "b")
        )
        contract = partial(_contract_components, seed=level, chunk_size=LINKS_PER_CHUNK)
        roots = materialize_table(partitioned.mapInPandas(contract, _ROOT_SCHEMA))
        labels = roots.groupBy("node").agg(expr("min(root) AS component"))
        levels.append((labels, max_nodes))
        cross_edges = roots.join(labels.hint("merge"), "node").where(
            "root != component"
        )
        edges, n_edges = materialize_counted(
            cross_edges.selectExpr(
                "component AS a", "root AS b", "component AS zone"
            ).distinct()
        )
        if not n_edges:
            break
        max_nodes = 2 * n_edges

    merged, max_nodes = levels.pop()
    for labels, level_max_nodes in reversed(levels):
        label_mapping = merged.selectExpr("node AS component", "component AS merged")
        joined = lookup_join(
            labels, label_mapping, ["component"], "left", rows=max_nodes
        )
        merged = joined.selectExpr("node", "coalesce(merged, component) AS component")
        max_nodes = level_max_nodes
    return merged


def _contract_components(
    batches: Iterator[pd.DataFrame], seed: int, chunk_size: int
) -> Iterator[pd.DataFrame]:
    for chunk in iter_chunks(batches, chunk_size):
        endpoints = np.concatenate([chunk["a"].to_numpy(), chunk["b"].to_numpy()])
        # Choose roots by a bijective hash, reseeded per level, so no id order is a worst case.
        priority = pd.util.hash_array(endpoints.view(np.uint64) + np.uint64(seed))
        _, first_index, inverse = np.unique(
            priority, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_index]
        root = min_reachable_node(*np.split(inverse, 2), len(nodes))
        yield pd.DataFrame({"node": nodes, "root": nodes[root]})


def min_reachable_node(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's component, for an in-memory edge list."""
    root = np.arange(n_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    return root
