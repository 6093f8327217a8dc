"""Connected components, computed locally within a task or distributed over an edge DataFrame."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from lendkit.operators.joins import join_broadcast_or_salted
from lendkit.operators.lineage import materialize


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's component. Nodes are numbered from 0."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        edge_roots = np.stack([roots[src[unmerged]], roots[dst[unmerged]]])
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each input edge must point from a ``node`` to a smaller ``root``. Alternates large-star and
    small-star steps (Kiveris et al., 2014), which converges in few iterations even on long chains
    and never increases the edge count.
    """
    edges = materialize(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        parents = _min_root_per_node(edges).toDF("root", "least")
        large_star = join_broadcast_or_salted(
            edges, parents, ["root"], spread_by="node", how="left"
        ).select("node", coalesce("least", "root").alias("root"))
        child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
        joined = join_broadcast_or_salted(
            large_star, _min_root_per_node(large_star), ["node"], spread_by="root"
        )
        edges = materialize(
            joined.select(child, "least").toDF("node", "root").distinct()
        )
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n")
    )
    return degrees.where("has_root = 1 AND n > 1").count() == 0
