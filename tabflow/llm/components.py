"""Connected components, labelled by their minimum node id."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tabflow.llm.frames import store
from tabflow.operators.joins import lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its component's minimum node, ``root``. Edges must satisfy ``node > root``.

    Alternates large-star and small-star steps (Kiveris et al. 2014) until the graph is a star
    forest, which takes a logarithmic number of iterations. No task collects a node's adjacency list.
    """
    edges = edges.distinct()
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges


def find_local_roots(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the minimum node of each node's component, computed in memory within a task."""
    root = np.arange(n_nodes)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    return root


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has a single root and no root points to another node."""
    endpoints = edges.select("node").union(edges.select("root").distinct())
    return not endpoints.groupBy("node").count().filter("count > 1").count()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbour of its root."""
    min_roots = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return (
        lookup_join(edges, min_roots, "root")
        .select("node", coalesce("smallest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other roots to the node's minimum root."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    child = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return (
        lookup_join(edges, min_roots, "node")
        .select(child.alias("node"), col("smallest").alias("root"))
        .distinct()
    )
