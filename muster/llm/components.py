"""Connected components of a graph stored as an edge list."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.operators.lookup import left_join_lookup
from muster.runtime.storage import materialize, release


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Each edge connects a ``node`` to a smaller ``parent``. Roots have no output row. Each iteration
    attaches every node to its smallest parent, shortcuts to the grandparent and moves the remaining
    edges up to the parents (Liu and Tarjan 2019). The edge count never grows. A component of size n
    takes O(log n) iterations, or O(log^2 n) in the worst case.
    """
    edges = materialize(edges.distinct().withColumn("moved", F.lit(True)), "links")
    while not edges.filter("moved").isEmpty():
        previous_edges = edges
        edges = materialize(_shortcut_edges(edges.drop("moved")), "links")
        release(previous_edges)
    return edges.select("node", F.col("parent").alias("root"))


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("hook"))
    joined_df = left_join_lookup(edges, min_parents, "node", ["parent"])
    joined_df = left_join_lookup(
        joined_df, min_parents.toDF("parent", "above"), "parent", ["node"]
    )
    is_min_parent = F.col("parent") == F.col("hook")
    endpoints = F.when(is_min_parent, F.col("node")).otherwise(
        F.col("hook")
    ), F.coalesce("above", "parent")
    updated_edges = joined_df.select(
        F.greatest(*endpoints).alias("node"),
        F.least(*endpoints).alias("parent"),
        (~is_min_parent | F.isnotnull("above")).alias("moved"),
    )
    non_loop_edges = updated_edges.filter(F.col("node") != F.col("parent"))
    return non_loop_edges.groupBy("node", "parent").agg(F.max("moved").alias("moved"))


def build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a task's 2 x N edge array to one edge from each non-root node to its local root."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.array([nodes, nodes[roots]])[:, roots != np.arange(len(nodes))]
