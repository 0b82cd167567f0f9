"""Connected components for graphs of arbitrary size and node degree."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from emberline.operators.joins import lookup
from emberline.storage.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum node, given edges from `node` to a smaller `root`.

    The minimum node itself has no output row. Alternates large-star and small-star steps (Kiveris
    et al., 2014), so long chains converge in few iterations. Minima are partially aggregated before
    the shuffle, and adjacency lists are never collected. Each iteration reads from a staged table.
    """
    edges = stage(edges.distinct())
    while not _is_star_forest(edges):
        grandparents = _min_root_per_node(edges).withColumnRenamed("node", "root")
        large_star = lookup(edges, grandparents, "root").select(
            "node", coalesce("least", "root").alias("root")
        )
        sibling = when(col("root") == col("least"), col("node")).otherwise(col("root"))
        small_star = lookup(
            large_star, _min_root_per_node(large_star), "node", "inner"
        ).select(sibling.alias("node"), col("least").alias("root"))
        edges = stage(small_star.distinct())
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("is_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("links"), F.min("is_root").alias("is_top")
    )
    return degrees.filter((col("links") > 1) & (col("is_top") == 0)).count() == 0


class UnionFind:
    """Union-find over the integers in [0, size), used to prune redundant edges within a task."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Return the root of each node, which is the minimum node in its component."""
        roots = self._parent[nodes]
        while not np.array_equal(parents := self._parent[roots], roots):
            self._parent[nodes] = roots = parents
        return roots

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of `left[i]` and `right[i]` for every `i`."""
        while left.size:
            left, right = self.roots(left), self.roots(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )
