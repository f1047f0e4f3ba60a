"""Connected components of an edge table, by alternating star operations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.session import checkpoint_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """The frame as written to the shared checkpoint folder, where it outlives lost executors."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected edges (``a``, ``b``, both bigint) with their component.

    Returns ``node`` and ``component`` (the smallest node of the component) for every node that
    has an edge to another one. Each round first links every node's larger neighbours to its
    smallest neighbour, then does the same for the smaller ones; the number of rounds grows with
    the logarithm of the longest path. The smallest neighbours are written down before they are
    joined, so that Spark can split the edges of a node with very many neighbours. Nulls and
    self-loops are ignored; without edges the result is empty.
    """

    def smallest(pairs: DataFrame) -> DataFrame:
        return cut_lineage(pairs.groupBy("a").agg(F.min("b").alias("m")))

    def only_stars(edges: DataFrame) -> bool:
        """Whether every node has either one smaller neighbour or only larger ones."""
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
        ends = ends.union(edges.select("b", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        return ends.filter("up > 1 or up + down > 1").isEmpty()

    ordered = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = cut_lineage(ordered.distinct())
    while not only_stars(edges):
        both = edges.union(edges.select("b", "a"))
        large = both.filter("b > a").join(smallest(both), "a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        edges = cut_lineage(large.distinct())
        least = smallest(edges)
        small = edges.join(least, "a").filter("b != m").select("b", "m")
        edges = cut_lineage(small.union(least).distinct().toDF("a", "b"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


class Links:
    """Union-find over the rows of one block."""

    def __init__(self, n: int) -> None:
        self.parent = np.arange(n)

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return int(i)

    def join(self, i: int, j: int) -> None:
        a, b = sorted((self.root(i), self.root(j)))
        self.parent[b] = a

    def roots(self) -> np.ndarray:
        return np.array([self.root(i) for i in range(len(self.parent))], dtype=np.int64)
