"""Distributed and in-memory connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tablewright.operators.joins import lookup
from tablewright.workspace import stash


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two node columns. Each iteration moves both endpoints of every edge to their smallest neighbour and
    keeps each node linked to its own smallest neighbour, roughly halving path lengths until every component is a star.
    The edge count never grows, so duplicate edges are kept to avoid a deduplication shuffle in every iteration.
    """
    oriented = _orient_edges(edges)
    while True:
        parents = stash(
            oriented.groupBy("node").agg(F.min("root").alias("parent")), "parents"
        )
        grandparents = parents.select(
            col("node").alias("root"), col("parent").alias("grandparent")
        )
        joined = stash(
            lookup(
                lookup(oriented, parents, "node"),
                grandparents,
                "root",
                "left",
                keys_from=oriented,
            ),
            "moves",
        )
        if joined.filter("parent != root OR grandparent IS NOT NULL").isEmpty():
            return parents.withColumnRenamed("parent", "root")
        new_src = when(col("parent") == col("root"), col("node")).otherwise(
            col("parent")
        )
        oriented = _orient_edges(
            joined.select(new_src, coalesce("grandparent", "root"))
        )


def _orient_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("a", "b").filter("a != b")
    return pairs.select(greatest("a", "b").alias("node"), least("a", "b").alias("root"))


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's component, given a symmetric adjacency matrix."""
    roots, (src, dst) = np.arange(len(adjacency)), np.nonzero(adjacency)
    while (unmerged := roots[src] != roots[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
