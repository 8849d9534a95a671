"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import stored


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and links a[i]-b[i]: each node's smallest reachable node."""
    root = np.arange(n)
    while len(a):
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if np.array_equal(root, before):
            break
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to (node, component): each linked node with the smallest node it reaches.

    Alternates two steps that hang every node below the smallest neighbour it
    knows, until nothing changes; the number of passes grows with the logarithm
    of the longest chain. Minimums are taken by aggregation and joined back, so
    a node with very many links is split like any other skewed key. Links that
    are NULL on either side or lead to themselves are ignored, and nodes
    without another link do not appear.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).where("a IS NOT NULL AND b IS NOT NULL AND a != b")
    edges = stored(edges.distinct(), "components")
    state = _state(edges)
    while state[0]:
        edges = stored(_tightened(edges), "components")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.withColumnRenamed("low", "component")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())


def _tightened(edges: DataFrame) -> DataFrame:
    """One pass: larger neighbours move to a node's smallest neighbour, then smaller ones do."""
    both = edges.select(F.col("node").alias("u"), F.col("low").alias("v")).union(edges.select("low", "node"))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("node"), F.col("m").alias("low"))
    parent = large.groupBy("node").agg(F.min("low").alias("m"))
    moved = large.join(parent, "node").where("low != m").select(F.col("low").alias("node"), F.col("m").alias("low"))
    return moved.union(parent.select("node", F.col("m").alias("low"))).distinct()
