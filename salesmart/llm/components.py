"""Connected components of a link table, computed with joins and grouped minima."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import checkpoint_root


def _with_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Add to each link u -> v the smallest neighbour of u, or u itself if smaller."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(smallest, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph by their component's smallest node.

    ``links`` has two long columns, ``a`` and ``b``.  Returns (node, component)
    for every node on at least one link between different nodes; an empty table
    gives no rows.  Each round re-hangs every node's larger and then smaller
    neighbours on the smallest one, so chains halve and every component ends as
    a star.  Rounds are cut with ``checkpoint()``; nothing is collected but two
    sums that tell whether the links changed.
    """
    checkpoint_root(links.sparkSession)
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = edges.distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        seen = state
        both = edges.union(edges.select("v", "u"))
        large = (
            _with_smallest_neighbour(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        )
        hung = _with_smallest_neighbour(large.distinct())
        small = hung.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.union(hung.select("u", F.col("m").alias("v"))).distinct().checkpoint()


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the labels of linked rows ``a[i]`` and ``b[i]``; each set keeps its smallest label.

    ``labels[i]`` must be a row number whose own label is itself.
    """
    while True:
        left, right = labels[a], labels[b]
        apart = left != right
        if not apart.any():
            return labels
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        low, high = np.minimum(left, right), np.maximum(left, right)
        np.minimum.at(labels, high, low)
        while not np.array_equal(parents := labels[labels], labels):
            labels = parents
