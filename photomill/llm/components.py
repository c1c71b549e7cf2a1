"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al. 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photomill.llm.corpus import Materializer, settle


def connected_components(
    pairs: DataFrame, materialize: Materializer = settle
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's minimum id, ``least``.

    The minimum node itself is omitted. Neighbours are aggregated rather than collected, so nodes
    may have any degree. The number of iterations is logarithmic in the longest path length.
    """
    edges = materialize(_orient_edges(pairs))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "least")


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the minimum index in its component, within a single task."""
    labels = np.arange(n_nodes)
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _orient_edges(pairs: DataFrame) -> DataFrame:
    high = F.greatest(*pairs.columns).alias("high")
    low = F.least(*pairs.columns).alias("low")
    return pairs.select(high, low).where("high > low").distinct()


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    return _orient_edges(joined.select(F.explode(F.array("high", "low")), "lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.where("is_high = 1 AND n > 1").isEmpty()
