"""Distributed connected components for graphs too large for a single machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least

from leadloom.llm.hot_keys import join_salted
from leadloom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)``, labelling each node with the minimum node in its component.

    The minimum nodes themselves are omitted. `edges` are ``(node, other)`` with ``node > other``.
    This alternates the large-star and small-star steps of Kiveris et al. (2014), which never
    increase the edge count and flatten even a long chain in a logarithmic number of iterations.
    Each iteration is materialized, and neighbours are only used in aggregations or salted joins,
    so nodes may have arbitrarily high degree.
    """
    edges = materialize(edges.select("node", "other").distinct())
    while True:
        reversed_edges = edges.select(
            col("other").alias("node"), col("node").alias("other")
        )
        min_neighbours = _min_neighbours(edges.union(reversed_edges))
        if min_neighbours.filter("least < node AND degree > 1").isEmpty():
            return edges.withColumnRenamed("other", "component")
        large_star_edges = _with_min_neighbour(reversed_edges, min_neighbours).select(
            col("other").alias("node"), least("node", "least").alias("other")
        )
        edges = _small_star(materialize(large_star_edges.distinct()))


def spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to at most one per node, to a smaller node, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("node").agg(
            F.min("other").alias("least"), count("*").alias("degree")
        )
    )


def _with_min_neighbour(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    degrees = min_neighbours.select("node", "degree")
    return join_salted(
        edges, min_neighbours.drop("degree"), "node", ["other"], counts=degrees
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = _min_neighbours(edges)
    rewired_edges = (
        _with_min_neighbour(edges, min_neighbours)
        .filter("other <> least")
        .select("other", "least")
    )
    return materialize(
        min_neighbours.drop("degree")
        .union(rewired_edges)
        .toDF("node", "other")
        .distinct()
    )
