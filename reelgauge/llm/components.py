"""Distributed connected components for graphs that need not fit on one machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.llm.joins import Groups
from reelgauge.scratch import IterationCheckpointer


def spanning_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce an in-memory edge list to one edge from each non-root node to the minimum id in its component."""
    ids, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parents = np.arange(len(ids))
    while len(endpoints):
        np.minimum.at(parents, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return np.column_stack([ids, ids[parents]])[ids != ids[parents]]


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Compute each node's degree (``n_members``) and the minimum id among it and its neighbours (``least``).

    ``settled`` marks nodes that qualify as the centre or a leaf of a star.
    """
    endpoints = edges.selectExpr("explode(array(high, low)) AS node", "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("least"),
        F.count("*").alias("n_members"),
        F.expr("min(low) = node OR count(*) = 1").alias("settled"),
    )


def _relink_to_min_neighbours(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Replace each edge endpoint with the minimum id in its neighbourhood.

    An edge from a node to its own minimum neighbour keeps that node as an endpoint.
    """
    nodes = Groups(neighbourhoods.drop("settled"), ["node"])
    high_joined = nodes.attach(edges.selectExpr("high AS node", "low"), "low")
    both_joined = nodes.attach(
        high_joined.selectExpr("node AS high", "least AS high_least", "low AS node"),
        "high",
    )
    relinked = both_joined.selectExpr(
        "if(high_least = node, high, high_least) AS a", "least AS b"
    )
    return _canonicalize_edges(relinked)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edge list (``a``, ``b``) with its ``component_id``, the minimum reachable id.

    Edges are relinked until every component is a star (Liu and Tarjan, "Simple concurrent labeling algorithms
    for connected components"). Each iteration halves path lengths without increasing the edge count, and a
    hot node's edges are spread across tasks to limit skew. Self-loops and edges with a null endpoint are ignored.
    """
    edge_checkpointer = IterationCheckpointer()
    node_checkpointer = IterationCheckpointer()
    edges = edge_checkpointer.advance(_canonicalize_edges(edges))
    while True:
        nodes = node_checkpointer.advance(_aggregate_neighbourhoods(edges))
        if nodes.filter("NOT settled").isEmpty():
            edge_checkpointer.close()
            return nodes.selectExpr("node", "least AS component_id")
        edges = edge_checkpointer.advance(_relink_to_min_neighbours(edges, nodes))
