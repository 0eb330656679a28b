"""Distributed connected components for graphs that do not fit on one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.skew import salted_join
from wattledger.operators.checkpoints import pin_columnar


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node in ``input_edges`` (a, b) with the smallest node it can reach, as ``component``.

    The smallest node of each component is omitted from the result.

    Each node's parent is its smallest neighbour. Every iteration reconnects a node and its other
    smaller neighbours to its grandparent (pointer jumping), halving long paths until only star graphs
    remain. Parents are computed with map-side aggregation and the join on parent is salted, so no
    component is collected in a single task. Every iteration is checkpointed to shared storage.
    """
    edges = input_edges.selectExpr(
        "greatest(a, b) as node", "least(a, b) as neighbour"
    ).where("node > neighbour")
    edges = pin_columnar(edges.distinct())
    while True:
        parents = pin_columnar(
            edges.groupBy("node").agg(F.min("neighbour").alias("parent"))
        )
        grandparents = parents.selectExpr("node as parent", "parent as grandparent")
        updated_edges = (
            salted_join(parents, grandparents, "parent", "node", "left")
            .join(edges, "node")
            .selectExpr(
                "if(neighbour = parent, node, neighbour) as node",
                "coalesce(grandparent, parent) as neighbour",
                "neighbour != parent or grandparent is not null as moved",
            )
        )
        edges = pin_columnar(
            updated_edges.groupBy("node", "neighbour").agg(
                F.max("moved").alias("moved")
            )
        )
        if not edges.where("moved").count():
            return edges.selectExpr("node", "neighbour as component")


def reduce_to_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pre-aggregate a task's edges to at most one (node, root) edge per node, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]
