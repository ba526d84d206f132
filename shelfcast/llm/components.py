"""Connected components of a document similarity graph. Nodes are 64-bit integers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.skew import join_salted
from shelfcast.sources.storage import materialize


def compute_spanning_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a task-local ``(2, n)`` edge array to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _materialize_edges(
    df: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    """Orient edges from the larger ``node`` to the smaller ``parent``, drop self-loops, deduplicate and materialize."""
    edges = df.select(
        F.greatest(src, dst).alias("node"),
        F.least(src, dst).alias("parent"),
        changed.alias("moved"),
    )
    deduplicated = (
        edges.filter("node != parent")
        .groupBy("node", "parent")
        .agg(F.bool_or("moved").alias("moved"))
    )
    return materialize(deduplicated, "edges")


def find_roots(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component, given ``(one, other)`` edges.

    The edges to each node's smallest parent form a forest. Each iteration points every node at its grandparent and
    moves the remaining edges to their endpoints' parents, until only star graphs remain (Liu and Tarjan, 2019). The
    edge count never grows, path lengths halve on each iteration, and no adjacency list is collected in one place.
    Every iteration is materialized to shared storage.
    """
    edges = _materialize_edges(input_edges, F.col("one"), F.col("other"), F.lit(True))
    while not edges.filter("moved").isEmpty():
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
        joined = join_salted(
            edges, min_parents.toDF("parent", "grandparent"), ["parent"], "node", "left"
        )
        in_forest = F.col("parent") == F.col("smallest")
        src = F.when(in_forest, F.col("node")).otherwise(F.col("smallest"))
        changed = ~in_forest | F.col("grandparent").isNotNull()
        edges = _materialize_edges(
            joined.join(min_parents, "node"),
            src,
            F.coalesce("grandparent", "parent"),
            changed,
        )
    return edges.select("node", F.col("parent").alias("root"))


def with_components(members: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``root`` and ``component_id``, the smallest ``doc_id`` in the component, to each row.

    ``members`` should already be materialized and must contain ``doc_id`` and the column named by ``node_col``.
    """
    with_roots = join_salted(
        members, find_roots(edges).toDF(node_col, "root"), [node_col], "doc_id", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", node_col)), "members"
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_salted(with_roots, component_ids, ["root"], "doc_id")
