"""Connected components, computed locally within a task or distributed across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, greatest, isnull, least, lit

from propensa.llm.frames import stage


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, given undirected src-dst edges."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest id in its component.

    ``edges`` has two id columns. Each iteration attaches every node to its smallest neighbour,
    moves its other edges to that neighbour and halves path lengths (Liu and Tarjan, "Simple
    concurrent labeling algorithms for connected components"), so the iteration count is
    polylogarithmic and the edge count never grows. No step collects a node's neighbours: minima
    use partial aggregation, and adaptive query execution splits joins skewed by high-degree nodes.
    """
    edges = stage(
        _canonicalize_edges(edges.toDF("a", "b").withColumn("moved", lit(True)))
    )
    while not edges.filter("moved").isEmpty():
        parents = stage(edges.groupBy("node").agg(F.min("root").alias("hook")))
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        updated_edges = joined.selectExpr(
            "if(root = hook, node, hook) AS a",
            "coalesce(above, root) AS b",
            "root != hook OR above IS NOT NULL AS moved",
        )
        edges = stage(_canonicalize_edges(updated_edges))
    return edges.select("node", "root")


def with_components(df: DataFrame, id_col: str, components: DataFrame) -> DataFrame:
    """Add ``component_id`` (the smallest id in the component) and ``kept`` (true for that id)."""
    joined = df.join(components.toDF(id_col, "root"), id_col, "left")
    columns = {"component_id": coalesce("root", id_col), "kept": isnull("root")}
    return joined.withColumns(columns).drop("root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("a", "b").alias("node"), least("a", "b").alias("root")
    return (
        edges.filter("a != b").groupBy(*endpoints).agg(bool_or("moved").alias("moved"))
    )
