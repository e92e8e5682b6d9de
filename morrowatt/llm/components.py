"""Connected components, both for distributed graphs and in memory within a single task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from morrowatt.runtime import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, given edges from ``node`` to a smaller ``target``.

    That smallest node, ``root``, has no row of its own. The graph is contracted into stars (Kiveris et al., 2014). In
    each iteration, a node reconnects its other targets to its smallest one, and pointer jumping then redirects every
    edge to its target's smallest target, halving the length of chains. The skewed edges of a high-degree root only
    appear on the streamed side of a join, which adaptive query execution splits. Each iteration is materialized to
    shared storage.
    """
    node = F.col("node")
    target = F.col("target")
    min_target = F.col("least")
    edges = _with_min_target(input_edges.withColumn("moved", F.lit(True)))
    while not edges.filter("moved").isEmpty():
        next_hops = edges.filter(target == min_target).select(
            node.alias("least"), target.alias("onward")
        )
        edges = _with_min_target(
            edges.join(next_hops, "least", "left").select(
                F.when(target == min_target, node).otherwise(target).alias("node"),
                F.coalesce("onward", min_target).alias("target"),
                ((target != min_target) | F.col("onward").isNotNull()).alias("moved"),
            )
        )
    return edges.select(node, target.alias("root"))


def _with_min_target(edges: DataFrame) -> DataFrame:
    distinct_edges = edges.groupBy("node", "target").agg(F.max("moved").alias("moved"))
    return materialize(
        distinct_edges.withColumn(
            "least", F.min("target").over(Window.partitionBy("node"))
        ),
        "links",
    )


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components joined by the ``left``-``right`` edges and return each node's root (the smallest node)."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
