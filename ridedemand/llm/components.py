"""Group verified near-duplicate pairs into connected components, within and then across tasks."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.llm.staging import materialize
from ridedemand.operators.skew import allow_skew_split


def union(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of ``left[i]`` and ``right[i]``. ``roots`` maps items to their set's minimum.

    This lets a task with many edges emit just one per item, from the item to its root.
    """
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_component_roots(node_pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``node_pairs`` is a two-column edge list. It is contracted into stars by alternating the
    large-star and small-star steps of Kiveris et al. (2014), which never increase the edge count.
    """
    edges = node_pairs.toDF("a", "b").filter("a <> b")
    edges = edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    while True:
        edges = materialize(edges.distinct(), "links")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges).distinct())


def with_component_min(
    df: DataFrame, edges: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the minimum of ``value_col`` in each ``node``'s connected component."""
    with_roots = df.join(find_component_roots(edges), "node", "left")
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "node")), "classes"
    )
    component_mins = with_roots.groupBy("root").agg(F.min(value_col).alias(output_col))
    return with_roots.join(allow_skew_split(component_mins), "root").drop("root")


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    # Unlike a window, an aggregate and join let Spark split a high-degree node across tasks.
    return allow_skew_split(
        edges.groupBy("node").agg(F.min("root")).toDF(join_key, "least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined = edges.join(_min_neighbours(edges, "root"), "root", "left")
    return joined.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = allow_skew_split(edges).join(_min_neighbours(edges, "node"), "node")
    return joined.selectExpr("if(root = least, node, root) AS node", "least AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (member, outgoing)")
    degrees = endpoints.groupBy("member").agg(
        F.max("outgoing").alias("outgoing"), F.count("*")
    )
    return (
        degrees.toDF("member", "outgoing", "links")
        .filter("outgoing = 1 AND links > 1")
        .isEmpty()
    )
