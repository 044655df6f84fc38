"""Graph algorithms built on iterative joins, checkpointed to shared storage to truncate lineage."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.operators.skew import broadcast_if_small
from ridedemand.runtime import checkpoint_df, create_small_df, stage_as_parquet

_POINTER_JUMPS = 3
_STEPS_PER_CHECKPOINT = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node id in its ``component``.

    ``edges`` has ``node`` and ``neighbour``, and must be symmetric with a self-loop on every node.
    Each iteration propagates the minimum label among a node's neighbours to both the node and its
    current label node. Pointer jumping then shrinks long chains geometrically.
    """
    edges = stage_as_parquet(edges, "links")
    labels = checkpoint_df(
        edges.groupBy("node").agg(F.min("neighbour").alias("component"))
    )
    num_nodes = labels.count()

    def build_label_lookup(df: DataFrame, node_col: str, label_col: str) -> DataFrame:
        return broadcast_if_small(
            df.selectExpr(f"node AS {node_col}", f"component AS {label_col}"), num_nodes
        )

    while True:
        label_updates = checkpoint_df(
            edges.join(build_label_lookup(labels, "node", "own"), "node")
            .join(build_label_lookup(labels, "neighbour", "component"), "neighbour")
            .filter("component < own")
            .selectExpr("explode(array(node, own)) AS node", "component")
        )
        if label_updates.isEmpty():
            return labels
        merged_labels = (
            labels.union(label_updates)
            .groupBy("node")
            .agg(F.min("component").alias("component"))
        )
        labels = merged_labels
        for _ in range(_POINTER_JUMPS):
            parent_labels = labels.join(
                build_label_lookup(merged_labels, "component", "ahead"), "component"
            )
            labels = parent_labels.selectExpr("node", "ahead AS component")
        # Staging as Parquet also resets Spark's size estimate, which self-joins would square.
        labels = stage_as_parquet(labels, "labels")


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each ``node`` with its weighted PageRank (``share``) and total edge weights.

    ``edges`` has ``source``, ``target`` and ``weight``, with one row per pair. With probability
    ``damping``, the random walk follows an edge in proportion to its weight. Otherwise, or from a
    dangling node, it teleports to a random node. The L1 error is at most about ``tolerance``.
    """
    edges = checkpoint_df(edges.select("source", "target", "weight"))
    nodes = checkpoint_df(_node_totals(edges, damping))
    num_nodes = nodes.count()
    if num_nodes == 0:
        return nodes.selectExpr("node", "weight_out", "weight_in", "0D AS share")
    transitions = checkpoint_df(
        _transition_probabilities(edges, nodes, num_nodes, damping)
    )

    ranks = nodes.selectExpr("node", f"1D / {num_nodes} AS visits")
    # Each iteration multiplies the error by at most ``damping``, which bounds both the number of
    # iterations needed and the error remaining after a given change in ranks.
    contraction = damping**_STEPS_PER_CHECKPOINT
    for _ in range(math.ceil(math.log(tolerance / 2, contraction))):
        previous_ranks = ranks
        for _ in range(_STEPS_PER_CHECKPOINT):
            contributions = transitions.join(
                broadcast_if_small(ranks, num_nodes), F.expr("source <=> node")
            )
            new_ranks = contributions.groupBy("target").agg(
                F.expr("sum(visits * chance)")
            )
            ranks = new_ranks.toDF("node", "visits")
        ranks = checkpoint_df(ranks)
        if (
            _total_change(previous_ranks, ranks) * contraction / (1 - contraction)
            < tolerance
        ):
            break

    scores = nodes.join(ranks, "node").withColumn("stay", F.expr("visits / leaves"))
    normalized_score = F.col("stay") / scores.agg(F.sum("stay")).scalar()
    return scores.select(
        "node", "weight_out", "weight_in", normalized_score.alias("share")
    )


def _total_change(previous_ranks: DataFrame, current_ranks: DataFrame) -> float:
    signed_ranks = current_ranks.union(previous_ranks.selectExpr("node", "-visits"))
    deltas = signed_ranks.groupBy("node").agg(F.expr("abs(sum(visits)) AS change"))
    return deltas.agg(F.sum("change")).first()[0]


def _node_totals(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each node's total outgoing and incoming weight and exit probability (``leaves``)."""
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, if(source = target, weight, 0L), target, 0L, weight, 0L)"
        " AS (node, outgoing, incoming, looping)"
    )
    return endpoints.groupBy("node").agg(
        F.sum("outgoing").alias("weight_out"),
        F.sum("incoming").alias("weight_in"),
        F.expr(
            f"1 - {damping}D * coalesce(try_divide(sum(looping), sum(outgoing)), 0) AS leaves"
        ),
    )


def _transition_probabilities(
    edges: DataFrame, nodes: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Compute the probability (``chance``) of each transition out of a node.

    Teleports go through a virtual hub, the null node, so they need two rows per node instead of
    one per pair. Self-loops are excluded: they slow convergence and only affect time spent at a node.
    """
    edge_transitions = (
        edges.filter("source <> target")
        .join(broadcast_if_small(nodes, num_nodes), F.expr("source = node"))
        .selectExpr(
            "source", "target", f"{damping}D * weight / weight_out / leaves AS chance"
        )
    )
    to_hub = nodes.selectExpr(
        "node", "NULL", f"if(weight_out = 0, 1, 1 - {damping}D) / leaves"
    )
    # A self-loop on the hub prevents the walk from oscillating between the hub and the nodes.
    hub_exit_prob = min(damping, 0.5)
    from_hub = nodes.selectExpr("NULL", "node", f"{hub_exit_prob}D / {num_nodes}")
    hub_loop_rows = [(None, None, 1 - hub_exit_prob)]
    hub_self_loop = create_small_df(
        edges.sparkSession, hub_loop_rows, edge_transitions.schema.toNullable()
    )
    return edge_transitions.union(to_hub).union(from_hub).union(hub_self_loop)
