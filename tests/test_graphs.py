"""Tests for the graph algorithms against reference solutions."""

import random

import numpy as np
import pytest

from ridedemand.operators.graphs import connected_components, pagerank
from ridedemand.queries.stands import STAND_FLOWS_SQL, stand_flow_rank
from ridedemand.runtime import create_small_df
from tests.compare import assert_same_rows, collect_rows, run_sql


def solve_stationary_distribution(edges: list[tuple]) -> list[tuple]:
    """Return (node, out-weight, in-weight, PageRank) per node by solving the linear system."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)), int)
    for source, target, weight, *_ in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    outgoing = weights.sum(axis=1)
    incoming = weights.sum(axis=0)
    damped_transitions = 0.85 * weights / np.maximum(outgoing, 1)[:, None]
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damped_transitions.T, np.ones(len(nodes))
    )
    return list(
        zip(
            nodes,
            outgoing.tolist(),
            incoming.tolist(),
            (scores / scores.sum()).tolist(),
        )
    )


def test_connected_components_finds_one_component_per_shuffled_chain(spark):
    nodes = random.Random(1).sample(range(500), 500)
    chains = [nodes[:400], nodes[400:499], nodes[499:]]
    edges = [(node, node) for node in nodes]
    for chain in chains:
        edges += [*zip(chain, chain[1:]), *zip(chain[1:], chain)]
    result_df = connected_components(
        create_small_df(spark, edges, "node int, neighbour int")
    )
    assert_same_rows(
        result_df, [(node, min(chain)) for chain in chains for node in chain]
    )


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [
            ("a", "a", 5),
            ("b", "a", 1),
            ("b", "dead end", 3),
            ("b", "b", 2),
            ("", "b", 1),
        ],
    ],
    ids=["no edges", "loops and a dead end"],
)
def test_pagerank_handles_empty_graph_self_loops_and_dangling_nodes(spark, edges):
    result_df = pagerank(
        create_small_df(spark, edges, "source string, target string, weight bigint")
    )
    assert_same_rows(result_df, solve_stationary_distribution(edges))


def test_stand_pagerank_matches_stationary_distribution(spark, folder):
    assert_same_rows(
        stand_flow_rank(spark, folder),
        solve_stationary_distribution(collect_rows(run_sql(folder, STAND_FLOWS_SQL))),
    )
