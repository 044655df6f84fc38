import math

import numpy as np
import pytest

from ridedemand.llm.embedding_dedup import (
    Forest,
    ForestSettings,
    find_embedding_duplicates,
    plan_forest,
)
from ridedemand.llm.queries import embedding_duplicates
from tests.llm.build import (
    to_multiset,
    brute_force_components,
    embeddings,
    with_conflicting_columns,
)


def brute_force_dedup(rows):
    ids = [vec_id for vec_id, _ in rows]
    vectors = np.array([vector for _, vector in rows], np.float32).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = brute_force_components(len(rows), lambda a, b: adjacency[a, b])
    component_ids = [min(ids[member] for member in members) for members in components]
    return to_multiset(
        zip(ids, adjacency.sum(axis=1) - 1, component_ids, np.equal(ids, component_ids))
    )


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    """Return, for each unit vector, a vector with exactly the given cosine similarity to it."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_unit_vectors(count, rng):
    vectors = rng.normal(size=(count, 32))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "settings", [None, ForestSettings(leaf_size=128, tile_size=40)]
)
def test_links_are_counted_once_across_trees_spills_and_tiles(spark, settings):
    rng = np.random.default_rng(3)
    base = make_unit_vectors(200, rng)
    neighbors = make_vectors_at_cosine(base[:60], 0.951, rng)
    cluster = make_vectors_at_cosine(np.repeat(base[:1], 150, axis=0), 0.975, rng)
    parts = [
        base,
        neighbors * 7,
        make_vectors_at_cosine(neighbors, 0.96, rng),
        make_vectors_at_cosine(base[60:90], 0.949, rng),
        cluster,
    ]
    vectors = np.concatenate([*parts, cluster[:20], base[100:110]])
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors.tolist()))
    assert to_multiset(
        find_embedding_duplicates(embeddings(spark, rows), settings=settings)
    ) == brute_force_dedup(rows)


def test_deep_forest_meets_miss_rate_at_threshold(spark):
    rng = np.random.default_rng(4)
    vectors = make_unit_vectors(4000, rng)
    df = embeddings(spark, enumerate(vectors.tolist())).toDF("vec_id", "vector")
    forest = plan_forest(df, 0.95, ForestSettings(miss_rate=0.02, leaf_size=4))
    assert forest.depth >= 10
    base_leaves, neighbor_leaves = (
        set(zip(*forest.leaves(side)))
        for side in (vectors, make_vectors_at_cosine(vectors, 0.95, rng))
    )
    assert len({row for row, _ in base_leaves & neighbor_leaves}) >= 0.97 * len(vectors)


@pytest.mark.parametrize("trees, depth", [(3, 1), (9, 9), (4, 24)])
def test_passes_partition_leaves_and_limit_vector_replication(trees, depth):
    forest = Forest(trees, depth, spill=0.1, seed=0)
    vectors = make_unit_vectors(500, np.random.default_rng(5))
    passes = [list(zip(*forest.leaves(vectors, leaves))) for leaves in forest.passes(2)]
    assert sorted(sum(passes, [])) == sorted(zip(*forest.leaves(vectors)))
    assert max(map(len, passes)) <= 2.5 * len(vectors)


def test_handles_empty_passes_and_signed_zeros(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, -0.0]), (3, [1.0, 0.01])]
    actual = find_embedding_duplicates(
        embeddings(spark, rows), settings=ForestSettings(copies_per_pass=0.5)
    )
    assert to_multiset(actual) == to_multiset(
        [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
    )


def test_invalid_vectors_have_no_links_and_duplicate_rows_are_linked(spark):
    invalid = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.nan, 1],
        [math.inf, 1],
    ]
    rows = [
        (20, [1, 0]),
        (20, [1, 0]),
        (None, [3e38, 0]),
        (21, [1, 0, 0]),
        (22, [1e-40, 0, 0]),
    ]
    input_df = with_conflicting_columns(
        embeddings(spark, [*enumerate(invalid), *rows]), "n_links", "kept"
    )
    assert to_multiset(find_embedding_duplicates(input_df)) == to_multiset(
        [(n, 0, n, True) for n in range(len(invalid))]
        + [(20, 2, 20, True), (20, 2, 20, True), (None, 2, 20, False)]
        + [(21, 1, 21, True), (22, 1, 21, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(embeddings(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, tables, stored):
    expected = brute_force_dedup(stored("embeddings", "vec_id", "embedding"))
    assert to_multiset(embedding_duplicates(spark, tables)) == expected
