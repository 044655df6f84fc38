"""Find near-duplicate embeddings using a forest of random-projection spill trees.

Each tree node splits its vectors by a random hyperplane, and those close to the plane spill to
both sides. Exact similarities are computed only within a leaf, and matches are grouped into
connected components. The planes pass through the origin, so the probability that a tree separates
two vectors depends only on their angle, and the tree count can be derived from a target miss rate.

Pairs are never shuffled. Each pair is counted in its first shared leaf, and a leaf emits only a
match count and a local root per vector. Leaves are processed in passes, so only a few copies of
each vector are on disk at a time, regardless of forest size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridedemand.llm.arrays import lengths_to_offsets, runs
from ridedemand.llm.components import union, with_component_min
from ridedemand.llm.staging import materialize
from ridedemand.llm.vectors import (
    bounded_sample,
    most_common_dimension,
    is_valid_vector,
    to_matrix,
)
from ridedemand.operators.skew import allow_skew_split

MIN_COSINE = 0.95

_PLANES_PER_LEVEL = 64
_MAX_DEPTH = 40
_VECTOR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class ForestSettings:
    """Tuning parameters for the spill tree forest.

    ``miss_rate`` is the false negative rate for pairs exactly at the threshold; closer pairs are
    missed far less often. ``spill`` is the half-width of the overlap, in standard deviations of a
    projection. ``leaf_size`` is the cost of one extra vector copy, measured in comparisons. It
    determines the depth, along with the angles in a sample of ``sample_size`` vectors. Leaves with
    more than ``tile_size`` vectors are compared in tiles across tasks. A pass shuffles each vector
    about ``copies_per_pass`` times. These last two settings do not affect the result.
    """

    miss_rate: float = 1e-4
    spill: float = 0.1
    leaf_size: int = 2048
    tile_size: int = 1024
    copies_per_pass: float = 2.5
    sample_size: int = 512
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """Spill trees derived from a seed, so tasks can traverse them without a broadcast model.

    Leaves are numbered left to right, consecutively across trees.
    """

    trees: int
    depth: int
    spill: float
    seed: int

    @property
    def copies(self) -> float:
        """Expected number of leaves a vector is routed to."""
        return self.trees * (1 + math.erf(self.spill / math.sqrt(2))) ** self.depth

    def passes(self, copies_per_pass: float) -> list[range]:
        """Split the leaves into ranges holding about ``copies_per_pass`` copies of each vector."""
        num_leaves = self.trees << self.depth
        num_passes = min(max(math.ceil(self.copies / copies_per_pass), 1), num_leaves)
        return [
            range(*bounds)
            for bounds in pairwise(
                num_leaves * n // num_passes for n in range(num_passes + 1)
            )
        ]

    def by_tree(self, leaf_range: range) -> Iterator[range]:
        """Split ``leaf_range`` at tree boundaries into non-empty ranges."""
        start = leaf_range.start
        while start < leaf_range.stop:
            stop = min(((start >> self.depth) + 1) << self.depth, leaf_range.stop)
            yield range(start, stop)
            start = stop

    def leaves(
        self, unit_vectors: np.ndarray, leaf_range: range | None = None
    ) -> tuple[np.ndarray, ...]:
        """Route ``unit_vectors`` to leaves in ``leaf_range``, returning (row, leaf) arrays."""
        leaf_range = (
            range(self.trees << self.depth) if leaf_range is None else leaf_range
        )
        assignments = (
            self._descend(unit_vectors, tree_leaves)
            for tree_leaves in self.by_tree(leaf_range)
        )
        return tuple(map(np.concatenate, zip(*assignments)))

    def _descend(
        self, unit_vectors: np.ndarray, leaf_range: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse one tree, pruning branches with no leaves in ``leaf_range``."""
        tree = leaf_range.start >> self.depth
        row = np.arange(len(unit_vectors))
        node = np.full(len(unit_vectors), tree, np.int64)
        for level, planes in enumerate(
            _random_hyperplanes(self.seed, tree, self.depth, unit_vectors.shape[1])
        ):
            index_in_level = node - (tree << level)
            projection = np.einsum(
                "ij,ij->i",
                unit_vectors[row],
                planes[index_in_level % _PLANES_PER_LEVEL],
            )
            below = projection <= self.spill
            above = projection >= -self.spill
            row = np.concatenate([row[below], row[above]])
            node = np.concatenate([2 * node[below], 2 * node[above] + 1])
            remaining_levels = self.depth - level - 1
            in_range = (node >= leaf_range[0] >> remaining_levels) & (
                node <= leaf_range[-1] >> remaining_levels
            )
            row, node = row[in_range], node[in_range]
        return row, node


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: ForestSettings | None = None,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Two rows match if the double-precision cosine similarity of their ``embedding`` is at least
    ``min_cosine``; ``n_links`` counts a row's matches. ``component_id`` is the smallest id in the
    connected component, and the rows with that id are kept.

    Vectors that are null, empty or zero, or contain a null or non-finite element, match nothing.
    Vectors of different dimensions never match. Duplicate rows are preserved and match each other.
    A row with a null id matches as usual, but is never kept over one with an id. Extra columns are
    ignored, and empty input returns an empty result.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError(f"min_cosine must be above 0 and at most 1, not {min_cosine}")
    settings = settings or ForestSettings()
    vectors_df = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    is_valid = is_valid_vector(F.col("vector"))
    points = (
        vectors_df.filter(is_valid).groupBy("vector").agg(F.count("*").alias("copies"))
    )
    points = materialize(
        points.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors"
    )

    forest = plan_forest(points, min_cosine, settings)
    edges_by_pass = (
        _find_edges_in_leaves(
            points, forest, leaf_range, min_cosine, settings.tile_size
        )
        for leaf_range in forest.passes(settings.copies_per_pass)
    )
    edges = reduce(DataFrame.union, edges_by_pass)

    exact_match_counts = points.selectExpr("node", "copies - 1 AS links")
    degrees = (
        exact_match_counts.union(edges.select("node", "links"))
        .groupBy("node")
        .agg(F.sum("links"))
    )
    # Join back to the input rows on a 128-bit hash instead of the full vector.
    vector_hash = F.struct(
        *(F.xxhash64(F.lit(salt), "vector") for salt in (0, 1))
    ).alias("content")
    nodes = points.select(vector_hash, "node").join(
        degrees.toDF("node", "n_links"), "node"
    )
    valid_df = (
        vectors_df.filter(is_valid)
        .select("vec_id", vector_hash)
        .join(nodes, "content")
        .drop("content")
    )
    components_df = with_component_min(
        valid_df, edges.select("node", "root"), "vec_id", "component_id"
    )
    invalid_df = vectors_df.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    result_df = components_df.select(*invalid_df.columns).union(invalid_df)
    return result_df.withColumn("kept", F.expr("vec_id <=> component_id"))


def plan_forest(
    points: DataFrame, min_cosine: float, settings: ForestSettings
) -> Forest:
    """Choose the cheapest forest within the miss rate. Deeper trees compare less but copy more."""
    dimension, num_vectors = most_common_dimension(points)
    same_side_probs = np.ones(1)
    if num_vectors > 1:
        vectors = points.select("vector").filter(F.size("vector") == dimension)
        sample = bounded_sample(
            vectors, num_vectors, max(settings.sample_size, 2), settings.seed
        )
        unit_vectors = _l2_normalize(sample["vector"])
        cosines = (unit_vectors @ unit_vectors.T)[np.triu_indices(len(unit_vectors), 1)]
        same_side_probs = 1 - np.arccos(cosines.clip(-1, 1)) / math.pi
    recall_per_split = 1 - _separation_probability(min_cosine, settings.spill)

    def build_forest(depth: int) -> Forest:
        tree_miss_rate = max(1 - recall_per_split**depth, settings.miss_rate)
        num_trees = math.ceil(math.log(settings.miss_rate, tree_miss_rate))
        return Forest(num_trees, depth, settings.spill, settings.seed)

    def estimate_cost(forest: Forest) -> float:
        expected_candidates = num_vectors * np.mean(same_side_probs**forest.depth)
        return forest.copies * (settings.leaf_size + expected_candidates)

    return min(map(build_forest, range(1, _MAX_DEPTH + 1)), key=estimate_cost)


def _separation_probability(cosine: float, spill: float) -> float:
    """Return the probability that a split separates two unit vectors, both outside the overlap.

    The half-sum and half-difference of their projections are independent normal variables.
    """
    if cosine >= 1:
        return 0.0
    sum_scale = math.sqrt((1 + cosine) / 2)
    difference_scale = math.sqrt((1 - cosine) / 2)
    z = spill / difference_scale + np.linspace(0, 8, 801)
    margins = (z * difference_scale - spill) / sum_scale
    conditional_probs = np.array([math.erf(x / math.sqrt(2)) for x in margins])
    return float(
        np.trapezoid(conditional_probs * np.exp(-z * z / 2) * math.sqrt(2 / math.pi), z)
    )


@lru_cache(maxsize=4)
def _random_hyperplanes(seed: int, tree: int, depth: int, length: int) -> np.ndarray:
    return np.random.default_rng([seed, tree]).standard_normal(
        (depth, _PLANES_PER_LEVEL, length)
    )


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = to_matrix(vectors)
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _find_edges_in_leaves(
    points: DataFrame,
    forest: Forest,
    leaf_range: range,
    min_cosine: float,
    tile_size: int,
) -> DataFrame:
    """Find matches first seen in ``leaf_range``, as a ``links`` count and ``root`` per ``node``."""
    routed = points.withColumn(
        "leaf", F.explode(_route_to_leaves(F.col("vector"), forest, leaf_range))
    )
    tiles = _assign_tiles(routed, tile_size).groupBy("length", "leaf", "low", "high")
    edges = tiles.applyInArrow(
        lambda tile: _compare_tile(tile, forest, min_cosine),
        "node long, root long, links long",
    )
    return materialize(edges, "leaf-links")


def _route_to_leaves(vector: Column, forest: Forest, leaf_range: range) -> Column:
    @F.arrow_udf("array<long>")
    def walk_forest(vectors: pa.Array) -> pa.Array:
        dimensions = vectors.value_lengths().to_numpy()
        assignments = []
        for dimension in np.unique(dimensions):
            same_dim_rows = np.flatnonzero(dimensions == dimension)
            for batch_rows in np.array_split(
                same_dim_rows, math.ceil(len(same_dim_rows) / _VECTOR_BATCH_SIZE)
            ):
                row, leaf = forest.leaves(
                    _l2_normalize(vectors.take(batch_rows)), leaf_range
                )
                assignments.append((batch_rows[row], leaf))
        rows, leaves = map(np.concatenate, zip(*assignments))
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(vectors)))
        return pa.ListArray.from_arrays(offsets, leaves[np.argsort(rows)])

    return walk_forest(vector)


def _assign_tiles(routed: DataFrame, tile_size: int) -> DataFrame:
    """Hash-partition large leaves and copy each vector to every (low, high) tile of its part."""
    members = routed.withColumn("length", F.size("vector"))
    oversized_leaves = (
        members.groupBy("length", "leaf").count().filter(F.col("count") > tile_size)
    )
    return (
        members.join(
            allow_skew_split(materialize(oversized_leaves, "crowded-leaves")),
            ["length", "leaf"],
            "left",
        )
        .withColumn("parts", F.coalesce(F.ceil(F.col("count") / tile_size), F.lit(1)))
        .selectExpr("*", "pmod(xxhash64(node), parts) AS part")
        .selectExpr("*", "explode(sequence(0, parts - 1)) AS other")
        .selectExpr("*", "least(part, other) AS low", "greatest(part, other) AS high")
        .drop("count", "parts", "other")
    )


def _compare_tile(tile: pa.Table, forest: Forest, min_cosine: float) -> pa.Table:
    unit_vectors = _l2_normalize(tile["vector"])
    part = tile["part"].to_numpy()
    low, high = (
        np.flatnonzero(part == tile[side][0].as_py()) for side in ("low", "high")
    )
    adjacency = np.zeros((len(unit_vectors), len(unit_vectors)), bool)
    adjacency[np.ix_(low, high)] = (
        unit_vectors[low] @ unit_vectors[high].T >= min_cosine
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    _drop_already_compared_pairs(
        adjacency, unit_vectors, forest, tile["leaf"][0].as_py()
    )

    roots = np.arange(len(unit_vectors))
    union(roots, *np.nonzero(adjacency))
    matched_rows = np.flatnonzero(adjacency.any(axis=1))
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    return pa.table(
        {
            "node": nodes[matched_rows],
            "root": nodes[roots[matched_rows]],
            "links": adjacency[matched_rows] @ copies,
        }
    )


def _drop_already_compared_pairs(
    adjacency: np.ndarray, unit_vectors: np.ndarray, forest: Forest, leaf: int
) -> None:
    """Remove edges between vectors that also share a leaf numbered lower than ``leaf``.

    Only vectors that still have an edge traverse the next tree; most pairs are found in the first.
    """
    for earlier_leaves in forest.by_tree(range(leaf)):
        matched_rows = np.flatnonzero(adjacency.any(axis=1))
        if not len(matched_rows):
            return
        rows, leaves = forest.leaves(unit_vectors[matched_rows], earlier_leaves)
        order = np.argsort(leaves)
        for start, end in zip(*runs(leaves[order])):
            if end - start > 1:
                leaf_rows = matched_rows[rows[order[start:end]]]
                adjacency[np.ix_(leaf_rows, leaf_rows)] = False
