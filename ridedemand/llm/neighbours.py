"""Approximate nearest neighbour search using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every row is assigned to a leaf. Each query probes the
first few leaves in best-bin-first order and computes exact distances to their rows. The number of
probes is calibrated by running a brute-force search for a sample of queries, then increasing the
probe count until it reaches the target recall on that sample.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridedemand.llm.arrays import concat_ranges, runs
from ridedemand.llm.kmeans_tree import KMeansTree
from ridedemand.llm.staging import materialize
from ridedemand.llm.vectors import (
    bounded_sample,
    most_common_dimension,
    is_valid_vector,
    to_matrix,
)
from ridedemand.operators.ranking import top_k_per_group
from ridedemand.runtime import create_small_df

DEFAULT_K = 10

_HITS_SCHEMA = "query_id long, vec_id long, score double, leaf int"
_MIN_SAMPLES_PER_LEAF = 16
_DISTANCE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building and searching the index.

    The tree has up to ``branching`` children per node and is fitted on at most ``sample_size``
    rows, which also bounds the broadcast size. At most ``calibration_size`` queries are searched
    exactly to calibrate for the target ``recall``. Each task handles about ``tile_size`` rows and
    queries of a leaf. Leaves are probed in passes that each shuffle up to ``copies_per_pass`` times
    the table size, which bounds disk usage when queries probe many leaves. Neither ``tile_size``
    nor ``copies_per_pass`` affects the result.
    """

    recall: float = 0.96
    branching: int = 16
    sample_size: int = 65_536
    calibration_size: int = 256
    tile_size: int = 16_384
    copies_per_pass: float = 2.5
    seed: int = 0


@dataclass(frozen=True)
class Index:
    """Indexed ``rows`` with their leaf, row counts per node, and the broadcast tree arrays."""

    rows: DataFrame
    leaf_sizes: np.ndarray
    tree: Broadcast


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_K,
    settings: SearchSettings | None = None,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the Euclidean distance in double
    precision, ranks start at 1, and ties go to the smaller id. A query never matches its own id,
    and returns fewer than ``k`` rows only if no more are available.

    Rows are skipped if the id is null, or the vector is null or zero, has a null or non-finite
    component, or does not have the most common dimension. Duplicate rows can each be returned, but
    queries are deduplicated by id, keeping the vector that sorts first. Empty inputs give no rows.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    settings = settings or SearchSettings()
    points = _filter_valid_embeddings(embeddings)
    dimension, row_count = most_common_dimension(points)
    has_dimension = F.size("vector") == dimension
    valid_queries = top_k_per_group(
        _filter_valid_embeddings(queries).filter(has_dimension), ["vec_id"], ["vector"]
    )
    valid_queries = materialize(valid_queries, "search-queries")
    if valid_queries.isEmpty():
        hits = create_small_df(embeddings.sparkSession, [], _HITS_SCHEMA)
    else:
        index = build_index(points.filter(has_dimension), row_count, k, settings)
        num_probes, _ = calibrate_leaf_probes(index, valid_queries, k, settings)
        hits = _probe_leaves(index, valid_queries, k, num_probes, settings)
    return _top_k_hits(hits, k).select("query_id", "rank", "vec_id", "score")


def build_index(
    points: DataFrame, row_count: int, k: int, settings: SearchSettings
) -> Index:
    """Index ``row_count`` rows of ``vec_id`` and ``vector`` into about sqrt(row_count) leaves.

    Among identical vectors, only the ``k`` + 1 smallest ids can be returned; the rest are dropped.
    """
    sample = bounded_sample(points, row_count, settings.sample_size, settings.seed)
    samples_per_leaf = max(
        _MIN_SAMPLES_PER_LEAF, round(2 * len(sample) / math.sqrt(row_count))
    )
    tree = KMeansTree.fit(
        to_matrix(sample["vector"]), samples_per_leaf, settings.branching, settings.seed
    )
    broadcast_tree = points.sparkSession.sparkContext.broadcast(tuple(tree))

    @F.arrow_udf("int")
    def assign_leaf(vectors: pa.Array) -> pa.Array:
        return pa.array(KMeansTree(*broadcast_tree.value).leaf_of(to_matrix(vectors)))

    duplicate_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    eligible = (
        points.withColumn("place", duplicate_rank)
        .filter(f"place <= {k + 1}")
        .drop("place")
    )
    rows = materialize(
        eligible.withColumn("leaf", assign_leaf("vector")), "search-index"
    )
    leaf_sizes = np.zeros(len(tree.centres), np.int64)
    for leaf, size in rows.groupBy("leaf").count().collect():
        leaf_sizes[leaf] = size
    return Index(rows, leaf_sizes, broadcast_tree)


def calibrate_leaf_probes(
    index: Index, queries: DataFrame, k: int, settings: SearchSettings
) -> tuple[int, float]:
    """Return the fewest probes that meet the recall target on a query sample, and their recall."""
    sample = bounded_sample(
        queries, queries.count(), settings.calibration_size, settings.seed
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _exact_knn(batch, sample, k).to_batches()

    ground_truth = (
        _top_k_hits(index.rows.mapInArrow(search_partition, _HITS_SCHEMA), k)
        .select("query_id", "leaf")
        .collect()
    )
    tree = KMeansTree(*index.tree.value)
    probe_orders = {
        query_id: list(tree.best_bin_first(vector))
        for query_id, vector in zip(
            sample["vec_id"].to_pylist(), to_matrix(sample["vector"])
        )
    }
    required_probes = np.array(
        [probe_orders[query_id].index(leaf) + 1 for query_id, leaf in ground_truth]
        or [1]
    )
    num_probes = 1
    while (recall := float(np.mean(required_probes <= num_probes))) < min(
        settings.recall, 1
    ):
        num_probes += 1
    return num_probes, recall


def plan_passes(
    leaf_sizes: np.ndarray, query_counts: dict[int, int], settings: SearchSettings
) -> list[list[tuple[int, int, int]]]:
    """Group probed leaves into passes, each a list of (leaf, row tile count, query tile count).

    A leaf that exceeds the shuffle budget on its own gets a separate pass.
    """
    shuffle_budget = settings.copies_per_pass * (
        leaf_sizes.sum() + max(query_counts.values(), default=0)
    )
    passes, pass_shuffle_rows = [[]], 0
    for leaf, num_queries in sorted(query_counts.items()):
        if num_rows := int(leaf_sizes[leaf]):
            row_tiles, query_tiles = (
                math.ceil(n / settings.tile_size) for n in (num_rows, num_queries)
            )
            leaf_shuffle_rows = num_rows * query_tiles + num_queries * row_tiles
            if (
                pass_shuffle_rows
                and pass_shuffle_rows + leaf_shuffle_rows > shuffle_budget
            ):
                passes.append([])
                pass_shuffle_rows = 0
            passes[-1].append((leaf, row_tiles, query_tiles))
            pass_shuffle_rows += leaf_shuffle_rows
    return passes


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    points = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )
    return points.filter(F.col("vec_id").isNotNull() & is_valid_vector(F.col("vector")))


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(hits, ["query_id"], ["score", "vec_id"], k, "rank")


def _probe_leaves(
    index: Index, queries: DataFrame, k: int, num_probes: int, settings: SearchSettings
) -> DataFrame:
    """Search each query's probed leaves and return its ``k`` nearest rows from every pass."""
    broadcast_tree = index.tree
    leaf_sizes = index.leaf_sizes

    def route_query(vector: np.ndarray, self_match_count: int) -> Iterator[int]:
        num_candidates = -self_match_count
        for probe_idx, leaf in enumerate(
            KMeansTree(*broadcast_tree.value).best_bin_first(vector)
        ):
            if probe_idx >= num_probes and num_candidates >= k:
                return
            num_candidates += leaf_sizes[leaf]
            yield leaf

    @F.arrow_udf("array<int>")
    def select_leaves(vectors: pa.Array, self_match_counts: pa.Array) -> pa.Array:
        routes = map(
            route_query, to_matrix(vectors), self_match_counts.fill_null(0).to_pylist()
        )
        return pa.array([list(leaves) for leaves in routes], pa.list_(pa.int32()))

    self_matches = (
        index.rows.join(queries, "vec_id", "left_semi").groupBy("vec_id").count()
    )
    routed = queries.join(self_matches, "vec_id", "left").select(
        "vec_id", "vector", select_leaves("vector", "count").alias("leaves")
    )
    probes = materialize(routed, "search-routes").selectExpr(
        "vec_id", "vector", "explode(leaves) AS leaf"
    )
    query_counts = dict(probes.groupBy("leaf").count().collect())
    hits_by_pass = (
        materialize(
            _top_k_hits(_search_tiles(index.rows, probes, tile_counts, k), k),
            "search-hits",
        )
        for tile_counts in plan_passes(leaf_sizes, query_counts, settings)
    )
    return reduce(DataFrame.union, hits_by_pass).drop("rank")


def _search_tiles(
    indexed_rows: DataFrame,
    probes: DataFrame,
    tile_counts: list[tuple[int, int, int]],
    k: int,
) -> DataFrame:
    """Run exact k-NN in each tile of the given leaves. The sample size bounds the leaf count."""
    grid = F.broadcast(
        create_small_df(
            indexed_rows.sparkSession, tile_counts, "leaf int, rows int, queries int"
        )
    )

    def group_by_tile(df: DataFrame, hash_axis: str, replicated_axis: str):
        tiled = df.join(grid, "leaf").selectExpr(
            "leaf",
            "vec_id",
            "vector",
            f"pmod(hash(vec_id, vector), `{hash_axis}`) AS `{hash_axis}`",
            f"explode(sequence(0, `{replicated_axis}` - 1)) AS `{replicated_axis}`",
        )
        return tiled.groupBy("leaf", "rows", "queries")

    tiles = group_by_tile(indexed_rows, "rows", "queries").cogroup(
        group_by_tile(probes, "queries", "rows")
    )
    return tiles.applyInArrow(
        lambda rows, queries: _exact_knn(rows, queries, k), _HITS_SCHEMA
    )


def _exact_knn(rows: pa.Table | pa.RecordBatch, queries: pa.Table, k: int) -> pa.Table:
    """Return the exact ``k`` nearest neighbours in ``rows`` for each query."""
    row_ids = rows["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    hits = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(rows) and len(queries):
        points = to_matrix(rows["vector"])
        query_vectors = to_matrix(queries["vector"])
        batch_size = max(1, _DISTANCE_BATCH_SIZE // len(points))
        for batch_start in range(0, len(query_vectors), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            query_idx, row_idx = _select_candidate_pairs(
                query_vectors[batch], points, query_ids[batch, None] != row_ids, k
            )
            distances = _pair_distances(
                query_vectors[batch], points, query_idx, row_idx
            )
            order = np.lexsort((row_ids[row_idx], distances, query_idx))
            starts, ends = runs(query_idx[order])
            top_k = order[concat_ranges(starts, np.minimum(ends - starts, k))]
            hits.append(
                (batch_start + query_idx[top_k], row_idx[top_k], distances[top_k])
            )
    query_idx, row_idx, distances = map(np.concatenate, zip(*hits))
    leaves = rows["leaf"].to_numpy()
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": row_ids[row_idx],
            "score": distances,
            "leaf": leaves[row_idx],
        }
    )


def _select_candidate_pairs(
    query_vectors: np.ndarray, points: np.ndarray, allowed_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs that may be in the top ``k``, allowing for matrix product rounding error."""
    squared_norms = np.square(query_vectors).sum(axis=1)[:, None] + np.square(
        points
    ).sum(axis=1)
    squared_distances = np.where(
        allowed_mask, squared_norms - 2 * query_vectors @ points.T, np.inf
    )
    error_bound = squared_norms * (4 * points.shape[1] * np.finfo(float).eps)
    kth = min(k, len(points)) - 1
    threshold = np.partition(squared_distances + error_bound, kth, axis=1)[:, kth, None]
    return np.nonzero(allowed_mask & ~(squared_distances - error_bound > threshold))


def _pair_distances(
    query_vectors: np.ndarray,
    points: np.ndarray,
    query_idx: np.ndarray,
    row_idx: np.ndarray,
) -> np.ndarray:
    num_batches = 1 + len(row_idx) * points.shape[1] // _DISTANCE_BATCH_SIZE
    pairs = zip(
        np.array_split(query_idx, num_batches), np.array_split(row_idx, num_batches)
    )
    return np.concatenate(
        [np.linalg.norm(query_vectors[q] - points[r], axis=1) for q, r in pairs]
    )
