"""Hierarchical k-means tree for routing vectors and queries in nearest-neighbour search."""

from collections import deque
from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple, Self

import numpy as np

_LLOYD_ITERATIONS = 12


class KMeansTree(NamedTuple):
    """A k-means tree rooted at node 0. Siblings have consecutive ids; leaves have no children."""

    centres: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, leaf_size: int, branching_factor: int, seed: int
    ) -> Self:
        """Recursively split ``sample`` with k-means, down to clusters of ``leaf_size`` rows."""
        rng = np.random.default_rng(seed)
        centroids = [sample.mean(axis=0)]
        first_child = []
        child_counts = []
        queue = deque([sample])
        while queue:
            points = queue.popleft()
            clusters = _k_means(
                points, min(branching_factor, -(-len(points) // leaf_size)), rng
            )
            clusters = clusters if len(clusters) > 1 else []
            first_child.append(len(centroids))
            child_counts.append(len(clusters))
            centroids += [cluster.mean(axis=0) for cluster in clusters]
            queue += clusters
        return cls(np.array(centroids), np.array(first_child), np.array(child_counts))

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        nodes = np.zeros(len(vectors), np.int32)
        while len(internal_nodes := np.unique(nodes[self.children[nodes] > 0])):
            for node in internal_nodes:
                node_rows = np.flatnonzero(nodes == node)
                nodes[node_rows] = self.first_child[node] + _nearest_centroids(
                    vectors[node_rows], self._below(node)
                )
        return nodes

    def best_bin_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order (Muja and Lowe, 2009).

        Each descent follows the nearest child and pushes its siblings onto a priority queue keyed
        by distance. The next descent starts from the closest queued node.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heappop(queue)
            while self.children[node]:
                distances = np.square(self._below(node) - query).sum(axis=1).tolist()
                first_child = int(self.first_child[node])
                (_, node), *siblings = sorted(
                    zip(distances, range(first_child, first_child + len(distances)))
                )
                for sibling in siblings:
                    heappush(queue, sibling)
            yield node

    def _below(self, node: int) -> np.ndarray:
        return self.centres[self.first_child[node] :][: self.children[node]]


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (np.square(centroids).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Partition ``points`` into at most ``k`` non-empty clusters."""
    clusters = [points]
    centroids = points[rng.choice(len(points), k, replace=False)]
    for _ in range(_LLOYD_ITERATIONS if k > 1 else 0):
        labels = _nearest_centroids(points, centroids)
        clusters = [points[labels == label] for label in np.unique(labels)]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters
