"""A hierarchical k-means tree over unit vectors (Muja and Lowe, 2009).

The tree stores only centroids. The vectors assigned to its leaves stay in a distributed table.
"""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator

import numpy as np

_LLOYD_ITERATIONS = 12


class KMeansTree:
    """Recursively splits ``sample`` into at most ``branching`` clusters, down to ``leaf_size``.

    Nodes are numbered breadth-first from the root (0), so a node's children have consecutive IDs.
    """

    def __init__(
        self, sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        centroids = [sample.mean(axis=0)]
        self.children = []
        queue = deque([sample])
        while queue:
            points = queue.popleft()
            clusters = _kmeans_split(
                points, min(branching, -(-len(points) // leaf_size)), rng
            )
            self.children.append(range(len(centroids), len(centroids) + len(clusters)))
            centroids += [cluster.mean(axis=0) for cluster in clusters]
            queue += clusters
        self.centres = np.array(centroids)
        self.n_leaves = sum(not children for children in self.children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf ID, found by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if children := self.children[node]:
                nearest = _shifted_squared_distances(
                    vectors[rows], self.centres[children]
                ).argmin(axis=1)
                stack += [
                    (children[idx], rows[nearest == idx]) for idx in np.unique(nearest)
                ]
            else:
                leaves[rows] = node
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, expanding the nearest queued branch first."""
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            if children := self.children[node]:
                distances = _shifted_squared_distances(
                    query, self.centres[children.start : children.stop]
                )
                for branch in zip(distances.tolist(), children):
                    heapq.heappush(heap, branch)
            else:
                yield node


def _shifted_squared_distances(
    vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the squared distances to the centroids, minus each vector's squared norm."""
    return (centroids * centroids).sum(axis=1) - 2 * (vectors @ centroids.T)


def _kmeans_split(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run k-means with k-means++ seeding and return the clusters, or [] if there is no split."""
    centroids = [points[rng.integers(len(points))]]
    min_sq_dists = np.inf
    while len(centroids) < n_clusters:
        min_sq_dists = np.minimum(
            min_sq_dists, ((points - centroids[-1]) ** 2).sum(axis=1, dtype=float)
        )
        if not min_sq_dists.any():
            break
        centroids.append(
            points[rng.choice(len(points), p=min_sq_dists / min_sq_dists.sum())]
        )
    if len(centroids) < 2:
        return []
    centroids = np.array(centroids)
    for _ in range(_LLOYD_ITERATIONS):
        nearest = _shifted_squared_distances(points, centroids).argmin(axis=1)
        cluster_masks = nearest == np.unique(nearest)[:, None]
        weights = (cluster_masks / cluster_masks.sum(axis=1, keepdims=True)).astype(
            points.dtype
        )
        centroids = weights @ points
    return [points[mask] for mask in cluster_masks] if len(cluster_masks) > 1 else []
