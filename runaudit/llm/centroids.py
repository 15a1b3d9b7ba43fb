"""In-memory part of the vector index: balanced centroids and the neighbour graph that tasks use to search them.

All vectors are L2-normalised, so the squared distance between two of them is ``2 - 2 * dot(a, b)``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

NUM_NEAREST_NEIGHBOURS = 24
ENTRY_POINTS = 32
_SEARCH_BATCH_SIZE = 256


class CentroidGraph(NamedTuple):
    """Centroids and their adjacency lists, for approximate nearest neighbour search."""

    centroids: np.ndarray
    links: np.ndarray

    def nearest(self, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and squared distances of each point's approximate ``k`` nearest centroids, nearest first."""
        batches = np.array_split(points, 1 + len(points) // _SEARCH_BATCH_SIZE)
        beam_width = min(max(k, ENTRY_POINTS), len(self.centroids))
        centroid_ids, distances = map(
            np.concatenate,
            zip(*(self._beam_search(batch, beam_width) for batch in batches)),
        )
        return centroid_ids[:, :k], np.maximum(distances[:, :k], 1e-6)

    def _beam_search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a batched beam search, expanding each point's nearest unexpanded centroid until none is left."""
        entry_ids = np.arange(beam_width) * len(self.centroids) // beam_width
        beam = np.tile(entry_ids, (len(points), 1))
        distances = 2 - 2 * points @ self.centroids[entry_ids].T
        visited, expanded = np.zeros((2, len(points), len(self.centroids)), bool)
        visited[:, entry_ids] = True
        active = np.arange(len(points))
        while len(active):
            rows = active[:, None]
            best = beam[
                active,
                np.where(
                    expanded[rows, beam[active]], np.inf, distances[active]
                ).argmin(axis=1),
            ]
            neighbours = self.links[best]
            neighbour_distances = (
                2 - 2 * (self.centroids[neighbours] @ points[active, :, None])[:, :, 0]
            )
            candidate_distances = np.hstack(
                [
                    distances[active],
                    np.where(visited[rows, neighbours], np.inf, neighbour_distances),
                ]
            )
            top_indices = np.argsort(candidate_distances, axis=1, kind="stable")[
                :, :beam_width
            ]
            beam[active] = np.take_along_axis(
                np.hstack([beam[active], neighbours]), top_indices, axis=1
            )
            distances[active] = np.take_along_axis(
                candidate_distances, top_indices, axis=1
            )
            expanded[active, best] = visited[rows, neighbours] = True
            active = active[~expanded[rows, beam[active]].all(axis=1)]
        return beam, distances

    def assign(
        self, points: np.ndarray, max_replicas: int, max_ratio: float
    ) -> list[np.ndarray]:
        """Assign each point to the posting lists of centroids within ``max_ratio`` times its smallest squared distance.

        At most ``max_replicas`` are selected. A centroid is pruned if it is closer to an already selected centroid
        than to the point, since a query that probes its list is likely to probe the selected one's too.
        """
        centroid_ids, distances = self.nearest(points, 2 * max_replicas)
        selected = distances <= max_ratio * distances[:, :1]
        candidates = self.centroids[centroid_ids]
        pairwise_distances = 2 - 2 * candidates @ candidates.transpose(0, 2, 1)
        for rank in range(1, centroid_ids.shape[1]):
            pruned = (
                selected[:, :rank]
                & (pairwise_distances[:, rank, :rank] < distances[:, rank, None])
            ).any(axis=1)
            selected[:, rank] &= ~pruned & (
                selected[:, :rank].sum(axis=1) < max_replicas
            )
        return [row[mask] for row, mask in zip(centroid_ids, selected)]


def build_graph(sample: np.ndarray, num_clusters: int) -> CentroidGraph:
    """Split the sample into ``num_clusters`` balanced clusters and build a neighbour graph over their centroids.

    Each centroid links to its nearest neighbours and to the centroids at offsets 1, 2, 4, ... in cluster order.
    These skip links keep search paths short and make every centroid reachable.
    """
    centroids = l2_normalise(
        np.stack(_balanced_kmeans(sample, num_clusters, np.random.default_rng(0)))
    )
    centroid_ids = np.arange(num_clusters)
    skip_links = (
        centroid_ids[:, None] + (1 << np.arange(max(num_clusters - 1, 1).bit_length()))
    ) % num_clusters
    degree = max(min(NUM_NEAREST_NEIGHBOURS, num_clusters - 1 - skip_links.shape[1]), 0)
    neighbour_links = []
    for batch in np.array_split(centroid_ids, 1 + num_clusters // _SEARCH_BATCH_SIZE):
        distances = -centroids[batch] @ centroids.T
        np.put_along_axis(
            distances, np.hstack([batch[:, None], skip_links[batch]]), np.inf, axis=1
        )
        neighbour_links.append(
            np.argpartition(distances, degree, axis=1)[:, :degree].copy()
        )
    return CentroidGraph(
        centroids, np.hstack([np.concatenate(neighbour_links), skip_links])
    )


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length and cast to float32. Zero vectors stay zero."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def _balanced_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Compute centroids by bisecting k-means, sizing each side of a split in proportion to its cluster count."""
    if num_clusters == 1:
        return [points.mean(axis=0)]
    split_index = len(points) * (num_clusters // 2) // num_clusters
    direction = rng.standard_normal(points.shape[1], np.float32)
    for _ in range(8):
        left, right = np.split(
            points[np.argpartition(points @ direction, split_index)], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _balanced_kmeans(left, num_clusters // 2, rng) + _balanced_kmeans(
        right, num_clusters - num_clusters // 2, rng
    )
