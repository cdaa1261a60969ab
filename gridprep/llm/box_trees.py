"""Nearest-centroid assignment for a block of integer points, using dual k-d tree traversal.

The point tree and the centroid tree are traversed together, level by level. A node pair is pruned when the
minimum distance between its bounding boxes exceeds the maximum distance to another centroid node. A point
node with one candidate left is assigned in bulk, so point distances are computed only for leaves with
several candidates. All arithmetic uses 64-bit integers.
"""

from typing import NamedTuple

import numpy as np

# Maximum points per leaf. Smaller leaves prune more but require more bounding-box comparisons.
LEAF_SIZE = 64


class _TreeLevel(NamedTuple):
    """Node i holds the sorted points from ``bounds[i]`` to ``bounds[i + 1]``, and has children 2i and 2i + 1."""

    bounds: np.ndarray
    sizes: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray


class KDTree:
    """A k-d tree that splits each node at the median of its widest dimension and caches its bounding box and sum."""

    def __init__(self, points: np.ndarray, leaf_points: int = LEAF_SIZE):
        self.points = points
        self.order = np.arange(len(points))
        self.levels = []
        while True:
            depth = len(self.levels)
            bounds = np.arange((1 << depth) + 1) * len(points) >> depth
            low, high, sums = (
                ufunc.reduceat(self.points, bounds[:-1])
                for ufunc in (np.minimum, np.maximum, np.add)
            )
            self.levels.append(
                level := _TreeLevel(bounds, np.diff(bounds), low, high, sums)
            )
            if level.sizes.max() <= leaf_points:
                return
            nodes = np.repeat(np.arange(1 << depth), level.sizes)
            split_coords = self.points[
                np.arange(len(points)), (high - low).argmax(axis=1)[nodes]
            ]
            sort_order = np.argsort((nodes << 33) + split_coords)
            self.points, self.order = self.points[sort_order], self.order[sort_order]

    def level(self, depth: int) -> _TreeLevel:
        """Return the nodes at ``depth``, clamped to the leaf level."""
        return self.levels[min(depth, len(self.levels) - 1)]

    def descend(
        self, depth: int, nodes: np.ndarray, paired_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each node into its non-empty children, repeating its paired node for each child."""
        if not 0 < depth < len(self.levels):
            return nodes, paired_nodes
        children = (2 * nodes[:, None] + [0, 1]).ravel()
        is_nonempty = self.levels[depth].sizes[children] > 0
        return children[is_nonempty], np.repeat(paired_nodes, 2)[is_nonempty]


class ClusterAssignment(NamedTuple):
    """Each point's ``nearest`` centroid, per-centroid ``sums`` and ``counts``, and the number of distances computed."""

    nearest: np.ndarray
    sums: np.ndarray
    counts: np.ndarray
    n_distances: int


class NearestCentroidSearch:
    """Finds the nearest centroid by squared Euclidean distance, breaking ties by lowest index."""

    def __init__(self, centroids: np.ndarray):
        self._entries = centroids
        self._norms = squared_norms(centroids)
        # Deduplicate the centroids, since ties always go to the first occurrence.
        unique_centroids, first_indices = np.unique(
            centroids, axis=0, return_index=True
        )
        self._tree = KDTree(unique_centroids, leaf_points=1)
        self._indexes = first_indices[self._tree.order]

    def assign(self, tree: KDTree) -> ClusterAssignment:
        """Assign every point in ``tree`` to its nearest centroid."""
        nearest = np.empty(len(tree.points), np.int64)
        sums = np.zeros_like(self._entries)
        nodes = centroid_nodes = np.zeros(1, np.int64)
        for depth in range(max(len(tree.levels), len(self._tree.levels))):
            nodes, centroid_nodes = tree.descend(depth, nodes, centroid_nodes)
            centroid_nodes, nodes = self._tree.descend(depth, centroid_nodes, nodes)
            point_level = tree.level(depth)
            centroid_level = self._tree.level(depth)
            nodes, centroid_nodes = _prune_candidate_pairs(
                point_level, nodes, centroid_level, centroid_nodes
            )
            is_resolved = (np.bincount(nodes)[nodes] == 1) & (
                centroid_level.sizes[centroid_nodes] == 1
            )
            for node, centroid in zip(
                nodes[is_resolved],
                self._indexes[centroid_level.bounds[centroid_nodes[is_resolved]]],
                strict=True,
            ):
                nearest[
                    tree.order[point_level.bounds[node] : point_level.bounds[node + 1]]
                ] = centroid
                sums[centroid] += point_level.sums[node]
            nodes = nodes[~is_resolved]
            centroid_nodes = centroid_nodes[~is_resolved]

        candidate_mask = np.zeros((len(point_level.sizes), len(self._entries)), bool)
        candidate_mask[nodes, self._indexes[centroid_level.bounds[centroid_nodes]]] = (
            True
        )
        for leaf in np.unique(nodes):
            span = slice(*point_level.bounds[leaf : leaf + 2])
            candidates = np.flatnonzero(candidate_mask[leaf])
            dot_products = np.einsum(
                "pd,ed->pe", tree.points[span], self._entries[candidates]
            )
            nearest[tree.order[span]] = labels = candidates[
                (self._norms[candidates] - 2 * dot_products).argmin(axis=1)
            ]
            np.add.at(sums, labels, tree.points[span])
        return ClusterAssignment(
            nearest,
            sums,
            np.bincount(nearest, minlength=len(sums)),
            int(point_level.sizes[nodes].sum()),
        )


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def _prune_candidate_pairs(
    point_level: _TreeLevel,
    nodes: np.ndarray,
    centroid_level: _TreeLevel,
    centroid_nodes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs whose minimum distance exceeds the point node's tightest upper bound. Ties are kept."""
    low = point_level.low[nodes]
    high = point_level.high[nodes]
    centroid_low = centroid_level.low[centroid_nodes]
    centroid_high = centroid_level.high[centroid_nodes]
    min_distances = squared_norms(
        np.maximum(np.maximum(low - centroid_high, centroid_low - high), 0)
    )
    upper_bounds = np.full(len(point_level.sizes), np.iinfo(np.int64).max)
    np.minimum.at(
        upper_bounds,
        nodes,
        squared_norms(np.maximum(high - centroid_low, centroid_high - low)),
    )
    is_candidate = min_distances <= upper_bounds[nodes]
    return nodes[is_candidate], centroid_nodes[is_candidate]
