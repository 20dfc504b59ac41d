"""Per-shard vantage-point tree (Yianilos, 1993) with batched nearest-neighbour search.

The inner product is not a metric, so the shard's vectors are mapped onto a sphere by adding one
coordinate. There, a larger inner product with a query means a smaller distance from it.

The tree is stored as a permutation of the vectors. Each subtree is a contiguous slice: its vantage
point, then the nearer half of its remaining vectors, then the farther half.
"""

from __future__ import annotations

import numpy as np

_LEAF_SIZE = 64
# Rounding errors must never prune a vector. The square root amplifies distance errors near zero.
_COSINE_TOLERANCE = 1e-12
_DISTANCE_TOLERANCE = 1e-6
_CELLS_PER_BATCH = 1 << 18


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the tree order of ``vectors`` and each subtree's split radius, indexed by position."""
    norms = _compute_norms(vectors)
    extra_coordinate = np.sqrt(1 - np.square(norms / norms.max()))
    points = np.column_stack([vectors / norms.max(), extra_coordinate])
    order = np.arange(len(points))
    radii = np.zeros(len(points))
    subtrees = [(0, len(points))]
    while subtrees:
        start, stop = subtrees.pop()
        if stop - start > _LEAF_SIZE:
            subtree_points = points[order[start:stop]]
            # Use an outlier as the vantage point, as it gives the widest spread of distances.
            vantage_index = np.argmin(subtree_points @ subtree_points.mean(axis=0))
            distances = _cosine_to_distance(
                subtree_points @ subtree_points[vantage_index]
            )
            distances[vantage_index] = -1
            distance_order = np.argsort(distances, kind="stable")
            order[start:stop] = order[start:stop][distance_order]
            inner, outer = _split_subtree(start, stop)
            radii[start] = distances[distance_order[outer[0] - start]]
            subtrees += [inner, outer]
    return order, radii


class TreeSearch:
    """Top-``k`` inner product search over vectors in tree order.

    ``scores`` and ``places`` hold each query's best scores and their positions in the tree. A
    subtree is pruned if the triangle inequality shows that it holds nothing ``relaxation`` times
    better than the query's current k-th neighbour. ``compared`` counts the pairs evaluated.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        radii: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._radii = radii
        self._queries = queries
        self._k = k
        self._relaxation = relaxation
        self._query_lengths = _compute_norms(queries)
        self._longest = _compute_norms(vectors).max()
        self._directions = queries / self._query_lengths[:, None]
        self._points = vectors / self._longest
        self.scores = np.full((len(queries), k), -np.inf)
        self.places = np.zeros((len(queries), k), int)
        self.compared = 0

        # Search each query's own leaf first to get an initial bound for pruning.
        query_indices = np.arange(len(queries))
        self._first_leaf = np.zeros(len(queries), int)
        self._descend(0, len(ids), query_indices)
        self._explore(0, len(ids), query_indices, np.zeros(len(queries)))

    def _descend(self, start: int, stop: int, query_indices: np.ndarray) -> None:
        if stop - start <= _LEAF_SIZE:
            self._first_leaf[query_indices] = start
            self._offer(start, stop, query_indices)
        elif len(query_indices):
            within_radius = self._beyond_radius(start, query_indices) < 0
            for child, mask in zip(
                _split_subtree(start, stop), (within_radius, ~within_radius)
            ):
                self._descend(*child, query_indices[mask])

    def _explore(
        self, start: int, stop: int, query_indices: np.ndarray, lower_bounds: np.ndarray
    ) -> None:
        can_improve = lower_bounds <= self._reach(query_indices) + _DISTANCE_TOLERANCE
        query_indices = query_indices[can_improve]
        lower_bounds = lower_bounds[can_improve]
        if stop - start <= _LEAF_SIZE:
            self._offer(
                start, stop, query_indices[self._first_leaf[query_indices] != start]
            )
        elif len(query_indices):
            self._offer(start, start + 1, query_indices)
            signed_distances = self._beyond_radius(start, query_indices)
            for child, child_bounds in zip(
                _split_subtree(start, stop), (signed_distances, -signed_distances)
            ):
                self._explore(
                    *child, query_indices, np.maximum(lower_bounds, child_bounds)
                )

    def _reach(self, query_indices: np.ndarray) -> np.ndarray:
        """Return the search radius for vectors ``relaxation`` times better in distance or score.

        Distance alone is insufficient: if one vector has a much larger norm than the rest, or a
        query points away from all of them, distances are nearly equal and every subtree is pruned.
        """
        kth_cosine = self._last_cosine(query_indices)
        target_cosine = np.maximum(
            kth_cosine * self._relaxation, kth_cosine / self._relaxation
        )
        return np.maximum(
            _cosine_to_distance(kth_cosine) / self._relaxation,
            _cosine_to_distance(target_cosine),
        )

    def _last_cosine(self, query_indices: np.ndarray) -> np.ndarray:
        return (
            self.scores[query_indices, -1]
            / self._query_lengths[query_indices]
            / self._longest
        )

    def _beyond_radius(
        self, vantage_index: int, query_indices: np.ndarray
    ) -> np.ndarray:
        return (
            _cosine_to_distance(
                self._directions[query_indices] @ self._points[vantage_index]
            )
            - self._radii[vantage_index]
        )

    def _offer(self, start: int, stop: int, query_indices: np.ndarray) -> None:
        """Merge the vectors in ``[start, stop)`` into the top-k results of the given queries."""
        cosines = self._directions[query_indices] @ self._points[start:stop].T
        self.compared += cosines.size
        thresholds = self._last_cosine(query_indices) - _COSINE_TOLERANCE
        row, column = np.nonzero(cosines >= thresholds[:, None])
        matched_queries, row = np.unique(query_indices[row], return_inverse=True)

        candidate_scores = np.full((len(matched_queries), stop - start), -np.inf)
        candidate_scores[row, column] = self._inner_products(
            matched_queries[row], start + column
        )
        scores = np.hstack([self.scores[matched_queries], candidate_scores])
        positions = np.hstack(
            [
                self.places[matched_queries],
                np.tile(np.arange(start, stop), (len(matched_queries), 1)),
            ]
        )
        top_k = np.lexsort((self._ids[positions], -scores))[:, : self._k]
        self.scores[matched_queries] = np.take_along_axis(scores, top_k, axis=1)
        self.places[matched_queries] = np.take_along_axis(positions, top_k, axis=1)

    def _inner_products(
        self, query_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Compute inner products in a fixed summation order so equal vectors always tie exactly."""
        scores = np.empty(len(query_indices))
        batch_size = max(_CELLS_PER_BATCH // self._vectors.shape[1], 1)
        for i in range(0, len(query_indices), batch_size):
            terms = (
                self._queries[query_indices[i : i + batch_size]]
                * self._vectors[positions[i : i + batch_size]]
            )
            scores[i : i + batch_size] = terms.cumsum(axis=1)[:, -1]
        return scores


def _split_subtree(start: int, stop: int) -> tuple[tuple[int, int], tuple[int, int]]:
    middle = (start + 1 + stop) // 2
    return (start + 1, middle), (middle, stop)


def _compute_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute the L2 norms of non-zero vectors, rescaling to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
