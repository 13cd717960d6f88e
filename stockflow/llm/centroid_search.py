"""Equal-average equal-variance nearest centroid search for integer vectors.

Let ``m`` be the mean of a vector's ``d`` components and ``v`` the L2 norm of the mean-centered
vector. The squared distance has the lower bound ``d * (m1 - m2) ** 2`` (Guan and Kamel, 1992),
which is tightened by adding ``(v1 - v2) ** 2`` (Baek, Jeon and Sung, 1997).

Centroids are scanned outward from the vector's mean. The first bound terminates the scan, the
second prunes individual centroids, and the remaining distances are computed exactly in integers.
"""

from typing import NamedTuple

import numpy as np

# Squared distances between vectors up to this Euclidean norm fit in 64 bits.
MAX_NORM = 1_500_000_000
# The bounds use floating point. These margins exceed the rounding error for norms up to MAX_NORM,
# so a nearest or tied centroid is never pruned.
_DEVIATION_MARGIN = 1e-3
_DISTANCE_MARGIN = 1 + 1e-9


class NearestCentroids(NamedTuple):
    """Each vector's nearest centroid and squared distance, plus the count of distances computed."""

    clusters: np.ndarray
    distances: np.ndarray
    measured: int


class CentroidSearch:
    """A search index over one or more centroids (matrix rows), sorted by mean."""

    def __init__(self, centroids: np.ndarray):
        self._numbers = np.argsort(centroids.sum(axis=1), kind="stable")
        self._centroids = centroids[self._numbers].astype(np.int64)
        self._sums = self._centroids.sum(axis=1)
        self._deviations = _deviations(self._centroids)

    def nearest(self, vectors: np.ndarray) -> NearestCentroids:
        """Find each row's nearest centroid in a vectorized search. Ties go to the lowest id."""
        count, dimensions = vectors.shape
        sums = vectors.sum(axis=1, dtype=np.int64)
        deviations = _deviations(vectors)
        clusters = np.zeros(count, np.int32)
        distances = np.full(count, np.iinfo(np.int64).max)
        # Indices -1 and k, just past either end, both read the infinity sentinel.
        padded_sums = np.append(self._sums, np.inf)
        right = np.searchsorted(self._sums, sums)
        rows, left, num_computed = np.arange(count), right - 1, 0
        while len(rows):
            left_gap, right_gap = (
                np.abs(padded_sums[side] - sums[rows]) for side in (left, right)
            )
            move_left = left_gap <= right_gap
            positions = np.where(move_left, left, right)
            left, right = left - move_left, right + ~move_left

            slack = (
                distances[rows] * _DISTANCE_MARGIN
                - np.minimum(left_gap, right_gap) ** 2 / dimensions
            )
            rows, positions, left, right, slack = (
                values[slack >= 0] for values in (rows, positions, left, right, slack)
            )
            deviation_gap = (
                np.abs(deviations[rows] - self._deviations[positions])
                - _DEVIATION_MARGIN
            )
            is_candidate = np.maximum(deviation_gap, 0) ** 2 <= slack
            candidates, positions = rows[is_candidate], positions[is_candidate]

            diffs = vectors[candidates] - self._centroids[positions]
            exact = np.einsum("ij,ij->i", diffs, diffs)
            centroid_ids = self._numbers[positions]
            best = distances[candidates]
            is_better = (exact < best) | (
                (exact == best) & (centroid_ids < clusters[candidates])
            )
            clusters[candidates[is_better]], distances[candidates[is_better]] = (
                centroid_ids[is_better],
                exact[is_better],
            )
            num_computed += len(candidates)
        return NearestCentroids(clusters, distances, num_computed)


def _deviations(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors - vectors.mean(axis=1, keepdims=True), axis=1)
