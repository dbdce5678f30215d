"""Nearest-centroid search over one block of integer vectors using LAESA (Micó, Oncina and Vidal, 1994).

By the triangle inequality, the distance between a vector and a centroid is at least the difference of their distances
to any pivot. On well-separated data, precomputed distances to a few pivots therefore prune most centroids without
reading the vector. Exact distances are computed for the rest.
"""

import io
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Well above the relative error of sqrt on an exact squared distance. Bounds are relaxed by it so ties are never pruned.
_SQRT_TOLERANCE = 1e-12


def as_integers(whole: np.ndarray) -> np.ndarray:
    """Cast integer-valued vectors to int64, or to Python ints if their squared distances could overflow."""
    limit = math.isqrt(2**60 // whole.shape[-1])
    if -limit <= int(whole.min()) and int(whole.max()) <= limit:
        return whole.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(whole)


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    differences = vectors - point
    return np.einsum("ij,ij->i", differences, differences)


def _clamped_sqrt(sq_dists: np.ndarray) -> np.ndarray:
    """Take square roots, clamping the input to fit in float64. Clamped distances still form a metric."""
    return np.sqrt(
        (
            np.minimum(sq_dists, np.array(2**1000))
            if sq_dists.dtype == object
            else sq_dists
        ).astype(np.float64)
    )


def pivot_distances(vectors: np.ndarray, pivots: Sequence[np.ndarray]) -> np.ndarray:
    """Return the pivot-to-vector distance matrix, with shape (n_pivots, n_vectors)."""
    return np.stack(
        [_clamped_sqrt(squared_distances(vectors, pivot)) for pivot in pivots]
    )


def choose_pivots(sample: np.ndarray, num_pivots: int) -> list[np.ndarray]:
    """Greedily select pivots from the sample, each maximizing the sum of distances to the previous pivots."""
    vectors = as_integers(sample)
    distance_sums = np.zeros(len(sample))
    pivots = []
    for _ in range(min(num_pivots, len(sample))):
        furthest_idx = distance_sums.argmax()
        pivots.append(as_integers(sample[furthest_idx]))
        distance_sums += pivot_distances(vectors, pivots[-1:])[0]
        distance_sums[furthest_idx] = -np.inf
    return pivots


@dataclass(frozen=True)
class Centroids:
    # Each centroid has its own dtype, so one with very large values does not slow down the others.
    points: list[np.ndarray]
    # One column vector of pivot distances per centroid.
    to_pivots: list[np.ndarray]

    @classmethod
    def at(cls, positions: np.ndarray, pivots: Sequence[np.ndarray]) -> "Centroids":
        points = list(map(as_integers, positions))
        return cls(points, [pivot_distances(point[None], pivots) for point in points])


@dataclass(frozen=True)
class Block:
    """A block of vectors and their precomputed pivot distances."""

    vectors: np.ndarray
    to_pivots: np.ndarray

    @staticmethod
    def packed(whole: np.ndarray, pivots: Sequence[np.ndarray]) -> bytes:
        """Serialize integer-valued doubles in the smallest dtype that fits, followed by their pivot distances."""
        min_dtype = np.min_scalar_type(-int(np.abs(whole).max()) - 1)
        stream = io.BytesIO()
        np.save(stream, whole if min_dtype == object else whole.astype(min_dtype))
        np.save(stream, pivot_distances(as_integers(whole), pivots))
        return stream.getvalue()

    @classmethod
    def unpacked(cls, serialized: bytes) -> "Block":
        stream = io.BytesIO(serialized)
        return cls(as_integers(np.load(stream)), np.load(stream))

    def assign(self, centroids: Centroids) -> tuple[np.ndarray, np.ndarray, int]:
        """Assign each vector to its nearest centroid, breaking ties by lowest index.

        Return the centroid indices, the squared distances and the number of exact distances computed.
        """
        lower_bounds = np.stack(
            [self._lower_bounds(pivot_dists) for pivot_dists in centroids.to_pivots]
        )
        initial_labels = lower_bounds.argmin(axis=0)
        labels = initial_labels.copy()
        sq_dists = np.zeros(
            len(labels),
            np.result_type(self.vectors, *{point.dtype for point in centroids.points}),
        )
        for label in np.unique(initial_labels):
            rows = initial_labels == label
            sq_dists[rows] = squared_distances(
                self.vectors[rows], centroids.points[label]
            )

        radii = _clamped_sqrt(sq_dists) * (1 + _SQRT_TOLERANCE)
        num_computed = len(labels)
        for label, point in enumerate(centroids.points):
            rows = np.flatnonzero(
                (lower_bounds[label] <= radii) & (initial_labels != label)
            )
            new_sq_dists = squared_distances(self.vectors[rows], point)
            is_better = np.where(
                label < labels[rows],
                new_sq_dists <= sq_dists[rows],
                new_sq_dists < sq_dists[rows],
            )
            updated = rows[is_better]
            labels[updated], sq_dists[updated], radii[updated] = (
                label,
                new_sq_dists[is_better],
                _clamped_sqrt(new_sq_dists[is_better]) * (1 + _SQRT_TOLERANCE),
            )
            num_computed += len(rows)
        return labels, sq_dists, num_computed

    def _lower_bounds(self, pivot_dists: np.ndarray) -> np.ndarray:
        """Return a lower bound on each vector's distance to a centroid, given the centroid's pivot distances.

        Rounding error proportional to the bound itself is covered by the search radius tolerance in ``assign``.
        """
        return (
            np.abs(self.to_pivots - pivot_dists) - _SQRT_TOLERANCE * pivot_dists
        ).max(axis=0)
