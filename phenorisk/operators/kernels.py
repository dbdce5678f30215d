"""NumPy kernels that run inside tasks, each on a bounded batch of data that Spark has partitioned and shuffled."""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Distance matrix entries computed per block; small enough to fit in the CPU cache.
_BLOCK_ENTRIES = 2**18

# Conservative bound on the relative error of a squared distance computed by matrix multiplication.
_DOT_PRODUCT_ERROR = 1e-13

_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class DistanceMetric:
    """Euclidean or great-circle distance, rounded so that near-equal distances tie."""

    decimals: int
    sphere_radius: float | None = None

    def of_chord(self, chord: np.ndarray) -> np.ndarray:
        if self.sphere_radius is not None:
            diameter = 2 * self.sphere_radius
            chord = diameter * np.arcsin(np.minimum(chord / diameter, 1.0))
        return np.round(chord, self.decimals)

    @property
    def tie_margin(self) -> float:
        return 2 * 10.0**-self.decimals


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a NumPy matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _squared_distances(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For each block of ``left``, yield its row slice, squared distances to ``right`` and per-row error bounds."""
    centre = np.median(right[:: max(1, len(right) // 64)], axis=0)
    left, right = left - centre, right - centre
    left_norms = (left * left).sum(axis=1)
    right_norms = (right * right).sum(axis=1)
    left = np.column_stack([left, left_norms, np.ones(len(left))])
    right = np.column_stack([-2 * right, np.ones(len(right)), right_norms]).T.copy()
    errors = _DOT_PRODUCT_ERROR * (left_norms + right_norms.max())
    block_size = max(16, _BLOCK_ENTRIES // len(right_norms))
    for start in range(0, len(left), block_size):
        block = slice(start, start + block_size)
        yield block, left[block] @ right, errors[block]


def _concat_blocks(blocks: Iterable[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    return tuple(np.concatenate(column) for column in zip(*blocks))


def find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each vector's nearest pivot index and upper bounds on its nearest and ``k``-th nearest pivot distances."""
    return _concat_blocks(
        (
            sq_dists.argmin(axis=1),
            np.sqrt(sq_dists.min(axis=1) + error),
            np.sqrt(_kth_smallest_upper_bound(sq_dists, k) + error),
        )
        for _, sq_dists, error in _squared_distances(vectors, pivots)
    )


def find_candidate_cells(
    vectors: np.ndarray,
    ball_bound: np.ndarray,
    plane_bound: np.ndarray,
    pivots: np.ndarray,
    radii: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return paired vector and pivot indices for the Voronoi cells that each vector must search.

    A cell is pruned if its bounding ball is beyond ``ball_bound`` (effective for vectors far from all points), or if
    the hyperplane separating it from the nearest cell is beyond ``plane_bound`` (effective for those among the points).
    """
    pivot_dists = np.vstack(
        [
            np.sqrt(sq_dists + error[:, None])
            for _, sq_dists, error in _squared_distances(pivots, pivots)
        ]
    )
    results = []
    for block, sq_dists, error in _squared_distances(vectors, pivots):
        near_ball = sq_dists <= (radii + ball_bound[block, None]) ** 2 + error[:, None]
        sq_excess = sq_dists - (sq_dists.min(axis=1) + 4 * error)[:, None]
        near_plane = sq_excess <= 2 * plane_bound[block, None] * np.maximum(
            pivot_dists[sq_dists.argmin(axis=1)], np.finfo(float).tiny
        )
        vector_idx, pivot_idx = np.nonzero(near_ball & near_plane)
        results.append((vector_idx + block.start, pivot_idx))
    return _concat_blocks(results)


def _kth_smallest_upper_bound(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return a close upper bound on each row's k-th smallest entry, using the minima of strided column groups."""
    num_rows, num_cols = matrix.shape
    if num_cols < k:
        return np.full(num_rows, np.inf)
    num_groups = min(num_cols, 16 * k)
    minima = (
        matrix[:, : num_cols - num_cols % num_groups]
        .reshape(num_rows, -1, num_groups)
        .min(axis=1)
    )
    return np.partition(minima, k - 1, axis=1)[:, k - 1]


def find_k_nearest(
    queries: np.ndarray,
    max_distance: np.ndarray,
    points: np.ndarray,
    k: int,
    metric: DistanceMetric,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, point indices and distances of each query's ``k`` nearest points within ``max_distance``.

    Ties are broken by lowest point index. Candidates are selected by matrix multiplication, then their distances are
    recomputed directly to avoid floating-point cancellation.
    """
    results = []
    for block, sq_dists, error in _squared_distances(queries, points):
        cutoff = (
            np.minimum(
                max_distance[block],
                np.sqrt(_kth_smallest_upper_bound(sq_dists, k) + error),
            )
            + metric.tie_margin
        )
        is_candidate = sq_dists <= (cutoff * cutoff + error)[:, None]
        query_idx, point_idx = np.divmod(np.flatnonzero(is_candidate), len(points))
        query_idx += block.start
        distance = metric.of_chord(
            np.linalg.norm(queries[query_idx] - points[point_idx], axis=1)
        )
        order = np.lexsort((point_idx, distance, query_idx))
        rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        top_k = order[(rank < k) & (distance[order] <= max_distance[query_idx])]
        results.append((query_idx[top_k], point_idx[top_k], distance[top_k]))
    return _concat_blocks(results)


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list and, for each, the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    while True:
        left, right = root[endpoints].reshape(2, -1)
        if np.array_equal(left, right):
            return nodes, nodes[root]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]


def fit_logistic(
    curve_idx: np.ndarray, x: np.ndarray, y: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a batch of L2-regularised logistic curves and return their intercepts and slopes.

    ``curve_idx`` assigns each point to a curve. Uses Newton's method with a backtracking line search, which
    guarantees convergence on this strictly convex problem.
    """

    def group_sum(values: np.ndarray) -> np.ndarray:
        return np.bincount(curve_idx, values)

    def loss(coefs: np.ndarray) -> np.ndarray:
        logits = coefs[0, curve_idx] + coefs[1, curve_idx] * x
        return group_sum(np.logaddexp(0, logits) - y * logits) + penalty * (
            coefs * coefs
        ).sum(axis=0)

    coefs = np.zeros((2, curve_idx.max() + 1))
    for _ in range(_MAX_NEWTON_STEPS):
        p = (1 + np.tanh((coefs[0, curve_idx] + coefs[1, curve_idx] * x) / 2)) / 2
        g0, g1 = (
            np.stack([group_sum(p - y), group_sum((p - y) * x)]) + 2 * penalty * coefs
        )
        weight = p * (1 - p)
        h00 = group_sum(weight) + 2 * penalty
        h01 = group_sum(weight * x)
        h11 = group_sum(weight * x * x) + 2 * penalty
        step = np.stack([h11 * g0 - h01 * g1, h00 * g1 - h01 * g0]) / (
            h00 * h11 - h01 * h01
        )
        max_loss = loss(coefs) * (1 + 1e-12)
        while (overshot := loss(coefs - step) > max_loss).any():
            step[:, overshot] /= 2
        coefs -= step
        if np.abs(step).max() < 1e-10:
            return coefs
    raise ArithmeticError(
        f"A logistic curve did not converge in {_MAX_NEWTON_STEPS} steps"
    )
