"""Approximate top-k search over one shard of vectors using Gaussian random projections (Sun et al., "SRS", 2014).

Gaussian projections are 2-stable: the ratio of the projected to the original squared distance between two points
follows a chi-square distribution. Candidates are retrieved from a kd-tree over the projected points, nearest leaf
first, and scored on the original vectors. The search terminates early once the next leaf is far enough that any
vector better than the current k-th best would, at the requested confidence, have been projected closer.

Maximum inner product search reduces to nearest-neighbour search by scaling all vectors into the unit ball and lifting
them onto the unit sphere with one extra dimension. Queries are normalized and are zero in that dimension.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LEAF_ROWS = 128
# Conservative bound on the relative rounding error of an inner product.
_ROUNDING_TOLERANCE = 1e-11


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) for ``dof`` degrees of freedom by bisection."""

    def cdf(value: float) -> float:
        powers = (dof / 2 + term for term in range(200 + int(value)))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class Projection:
    # Shape (n_dimensions + 1, n_projections); the last row is for the lifted dimension.
    directions: np.ndarray
    max_norm: float
    # Chi-square quantile used by the early-termination test.
    stretch: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert the vectors to rows of a float64 matrix, zero-padding shorter ones."""
        lengths = pc.list_value_length(vectors).to_numpy()
        padded = np.zeros((len(lengths), len(self.directions) - 1))
        padded[np.arange(padded.shape[1]) < lengths[:, None]] = pc.list_flatten(
            vectors
        ).to_numpy()
        return padded

    def of_candidates(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.max_norm
        lift = np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))
        return np.column_stack([scaled, lift]) @ self.directions

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        return (
            vectors
            / np.linalg.norm(vectors, axis=1, keepdims=True)
            @ self.directions[:-1]
        )

    def best_possible(self, queries: np.ndarray) -> np.ndarray:
        return np.linalg.norm(queries, axis=1) * self.max_norm

    def reach(self, min_scores: np.ndarray, max_scores: np.ndarray) -> np.ndarray:
        """Return the squared search radius in projected space, beyond which the search can terminate."""
        return self.stretch * (2 - 2 * min_scores / max_scores + _ROUNDING_TOLERANCE)


@dataclass(frozen=True)
class KdTree:
    """A complete kd-tree. Node ``i`` has children ``2 * i`` and ``2 * i + 1``, and node 1 is the root."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, min_leaves: int) -> "KdTree":
        """Split ``points`` at the median of the highest-variance axis until there are ``min_leaves`` leaves or more."""
        num_leaves = 1 << (min_leaves - 1).bit_length()
        tree = cls(np.zeros(num_leaves, int), np.zeros(num_leaves))
        points_by_node = {1: points}
        for node in range(1, num_leaves):
            node_points = points_by_node.pop(node)
            if len(node_points):
                tree.axes[node] = node_points.var(axis=0).argmax()
                tree.cuts[node] = np.median(node_points[:, tree.axes[node]])
            right_mask = node_points[:, tree.axes[node]] > tree.cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~right_mask],
                node_points[right_mask],
            )
        return tree

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), int)
        rows = np.arange(len(points))
        for _ in range(len(self.axes).bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - len(self.axes)


def squared_box_distances(
    points: np.ndarray, box_mins: np.ndarray, box_maxs: np.ndarray
) -> np.ndarray:
    """Return the squared distances from points (rows) to bounding boxes (columns)."""
    sq_dists = np.zeros((len(points), len(box_mins)))
    for coords, axis_mins, axis_maxs in zip(points.T, box_mins.T, box_maxs.T):
        sq_dists += np.square(
            coords[:, None] - coords[:, None].clip(axis_mins, axis_maxs)
        )
    return sq_dists


def score_candidate_pairs(
    projection: Projection,
    k: int,
    query_vectors: np.ndarray,
    min_scores: np.ndarray,
    vectors: np.ndarray,
    pair_mask: np.ndarray,
) -> np.ndarray:
    """Return inner products with shape (n_queries, n_vectors), using -inf for masked or pruned pairs."""
    points = projection.of_candidates(vectors)
    query_points = projection.of_queries(query_vectors)
    leaf_ids = KdTree.fit(points, math.ceil(len(points) / _LEAF_ROWS)).leaf_of(points)
    leaves = [np.flatnonzero(leaf_ids == leaf) for leaf in np.unique(leaf_ids)]
    box_mins, box_maxs = (
        np.array([agg_fn(points[leaf], axis=0) for leaf in leaves])
        for agg_fn in (np.min, np.max)
    )
    box_sq_dists = squared_box_distances(query_points, box_mins, box_maxs)

    scores = np.full(pair_mask.shape, -np.inf)
    top_k_scores = np.repeat(min_scores[:, None], k, axis=1)
    max_scores = projection.best_possible(query_vectors)
    for next_leaf, leaf_sq_dists in zip(
        np.argsort(box_sq_dists, axis=1).T, np.sort(box_sq_dists, axis=1).T
    ):
        sq_radii = projection.reach(top_k_scores.min(axis=1), max_scores)
        is_active = leaf_sq_dists <= sq_radii
        for leaf_idx in np.unique(next_leaf[is_active]):
            query_idx, leaf = (
                np.flatnonzero(is_active & (next_leaf == leaf_idx)),
                leaves[leaf_idx],
            )
            # The bounding box distance is only a lower bound, so repeat the test on the leaf's nearest point.
            min_partial_dists = (
                np.square(points[leaf]).sum(axis=1)
                - 2 * query_points[query_idx] @ points[leaf].T
            ).min(axis=1)
            query_idx = query_idx[
                min_partial_dists + np.square(query_points[query_idx]).sum(axis=1)
                <= sq_radii[query_idx]
            ]
            block = np.ix_(query_idx, leaf)
            scores[block] = leaf_scores = np.where(
                pair_mask[block], query_vectors[query_idx] @ vectors[leaf].T, -np.inf
            )
            top_k_scores[query_idx] = np.partition(
                np.hstack([top_k_scores[query_idx], leaf_scores]), -k, axis=1
            )[:, -k:]
    return scores


def search_shard(
    projection: Projection, k: int, queries: pa.Table, shard: pa.Table
) -> pa.Table:
    """Return the shard's top ``k`` vectors per query, among those scoring at least its ``to_beat`` threshold."""
    query_ids = queries["query_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    query_vectors = projection.matrix(queries["vector"])
    vectors = projection.matrix(shard["vector"])
    rows = columns = np.empty(0, int)
    if len(queries) and len(shard):
        min_scores = queries["to_beat"].to_numpy()
        scores = score_candidate_pairs(
            projection,
            k,
            query_vectors,
            min_scores,
            vectors,
            query_ids[:, None] != vec_ids,
        )
        kth_scores = (
            np.partition(scores, -k, axis=1)[:, -k] if len(shard) >= k else -np.inf
        )
        cutoffs = np.maximum(
            kth_scores, min_scores
        ) - _ROUNDING_TOLERANCE * projection.best_possible(query_vectors)
        rows, columns = np.nonzero((scores >= cutoffs[:, None]) & (scores > -np.inf))

    # Matrix multiplication rounding varies by position. Sum in a fixed order so identical vectors tie exactly.
    final_scores = np.zeros(len(rows))
    for query_coords, vector_coords in zip(query_vectors.T, vectors.T):
        final_scores += query_coords[rows] * vector_coords[columns]
    order = np.lexsort([vec_ids[columns], -final_scores, rows])
    order = order[np.arange(len(order)) - np.searchsorted(rows, rows[order]) < k]
    return pa.table(
        {
            "query_id": query_ids[rows[order]],
            "vec_id": vec_ids[columns[order]],
            "score": final_scores[order],
        }
    )
