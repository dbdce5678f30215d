"""Tests for the recall and cost of the nearest-neighbour graph compared with brute-force search."""

import logging
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from phenorisk.operators.kernels import as_matrix
from phenorisk.queries.features import synthetic_minority_rows, training_vectors


def create_vector_df(spark, vectors):
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(vectors)), "vector": list(vectors)})
    ).coalesce(4)


def listed(graph):
    return as_matrix(graph.lists.toArrow().sort_by("id")["neighbours"])


def compute_kth_neighbour_distances(vectors, query_indices, k):
    """Return the distance from each query vector to its k-th nearest neighbour, excluding itself."""
    return np.array(
        [
            np.partition(np.linalg.norm(vectors - vectors[i], axis=1), k)[k]
            for i in query_indices
        ]
    )


def compute_recall(graph, vectors, every=1):
    neighbours = listed(graph)
    query_indices = np.arange(0, len(vectors), every)
    assert len(neighbours) == len(vectors)
    assert all(
        i not in neighbour_ids and len(set(neighbour_ids)) == len(neighbour_ids)
        for i, neighbour_ids in enumerate(neighbours.tolist())
    )
    distances = np.linalg.norm(
        vectors[query_indices, None] - vectors[neighbours[query_indices]], axis=2
    )
    return np.mean(
        distances
        <= compute_kth_neighbour_distances(vectors, query_indices, neighbours.shape[1])[
            :, None
        ]
        + 1e-6
    )


def test_most_synthetic_rows_use_a_true_nearest_neighbour(spark, medium_dir):
    key_columns = ["municipality_id", "obs_date"]
    minority_pdf = (
        training_vectors(spark, medium_dir)
        .where("label = 1")
        .toPandas()
        .set_index(key_columns)
        .filter(like="z_")
    )
    synthetic_pdf = synthetic_minority_rows(spark, medium_dir).toPandas()
    base_indices, neighbour_indices = (
        minority_pdf.index.get_indexer(
            list(
                zip(
                    synthetic_pdf[f"{role}_municipality_id"],
                    synthetic_pdf[f"{role}_date"],
                )
            )
        )
        for role in ("base", "neighbour")
    )
    assert (
        min(base_indices.min(), neighbour_indices.min()) >= 0
        and (base_indices != neighbour_indices).all()
    )
    vectors = minority_pdf.to_numpy()
    distances = np.linalg.norm(
        vectors[base_indices] - vectors[neighbour_indices], axis=1
    )
    assert (
        np.mean(
            distances
            <= compute_kth_neighbour_distances(vectors, base_indices, 5) + 1e-8
        )
        >= 0.95
    )
