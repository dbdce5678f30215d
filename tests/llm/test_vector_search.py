import math

import numpy as np
import pyarrow as pa
import pytest

from phenorisk.llm.projection_search import (
    Projection,
    chi_square_quantile,
    score_candidate_pairs,
)
from phenorisk.llm.queries import nearest_embeddings, read_corpus_table
from phenorisk.llm.vector_search import SearchConfig, nearest_by_inner_product
from tests.llm.corpus import create_test_df
from tests.tables import collect_sorted_tuples

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


def evaluate_recall(results, vectors, k):
    """Validate result scores and ranking for every 20th vector, and return mean recall@k against brute force."""
    vectors = np.array(vectors, np.float64)
    recalls = []
    for query_id in range(0, len(vectors), 20):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        rows = [row[1:] for row in results if row[0] == query_id]
        retrieved_ids = sorted(
            {vec_id for _, vec_id, _ in rows} - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )
        assert (
            rows
            == [
                (rank, vec_id, scores[vec_id])
                for rank, vec_id in enumerate(retrieved_ids, 1)
            ]
            and len(rows) == k
        )
        exact_top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        recalls.append(len(set(exact_top_k) & set(retrieved_ids)) / k)
    return np.mean(recalls)


def test_recall_with_clusters_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(12, 32))[rng.integers(0, 12, 1800)] + rng.normal(
        scale=0.4, size=(1800, 32)
    )
    vectors = (vectors * rng.uniform(0.5, 2, (1800, 1))).astype(np.float32)
    vectors[::3] = 2 * vectors[1]
    vectors_df = create_test_df(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    config = SearchConfig(shard_rows=60, block_queries=30, max_cells=16)
    result_df = nearest_by_inner_product(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 10, config
    )
    assert evaluate_recall(collect_sorted_tuples(result_df), vectors, 10) >= 0.95


def test_report_recall_on_sample_data(spark, medium_dir):
    rows = collect_sorted_tuples(
        read_corpus_table(spark, medium_dir, "embeddings"), "vec_id", "embedding"
    )
    assert [vec_id for vec_id, _ in rows] == list(range(len(rows)))
    assert (
        evaluate_recall(
            collect_sorted_tuples(nearest_embeddings(spark, medium_dir)),
            [vector for _, vector in rows],
            20,
        )
        >= 0.95
    )


def test_early_stopping_skips_most_vectors_in_other_clusters():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(40, 64)), 100, axis=0) + rng.normal(
        scale=0.1, size=(4000, 64)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    projection = Projection(rng.normal(size=(65, 8)), 1.0, chi_square_quantile(0.98, 8))
    scores = score_candidate_pairs(
        projection,
        5,
        vectors[::100],
        np.full(40, -np.inf),
        vectors,
        np.ones((40, 4000), bool),
    )
    assert np.isfinite(scores).mean() < 0.25
    assert (
        np.isclose(
            np.sort(scores)[:, -5:], np.sort(vectors[::100] @ vectors.T)[:, -5:]
        ).mean()
        >= 0.95
    )


def test_chi_square_quantiles_match_published_tables():
    assert [chi_square_quantile(0.95, dof) for dof in (1, 8)] == pytest.approx(
        [3.841, 15.507], abs=1e-3
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [(1, [1, 0]), (2, [2, 5]), (2, [2, 5]), (3, [2]), (4, [-1, 0])]
    invalid_rows = [
        (None, [9, 9]),
        *enumerate([None, [], [0, 0], [9, None], [9, math.nan], [math.inf, 1]], 5),
    ]
    vectors_df = create_test_df(spark, EMBEDDING_SCHEMA, valid_rows + invalid_rows)
    result_df = nearest_by_inner_product(
        vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3, 4)"), vectors_df
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_empty_input(spark):
    result_df = nearest_by_inner_product(
        *[create_test_df(spark, EMBEDDING_SCHEMA, [])] * 2
    )
    assert result_df.collect() == [] and result_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
