import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from phenorisk.llm.centroids import ClusteringConfig, cluster_vectors
from phenorisk.llm.pivot_table import Block, Centroids, choose_pivots
from phenorisk.llm.queries import embedding_clusters, read_corpus_table
from tests.llm.corpus import create_test_df
from tests.tables import collect_sorted_tuples

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def find_nearest_centroid(vector, centroids):
    return min(
        (sum((a - b) ** 2 for a, b in zip(vector, centroid)), cluster_id)
        for cluster_id, centroid in enumerate(centroids)
    )


def brute_force_kmeans(rows, config):
    """Run Lloyd's algorithm with Python integers, computing the distance to every centroid."""
    quantized = [
        (vec_id, [math.floor(config.scale * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or ()) == config.dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    sorted_by_hash = sorted(
        (sha256(f"{config.seed}:{'' if vec_id is None else vec_id}"), vector)
        for vec_id, vector in quantized
    )
    centroids = [vector for _, vector in sorted_by_hash[: config.clusters]]
    for _ in range(config.rounds):
        labels = [
            find_nearest_centroid(vector, centroids)[1] for _, vector in quantized
        ]
        for cluster_id in set(labels):
            members = [
                vector
                for (_, vector), label in zip(quantized, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]

    assignments = [
        (vec_id, *find_nearest_centroid(vector, centroids))
        for vec_id, vector in quantized
    ]
    inertias = [
        sum(sq_dist for _, sq_dist, label in assignments if label == cluster_id)
        for cluster_id in range(len(centroids))
    ]
    members = [
        (
            vec_id,
            label,
            *(
                value if value < 2**63 else None
                for value in (sq_dist, inertias[label], sum(inertias))
            ),
        )
        for vec_id, sq_dist, label in assignments
    ]
    return sorted(members, key=repr), centroids


def assert_matches_brute_force(spark, rows, config):
    vectors_df = create_test_df(spark, VECTOR_SCHEMA, rows).withColumns(
        dict.fromkeys(["cluster", "distance", "block"], lit("extra"))
    )
    clusters = cluster_vectors(vectors_df, config)
    assert (
        sorted(collect_sorted_tuples(clusters.members), key=repr),
        clusters.centroids,
    ) == brute_force_kmeans(rows, config)
    return clusters


coordinates = st.one_of(
    st.integers(-3, 3), st.sampled_from([127, -128, 2**29, 2**70, -(2**900)])
)
points = st.lists(st.tuples(coordinates, coordinates), min_size=1, max_size=12)


@settings(deadline=None, database=None, max_examples=300)
@given(points, points, st.integers(1, 4))
def test_pivot_pruning_preserves_nearest_centroid_and_ties(
    vectors, centroids, pivot_count
):
    matrix = np.array(vectors, float)
    pivots = choose_pivots(matrix, pivot_count)
    block = Block.unpacked(Block.packed(matrix, pivots))
    labels, sq_dists, _ = block.assign(
        Centroids.at(np.array(centroids, object), pivots)
    )
    assert list(zip(sq_dists.tolist(), labels.tolist())) == [
        find_nearest_centroid(vector, centroids) for vector in vectors
    ]


def test_report_matches_brute_force(spark, small_dir):
    rows = collect_sorted_tuples(
        read_corpus_table(spark, small_dir, "embeddings"), "vec_id", "embedding"
    )
    members, centroids = brute_force_kmeans(rows, ClusteringConfig())
    report_df = embedding_clusters(spark, small_dir)
    assert collect_sorted_tuples(report_df) == sorted(
        (*row, sha256(",".join(map(str, centroids[row[1]])))) for row in members
    )
    assert [dtype for _, dtype in report_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]


def test_skips_most_distance_computations_for_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(20, 8))[rng.integers(20, size=2500)]
        + rng.normal(size=(2500, 8)) / 10
    )
    vectors[::3] = vectors[0]
    clusters = assert_matches_brute_force(
        spark, list(enumerate(vectors.tolist())), ClusteringConfig(30, 2, dimensions=8)
    )
    assert clusters.measured_share < 0.3


INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [1.0, 2.0, 3.0],
    [1.0, None],
    [math.nan, 0.0],
    [0.0, math.inf],
    [-math.inf, 0.0],
]


@pytest.mark.parametrize(
    "rows",
    [
        [
            (None, [0.5, -0.3]),
            (1, [0.0, 0.0]),
            (1, [0.0, 0.0]),
            (1, [2.0, 0.0]),
            (2, [1.0, 0.0]),
            (3, [-0.001, 0.0]),
        ],
        [
            (1, [3e38, -1e300]),
            (2, [2e6, 0.0]),
            (3, [-2e6, 0.0]),
            *((n, [n / 7, -n / 3]) for n in range(4, 12)),
        ],
        [*enumerate(INVALID_VECTORS * 30), (-1, [1.0, 2.0]), (-2, [1.0, 2.0])],
        list(enumerate(INVALID_VECTORS)),
        [],
    ],
    ids=[
        "ties and repeats",
        "huge components",
        "fewer vectors than clusters",
        "no usable vector",
        "no rows",
    ],
)
def test_edge_case_rows(spark, rows):
    assert_matches_brute_force(
        spark,
        rows,
        ClusteringConfig(clusters=3, rounds=2, dimensions=2, pivot_sample=3),
    )
