"""Test generic operators against brute-force references, with thresholds low enough to cover every splitting path."""

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from phenorisk.functions.geo import position_km
from phenorisk.operators import kernels, spatial
from phenorisk.operators.clustering import with_clusters
from phenorisk.operators.joins import asof_join
from phenorisk.operators.ordering import (
    number_rows,
    add_row_number,
    apply_sliding_window,
)
from phenorisk.operators.scaling import Scaling
from phenorisk.operators.skew import hot_keys, salted_join
from tests.comparison import assert_same_rows
from tests.tables import collect_column, day, collect_sorted_tuples


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame where half of the rows have key 0 and some keys are null."""
    df = spark.range(600, numPartitions=5)
    return df.selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 37, 9)) AS key", "id * 7919 % 101 AS value"
    )


def test_number_rows(lopsided):
    numbered_df = number_rows(lopsided, [desc("value"), "id"], "n")
    assert collect_sorted_tuples(numbered_df, "n", "id") == list(
        enumerate(sorted(range(600), key=lambda i: -(i * 7919 % 101)), 1)
    )


def test_hot_keys(lopsided):
    assert hot_keys(lopsided.groupBy("key", "value").count(), "key", hot_rows=100) == [
        0
    ]


@pytest.mark.parametrize("hot", [[], [0, 5]])
def test_add_row_number(lopsided, hot):
    expected = (
        row_number().over(Window.partitionBy("key").orderBy("value", "id")).cast("long")
    )
    assert_same_rows(
        add_row_number(lopsided, "key", hot, ["value", "id"], "n"),
        lopsided.withColumn("n", expected),
    )


def test_sliding_window_matches_unchunked_window_and_bounds_partition_size(lopsided):
    def add_window_aggregates(df, window):
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sliding_frame = window.rowsBetween(-2, 2)
        return df.withColumns(
            {
                "sum": F.sum("value").over(sliding_frame),
                "held": F.count("*").over(full_frame),
            }
        )

    chunked_df = apply_sliding_window(
        lopsided, "key", [0, 5, 6], ["id"], 2, add_window_aggregates, chunk_rows=25
    )
    assert_same_rows(
        chunked_df.drop("held"),
        add_window_aggregates(lopsided, Window.partitionBy("key").orderBy("id")).drop(
            "held"
        ),
    )
    assert chunked_df.agg(F.max("held")).first()[0] == 25 + 2 * 2


def test_salted_join_matches_unsalted_join(spark, lopsided):
    lookup_df = spark.range(30).selectExpr("id AS key", "id * 2 AS extra")
    salted_df = salted_join(
        lopsided, lookup_df, "key", hot=[0, *range(20, 36)], spread_by="id"
    )
    assert_same_rows(salted_df, lopsided.join(lookup_df, "key"))


def test_asof_join_looks_back_within_tolerance(spark):
    days_df = spark.createDataFrame(
        [(1, day(number)) for number in range(14)], "key int, day date"
    )
    event_rows = [(1, day(1), "a"), (1, day(11), "b"), (1, day(13), "c")]
    events_df = spark.createDataFrame(event_rows, "key int, at date, tag string")
    joined_df = asof_join(
        days_df,
        events_df,
        on="key",
        series="key",
        day="day",
        event_day="at",
        tolerance_days=7,
        how="left",
    )
    assert collect_column(joined_df, "tag", order="day") == [
        None,
        *"aaaaaaaa",
        None,
        None,
        *"bbc",
    ]


def create_vector_df(spark, vectors):
    ids = np.arange(len(vectors))
    return spark.createDataFrame(
        pa.table({"group": ids % 2, "id": ids, "vector": list(vectors)})
    )


def generate_skewed_vectors(count, seed):
    """Generate vectors where a third are identical, a third lie on a coarse lattice with ties, and one is an outlier."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(count, 4))
    vectors[::3], vectors[1::3], vectors[2] = (
        0.5,
        rng.integers(-1, 2, size=(len(vectors[1::3]), 4)),
        1e4 * seed,
    )
    return vectors


def brute_force_knn(distances, k, is_candidate=lambda query, point: True):
    for query, row in enumerate(distances):
        ranked = sorted(
            (distance, point)
            for point, distance in enumerate(row)
            if is_candidate(query, point)
        )
        yield from (
            (query, rank, point, distance)
            for rank, (distance, point) in enumerate(ranked[:k], 1)
        )


def euclidean_distances(queries, points):
    return np.linalg.norm(queries[:, None] - points, axis=2).round(9)


def found(neighbours_df):
    return collect_sorted_tuples(
        neighbours_df, "id", "rank", "neighbour_id", "distance"
    )


def haversine_km(origins, destinations):
    (lat1, lon1), (lat2, lon2) = (
        np.radians(origins).T[:, :, None],
        np.radians(destinations).T,
    )
    haversine = (
        np.sin((lat2 - lat1) / 2) ** 2
        + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371.0 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def generate_edge_case_coordinates(count, seed):
    """Generate (lat, lon) pairs around the antimeridian, the North Pole and (0, 0)."""
    rng = random.Random(seed)
    regions = itertools.cycle(
        [(52, 180, 0.25, 0.4), (89.8, 0, 0.2, 180), (0, 0, 0.25, 0.25)]
    )
    return [
        (
            lat + rng.uniform(-lat_delta, lat_delta),
            (lon + rng.uniform(-lon_delta, lon_delta) + 180) % 360 - 180,
        )
        for lat, lon, lat_delta, lon_delta in itertools.islice(regions, count)
    ]


def create_location_df(spark, coordinates, id_col="id", position_col="position"):
    rows = [(location_id, *lat_lon) for location_id, lat_lon in enumerate(coordinates)]
    df = spark.createDataFrame(rows, "id long, lat double, lon double")
    return df.select(
        col("id").alias(id_col), position_km(col("lat"), col("lon")).alias(position_col)
    )


@pytest.mark.parametrize("radius_km", [0.0, 12.0, 5000.0, 30_000.0])
def test_radius_join(spark, radius_km):
    towns = generate_edge_case_coordinates(90, 1)
    sites = [*generate_edge_case_coordinates(60, 2), towns[0]]
    left_df = create_location_df(spark, towns)
    right_df = create_location_df(spark, sites, "site", "at")
    pairs_df = spatial.radius_join(left_df, right_df, ("position", "at"), radius_km)
    assert collect_sorted_tuples(pairs_df, "id", "site") == list(
        map(tuple, np.argwhere(haversine_km(towns, sites) <= radius_km))
    )


def find_connected_components(adjacency):
    """Return the minimum node ID in each node's connected component, given an adjacency matrix."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = next_labels
    return labels


@pytest.mark.parametrize(
    "crowded_cube, tile_bits", [(spatial.CROWDED_CUBE, spatial.TILE_BITS), (1, 3)]
)
def test_find_connected_areas(spark, monkeypatch, crowded_cube, tile_bits):
    monkeypatch.setattr(spatial, "CROWDED_CUBE", crowded_cube)
    monkeypatch.setattr(spatial, "TILE_BITS", tile_bits)
    long_chain = [(-30.0, (170 + step * 0.04 + 180) % 360 - 180) for step in range(500)]
    coordinates = [
        *generate_edge_case_coordinates(300, 5),
        *long_chain,
        *[(0.0, 0.0)] * 100,
    ]
    df = create_location_df(spark, coordinates).withColumn("group", col("id") % 2)
    groups = np.arange(len(coordinates)) % 2
    area_ids = find_connected_components(
        (haversine_km(coordinates, coordinates) <= 8) & (groups[:, None] == groups)
    )
    expected = list(
        zip(range(len(coordinates)), area_ids, np.bincount(area_ids)[area_ids])
    )
    assert (
        collect_sorted_tuples(
            spatial.find_connected_areas(df, ["group"], 8.0),
            "id",
            "area_id",
            "area_size",
        )
        == expected
    )


def test_scaling_uses_population_stddev(spark):
    df = spark.createDataFrame(
        [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1), (None, None)], "a double, constant double"
    )
    vectors = [
        row[0]
        for row in df.select(Scaling.fit(df.dropna(), df.columns).vector()).collect()
    ]
    assert np.allclose(
        vectors, [[-math.sqrt(1.5), 0], [0, 0], [math.sqrt(1.5), 0], [0, 0]]
    )


def test_distinct_vectors_get_separate_clusters_when_fewer_than_k(spark):
    df = create_vector_df(spark, np.array([[0.0, 1.0], [2.0, 1.0], [0.0, 1.0]]))
    first, second, third = collect_column(
        with_clusters(df, "id", 8, seed=1), "cluster", order="id"
    )
    assert first == third != second


def test_clustering_is_invariant_to_partitioning_and_floating_point_noise(spark):
    vectors = np.random.default_rng(1).normal(size=(200, 5))
    input_dfs = create_vector_df(spark, vectors), create_vector_df(
        spark, np.nextafter(vectors, 0)
    ).repartition(3)
    assert_same_rows(
        *(
            with_clusters(df, "id", 8, seed=1).select("id", "cluster")
            for df in input_dfs
        )
    )


def test_candidate_cells_are_pruned_for_nearby_and_distant_queries():
    rng = np.random.default_rng(1)
    points = rng.random((20_000, 2))
    pivots, radii = points[:400], np.zeros(400)
    cell_ids, pivot_distances, _ = kernels.find_nearest_pivots(points, pivots, 3)
    np.maximum.at(radii, cell_ids, pivot_distances)
    for queries in (rng.random((50, 2)), rng.random((50, 2)) + 1000):
        kth_distances = np.sort(euclidean_distances(queries, points))[:, 2]
        query_indices, _ = kernels.find_candidate_cells(
            queries, kth_distances, kth_distances, pivots, radii
        )
        assert (
            1 <= np.bincount(query_indices).min()
            and np.bincount(query_indices).max() <= 10
        )


lattice_points_strategy = st.lists(
    st.tuples(st.integers(-3, 3), st.integers(-3, 3)), min_size=1, max_size=60
).map(np.array)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 39), st.integers(0, 39)), min_size=1, max_size=50
    ).map(np.array)
)
def test_component_roots_kernel(edges):
    adjacency = np.eye(40, dtype=bool)
    adjacency[edges[:, 0], edges[:, 1]] = adjacency[edges[:, 1], edges[:, 0]] = True
    nodes, roots = kernels.find_component_roots(*edges.T)
    assert np.array_equal(roots, find_connected_components(adjacency)[nodes])


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.floats(0, 1), st.floats(0, 1)), min_size=1, max_size=200).map(
        np.array
    )
)
def test_logistic_kernel_converges_to_minimum(points):
    x, y = points.T
    (intercept,), (slope,) = kernels.fit_logistic(
        np.zeros(len(x), dtype=int), x, y, penalty=0.005
    )
    residual = 1 / (1 + np.exp(-intercept - slope * x)) - y
    assert np.allclose(
        [residual.sum() + 0.01 * intercept, residual @ x + 0.01 * slope], 0, atol=1e-9
    )
