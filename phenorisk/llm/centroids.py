"""K-means clustering of embeddings in exact integer arithmetic, so results are identical on any Spark cluster.

Vectors are quantized and checkpointed once, in blocks, with their distances to a few fixed pivots. Each iteration of
Lloyd's algorithm scans the blocks, assigns vectors using the pivot table, and shuffles only each task's partial sums
per cluster. Vectors are never shuffled, so uneven cluster sizes do not cause data skew.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    greatest,
)

from phenorisk.llm.pivot_table import Block, Centroids, choose_pivots
from phenorisk.llm.text import seeded_digest
from phenorisk.operators.kernels import as_matrix
from phenorisk.sources.scratch import checkpoint

_BLOCK_ROWS = 2048
# Arbitrary-precision sums are split into limbs of this many bits so Spark can aggregate them without overflow.
_LIMB_BITS = 32
_ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long"


@dataclass(frozen=True)
class ClusteringConfig:
    """K-means settings.

    Only ``clusters`` centroids and ``pivot_sample`` vectors are collected to the driver. Pivots do not affect results.
    """

    clusters: int = 8
    rounds: int = 10
    dimensions: int = 64
    # Each component x is quantized to floor(scale * x).
    scale: int = 1024
    seed: int = 3
    pivots: int = 16
    pivot_sample: int = 256


@dataclass(frozen=True)
class ClusteringResult:
    # Columns: ``vec_id``, ``cluster``, squared ``distance`` to the centroid, ``cluster_inertia`` and ``inertia``.
    members: DataFrame
    centroids: list[list[int]]
    # Fraction of (vector, final centroid) pairs that the pivots could not prune.
    measured_share: float


def cluster_vectors(
    vectors_df: DataFrame, config: ClusteringConfig = ClusteringConfig()
) -> ClusteringResult:
    """Run k-means on a DataFrame of ``vec_id`` and ``embedding``.

    Centroids are initialized, in order, from the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each
    iteration assigns every vector to its nearest centroid (the first on a tie) and updates each centroid to the floor
    of its cluster's mean. Empty clusters keep their centroid. Vectors are reassigned after the last iteration.

    A vector is dropped if it is null, has the wrong number of dimensions, or has a component that is null or non-finite
    after scaling. All others are handled exactly at any magnitude, but a distance or inertia that overflows a long is
    returned as null. Duplicate rows are all counted and returned, and a null id is hashed as an empty string. With
    fewer vectors than clusters, each seeds one cluster. Other columns are ignored. Empty input produces no clusters.
    """
    valid_df = _filter_valid_vectors(vectors_df, config)
    sample = _sample_by_hash(valid_df, vectors_df.count(), config)
    if not sample.num_rows:
        schema = f"{_ASSIGNMENT_SCHEMA}, cluster_inertia long, inertia long"
        return ClusteringResult(
            vectors_df.sparkSession.createDataFrame([], schema), [], 0.0
        )

    sample = _quantize(sample["embedding"], config.scale)
    pivots = choose_pivots(sample, config.pivots)
    blocks_df = valid_df.mapInArrow(
        partial(_pack_blocks, pivots, config.scale), "ids array<long>, block binary"
    )
    blocks_df = checkpoint(blocks_df)
    broadcast = vectors_df.sparkSession.sparkContext.broadcast

    centers = np.frompyfunc(int, 1, 1)(sample[: config.clusters])
    for rounds_left in range(config.rounds, -1, -1):
        centroids = broadcast(vars(Centroids.at(centers, pivots)))
        sums, (sizes, inertias, distance_counts) = _aggregate_cluster_totals(
            blocks_df, centroids, centers.shape
        )
        new_centers = np.where(
            sizes[:, None] > 0, sums // np.maximum(sizes, 1)[:, None], centers
        )
        # Stop early on convergence: once the centroids are unchanged, later iterations cannot change them.
        if not rounds_left or np.array_equal(new_centers, centers):
            break
        centers = new_centers
        centroids.unpersist()

    result_df = _with_inertias(
        blocks_df.mapInArrow(partial(_assign_clusters, centroids), _ASSIGNMENT_SCHEMA),
        inertias,
    )
    return ClusteringResult(
        result_df,
        centers.tolist(),
        distance_counts.sum() / (sizes.sum() * len(centers)),
    )


def _filter_valid_vectors(df: DataFrame, config: ClusteringConfig) -> DataFrame:
    # Spark orders NaN above infinity.
    extremes = (
        F.abs(func("embedding").cast("double")) * config.scale
        for func in (array_min, array_max)
    )
    no_nulls = array_size(array_compact("embedding")) == array_size("embedding")
    size_matches = array_size("embedding") == config.dimensions
    return df.filter(
        size_matches & no_nulls & (greatest(*extremes) < np.inf)
    ).selectExpr("vec_id::long", "embedding")


def _sample_by_hash(
    df: DataFrame, max_input_rows: int, config: ClusteringConfig
) -> pa.Table:
    """Collect the first vectors in hash order. A hash prefilter avoids collecting a full top-k from every task."""
    sample_size = max(config.clusters, config.pivot_sample)
    digest = seeded_digest(config.seed, "vec_id")
    fraction = 2 * sample_size / max(max_input_rows, 1)
    while True:
        candidates_df = (
            df
            if fraction >= 1
            else df.filter(digest < f"{int(fraction * 16**16):016x}")
        )
        sample = candidates_df.orderBy(digest, "embedding").limit(sample_size).toArrow()
        if sample.num_rows == sample_size or fraction >= 1:
            return sample
        fraction *= 16


def _quantize(embeddings: pa.Array | pa.ChunkedArray, scale: int) -> np.ndarray:
    return np.floor(as_matrix(embeddings).astype(np.float64) * scale)


def _pack_blocks(
    pivots: Sequence[np.ndarray], scale: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _BLOCK_ROWS):
            rows = batch.slice(offset, _BLOCK_ROWS)
            ids = pa.ListArray.from_arrays([0, rows.num_rows], rows["vec_id"])
            yield pa.record_batch(
                {
                    "ids": ids,
                    "block": [
                        Block.packed(_quantize(rows["embedding"], scale), pivots)
                    ],
                }
            )


def _compute_partial_totals(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's totals per cluster, as limbs: component sums, size and inertia.

    The first cluster's last slot holds the number of distances computed.
    """
    centroids = Centroids(**shared.value)
    totals = np.zeros((len(centroids.points), len(centroids.points[0]) + 3), object)
    for packed in (packed for batch in batches for packed in batch["block"]):
        block = Block.unpacked(packed.as_py())
        labels, squared_distances, distance_count = block.assign(centroids)
        totals[0, -1] += distance_count
        for cluster in np.unique(labels):
            cluster_distances = squared_distances[labels == cluster].tolist()
            sums = block.vectors[labels == cluster].sum(axis=0).tolist()
            totals[cluster, :-1] += np.array(
                [*sums, len(cluster_distances), sum(cluster_distances)], object
            )

    limbs = [
        (slot, shift, (abs(total) >> shift) % 2**_LIMB_BITS * (1 if total > 0 else -1))
        for slot, total in enumerate(totals.flat)
        for shift in range(0, total.bit_length(), _LIMB_BITS)
    ]
    yield pa.record_batch(
        list(np.array(limbs, np.int64).reshape(-1, 3).T),
        names=["slot", "shift", "limb"],
    )


def _aggregate_cluster_totals(
    blocks_df: DataFrame, centroids: Broadcast, shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial totals into component sums per cluster and one row each of sizes, inertias and distance counts."""
    num_clusters, dimensions = shape
    limbs_df = blocks_df.select("block").mapInArrow(
        partial(_compute_partial_totals, centroids), "slot long, shift long, limb long"
    )
    totals = np.zeros((num_clusters, dimensions + 3), object)
    for slot, shift, limb in limbs_df.groupBy("slot", "shift").sum("limb").collect():
        totals.flat[slot] += limb << shift
    return totals[:, :dimensions], totals[:, dimensions:].T


def _to_nullable_int64(values: np.ndarray) -> pa.Array:
    in_range = values < 2**63 if values.dtype == object else np.full(len(values), True)
    return pa.array(np.where(in_range, values, 0).astype(np.int64), mask=~in_range)


def _assign_clusters(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    centroids = Centroids(**shared.value)
    for batch in batches:
        for ids, packed in zip(batch["ids"], batch["block"]):
            labels, squared_distances, _ = Block.unpacked(packed.as_py()).assign(
                centroids
            )
            columns = [
                ids.values,
                labels.astype(np.int32),
                _to_nullable_int64(squared_distances),
            ]
            yield pa.record_batch(columns, names=["vec_id", "cluster", "distance"])


def _with_inertias(assignments_df: DataFrame, inertias: np.ndarray) -> DataFrame:
    sums = {
        "cluster_inertia": inertias,
        "inertia": np.full(len(inertias), inertias.sum(), object),
    }
    lookup = {"cluster": np.arange(len(inertias), dtype="i4")} | {
        name: _to_nullable_int64(sums[name]) for name in sums
    }
    # Broadcast the lookup table, which has only one row per cluster.
    df = assignments_df.join(
        F.broadcast(assignments_df.sparkSession.createDataFrame(pa.table(lookup))),
        "cluster",
    )
    return df.select(*assignments_df.columns, *sums)
