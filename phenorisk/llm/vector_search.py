"""Approximate nearest neighbour search by inner product, using a distributed kd-tree of projected vectors.

The top of the tree is fitted on a bounded sample and partitions all rows into cells; each cell's subtree is built
in the task that searches it. Each query probes cells in order of projected distance, in rounds of 1, 7, 56 cells
and so on. After each round, its k-th best score tightens the chi-square stopping test in ``projection_search``,
and the query is routed only to cells that the test cannot yet prune.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    nanvl,
    pmod,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from phenorisk.functions.draws import uniform
from phenorisk.llm.projection_search import (
    KdTree,
    Projection,
    squared_box_distances,
    chi_square_quantile,
    search_shard,
)
from phenorisk.llm.shuffles import checkpoint_and_release
from phenorisk.operators.ordering import top_n_per_group
from phenorisk.sources.scratch import checkpoint

_HIT_SCHEMA = "query_id long, vec_id long, score double"
_ROUND_GROWTH = 8
_DISTANCES_PER_BATCH = 2**20


@dataclass(frozen=True)
class SearchConfig:
    projections: int = 8
    # Minimum probability of finding any given true neighbour.
    confidence: float = 0.98
    # Approximate number of vectors and maximum number of queries per task. Larger cells are split.
    shard_rows: int = 2048
    block_queries: int = 1024
    # These limit the size of the sample used to fit the top of the tree, and of the broadcast cell table.
    max_cells: int = 2**15
    sample_rows_per_cell: int = 32
    seed: int = 42


@dataclass(frozen=True)
class _Index:
    projection: Projection
    # Columns: ``vec_id``, ``vector`` and ``cell``.
    rows: DataFrame
    # Columns: ``cell``, ``size`` and the bounding box corners ``low`` and ``high``.
    cells: pa.Table


def _norm(vector_col: str) -> Column:
    return sqrt(
        aggregate(vector_col, lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep vectors with a non-null, finite, positive norm and deduplicate them by id."""
    vectors = df.select(
        col("vec_id").cast("long"), col("embedding").alias("vector")
    ).dropna()
    valid_df = vectors.filter(nanvl(_norm("vector"), lit(0.0)).between(1e-150, 1e150))
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _as_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)


def _build_index(
    candidates: DataFrame, row_count: int, projection: Projection, config: SearchConfig
) -> _Index:
    cell_count = min(config.max_cells, math.ceil(row_count / config.shard_rows))
    sample_size = cell_count * config.sample_rows_per_cell
    rand = uniform(config.seed, "kd-tree", "vec_id")

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        points = projection.of_candidates(projection.matrix(vectors))
        return pa.ListArray.from_arrays(
            np.arange(len(points) + 1, dtype=np.int32) * points.shape[1],
            points.flatten(),
        )

    sampled = candidates.filter(rand * row_count < 2 * sample_size).withColumns(
        {"draw": rand, "point": project("vector")}
    )
    sample_points = (
        sampled.select("draw", "point")
        .orderBy("draw")
        .limit(sample_size)
        .toArrow()["point"]
    )
    tree = KdTree.fit(_as_matrix(sample_points, config.projections), cell_count)

    @arrow_udf("long")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(
            tree.leaf_of(projection.of_candidates(projection.matrix(vectors)))
        )

    assigned = checkpoint(
        candidates.withColumns(
            {"point": project("vector"), "cell": assign_cell("vector")}
        )
    )
    corners = (
        array(
            *(agg_fn(col("point")[axis]) for axis in range(config.projections))
        ).alias(name)
        for name, agg_fn in (("low", F.min), ("high", F.max))
    )
    cells = (
        assigned.groupBy("cell")
        .agg(count("*").alias("size"), *corners)
        .toArrow()
        .sort_by("cell")
    )
    return _Index(projection, assigned.drop("point"), cells)


def _choose_cells(
    projection: Projection,
    cells: Broadcast,
    ranks: slice,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add a ``cells`` column: each query's cells at the given distance ranks, unless pruned by the stopping test."""
    cell_ids = cells.value["cell"].to_numpy()
    low, high = (
        _as_matrix(cells.value[corner], projection.directions.shape[1])
        for corner in ("low", "high")
    )
    chunk_size = max(1, _DISTANCES_PER_BATCH // len(cell_ids))
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        query_matrix = projection.matrix(chunk["vector"])
        distances = squared_box_distances(
            projection.of_queries(query_matrix), low, high
        )
        cell_order = np.argsort(distances, axis=1, kind="stable")[:, ranks]
        thresholds = projection.reach(
            chunk["to_beat"].to_numpy(), projection.best_possible(query_matrix)
        )
        probe_mask = (
            np.take_along_axis(distances, cell_order, axis=1) <= thresholds[:, None]
        )
        offsets = np.append(0, probe_mask.sum(axis=1).cumsum()).astype(np.int32)
        yield chunk.append_column(
            "cells", pa.ListArray.from_arrays(offsets, cell_ids[cell_order[probe_mask]])
        )


def _search_cells(
    probes: DataFrame,
    probe_counts: pa.Table,
    index: _Index,
    k: int,
    config: SearchConfig,
) -> DataFrame:
    """Cogroup each shard of a cell with each block of queries routed to that cell, and search every pair."""
    cell_stats = probes.sparkSession.createDataFrame(
        probe_counts.join(index.cells.select(["cell", "size"]), "cell")
    )
    splits = cell_stats.select(
        "cell",
        ceil(col("size") / config.shard_rows).alias("shard"),
        ceil(col("count") / config.block_queries).alias("block"),
    )

    def salt_and_group(
        df: DataFrame, key: str, salt_col: str, replica_col: str
    ) -> GroupedData:
        salted = df.join(broadcast(splits), "cell").withColumn(
            salt_col, pmod(xxhash64(key), salt_col)
        )
        replicated = salted.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )
        return replicated.groupBy("cell", "shard", "block")

    cogrouped = salt_and_group(probes, "query_id", "block", "shard").cogroup(
        salt_and_group(index.rows, "vec_id", "shard", "block")
    )
    return cogrouped.applyInArrow(
        partial(search_shard, index.projection, k), _HIT_SCHEMA
    )


def nearest_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the top ``k`` candidates found for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id. The
    score is the double-precision inner product of the original vectors, with ties broken by the smaller id. If there
    are fewer than ``k`` candidates, all are returned. If either input is empty, the result is empty.

    Rows with a null id are dropped, as are vectors that are null, empty or zero, or contain null or non-finite values.
    To avoid underflow and overflow, a norm below 1e-150 is treated as zero and one above 1e150 as non-finite. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    spark = queries.sparkSession
    active_queries = checkpoint(
        _filter_valid_vectors(queries).withColumnRenamed("vec_id", "query_id")
    )
    # Duplicate vectors tie, so only the first k can be returned. Keep one extra in case the query is among them.
    indexed = checkpoint(
        top_n_per_group(
            _filter_valid_vectors(candidates), ["vector"], ["vec_id"], k + 1, "copy"
        ).drop("copy")
    )
    row_count, dim, max_norm = indexed.agg(
        count("*"), F.max(size("vector")), F.max(_norm("vector"))
    ).first()
    query_dim = active_queries.agg(F.max(size("vector"))).first()[0]
    top_k = spark.createDataFrame(
        [], "query_id long, rank int, vec_id long, score double"
    ).limit(0)
    if not row_count or not query_dim:
        return top_k

    directions = np.random.default_rng(config.seed).standard_normal(
        (max(dim, query_dim) + 1, config.projections)
    )
    projection = Projection(
        directions, max_norm, chi_square_quantile(config.confidence, config.projections)
    )
    index = _build_index(indexed, row_count, projection, config)
    cells = spark.sparkContext.broadcast(index.cells)

    ranks = slice(0, 1)
    while ranks.start < len(index.cells):
        with_cutoff = active_queries.join(
            top_k.filter(col("rank") == k).select("query_id", "score"),
            "query_id",
            "left",
        )
        with_cutoff = with_cutoff.select(
            "query_id", "vector", coalesce("score", lit(-math.inf)).alias("to_beat")
        )
        schema = f"{with_cutoff.schema.toDDL()}, cells array<long>"
        routed = with_cutoff.mapInArrow(
            partial(_choose_cells, projection, cells, ranks), schema
        )
        # A query is finished once all its cells in a round are pruned, since later cells are farther away.
        routed = checkpoint(routed.filter(size("cells") > 0))
        probes = routed.select(
            "query_id", "vector", "to_beat", explode("cells").alias("cell")
        )
        probe_counts = probes.groupBy("cell").count().toArrow()
        if not len(probe_counts):
            break
        hits = _search_cells(probes, probe_counts, index, k, config).unionByName(
            top_k.drop("rank")
        )
        ranked = top_n_per_group(
            hits, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        top_k = checkpoint_and_release(ranked.select(*top_k.columns))
        active_queries = routed.select("query_id", "vector")
        ranks = slice(ranks.stop, ranks.stop * _ROUND_GROWTH)
    return top_k
