"""Repartitioning helpers that scale the partition count with the row count to bound per-task memory."""

import math

from pyspark.sql import Column, DataFrame

TASK_ROWS = 200_000


def compute_partition_count(df: DataFrame, count: int, rows_per_task: int) -> int:
    """Return the partitions needed for ``count`` rows at ``rows_per_task``, rounded up to a multiple of the cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return parallelism * math.ceil(count / (parallelism * rows_per_task))


def repartition_by_key(df: DataFrame, count: int, *key: str) -> DataFrame:
    """Hash-partition about ``count`` rows by ``key`` for an aggregation, window or join. Small inputs are unchanged.

    Spark sizes tasks by compressed bytes, and tens of megabytes of readings or counts hold millions of rows.
    It also runs a partial aggregation in the scan stage, where near-unique keys fill a hash table for no benefit.
    """
    if count <= TASK_ROWS:
        return df
    return df.repartition(compute_partition_count(df, count, TASK_ROWS), *key)


def repartition_by_range(df: DataFrame, count: int, *order: Column | str) -> DataFrame:
    """Range-partition about ``count`` rows by ``order``. For small inputs, Spark chooses the partition count."""
    if count <= TASK_ROWS:
        return df.repartitionByRange(*order)
    return df.repartitionByRange(compute_partition_count(df, count, TASK_ROWS), *order)
