"""Skew-tolerant row numbering and sliding windows.

A standard window processes each group in one task. That is fine for one row per day, but not for raw trap counts,
where one plot can hold a third of the table. These operators split hot keys by position in the sort order.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    monotonically_increasing_id,
    sequence,
    shiftright,
)

from phenorisk.operators.partitions import repartition_by_key, repartition_by_range
from phenorisk.operators.skew import HOT_KEY_THRESHOLD
from phenorisk.sources.scratch import checkpoint

# monotonically_increasing_id() stores the row offset in this many low bits and the partition ID in the bits above.
_ROW_BITS = 33


def number_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    keep: Callable[[DataFrame], DataFrame] = checkpoint,
    count: int = 0,
) -> DataFrame:
    """Add consecutive global row numbers starting at 1. ``order`` must have no ties between distinct rows.

    Range partitions are sorted and numbered in parallel, then offset by the sizes of the preceding partitions.
    Range boundaries are sampled, so ``keep`` must materialise the rows for the numbering to survive executor loss.
    If given, the row ``count`` determines the number of partitions.
    """
    sorted_df = repartition_by_range(rows, count, *order).sortWithinPartitions(*order)
    indexed = keep(sorted_df.withColumn(name, monotonically_increasing_id()))
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    # Collects only one row per partition.
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    partition_offset = expr(
        "array({})".format(", ".join(f"{offset}L" for offset in offsets))
    )[partition_id]
    return indexed.withColumn(
        name, partition_offset + col(name).bitwiseAND(2**_ROW_BITS - 1)
    )


def add_row_number(
    rows: DataFrame, key: str, hot: Sequence, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add row numbers per ``key``, starting at 1. ``hot`` keys are range-partitioned and numbered in parallel."""
    is_hot = col(key).isin(list(hot))
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    non_hot_df = rows.filter(~is_hot | col(key).isNull()).withColumn(
        name, row_number.cast("long")
    )
    if not hot:
        return non_hot_df
    numbered = number_rows(rows.filter(is_hot), [key, *order], name)
    # Safe to broadcast: one row per hot key.
    offsets = broadcast(numbered.groupBy(key).agg((F.min(name) - 1).alias("_offset")))
    hot_df = numbered.join(offsets, key).withColumn(name, col(name) - col("_offset"))
    return non_hot_df.unionByName(hot_df.drop("_offset"))


def apply_sliding_window(
    rows: DataFrame,
    key: str,
    hot: Sequence,
    order: Sequence[Column | str],
    reach: int,
    compute: Callable[[DataFrame, WindowSpec], DataFrame],
    chunk_rows: int = HOT_KEY_THRESHOLD,
    hot_source: DataFrame | None = None,
    hot_count: int = 0,
    summarise: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Apply ``compute`` over an ordered window per ``key``, looking at most ``reach`` rows in each direction.

    Rows with ``hot`` keys are split into equal chunks. Each chunk includes ``reach`` rows of overlap on both sides
    and emits results only for its own rows, so the output matches an unsplit window. Pass ``hot_source`` if there is
    a cheaper source of all hot-key rows than filtering ``rows``. If given, ``hot_count`` is the number of hot-key
    rows and determines their partition count.

    ``summarise`` may aggregate the results within each key. It is applied to hot and non-hot keys separately, so
    that non-hot keys are aggregated without another shuffle.
    """

    def chunk_at(offset: int) -> Column:
        return expr(f"(_position + {offset}) div {chunk_rows}")

    is_hot = col(key).isin(list(hot))
    non_hot_result = summarise(
        compute(
            rows.filter(~is_hot | col(key).isNull()),
            Window.partitionBy(key).orderBy(*order),
        )
    )
    if not hot:
        return non_hot_result
    hot_df = (rows if hot_source is None else hot_source).filter(is_hot)
    numbered = number_rows(hot_df, [key, *order], "_position", count=hot_count)
    overlapping = numbered.withColumn(
        "_chunk", explode(sequence(chunk_at(-reach), chunk_at(reach)))
    )
    chunks = repartition_by_key(overlapping, hot_count, "_chunk", key)
    windowed = compute(chunks, Window.partitionBy("_chunk", key).orderBy("_position"))
    return non_hot_result.unionByName(
        summarise(
            windowed.filter(col("_chunk") == chunk_at(0)).drop("_chunk", "_position")
        )
    )


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[Column | str],
    order: Sequence[Column | str],
    n: int,
    name: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number in column ``name``.

    Spark applies the limit to each input partition before the shuffle, so a large group never ends up in one task.
    This holds for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(name, row_number).filter(col(name) <= n)
