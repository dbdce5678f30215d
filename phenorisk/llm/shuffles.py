"""Skew-resistant lookup joins, and checkpointing with eager shuffle file cleanup."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from phenorisk.operators.skew import auto_salted_join
from phenorisk.sources.scratch import checkpoint

# Broadcast threshold for lookup tables, measured as their JSON-serialized size.
MAX_BROADCAST_BYTES = 32 * 2**20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def bind_group_function(
    func: Callable[..., pa.Table], *args
) -> Callable[[pa.Table], pa.Table]:
    """Bind the leading arguments of ``func``. ``applyInArrow`` inspects signatures and fails on a ``partial``."""

    def wrapper(group: pa.Table) -> pa.Table:
        return func(*args, group)

    return wrapper


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and let Spark delete its upstream shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        # A DataFrame captures this setting at creation time, so a new one is needed.
        return checkpoint(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def join_lookup_table(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join to ``lookup_df``, using a broadcast join if it is small enough and a salted join otherwise.

    ``lookup_df`` must have one row per ``key``. For a null-safe join, wrap the join key in a struct.
    """
    lookup_df = checkpoint(lookup_df)
    size_bytes = (
        lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if size_bytes <= MAX_BROADCAST_BYTES:
        return fact_df.join(broadcast(lookup_df), key, "left")
    return auto_salted_join(fact_df, lookup_df, key, spread_by)
