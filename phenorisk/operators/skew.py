"""Hot key detection and skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from phenorisk.operators.partitions import repartition_by_key
from phenorisk.sources.scratch import checkpoint

# A key with more rows than this is hot.
HOT_KEY_THRESHOLD = 16_384

# Limits the keys collected to the driver. Any key cut off by this limit has less than 1/MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 10_000

# Salt count for the keys up to each rank. The n-th hottest key has at most 1/n of the rows, so no salt bucket gets
# more than 1/4096 of them, and a lookup table grows by fewer than 120,000 rows however many keys are hot.
SALTS_BY_RANK = {8: 4096, 64: 512, 512: 64, 4096: 8}

# Tens of megabytes for rows with a few numeric columns.
MAX_BROADCAST_ROWS = 1_000_000

# In a many-to-many join, a key with this many rows on either side is split into tiles.
TILE_ROWS = 128


def hot_keys(
    key_counts: DataFrame, key: str, hot_rows: int = HOT_KEY_THRESHOLD
) -> list:
    """Return the non-null ``key`` values whose summed ``count`` column exceeds ``hot_rows``, largest first."""
    totals = (
        key_counts.dropna(subset=key).groupBy(key).agg(F.sum("count").alias("total"))
    )
    top_keys = (
        totals.filter(col("total") > hot_rows)
        .orderBy(desc("total"), key)
        .limit(MAX_HOT_KEYS)
    )
    return [row[key] for row in top_keys.collect()]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint and count a narrow DataFrame, and add a broadcast hint if it is small enough.

    Low key cardinality is exactly when a shuffle would concentrate the other side of the join in a few tasks.
    """
    df = checkpoint(df)
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    hot: Sequence,
    spread_by: str,
    how: str = "inner",
    count: int = 0,
) -> DataFrame:
    """Inner or left join ``facts``, skewed on the ``hot`` keys, to a lookup table too large to broadcast.

    Fact rows with a hot key are salted by the hash of ``spread_by``, and only those keys' lookup rows are replicated.
    A left join also salts null keys, which never match. If given, the fact row ``count`` determines the number of
    partitions.
    """
    if not hot and how == "inner":
        return repartition_by_key(facts, count, key).join(lookup, key)
    tiers = (
        when(col(key).isin(list(hot[:rank])), count)
        for rank, count in SALTS_BY_RANK.items()
    )
    num_salts = coalesce(*tiers, lit(1))
    num_fact_salts = (
        when(col(key).isNull(), balanced_key_count(facts)).otherwise(num_salts)
        if how == "left"
        else num_salts
    )
    salted_facts = facts.withColumn("_salt", pmod(F.hash(spread_by), num_fact_salts))
    salted_lookup = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return (
        repartition_by_key(salted_facts, count, key, "_salt")
        .join(salted_lookup, [key, "_salt"], how)
        .drop("_salt")
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def balanced_key_count(df: DataFrame) -> int:
    """Return the number of equal-sized keys needed to roughly balance the shuffle partitions."""
    return 4 * get_shuffle_partitions(df)


def auto_salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join to a ``lookup`` table of any size without knowing which keys are hot. ``facts`` is read twice.

    All fact rows are salted by the hash of ``spread_by``, and a lookup row is replicated only for the salts that
    occur with its key. Hot keys, including null, are thus spread over all partitions without replicating rare keys.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    salted_facts = facts.withColumn(
        "_salt", pmod(xxhash64(spread_by), balanced_key_count(facts))
    )
    salted_lookup = (
        salted_facts.select(*join_keys, "_salt").distinct().join(lookup, join_keys)
    )
    return salted_facts.join(salted_lookup, [*join_keys, "_salt"], how).drop("_salt")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join two tables that may both have many distinct rows per key. Both are read twice.

    Salting one side would still send all of the other side to each task. Instead, both sides of a hot key are hashed
    into buckets, and each pair of left and right buckets is joined in its own tile. Other keys are not replicated.
    The number of tiles per key is capped at what is needed to balance the partitions.
    """
    keys, max_tiles = list(keys), 4 * balanced_key_count(left)
    tagged_keys = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )
    left_buckets, right_buckets = (
        floor(count_if(side) / tile_rows) + 1
        for side in (col("is_left"), ~col("is_left"))
    )
    shrink_factor = greatest(sqrt(left_buckets / max_tiles * right_buckets), lit(1.0))
    bucket_counts = (
        least(ceil(n / shrink_factor), lit(max_tiles))
        for n in (left_buckets, right_buckets)
    )
    grids = (
        tagged_keys.dropna()
        .groupBy(keys)
        .agg(*bucket_counts)
        .toDF(*keys, "_rows", "_columns")
    )
    grids = checkpoint(grids.filter("_rows * _columns > 1"))
    num_hot_keys = grids.count()
    if not num_hot_keys:
        return left.join(right, keys)

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        df = df.withColumn("_lot", xxhash64(*df.columns))
        can_broadcast = num_hot_keys <= MAX_BROADCAST_ROWS
        df = (
            df.join(broadcast(grids), keys, "left")
            if can_broadcast
            else auto_salted_join(df, grids, keys, "_lot")
        )
        tile_cols = {
            salt_col: pmod("_lot", col(salt_col)),
            replica_col: explode(sequence(lit(0), col(replica_col) - 1)),
        }
        tiled = (
            df.fillna(1, [salt_col, replica_col]).withColumns(tile_cols).drop("_lot")
        )
        # An explicit partition count stops AQE from coalescing partitions that are small in bytes.
        return tiled.repartition(get_shuffle_partitions(df), *keys, "_rows", "_columns")

    left = assign_tiles(left, "_rows", "_columns")
    right = assign_tiles(right, "_columns", "_rows")
    return left.join(right, [*keys, "_rows", "_columns"]).drop("_rows", "_columns")
