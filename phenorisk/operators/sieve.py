"""Bloom filter that prunes most rows of a large table before it is shuffled for a join with a smaller key set."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# Bitmap size in 64-bit words. Bounds the broadcast; the false positive rate is about 3% with a million keys.
_BITMAP_WORDS = 2**19


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches on the columns of ``keys``."""
    key_hash = xxhash64(
        *(col(name).try_cast(df.schema[name].dataType) for name in keys.columns)
    )
    word_idx = pmod(key_hash, _BITMAP_WORDS)
    bit_idx = shiftrightunsigned(key_hash, 58).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_idx)
    bitmap = keys.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
    joined = df.withColumn("_word", word_idx).join(broadcast(bitmap), "_word", "left")
    might_match = getbit("_bits", bit_idx).eqNullSafe(1)
    return joined.filter(might_match).select(df.columns), joined.filter(
        ~might_match
    ).select(df.columns)
