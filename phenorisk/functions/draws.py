"""Deterministic pseudorandom values derived from a seed and a hash of the row key.

Unlike ``rand(seed)``, they do not depend on partitioning or row order, so a retried task produces the same values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform random value in [0, 1). Different salts give independent values."""
    return shiftrightunsigned(xxhash64(lit(f"{seed}:{salt}"), *key_cols), 11) / float(
        2**53
    )


def uniform_index(size: int, seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform random integer from 1 to ``size``, inclusive."""
    return floor(uniform(seed, salt, *key_cols) * size) + 1
