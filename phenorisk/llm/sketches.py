"""Mergeable quantile sketches for non-negative values, as column expressions (Masson et al., "DDSketch", 2019).

A sketch is an array of (``bucket``, ``weight``) structs. Buckets have a relative width of 2.2%, so there are at most
a few thousand. Sketches merge by adding their weights. Merging is exact, so quantiles do not depend on task
completion order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    floor,
    lit,
    log2,
    sort_array,
    struct,
    transform,
    when,
)

from phenorisk.functions.binding import let

_BUCKETS_PER_DOUBLING = 32
# Sentinel index low enough that both bucket edges underflow to 0.
_ZERO_BUCKET = -(2**20)


def bucket_index(value: Column) -> Column:
    return coalesce(floor(_BUCKETS_PER_DOUBLING * log2(value)), lit(_ZERO_BUCKET))


def _total_weight(sketch: Column) -> Column:
    return aggregate(sketch, lit(0.0), lambda acc, entry: acc + entry["weight"])


def merge_sketches(sketch: Column, other: Column, other_weight: float) -> Column:
    """Merge ``sketch`` with ``other``, after rescaling ``other`` to a total weight of ``other_weight``."""

    def scale_weights(factor: Column) -> Column:
        return transform(
            other, lambda entry: entry.withField("weight", entry["weight"] * factor)
        )

    return concat(sketch, let(other_weight / _total_weight(other), scale_weights))


def quantile(sketch: Column, probability: float, upper_edge: bool = False) -> Column:
    """Estimate a quantile from the first bucket whose cumulative weight reaches ``probability`` times the total.

    Returns the bucket's lower edge, or its upper edge if ``upper_edge`` is set.
    """

    def accumulate(acc: Column, entry: Column) -> Column:
        updated = struct(
            entry["bucket"].alias("bucket"),
            (acc["missing"] - entry["weight"]).alias("missing"),
        )
        return when(acc["missing"] > 0, updated).otherwise(acc)

    initial = struct(
        lit(_ZERO_BUCKET).cast("long").alias("bucket"),
        (probability * _total_weight(sketch)).alias("missing"),
    )
    bucket = aggregate(sort_array(sketch), initial, accumulate)["bucket"]
    return F.pow(lit(2.0), (bucket + int(upper_edge)) / _BUCKETS_PER_DOUBLING)
