"""Strict number parsing, and aggregates that must be robust to floating-point error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    avg,
    coalesce,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

_NUMBER = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_INTEGER = r"\A *[+-]?\d+ *\z"


def parse_number(text: Column) -> Column:
    """Parse a finite double, or return null. Accepts ``' 3.1 '``; rejects ``'-'``, ``'12,5'`` and ``'NaN'``."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER) & (F.abs(number) < math.inf), number)


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional sign, returning null if invalid."""
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def array_mean(values: Column) -> Column:
    """Return the mean of an array's non-null elements, or null if there are none."""
    return aggregate(
        array_compact(values),
        struct(lit(0.0).alias("total"), lit(0).alias("size")),
        lambda acc, value: struct(
            (acc["total"] + value).alias("total"), (acc["size"] + 1).alias("size")
        ),
        lambda acc: try_divide(acc["total"], acc["size"]),
    )


def inverse_distance_mean(value: Column, distance: Column) -> Column:
    """Aggregate to the inverse-distance-weighted mean or, if any values are at distance 0, their unweighted mean."""
    weight = try_divide(lit(1.0), distance)
    estimate = coalesce(
        avg(when(distance == 0, value)),
        try_divide(F.sum(value * weight), F.sum(weight)),
    )
    # Clamp to the input range; otherwise three values of 0.5 can average to just below 0.5 and flip the class.
    return greatest(F.min(value), least(F.max(value), estimate))
