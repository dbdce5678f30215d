"""Degree-days and moth generations.

Degree-days are represented in whole tenths, so cumulative sums are exact and floating-point drift cannot shift a
generation's start date. The values are stored as doubles so that extreme temperatures cannot cause integer
overflow.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    greatest,
    least,
    lit,
    pmod,
    rint,
    try_divide,
    when,
)

# Codling moth development thresholds, in degrees Celsius.
LOWER_THRESHOLD = 10.1
UPPER_THRESHOLD = 34.4

# Degree-days until the first flight of the year, and between consecutive flights, in tenths.
FIRST_FLIGHT_TENTHS = 1000
GENERATION_TENTHS = 6000

# Physical maximum that can accumulate between the thresholds in one day.
FULL_DAY_TENTHS = round(10 * (UPPER_THRESHOLD - LOWER_THRESHOLD))

# Day types: the daily temperature range relative to the thresholds.
UNKNOWN, ABOVE, BELOW, CROSSES_LOWER, BETWEEN, CROSSES_BOTH, CROSSES_UPPER = range(7)

# Area formula for each method and day type. "triangle" is the single-triangle method of Zalom et al. (1983).
# "orchard", on which the risk model is defined, maps the same formulas differently and has no upper limit.
METHODS = {
    "orchard": {
        CROSSES_LOWER: "mean",
        BETWEEN: "tip",
        CROSSES_BOTH: "cut_mean",
        CROSSES_UPPER: "cut_tip",
    },
    "triangle": {
        CROSSES_LOWER: "tip",
        BETWEEN: "mean",
        CROSSES_BOTH: "cut_tip",
        CROSSES_UPPER: "cut_mean",
    },
}

_MAX_INT32 = 2**31 - 1


def classify_day(high: Column, low: Column) -> Column:
    """Classify a day by its high and low temperatures, from ``UNKNOWN`` to ``CROSSES_UPPER``."""
    is_below_lower = low < LOWER_THRESHOLD
    hot_type = (
        when(low > UPPER_THRESHOLD, ABOVE)
        .when(is_below_lower, CROSSES_BOTH)
        .otherwise(CROSSES_UPPER)
    )
    mild_type = (
        when(~is_below_lower, BETWEEN)
        .when(high < LOWER_THRESHOLD, BELOW)
        .otherwise(CROSSES_LOWER)
    )
    return (
        when(high.isNull() | low.isNull(), UNKNOWN)
        .when(high > UPPER_THRESHOLD, hot_type)
        .otherwise(mild_type)
    )


def daily_degree_day_tenths(
    high: Column, low: Column, method: str = "orchard"
) -> Column:
    """Compute daily degree-days in whole tenths. The result is never negative, and is 0 if a temperature is null."""
    temp_range = high - low
    above_lower = high - LOWER_THRESHOLD
    above_upper = high - UPPER_THRESHOLD
    twice_mean = high + low - 2 * LOWER_THRESHOLD
    areas = {
        "mean": twice_mean / 2,
        "cut_mean": (twice_mean - try_divide(above_upper * above_upper, temp_range))
        / 2,
        "tip": coalesce(
            try_divide(above_lower * above_lower, 2 * temp_range), above_lower
        ),
        "cut_tip": try_divide(
            above_lower * above_lower - above_upper * above_upper, 2 * temp_range
        ),
    }
    day_type = classify_day(high, low)
    degree_days = when(day_type == ABOVE, UPPER_THRESHOLD - LOWER_THRESHOLD)
    for case, formula in METHODS[method].items():
        degree_days = degree_days.when(day_type == case, areas[formula])
    return rint(greatest(lit(0.0), degree_days) * 10)


def _count_started_periods(tenths: Column) -> Column:
    return (least(floor(tenths / GENERATION_TENTHS), lit(_MAX_INT32 - 1)) + 1).cast(
        "int"
    )


def generation(season_tenths: Column) -> Column:
    """Return the generation number: 0 before the first flight, then 1, incrementing every ``GENERATION_TENTHS``."""
    return _count_started_periods(season_tenths - FIRST_FLIGHT_TENTHS)


def cycle_generation(season_tenths: Column) -> Column:
    """Return the alternative generation number, which starts at 1 on 1 January with no first-flight offset."""
    return _count_started_periods(season_tenths)


def tenths_to_next_generation(season_tenths: Column) -> Column:
    """Return the degree-day tenths remaining until :func:`generation` increments; always positive."""
    return GENERATION_TENTHS - pmod(
        season_tenths - FIRST_FLIGHT_TENTHS, GENERATION_TENTHS
    )
