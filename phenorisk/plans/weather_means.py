"""Rolling means of station weather: the past and next week, and lag bands covering moth development stages.

``station_days`` has one row per station and day. ``partition_cols`` names the columns that partition each window.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc,
    expr,
    lead,
    lit,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from phenorisk.operators.exact_sums import aggregate_exact

WEEK_ROWS = 7
WEEK_MEASURES = ("temp_min", "temp_max", "temp_mean", "rh_mean", "wind_mean")
BAND_MEASURES = ("radiation", "rh_mean", "temp_mean")

# Moths fly at dusk, when the temperature is this fraction of the daily range above the minimum.
TWILIGHT_SHARE = 0.7

# Base temperature for the trailing summary's simple degree-day sum, computed from daily mean temperature.
SUMMARY_BASE_TEMPERATURE = 10


class LagBand(NamedTuple):
    """A window of calendar days from ``start`` days ago through ``end`` days ago."""

    name: str
    start: int
    end: int

    @property
    def columns(self) -> list[str]:
        return prefixed(self.name, ("dd_cum", *BAND_MEASURES))


# The pupal (near) and larval (far) stages of the current adult moths.
LIFE_STAGE_BANDS = (LagBand("near", 28, 7), LagBand("far", 64, 29))
FORTNIGHT_BANDS = (
    LagBand("band7", 21, 7),
    LagBand("band21", 35, 22),
    LagBand("band35", 49, 36),
    LagBand("band49", 63, 50),
    LagBand("band63", 77, 64),
)


def prefixed(prefix: str, measures: Sequence[str]) -> list[str]:
    return [f"{prefix}_{name}" for name in measures]


def band_columns(bands: Sequence[LagBand]) -> list[str]:
    return [name for band in bands for name in band.columns]


def with_twilight(station_days: DataFrame) -> DataFrame:
    """Add ``twilight``, the estimated temperature at dusk."""
    return station_days.withColumn(
        "twilight",
        col("temp_min") + TWILIGHT_SHARE * (col("temp_max") - col("temp_min")),
    )


def with_week_means(
    station_days: DataFrame,
    measures: Sequence[str],
    partition_cols: Sequence[str] = ("station_id",),
) -> DataFrame:
    """Add trailing (``past_``) and leading (``next_``) weekly means, both including the current row.

    The windows are row-based, so they span date gaps. A mean is 0 if all its values are null, and a ``next_`` mean
    is also 0 if less than a full week of rows remains in the partition.
    """
    date_window = Window.partitionBy(*partition_cols).orderBy("obs_date")
    week_window = date_window.rowsBetween(1 - WEEK_ROWS, 0)
    past_means = {
        f"past_{name}": coalesce(avg(name).over(week_window), lit(0.0))
        for name in measures
    }
    next_means = {
        f"next_{name}": lead(f"past_{name}", WEEK_ROWS - 1, 0.0).over(date_window)
        for name in measures
    }
    return station_days.withColumns(past_means).withColumns(next_means)


def with_band_means(
    station_days: DataFrame,
    bands: Sequence[LagBand],
    partition_cols: Sequence[str] = ("station_id",),
) -> DataFrame:
    """Add each lag band's mean weather and mean cumulative degree-days. Requires the phenology columns.

    Degree-days from a generation other than that of the band's end day count as 0. To avoid comparing every day in
    a band with its end day, each row first sums its own generation's values over the band that would end on it.
    Each band then looks up that sum on its end day, falling back to the sum over all generations if that day is missing.
    """
    generation_sums, means = {}, {}
    for name, start, end in bands:
        generation_sums[f"_{name}_own"] = _rolling_sum(
            "sum(cum_tenths)", [*partition_cols, "generation"], start - end, 0
        )
        end_day_sum = _aggregate_over_days(
            f"max(_{name}_own)", partition_cols, end, end
        )
        total_tenths = coalesce(
            end_day_sum, _rolling_sum("sum(cum_tenths)", partition_cols, start, end)
        )
        means[f"{name}_dd_cum"] = try_divide(
            total_tenths,
            10 * _rolling_sum("count(cum_tenths)", partition_cols, start, end),
        )
        means |= {
            f"{name}_{measure}": _aggregate_over_days(
                f"avg({measure})", partition_cols, start, end
            )
            for measure in BAND_MEASURES
        }
    return (
        station_days.withColumns(generation_sums)
        .withColumns(means)
        .drop(*generation_sums)
    )


def _aggregate_over_days(
    agg_expr: str, partition_cols: Sequence[str], start: int | str, end: int
) -> Column:
    """Evaluate ``agg_expr`` over a range frame from ``start`` through ``end`` days ago.

    Only SQL supports a range frame on a date column, which lets these windows share a sort with others ordered by it.
    """
    frame = f"RANGE BETWEEN {start} PRECEDING AND {end} PRECEDING"
    return expr(
        f"{agg_expr} OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY obs_date {frame})"
    )


def _rolling_sum(
    agg_expr: str, partition_cols: Sequence[str], start: int, end: int
) -> Column:
    """Compute a total from ``start`` through ``end`` days ago as the difference of two running totals.

    Spark recomputes a sliding frame for every row but updates a running total incrementally. The difference is
    exact only for integers, so floating-point measurements still use sliding frames.
    """
    total_through_end, total_before_start = (
        zeroifnull(_aggregate_over_days(agg_expr, partition_cols, "UNBOUNDED", offset))
        for offset in (end, start + 1)
    )
    return total_through_end - total_before_start


def trailing_summary(station_days: DataFrame, span_days: int) -> DataFrame:
    """Summarise degree-days, rain and mean weather over each station's last ``span_days`` calendar days.

    The period ends on the station's latest date. Results are rounded to 2 decimals.
    """
    station_window = Window.partitionBy("station_id")
    # The period holds at most span_days rows, and a rank limit lets Spark drop the rest before the shuffle.
    recency = row_number().over(station_window.orderBy(desc("obs_date")))
    latest = station_days.withColumn("_newest", recency).filter(
        col("_newest") <= span_days
    )
    with_last_date = latest.withColumn("_last", F.max("obs_date").over(station_window))
    trailing_days = with_last_date.filter(
        datediff("_last", "obs_date") < span_days
    ).withColumns(
        {"obs_date": col("_last"), "days": count("*").over(station_window).cast("int")}
    )
    temp_mean = col("temp_mean")
    sums = {
        "heat_sum": [temp_mean, when(temp_mean.isNotNull(), -SUMMARY_BASE_TEMPERATURE)],
        "rain": [col("rain")],
    }
    means = {name: col(name) for name in ("temp_mean", "rh_mean", "wind_mean")}
    return aggregate_exact(
        trailing_days, ["station_id", "obs_date", "days"], sums, means, decimals=2
    )
