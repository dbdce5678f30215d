"""Queries and data quality checks for stored weather data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from phenorisk.operators.joins import filter_by_values
from phenorisk.plans import weather, weather_quality
from phenorisk.settings import HISTORY_START, RUN_DATE
from phenorisk.sources.store import read_table, read_tables


def station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily series used by all weather features, with duplicate station days merged."""
    return weather.deduplicate_station_days(
        read_table(spark, data_dir, "weather_daily")
    )


def weather_range(
    spark: SparkSession,
    data_dir: str,
    *,
    date_from: date = HISTORY_START,
    date_to: date = RUN_DATE,
    station_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return stored weather rows in an inclusive date range, with each station's days numbered in order."""
    weather_df = read_table(spark, data_dir, "weather_daily", date_from, date_to)
    return weather.with_day_number(
        filter_by_values(weather_df, "station_id", station_ids)
    )


def recent_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 30,
    station_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return each station's latest stored rows, to verify that its loads succeeded."""
    return weather.get_recent_rows(
        filter_by_values(
            read_table(spark, data_dir, "weather_daily"), "station_id", station_ids
        ),
        count,
    )


def latest_station_reading(
    spark: SparkSession, data_dir: str, *, station_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the latest reading for each listed station, with its location and altitude."""
    weather_df, stations = read_tables(spark, data_dir, "weather_daily", "stations")
    return weather.get_latest_readings(
        weather_df, filter_by_values(stations, "station_id", station_ids)
    )


def weather_fetch_plan(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each station's stored date range and the start date of its next load; null means a full load."""
    return weather.build_fetch_plan(
        *read_tables(spark, data_dir, "weather_daily", "stations"), run_date
    )


def weather_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored days with suspected load errors by fault type. These are candidates for a delete or a reload."""
    return weather_quality.count_faults(read_table(spark, data_dir, "weather_daily"))


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing days, which understate degree-day totals, and flag those with a reload request."""
    return weather_quality.find_gaps(
        *read_tables(spark, data_dir, "weather_daily", "weather_repairs")
    )


def weather_gap_fill(
    spark: SparkSession, data_dir: str, *, sources: int = 3, radius_km: float = 50.0
) -> DataFrame:
    """Impute temperatures for missing station days by inverse distance weighting of the nearest stations."""
    return weather_quality.impute_missing_temperatures(
        *read_tables(spark, data_dir, "weather_daily", "stations"), sources, radius_km
    )


def station_cross_check(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_km: float = 50.0,
    tolerance: float = 8.0,
) -> DataFrame:
    """Find daily maxima and minima that differ from most nearby stations by more than ``tolerance`` degrees.

    An incorrect but plausible reading passes the fault rules and then biases the whole season's degree-day total.
    """
    tables = read_tables(spark, data_dir, "weather_daily", "stations")
    return weather_quality.find_outlier_readings(*tables, radius_km, tolerance)


def approx_weather_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measurement's normal range by week of year and altitude, as a baseline for new readings."""
    return weather.compute_normals(
        *read_tables(spark, data_dir, "weather_daily", "stations")
    )
