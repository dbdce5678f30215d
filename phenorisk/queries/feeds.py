"""Queries over the payloads delivered by the station and forecast services."""

from pyspark.sql import DataFrame, SparkSession

from phenorisk.plans import forecasts, readings, weather_quality
from phenorisk.sources.replies import (
    forecast_replies,
    deduplicate_payloads,
    station_replies,
)
from phenorisk.sources.store import read_table, read_tables


def station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed readings from all valid station replies, in the service's own codes and units."""
    return readings.parse_station_readings(
        station_replies(
            deduplicate_payloads(read_table(spark, data_dir, "weather_payloads"))
        )
    )


def mean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average readings per fetch, day and measurement, since stations can have several sensors. Wind is in km/h."""
    return readings.average_readings(station_readings(spark, data_dir))


def weather_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify fetched days behind each station's last stored date as ``missing``, ``differs`` or ``same``.

    The daily load is incremental, so late-arriving and revised days need a reload request.
    """
    fetched = readings.pivot_daily_measurements(station_readings(spark, data_dir))
    return weather_quality.detect_revisions(
        fetched, read_table(spark, data_dir, "weather_daily")
    )


def reload_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge gaps, faults and revisions into date ranges to reload, excluding what is already queued."""
    fetched = readings.pivot_daily_measurements(station_readings(spark, data_dir))
    weather, repairs = read_tables(spark, data_dir, "weather_daily", "weather_repairs")
    return weather_quality.reload_suggestions(fetched, weather, repairs)


def forecast_issue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast history, with one row per valid forecast issue and forecast day."""
    return forecasts.issue_days(
        forecast_replies(
            deduplicate_payloads(read_table(spark, data_dir, "forecast_payloads"))
        )
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast errors by lead time, since the model trains on observed weeks but scores on forecasts."""
    municipalities, weather = read_tables(
        spark, data_dir, "municipalities", "weather_daily"
    )
    return forecasts.forecast_errors(
        forecast_issue_days(spark, data_dir), municipalities, weather
    )
