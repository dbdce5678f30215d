"""Queries for degree-days, moth generations and flights."""

from pyspark.sql import DataFrame, SparkSession

from phenorisk.plans import flights, phenology
from phenorisk.plans.traps import get_last_capture_date
from phenorisk.plans.weather_quality import missing_days
from phenorisk.queries.weather import station_days, weather_gap_fill
from phenorisk.sources.schemas import STATION_DAY_KEY
from phenorisk.sources.store import read_history, read_table, read_tables


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute degree-days per station day using both the orchard formula and the single-triangle method."""
    return phenology.compute_degree_days(station_days(spark, data_dir))


def season_phenology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-date degree-days, the active generation and its days of development per station day."""
    season = phenology.with_phenology(station_days(spark, data_dir))
    return season.select(
        *STATION_DAY_KEY, "year", "week", "dd", "dd_cum", "generation", "dev_days"
    )


def generation_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alternative generation count, which resets the cumulative total every 600 degree-days."""
    season = phenology.with_phenology(station_days(spark, data_dir), cycles=True)
    return season.select(*STATION_DAY_KEY, "generation", "dd_cum", "dev_days")


def generation_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each generation's start date per station and its offset in days from previous years."""
    return phenology.build_generation_calendar(station_days(spark, data_dir))


def degree_day_method_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between the two degree-day methods per station and season."""
    return phenology.compare_degree_day_methods(station_days(spark, data_dir))


def restored_season_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the degree-days lost to gaps per station and season, and whether the generation count lags as a result.

    Every station and year with a gap has a row. Days that cannot be imputed are excluded from ``estimated_days``.
    """
    missing = missing_days(read_table(spark, data_dir, "weather_daily"))
    estimates = missing.join(
        weather_gap_fill(spark, data_dir), list(STATION_DAY_KEY), "left"
    )
    return phenology.compare_imputed_seasons(station_days(spark, data_dir), estimates)


def current_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's generation on the scoring date, with degree-days so far and left until the next."""
    weather, municipalities, captures = read_tables(
        spark, data_dir, "weather_daily", "municipalities", "captures"
    )
    return phenology.current_generation(
        weather, municipalities, get_last_capture_date(captures)
    )


def generation_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each municipality's cumulative degree-days over its forecast to warn of an upcoming generation."""
    *tables, captures = read_tables(
        spark, data_dir, "weather_daily", "municipalities", "forecasts", "captures"
    )
    return phenology.generation_outlook(*tables, get_last_capture_date(captures))


def flight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total catch, first catch, peak and midpoint of each observed flight."""
    return flights.flight_summary(read_history(spark, data_dir))


def flight_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit cumulative catch against degree-days per municipality, to time treatments within a generation."""
    return flights.fit_flight_curves(read_history(spark, data_dir))
