"""Queries over reference data: plots, municipalities and stations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from phenorisk.operators.joins import filter_by_values
from phenorisk.plans import places
from phenorisk.plans.forecasts import forecast_listing
from phenorisk.plans.traps import summarise_trap_activity
from phenorisk.sources.store import read_table, read_tables


def plot_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all plots, labelled with their municipality and numbered in display order."""
    return places.plot_directory(
        *read_tables(spark, data_dir, "plots", "municipalities")
    )


def station_directory(
    spark: SparkSession, data_dir: str, *, station_ids: Sequence[int] | None = None
) -> DataFrame:
    """List stations with the number of municipalities whose risk depends on each."""
    stations, municipalities, captures, plots = read_tables(
        spark, data_dir, "stations", "municipalities", "captures", "plots"
    )
    return places.station_directory(
        filter_by_values(stations, "station_id", station_ids),
        municipalities,
        summarise_trap_activity(captures, plots),
    )


def municipality_station(
    spark: SparkSession,
    data_dir: str,
    *,
    municipality_ids: Sequence[int] | None = None,
    province: str = places.PROVINCE_CODE,
) -> DataFrame:
    """List municipalities with their assigned weather station, its recorded distance and their forecast code."""
    municipalities, stations, distances = read_tables(
        spark, data_dir, "municipalities", "stations", "station_distances"
    )
    return places.join_assigned_stations(
        filter_by_values(municipalities, "municipality_id", municipality_ids),
        stations,
        distances,
        province,
    )


def municipality_forecast(
    spark: SparkSession, data_dir: str, *, municipality_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return each municipality's name, station and stored forecast, with days numbered in date order."""
    forecasts, municipalities, stations = read_tables(
        spark, data_dir, "forecasts", "municipalities", "stations"
    )
    return forecast_listing(
        filter_by_values(forecasts, "municipality_id", municipality_ids),
        municipalities,
        stations,
    )


def nearest_stations(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Find each municipality's nearest stations with data, to choose or verify its station assignment."""
    return places.find_nearest_stations(
        *read_tables(spark, data_dir, "municipalities", "stations", "weather_daily"),
        count,
    )


def reference_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows that reference an unknown station, municipality or plot. Jobs drop these rows silently."""
    return places.check_referential_integrity(
        {name: read_table(spark, data_dir, name) for name in places.FOREIGN_KEY_TABLES}
    )
