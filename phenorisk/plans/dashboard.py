"""Weekly season aggregates for the growers' dashboard, small enough for a reporting tool to import."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by

from phenorisk.functions.dates import week_start
from phenorisk.plans.phenology import with_phenology
from phenorisk.plans.published import deduplicate_predictions
from phenorisk.plans.traps import aggregate_visit_days
from phenorisk.plans.weather import deduplicate_station_days

_MUNICIPALITY_WEEK = ["municipality_id", "week_start"]


def _in_season(date_col: str, run_date: date) -> Column:
    return col(date_col).between(date(run_date.year, 1, 1), run_date)


def _week_start_column(date_col: str) -> Column:
    return week_start(col(date_col)).alias("week_start")


def aggregate_weekly_weather(weather: DataFrame, run_date: date) -> DataFrame:
    """Aggregate the season's weather by station and week, with end-of-week cumulative degree-days and generation."""
    daily_weather = with_phenology(
        deduplicate_station_days(weather.filter(_in_season("obs_date", run_date)))
    )
    return daily_weather.groupBy("station_id", _week_start_column("obs_date")).agg(
        count("*").cast("int").alias("weather_days"),
        F.min("temp_min").alias("temp_min"),
        avg("temp_mean").alias("temp_mean"),
        F.max("temp_max").alias("temp_max"),
        avg("rh_mean").alias("rh_mean"),
        F.sum("rain").alias("rain"),
        F.max("dd_cum").alias("dd_cum"),
        F.max("generation").alias("generation"),
    )


def aggregate_weekly_captures(
    captures: DataFrame, plots: DataFrame, run_date: date
) -> DataFrame:
    """Aggregate the season's trap counts by municipality and week. Negative counts are excluded as invalid."""
    valid_captures = captures.filter(
        _in_season("capture_date", run_date) & (col("moths") >= 0)
    )
    return (
        aggregate_visit_days(valid_captures, plots)
        .groupBy("municipality_id", _week_start_column("capture_date"))
        .agg(
            F.sum("entries").alias("trap_counts"),
            F.sum("total_moths").alias("total_moths"),
            F.max("most_moths").alias("most_moths"),
        )
    )


def aggregate_weekly_risk(predictions: DataFrame, run_date: date) -> DataFrame:
    """Return the latest published risk per municipality and week of the season, and whether it was interpolated."""
    history = deduplicate_predictions(
        predictions.filter(_in_season("risk_date", run_date))
    )
    return history.groupBy("municipality_id", _week_start_column("risk_date")).agg(
        max_by("probability", "risk_date").alias("probability"),
        max_by("at_risk", "risk_date").alias("at_risk"),
        max_by(col("detected").isNull(), "risk_date").alias("interpolated"),
    )


def aggregate_weekly_forecasts(forecasts: DataFrame, run_date: date) -> DataFrame:
    """Aggregate forecast extremes by municipality and week, from ``run_date`` onwards."""
    return (
        forecasts.filter(col("forecast_date") >= run_date)
        .groupBy("municipality_id", _week_start_column("forecast_date"))
        .agg(
            F.min("temp_min").alias("forecast_temp_min"),
            F.max("temp_max").alias("forecast_temp_max"),
            F.max("rain_chance").alias("forecast_rain_chance"),
        )
    )


def build_overview(
    municipalities: DataFrame,
    weather: DataFrame,
    traps: DataFrame,
    risk: DataFrame,
    forecast: DataFrame,
) -> DataFrame:
    """Combine the weekly extracts into one row per known municipality and week that has data in any extract."""
    municipality_dim = municipalities.select(
        "municipality_id", "municipality_name", "station_id"
    )
    weekly_df = municipality_dim.join(weather, "station_id").drop(
        "municipality_name", "station_id"
    )
    for extract in (traps, risk, forecast):
        weekly_df = weekly_df.unionByName(extract, allowMissingColumns=True)
    # Each extract has one row per key, so one aggregation merges all four; outer joins would shuffle three times.
    value_cols = [name for name in weekly_df.columns if name not in _MUNICIPALITY_WEEK]
    merged = weekly_df.groupBy(_MUNICIPALITY_WEEK).agg(
        *(F.max(name).alias(name) for name in value_cols)
    )
    return municipality_dim.join(merged, "municipality_id")
