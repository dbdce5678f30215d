"""Cumulative degree days and moth generations. ``days`` always has one row per station and day."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    dayofyear,
    lit,
    max_by,
    trunc,
    weekofyear,
    when,
    year,
    zeroifnull,
)

from phenorisk.functions import heat
from phenorisk.operators.skew import auto_salted_join
from phenorisk.plans.weather import deduplicate_station_days
from phenorisk.sources.schemas import STATION_DAY_KEY

SEASON_KEY = ("station_id", "year")


def _cumulative_window(*partition_cols: str, order: str = "obs_date") -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _degree_day_tenths(method: str = "orchard") -> Column:
    return heat.daily_degree_day_tenths(col("temp_max"), col("temp_min"), method)


def compute_degree_days(days: DataFrame) -> DataFrame:
    """Compute daily degree days with both methods. ``branch`` is the day's category, which selects the formula."""
    return days.select(
        *STATION_DAY_KEY,
        heat.classify_day(col("temp_max"), col("temp_min")).alias("branch"),
        (_degree_day_tenths() / 10).alias("dd"),
        (_degree_day_tenths("triangle") / 10).alias("dd_triangle"),
    )


def with_phenology(days: DataFrame, cycles: bool = False) -> DataFrame:
    """Add ``year``, ``week``, ``dd``, ``dd_cum``, ``generation``, ``dev_days`` and ``cum_tenths`` (``dd_cum`` * 10).

    Degree days accumulate from 1 January. With ``cycles`` they reset at each generation, and generations start at 1.
    ``dev_days`` is the running count of days with positive degree days within the generation.
    """
    total = col("season_tenths")
    generation = heat.cycle_generation(total) if cycles else heat.generation(total)
    # Reuse an existing year column to preserve any partitioning and sort order by season.
    days = days if "year" in days.columns else days.withColumn("year", year("obs_date"))
    return (
        days.withColumns(
            {"week": weekofyear("obs_date"), "day_tenths": _degree_day_tenths()}
        )
        .withColumn(
            "season_tenths", F.sum("day_tenths").over(_cumulative_window(*SEASON_KEY))
        )
        .withColumns(
            {
                "generation": generation,
                "cum_tenths": total % heat.GENERATION_TENTHS if cycles else total,
            }
        )
        .withColumns(
            {
                "dd": col("day_tenths") / 10,
                "dd_cum": col("cum_tenths") / 10,
                "dev_days": count_if(col("day_tenths") > 0)
                .over(_cumulative_window(*SEASON_KEY, "generation"))
                .cast("int"),
            }
        )
        .drop("day_tenths", "season_tenths")
    )


def summarise_seasons(days: DataFrame) -> DataFrame:
    """Return one row per station and year, with its day count and the phenology of its latest day."""
    return (
        with_phenology(days)
        .groupBy(*SEASON_KEY)
        .agg(
            count("*").cast("int").alias("stored_days"),
            F.max("obs_date").alias("last_date"),
            *(
                max_by(name, "obs_date").alias(name)
                for name in ("dd_cum", "generation", "dev_days", "cum_tenths")
            ),
        )
    )


def compare_imputed_seasons(days: DataFrame, estimates: DataFrame) -> DataFrame:
    """Compare degree days and generation before and after imputation, per station and year with missing days."""
    # Round estimates to sensor precision so that floating-point noise cannot change a day's rounded degree days.
    estimates = estimates.withColumns(
        {name: F.round(F.round(name, 8), 1) for name in ("temp_max", "temp_min")}
    )
    measured = days.groupBy("station_id", year("obs_date").alias("year")).agg(
        F.sum(_degree_day_tenths()).alias("measured")
    )
    imputed = estimates.groupBy("station_id", year("obs_date").alias("year")).agg(
        count("*").alias("missing_days"),
        count("temp_max").alias("estimated_days"),
        F.sum(_degree_day_tenths()).alias("lost"),
    )
    measured_tenths = zeroifnull("measured")
    restored_tenths = measured_tenths + col("lost")
    return imputed.join(measured, list(SEASON_KEY), "left").select(
        *SEASON_KEY,
        "missing_days",
        "estimated_days",
        (measured_tenths / 10).alias("dd_cum"),
        heat.generation(measured_tenths).alias("generation"),
        (restored_tenths / 10).alias("restored_dd_cum"),
        heat.generation(restored_tenths).alias("restored_generation"),
    )


def get_municipality_season_state(
    weather: DataFrame, municipalities: DataFrame, as_of: date | None
) -> DataFrame:
    """Left join each municipality to its station's :func:`summarise_seasons` row for the season up to ``as_of``."""
    as_of_date = lit(as_of).cast("date")
    season_to_date = deduplicate_station_days(
        weather.filter(col("obs_date").between(trunc(as_of_date, "year"), as_of_date))
    )
    station_assignments = municipalities.select("municipality_id", "station_id")
    return auto_salted_join(
        station_assignments,
        summarise_seasons(season_to_date),
        "station_id",
        "municipality_id",
    )


def current_generation(
    weather: DataFrame, municipalities: DataFrame, as_of: date | None
) -> DataFrame:
    """Return each municipality's latest cumulative degree days and generation in the season up to ``as_of``."""
    return get_municipality_season_state(weather, municipalities, as_of).select(
        "municipality_id",
        "station_id",
        col("last_date").alias("obs_date"),
        "dd_cum",
        "generation",
        "dev_days",
        datediff(lit(as_of), "last_date").alias("stale_days"),
        (heat.tenths_to_next_generation(col("cum_tenths")) / 10).alias("dd_to_next"),
    )


def generation_outlook(
    weather: DataFrame,
    municipalities: DataFrame,
    forecasts: DataFrame,
    as_of: date | None,
) -> DataFrame:
    """Project each municipality's cumulative degree days over its forecast. ``begins`` flags a generation's start."""
    season_state = get_municipality_season_state(weather, municipalities, as_of)
    forecast_days = forecasts.groupBy("municipality_id", "forecast_date").agg(
        F.max("temp_max").alias("temp_max"), F.max("temp_min").alias("temp_min")
    )
    later_this_season = "forecast_date > last_date AND year(forecast_date) = year"
    future_days = forecast_days.join(season_state, "municipality_id").filter(
        later_this_season
    )
    forecast_cum_tenths = F.sum("day_tenths").over(
        _cumulative_window("municipality_id", order="forecast_date")
    )
    day_tenths = col("day_tenths")
    total = col("total")
    return (
        future_days.withColumn("day_tenths", _degree_day_tenths())
        .withColumn("total", col("cum_tenths") + forecast_cum_tenths)
        .select(
            "municipality_id",
            "forecast_date",
            (day_tenths / 10).alias("dd"),
            (total / 10).alias("dd_cum"),
            heat.generation(total).alias("generation"),
            (heat.generation(total) > heat.generation(total - day_tenths)).alias(
                "begins"
            ),
        )
    )


def build_generation_calendar(days: DataFrame) -> DataFrame:
    """Return each generation's date range per station and year, and its start's offset from the prior years' mean."""
    generations = (
        with_phenology(days)
        .filter("generation >= 1")
        .groupBy(*SEASON_KEY, "generation")
        .agg(
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            count("*").cast("int").alias("stored_days"),
            F.max("dev_days").alias("dev_days"),
        )
    )
    start_day = dayofyear("first_date")
    prior_years_window = (
        Window.partitionBy("station_id", "generation")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return generations.withColumn(
        "shift_days", start_day - avg(start_day).over(prior_years_window)
    )


def compare_degree_day_methods(days: DataFrame) -> DataFrame:
    """Compare the totals and generations produced by the two degree-day methods, per station and year."""
    daily_tenths = days.select(
        *STATION_DAY_KEY,
        year("obs_date").alias("year"),
        *(_degree_day_tenths(method).alias(method) for method in heat.METHODS),
    )
    orchard_generation, triangle_generation = (
        heat.generation(F.sum(method).over(_cumulative_window(*SEASON_KEY)))
        for method in ("orchard", "triangle")
    )
    return (
        daily_tenths.withColumn("differs", orchard_generation != triangle_generation)
        .groupBy(*SEASON_KEY)
        .agg(
            count("*").cast("int").alias("stored_days"),
            (F.sum("orchard") / 10).alias("dd_total"),
            (F.sum("triangle") / 10).alias("triangle_total"),
            count_if("differs").cast("int").alias("differing_days"),
            F.min(when(col("differs"), col("obs_date"))).alias("first_difference"),
            count_if(col("orchard") > heat.FULL_DAY_TENTHS)
            .cast("int")
            .alias("excess_days"),
        )
    )
