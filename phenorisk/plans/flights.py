"""Observed moth flights: trap catches joined to each day's degree days and generation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, when

from phenorisk.functions import heat
from phenorisk.operators.curves import fit_logistic_curves
from phenorisk.plans.phenology import with_phenology
from phenorisk.plans.traps import aggregate_visit_days
from phenorisk.plans.weather import deduplicate_station_days
from phenorisk.sources.history import History
from phenorisk.sources.schemas import STATION_DAY_KEY

FLIGHT_KEY = ("municipality_id", "year", "generation")

# Regularisation keeps the coefficients finite under perfect separation, which one or two points always allow.
CURVE_PENALTY = 0.005


def _build_flight_days(history: History) -> DataFrame:
    """Return each visit day's catch with its phenology and the flight's cumulative and total catch."""
    catches = aggregate_visit_days(history.captures.filter("moths >= 0"), history.plots)
    days = (
        catches.withColumnRenamed("capture_date", "obs_date")
        .join(
            history.municipalities.select("municipality_id", "station_id"),
            "municipality_id",
        )
        .join(
            with_phenology(deduplicate_station_days(history.weather)),
            list(STATION_DAY_KEY),
        )
    )
    cumulative_window = Window.partitionBy(*FLIGHT_KEY).orderBy("obs_date")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return days.withColumns(
        {
            "caught": F.sum("total_moths").over(cumulative_window),
            "size": F.sum("total_moths").over(full_window),
        }
    )


def flight_summary(history: History) -> DataFrame:
    """Summarise flight size and timing per municipality, year and generation."""

    def first_value_where(name: str, condition: Column) -> Column:
        return min_by(name, when(condition, col("obs_date")))

    has_catch = col("caught") > 0
    reached_half = has_catch & (2 * col("caught") >= col("size"))
    return (
        _build_flight_days(history)
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.sum("entries").alias("entries"),
            F.max("size").alias("total_moths"),
            first_value_where("obs_date", has_catch).alias("first_catch"),
            min_by(
                "obs_date", when(has_catch, struct(-col("total_moths"), "obs_date"))
            ).alias("peak_date"),
            first_value_where("obs_date", reached_half).alias("half_date"),
            first_value_where("dd_cum", reached_half).alias("half_dd_cum"),
        )
    )


def fit_flight_curves(history: History) -> DataFrame:
    """Fit a logistic curve of cumulative catch fraction against degree-day fraction per municipality and generation."""
    points = (
        _build_flight_days(history)
        .filter("generation >= 1 AND size > 0")
        .select(
            "municipality_id",
            "generation",
            (
                1
                - heat.tenths_to_next_generation(col("cum_tenths"))
                / heat.GENERATION_TENTHS
            ).alias("x"),
            (col("caught") / col("size")).alias("y"),
        )
    )
    return fit_logistic_curves(points, ["municipality_id", "generation"], CURVE_PENALTY)
