"""Station failover for municipalities that have no weather data on the scoring date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from phenorisk.operators.neighbours import GREAT_CIRCLE_KM, nearest_neighbours
from phenorisk.operators.skew import auto_salted_join
from phenorisk.plans.phenology import get_municipality_season_state
from phenorisk.plans.places import filter_geolocated
from phenorisk.sources.scratch import checkpoint

CAUGHT_UP = "caught_up"
MOVED = "moved"
STRANDED = "stranded"


def get_up_to_date_stations(weather: DataFrame, as_of: date | None) -> DataFrame:
    """Return each ``station_id`` with weather data on ``as_of``, even if it is missing from the stations table."""
    return weather.filter(col("obs_date") == as_of).select("station_id").distinct()


def _with_is_current(
    municipalities: DataFrame, current_stations: DataFrame
) -> DataFrame:
    flagged = auto_salted_join(
        municipalities,
        current_stations.withColumn("is_current", lit(True)),
        "station_id",
        "municipality_id",
    )
    return flagged.fillna(False, "is_current")


def find_municipalities_without_weather(
    municipalities: DataFrame, weather: DataFrame, as_of: date | None
) -> DataFrame:
    """Return municipalities with no station or no weather data on ``as_of``. Empty if ``as_of`` is None."""
    flagged = _with_is_current(municipalities, get_up_to_date_stations(weather, as_of))
    return flagged.filter(lit(as_of is not None) & ~col("is_current")).select(
        municipalities.columns
    )


def resolve_failover_outcomes(
    affected_municipalities: DataFrame,
    load_report: DataFrame,
    stations: DataFrame,
    weather: DataFrame,
    as_of: date | None,
) -> DataFrame:
    """Determine the failover outcome of each affected municipality, given the ``load_report`` for its station.

    Each row includes the season-to-date state of the resolved station, computed from the post-load ``weather``.
    """
    current_stations = checkpoint(get_up_to_date_stations(weather, as_of))
    load_totals = load_report.groupBy("station_id").agg(
        F.sum("days_appended").alias("days_loaded")
    )
    affected_municipalities = checkpoint(
        _with_is_current(
            auto_salted_join(
                affected_municipalities, load_totals, "station_id", "municipality_id"
            ),
            current_stations,
        )
    )
    nearest = nearest_neighbours(
        filter_geolocated(affected_municipalities.filter("NOT is_current")).selectExpr(
            "municipality_id AS id", "position AS vector"
        ),
        filter_geolocated(
            stations.join(current_stations, "station_id", "left_semi")
        ).selectExpr("station_id AS id", "position AS vector"),
        1,
        metric=GREAT_CIRCLE_KM,
    )
    outcome = (
        when(col("is_current"), CAUGHT_UP)
        .when(col("neighbour_id").isNotNull(), MOVED)
        .otherwise(STRANDED)
    )
    resolved = checkpoint(
        affected_municipalities.join(
            nearest.withColumnRenamed("id", "municipality_id"),
            "municipality_id",
            "left",
        ).select(
            "municipality_id",
            col("station_id").alias("old_station_id"),
            zeroifnull("days_loaded").alias("days_loaded"),
            outcome.alias("outcome"),
            coalesce("neighbour_id", "station_id").alias("station_id"),
            col("distance").alias("distance_km"),
        )
    )
    station_weather = weather.join(
        resolved.select("station_id").distinct(), "station_id", "left_semi"
    )
    seasons = get_municipality_season_state(station_weather, resolved, as_of).select(
        "municipality_id",
        "dd_cum",
        "generation",
        zeroifnull("stored_days").alias("season_days"),
    )
    return resolved.join(seasons, "municipality_id")
