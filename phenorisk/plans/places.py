"""Directories, distances and referential integrity checks for stations, municipalities and plots."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    length,
    lit,
    lpad,
    when,
)

from phenorisk.functions.geo import great_circle_km, position_km
from phenorisk.operators.neighbours import GREAT_CIRCLE_KM, nearest_neighbours
from phenorisk.operators.ordering import number_rows
from phenorisk.operators.skew import auto_salted_join
from phenorisk.operators.spatial import radius_join

PLOT_LABEL_SEPARATOR = " -  "

# The forecast service identifies a municipality by the province code plus its id, zero-padded to at least three digits.
PROVINCE_CODE = "26"

# Maps each key column to its parent table and the child tables that reference it.
FOREIGN_KEYS = {
    "station_id": (
        "stations",
        ("municipalities", "weather_daily", "station_distances"),
    ),
    "municipality_id": (
        "municipalities",
        ("plots", "station_distances", "forecasts", "predictions"),
    ),
    "plot_id": ("plots", ("captures",)),
}
FOREIGN_KEY_TABLES = sorted(
    {name for parent, children in FOREIGN_KEYS.values() for name in (parent, *children)}
)


def filter_geolocated(places: DataFrame) -> DataFrame:
    """Keep the rows that have both coordinates and add their ``position``."""
    return places.dropna(subset=["lat", "lon"]).withColumn(
        "position", position_km(col("lat"), col("lon"))
    )


def plot_directory(plots: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return plots of known municipalities, labelled by municipality and plot name and numbered in label order."""
    label = concat("municipality_name", lit(PLOT_LABEL_SEPARATOR), "plot_name").alias(
        "plot_label"
    )
    labelled = plots.join(municipalities, "municipality_id").select(
        "plot_id", "municipality_id", label
    )
    return number_rows(labelled, ["plot_label", "plot_id"], "list_no")


def station_directory(
    stations: DataFrame, municipalities: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return each station with its number of assigned municipalities and how many of those have trap ``activity``."""
    municipality_counts = (
        municipalities.join(activity, "municipality_id", "left")
        .groupBy("station_id")
        .agg(
            count("*").alias("municipalities"),
            count("active_plots").alias("monitored_municipalities"),
        )
    )
    directory = stations.select("station_id", "place", "altitude_m").join(
        municipality_counts, "station_id", "left"
    )
    return directory.fillna(0, ["municipalities", "monitored_municipalities"])


def join_assigned_stations(
    municipalities: DataFrame,
    stations: DataFrame,
    distances: DataFrame,
    province: str = PROVINCE_CODE,
) -> DataFrame:
    """Join municipalities to their assigned station and its recorded distance, and add the forecast service code."""
    id_str = col("municipality_id").cast("string")
    code = concat(lit(province), lpad(id_str, greatest(length(id_str), lit(3)), "0"))
    station_names = stations.select("station_id", "place")
    joined = auto_salted_join(
        municipalities, station_names, "station_id", "municipality_id", "inner"
    )
    return joined.join(distances, ["municipality_id", "station_id"]).select(
        *("municipality_id", "municipality_name", "altitude_m"),
        *("station_id", "place", "distance_km", "altitude_diff_m"),
        code.alias("forecast_code"),
    )


def station_distances(
    municipalities: DataFrame, stations: DataFrame, radius_km: float
) -> DataFrame:
    """Pair each municipality with the stations within ``radius_km``, and with its assigned station at any distance."""
    municipality_points = filter_geolocated(municipalities).selectExpr(
        "municipality_id", "altitude_m", "position", "station_id AS own"
    )
    station_points = filter_geolocated(stations).selectExpr(
        "station_id", "altitude_m AS site_altitude_m", "position AS site"
    )
    is_assigned = col("own").eqNullSafe(col("station_id"))
    nearby_pairs = radius_join(
        municipality_points, station_points, ("position", "site"), radius_km
    ).filter(~is_assigned)
    assigned_pairs = auto_salted_join(
        municipality_points,
        station_points.withColumn("own", col("station_id")),
        "own",
        "municipality_id",
        "inner",
    )
    return nearby_pairs.unionByName(
        assigned_pairs.withColumn(
            "distance_km", great_circle_km(col("position"), col("site"))
        )
    ).select(
        "municipality_id",
        "station_id",
        "distance_km",
        (col("altitude_m") - col("site_altitude_m")).alias("altitude_diff_m"),
        is_assigned.alias("assigned"),
    )


def find_nearest_stations(
    municipalities: DataFrame, stations: DataFrame, weather: DataFrame, k: int
) -> DataFrame:
    """Return each municipality's ``k`` nearest stations among those with weather data."""
    reporting_stations = stations.join(
        weather.select("station_id").distinct(), "station_id", "left_semi"
    )
    nearest = nearest_neighbours(
        filter_geolocated(municipalities).selectExpr(
            "municipality_id AS id", "position AS vector"
        ),
        filter_geolocated(reporting_stations).selectExpr(
            "station_id AS id", "position AS vector"
        ),
        k,
        metric=GREAT_CIRCLE_KM,
    )
    return nearest.join(municipalities, col("id") == col("municipality_id")).selectExpr(
        "municipality_id",
        "rank AS station_rank",
        "neighbour_id AS station_id",
        "distance AS distance_km",
        "station_id <=> neighbour_id AS assigned",
    )


def check_referential_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows with a null or orphaned key for each foreign key relationship."""

    def check_foreign_key(child: str, column: str, parent: str) -> DataFrame:
        parent_keys = tables[parent].select(column, lit(True).alias("listed"))
        key_counts = (
            tables[child].groupBy(column).count().join(parent_keys, column, "left")
        )
        is_orphan = col(column).isNotNull() & col("listed").isNull()
        metric_conditions = {
            "total_rows": lit(True),
            "null_rows": col(column).isNull(),
            "orphan_rows": is_orphan,
        }
        return key_counts.agg(
            lit(f"{child}.{column}").alias("link"),
            *(
                coalesce(F.sum(when(condition, col("count"))), lit(0)).alias(name)
                for name, condition in metric_conditions.items()
            ),
            count_if(is_orphan).alias("orphan_ids"),
        )

    results = (
        check_foreign_key(child, column, parent)
        for column, (parent, children) in FOREIGN_KEYS.items()
        for child in children
    )
    return reduce(DataFrame.unionByName, results)
