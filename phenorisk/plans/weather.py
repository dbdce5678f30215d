"""Deduplication, listings and incremental load planning for the stored weather table."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    floor,
    lit,
    percentile_approx,
    row_number,
    struct,
    weekofyear,
    when,
)

from phenorisk.operators.ordering import top_n_per_group
from phenorisk.operators.partitions import repartition_by_key
from phenorisk.sources.schemas import TABLE_SCHEMAS, STATION_DAY_KEY, WEATHER_MEASURES

ALTITUDE_BAND_M = 200
NORMAL_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500


def deduplicate_station_days(
    weather: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Deduplicate to one row per station and day, keeping the maximum of each measurement.

    ``row_count`` sizes the partitions. If it is omitted, ``weather`` is counted.
    """
    weather = repartition_by_key(
        weather, weather.count() if row_count is None else row_count, "station_id"
    )
    max_exprs = (
        F.max(name).alias(name) for name in WEATHER_MEASURES if name in weather.columns
    )
    return weather.groupBy(*STATION_DAY_KEY).agg(
        *max_exprs, count("*").alias("stored_rows")
    )


def with_day_number(weather: DataFrame) -> DataFrame:
    """Add ``day_no``, which numbers each station's distinct dates in ascending order."""
    day_no = row_number().over(Window.partitionBy("station_id").orderBy("obs_date"))
    return weather.join(
        weather.select(*STATION_DAY_KEY).distinct().withColumn("day_no", day_no),
        list(STATION_DAY_KEY),
    )


def get_recent_rows(weather: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` stored rows per station, with a ``recency`` rank starting at 1."""
    newest_first = [desc(name) for name in ("obs_date", *WEATHER_MEASURES)]
    return top_n_per_group(weather, ["station_id"], newest_first, n, "recency")


def get_watermarks(weather: DataFrame) -> DataFrame:
    """Return each station's ``last_date``, the high watermark up to which it is considered loaded."""
    return weather.groupBy("station_id").agg(F.max("obs_date").alias("last_date"))


def get_latest_readings(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Return all rows for each listed station's latest stored date, with its place and altitude."""
    latest = (
        get_watermarks(weather)
        .withColumnRenamed("last_date", "obs_date")
        .join(stations, "station_id")
    )
    return weather.join(latest, list(STATION_DAY_KEY)).select(
        "station_id",
        "place",
        "altitude_m",
        "obs_date",
        "temp_max",
        "temp_mean",
        "temp_min",
        "rain",
        "wind_mean",
    )


def build_fetch_plan(
    weather: DataFrame, stations: DataFrame, run_date: date
) -> DataFrame:
    """Return each listed station's stored date range and the days that a load on ``run_date`` must fetch."""
    stored_ranges = (
        weather.select(*STATION_DAY_KEY)
        .distinct()
        .groupBy("station_id")
        .agg(
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            count("*").alias("stored_days"),
        )
    )
    days_behind = datediff(lit(run_date), "last_date") - 1
    return stations.join(stored_ranges, "station_id", "left").select(
        "station_id",
        "place",
        "first_date",
        "last_date",
        coalesce("stored_days", lit(0)).alias("stored_days"),
        date_add("last_date", 1).alias("fetch_from"),
        when(days_behind < 0, 0).otherwise(days_behind).alias("days_behind"),
    )


def join_station_watermarks(stations: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return every listed station with its ``last_date`` from ``watermarks``, or null if it has none."""
    return stations.select("station_id").join(watermarks, "station_id", "left")


def filter_incremental_rows(
    df: DataFrame, watermarks: DataFrame, run_date: date
) -> DataFrame:
    """Keep rows of the stations in ``watermarks`` dated after their ``last_date``, if any, and before ``run_date``.

    The run date itself is excluded because its measurements are still incomplete.
    """
    joined = df.filter(col("obs_date") < run_date).join(watermarks, "station_id")
    return joined.filter("last_date IS NULL OR obs_date > last_date").select(df.columns)


def to_weather_schema(station_days: DataFrame) -> DataFrame:
    """Project fetched daily rows onto the schema of the maintained weather table."""
    return station_days.select(
        *TABLE_SCHEMAS["weather_daily"], lit(True).alias("loaded")
    )


def compute_normals(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute approximate quantiles of each measurement per altitude band and ISO week, using mergeable sketches."""
    altitude_band = (floor(col("altitude_m") / ALTITUDE_BAND_M) * ALTITUDE_BAND_M).cast(
        "int"
    )
    station_bands = stations.filter(col("altitude_m").isNotNull()).select(
        "station_id", altitude_band.alias("altitude_band")
    )
    summaries = (
        struct(
            count(name).alias("observations"),
            percentile_approx(
                name, list(NORMAL_QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        ).alias(name)
        for name in WEATHER_MEASURES
    )
    station_days = deduplicate_station_days(weather).join(station_bands, "station_id")
    wide = station_days.groupBy(
        "altitude_band", weekofyear("obs_date").alias("week")
    ).agg(*summaries)
    return (
        wide.unpivot(
            ["altitude_band", "week"], list(WEATHER_MEASURES), "measure", "summary"
        )
        .filter("summary.observations > 0")
        .select(
            "altitude_band",
            "week",
            "measure",
            "summary.observations",
            *(
                col("summary.quantiles")[index].alias(name)
                for index, name in enumerate(NORMAL_QUANTILES)
            ),
        )
    )
