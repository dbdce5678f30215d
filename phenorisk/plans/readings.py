"""Transform parsed station responses into one wide weather row per station and day."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    avg,
    bool_or,
    col,
    expr,
    max_by,
    posexplode,
    transform,
    when,
)

from phenorisk.functions.dates import parse_iso_date
from phenorisk.functions.numbers import parse_number
from phenorisk.operators.exact_sums import compute_exact_totals, divide_total
from phenorisk.sources.schemas import STATION_DAY_KEY, WEATHER_MEASURES

# The station service's parameter and statistic codes for each measurement.
MEASURE_CODES = {
    "temp_max": ("T", "Max"),
    "temp_mean": ("T", "Med"),
    "temp_min": ("T", "Min"),
    "soil_max": ("TS", "Max"),
    "soil_mean": ("TS", "Med"),
    "soil_min": ("TS", "Min"),
    "rh_max": ("Hr", "Max"),
    "rh_mean": ("Hr", "Med"),
    "rh_min": ("Hr", "Min"),
    "rain": ("P", "Ac"),
    "radiation": ("Rg", "Ac"),
    "wind_max": ("VV", "Max"),
    "wind_mean": ("VV", "Med"),
}

# These measurements are kept only if the fetch also has the given parameter, with one of the statistics if any are listed.
COMPANION_CODES = {
    "soil_mean": ("TS", "Max"),
    "soil_min": ("TS", "Max"),
    "rh_min": ("Hr", "Max", "Med"),
    "radiation": ("P",),
    "wind_mean": ("VV", "Max"),
}

# Wind speed is reported in m/s and stored in km/h.
WIND_PARAMETER = "VV"
KMH_PER_MS = Fraction("3.6")

_FETCH_DAY_KEY = ("station_id", "fetched_at", "obs_date")


def parse_station_readings(responses: DataFrame) -> DataFrame:
    """Explode usable responses into one typed row per reading. Invalid dates and values become null; the row is kept."""
    records = responses.select(
        "payload_id",
        "station_id",
        "fetched_at",
        posexplode("content").alias("index", "record"),
    )
    return records.select(
        "payload_id",
        (col("index") + 1).alias("reading_no"),
        "station_id",
        "fetched_at",
        col("record.parametro").alias("parameter"),
        col("record.funcion_agregacion").alias("statistic"),
        parse_iso_date(col("record.fecha")).alias("obs_date"),
        parse_number(col("record.valor")).alias("reading"),
    )


def with_date_span(responses: DataFrame) -> DataFrame:
    """Add ``date_from`` and ``date_to``, the earliest and latest reading dates in each response."""
    dates = transform(array_distinct("content.fecha"), parse_iso_date)
    return responses.withColumns(
        {"date_from": array_min(dates), "date_to": array_max(dates)}
    )


def average_readings(readings: DataFrame) -> DataFrame:
    """The mean of a fetch's readings per day, parameter and statistic, to 2 decimals with halves to even."""
    code_cols, (wind_factor, common_divisor) = [
        "parameter",
        "statistic",
    ], KMH_PER_MS.as_integer_ratio()
    factor = when(col("parameter") == WIND_PARAMETER, wind_factor).otherwise(
        common_divisor
    )
    totals = compute_exact_totals(
        readings.dropna(subset=[*_FETCH_DAY_KEY, *code_cols]),
        _FETCH_DAY_KEY,
        code_cols,
        col("reading"),
        factor,
    )
    return totals.select(
        *_FETCH_DAY_KEY,
        *code_cols,
        col("rows").alias("readings"),
        col("values").alias("valid_readings"),
        divide_total(
            col("total"), col("values") * common_divisor, 2, halves_to_even=True
        ).alias("mean_value"),
    )


def _matches_code(parameter: str, *statistics: str) -> Column:
    statistic_predicate = (
        " OR ".join(f"statistic = '{statistic}'" for statistic in statistics) or "true"
    )
    return expr(f"parameter = '{parameter}' AND ({statistic_predicate})")


def _aggregate_measurement(name: str) -> Column:
    """Aggregate one measurement from a fetch's daily means. Rain with no total uses the mean of its other statistics."""
    value = F.max(when(_matches_code(*MEASURE_CODES[name]), col("mean_value")))
    if name == "rain":
        parameter, _ = MEASURE_CODES[name]
        fallback = avg(when(_matches_code(parameter), col("mean_value")))
        return when(bool_or(_matches_code(*MEASURE_CODES[name])), value).otherwise(
            fallback
        )
    return (
        when(bool_or(_matches_code(*COMPANION_CODES[name])), value)
        if name in COMPANION_CODES
        else value
    )


def pivot_daily_measurements(readings: DataFrame) -> DataFrame:
    """Pivot readings into one row per station and day, with the 13 measurements and their source ``fetched_at``.

    A fetch covers a day if it reports the day's maximum air temperature. The service revises its values, so the
    whole row comes from the latest such fetch; values from different fetches are never mixed.
    """
    per_fetch = (
        average_readings(readings)
        .groupBy(*_FETCH_DAY_KEY)
        .agg(
            bool_or(_matches_code(*MEASURE_CODES["temp_max"])).alias("covered"),
            *(_aggregate_measurement(name).alias(name) for name in WEATHER_MEASURES),
        )
    )
    return (
        per_fetch.filter("covered")
        .groupBy(*STATION_DAY_KEY)
        .agg(
            *(max_by(name, "fetched_at").alias(name) for name in WEATHER_MEASURES),
            F.max("fetched_at").alias("fetched_at"),
        )
    )
