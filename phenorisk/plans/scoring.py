"""Point-in-time model features for every municipality. The same plan handles a single date or a whole season."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    lead,
    lit,
    make_date,
    sequence,
    sort_array,
    struct,
    when,
    year,
)

from phenorisk.functions.dates import date_array
from phenorisk.operators.exact_sums import aggregate_exact
from phenorisk.operators.skew import hot_keys, salted_join
from phenorisk.plans.features import PHENOLOGY_COLUMNS, WEATHER_FEATURES
from phenorisk.plans.labels import MOTH_LAGS, VISIT_VALID_DAYS
from phenorisk.plans.phenology import SEASON_KEY, with_phenology
from phenorisk.plans.traps import (
    get_last_capture_date,
    summarise_trap_activity,
    aggregate_visit_days,
)
from phenorisk.plans.weather import get_watermarks, deduplicate_station_days
from phenorisk.plans.weather_means import (
    BAND_MEASURES,
    LIFE_STAGE_BANDS,
    WEEK_MEASURES,
    WEEK_ROWS,
    band_columns,
    prefixed,
    with_band_means,
    with_week_means,
)
from phenorisk.sources.history import History
from phenorisk.sources.scratch import checkpoint

# Trap counts older than this are not informative about the current moth flight.
TRAP_LOOKBACK_DAYS = 30

# Stations with more municipalities than this are salted to spread the join across several tasks.
HOT_STATION_THRESHOLD = 1024

SCORING_COLUMNS = (
    "municipality_id",
    "altitude_m",
    "obs_date",
    *PHENOLOGY_COLUMNS,
    *WEATHER_FEATURES,
    *MOTH_LAGS,
)


def build_current_features(
    history: History, forecasts: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Build scoring features for ``as_of`` (default: the latest capture date), using the forecast for the next week.

    Besides ``SCORING_COLUMNS``, each row has ``as_of`` and ``monitored``: whether the municipality has any capture.
    """
    as_of = as_of or get_last_capture_date(history.captures)
    dates = [as_of] if as_of else []
    # Run the joins keyed only on municipality first, so that they share one shuffle of these wide rows.
    features = _inner_join_municipalities(
        history, _get_station_state(history.weather, dates)
    )
    features = features.join(
        aggregate_forecast_week(forecasts, count=forecasts.count()),
        "municipality_id",
        "left",
    )
    return _with_moth_lags(features, history, dates).select(
        "as_of", "monitored", *SCORING_COLUMNS
    )


def build_historical_features(history: History, dates: Sequence[date]) -> DataFrame:
    """Build the same features as :func:`build_current_features` for multiple dates.

    Past forecasts are not retained, so observed weather is used for the next week.
    """
    next_week = _aggregate_observed_week(history.weather, dates)
    stations = _get_station_state(history.weather, dates).join(
        next_week, ["station_id", "as_of"], "left"
    )
    features = _inner_join_municipalities(history, stations)
    return _with_moth_lags(features, history, dates).select(
        "as_of", "monitored", *SCORING_COLUMNS
    )


def aggregate_forecast_week(
    forecasts: DataFrame, by: Sequence[str] = ("municipality_id",), count: int = 0
) -> DataFrame:
    """Compute the ``next_`` features as means over all forecast rows. Identical forecasts give exactly equal means.

    If given, the row ``count`` determines the number of partitions.
    """
    means = {f"next_{name}": col(name) for name in WEEK_MEASURES}
    return aggregate_exact(forecasts, by, sums={}, means=means, count=count)


def risk_coverage(history: History) -> DataFrame:
    """Report how the risk map will cover each listed municipality, or why it will be excluded."""
    as_of = get_last_capture_date(history.captures)
    season_weather = history.weather.filter(_season_predicate([as_of] if as_of else []))
    municipalities = checkpoint(
        _join_municipalities(history, get_watermarks(season_weather), "left")
    )
    up_to_date = col("last_date") == as_of
    no_donors = municipalities.filter(col("monitored") & up_to_date).isEmpty()
    coverage = (
        when(col("station_id").isNull(), "no_station")
        .when(col("last_date").isNull(), "no_weather")
        .when(col("monitored"), "scored")
        .when(~up_to_date, "stale_weather")
        .otherwise("no_donors" if no_donors else "interpolated")
    )
    return municipalities.select(
        "municipality_id",
        "station_id",
        "monitored",
        col("last_date").alias("weather_date"),
        coverage.alias("coverage"),
    )


def _near_dates_predicate(
    column: str, dates: Sequence[date], before: int = 0, after: int = 0
) -> Column:
    """Build a padded range filter spanning all ``dates``, simple enough for predicate pushdown."""
    if not dates:
        return lit(False)
    return col(column).between(
        min(dates) - timedelta(before), max(dates) + timedelta(after)
    )


def _season_predicate(dates: Sequence[date]) -> Column:
    return _near_dates_predicate(
        "obs_date", [*dates, *(date(day.year, 1, 1) for day in dates)]
    )


def _dates_between(dates: Sequence[date], start: Column, end: Column) -> Column:
    return F.filter(sequence(start, end), lambda day: day.isin(list(dates)))


def _join_municipalities(history: History, stations: DataFrame, how: str) -> DataFrame:
    """Join municipalities to their station's rows, salting hot stations, and add the ``monitored`` flag."""
    municipalities = history.municipalities.select(
        "municipality_id", "altitude_m", "station_id"
    )
    hot_stations = hot_keys(
        municipalities.groupBy("station_id").count(),
        "station_id",
        HOT_STATION_THRESHOLD,
    )
    joined = salted_join(
        municipalities, stations, "station_id", hot_stations, "municipality_id", how
    )
    monitored = summarise_trap_activity(history.captures, history.plots).select(
        "municipality_id", lit(True).alias("monitored")
    )
    return joined.join(monitored, "municipality_id", "left").fillna(False, "monitored")


def _inner_join_municipalities(history: History, stations: DataFrame) -> DataFrame:
    # Force a sort-merge join: Spark's size estimate ignores the explode by date and could trigger a broadcast.
    return _join_municipalities(history, stations.hint("merge"), "inner")


def _get_station_state(weather: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return each station's latest row of the season as of each date, with lag bands relative to the as-of date.

    If a station has no row for a date, its previous row generates a null placeholder on which to evaluate the bands.
    """
    next_date = lead("obs_date").over(
        Window.partitionBy(*SEASON_KEY).orderBy("obs_date")
    )
    latest_until = coalesce(date_sub(next_date, 1), make_date("year", lit(12), lit(31)))
    station_days = deduplicate_station_days(
        weather.filter(_season_predicate(dates))
    ).withColumn("year", year("obs_date"))
    season_features = with_phenology(
        with_week_means(
            station_days.withColumn("latest_until", latest_until),
            WEEK_MEASURES,
            SEASON_KEY,
        )
    )

    lookback_start = date_sub(
        array_min(date_array(dates)), max(band.start for band in LIFE_STAGE_BANDS)
    )
    as_of_dates = _dates_between(dates, col("obs_date"), col("latest_until"))
    is_observed = col("day") == col("obs_date")
    padded_days = (
        season_features.filter(col("latest_until") >= lookback_start)
        .withColumn("day", explode(array_union(array("obs_date"), as_of_dates)))
        .select(
            *SEASON_KEY,
            col("day").alias("obs_date"),
            struct(
                "obs_date", *PHENOLOGY_COLUMNS, *prefixed("past", WEEK_MEASURES)
            ).alias("latest"),
            *(
                when(is_observed, col(name)).alias(name)
                for name in ("generation", "cum_tenths", *BAND_MEASURES)
            ),
        )
    )
    band_means = with_band_means(padded_days, LIFE_STAGE_BANDS, SEASON_KEY).filter(
        col("obs_date").isin(list(dates))
    )
    return band_means.select(
        "station_id",
        col("obs_date").alias("as_of"),
        "latest.*",
        *band_columns(LIFE_STAGE_BANDS),
    )


def _with_moth_lags(
    features: DataFrame, history: History, dates: Sequence[date]
) -> DataFrame:
    """Add moth counts from the latest visit days: all 0 with no visit in the lookback, null if the last is stale."""
    recent_captures = history.captures.filter(
        _near_dates_predicate("capture_date", dates, before=TRAP_LOOKBACK_DAYS)
    )
    as_of_dates = _dates_between(
        dates, col("capture_date"), date_add("capture_date", TRAP_LOOKBACK_DAYS)
    )
    # The collected array is bounded: at most one entry per day in the lookback window.
    newest_first = sort_array(
        collect_list(struct("capture_date", "most_moths")), asc=False
    )
    visits = (
        aggregate_visit_days(recent_captures, history.plots)
        .withColumn("as_of", explode(as_of_dates))
        .groupBy("municipality_id", "as_of")
        .agg(newest_first.alias("visits"))
    )
    visits_to_date = F.filter(
        "visits", lambda visit: visit["capture_date"] <= col("obs_date")
    )
    is_fresh = datediff("obs_date", get("visits.capture_date", 0)) <= VISIT_VALID_DAYS
    zero_if_idle = when(col("visits").isNull(), 0)
    lags = {
        name: zero_if_idle.when(is_fresh, get("visits.most_moths", offset))
        for offset, name in enumerate(MOTH_LAGS)
    }
    return (
        features.join(visits, ["municipality_id", "as_of"], "left")
        .withColumn("visits", visits_to_date)
        .withColumns(lags)
    )


def _aggregate_observed_week(weather: DataFrame, dates: Sequence[date]) -> DataFrame:
    station_days = deduplicate_station_days(
        weather.filter(_near_dates_predicate("obs_date", dates, after=WEEK_ROWS - 1))
    )
    week_starts = _dates_between(
        dates, date_sub("obs_date", WEEK_ROWS - 1), col("obs_date")
    )
    return aggregate_forecast_week(
        station_days.withColumn("as_of", explode(week_starts)),
        by=("station_id", "as_of"),
    )
