"""Labelled training tables: one row per municipality and day that has a label from a recent trap visit.

Weather features are computed once per station, then joined to the municipalities that share that station.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from phenorisk.operators import partitions
from phenorisk.operators.joins import asof_join, asof_lookup
from phenorisk.operators.partitions import repartition_by_key
from phenorisk.operators.skew import hot_keys
from phenorisk.plans.labels import (
    LABEL_LAGS,
    MOTH_LAGS,
    VISIT_VALID_DAYS,
    label_visit_days,
)
from phenorisk.plans.phenology import with_phenology
from phenorisk.plans.weather import deduplicate_station_days
from phenorisk.plans.weather_means import (
    FORTNIGHT_BANDS,
    LIFE_STAGE_BANDS,
    WEEK_MEASURES,
    LagBand,
    band_columns,
    prefixed,
    with_band_means,
    with_twilight,
    with_week_means,
)
from phenorisk.settings import HISTORY_START
from phenorisk.sources.history import History

PHENOLOGY_COLUMNS = ("year", "week", "generation", "dev_days", "dd_cum")
WEATHER_FEATURES = (
    *prefixed("past", WEEK_MEASURES),
    *prefixed("next", WEEK_MEASURES),
    *prefixed("near", ("dd_cum", "radiation", "rh_mean", "temp_mean")),
    *prefixed("far", ("dd_cum", "temp_mean", "radiation", "rh_mean")),
)

# Features for climate similarity and for model input, each in feature vector order.
CLIMATE_FEATURES = ("dd_cum", "week", "dev_days", *WEATHER_FEATURES)
MODEL_FEATURES = ("generation", "year", *CLIMATE_FEATURES, *MOTH_LAGS)

_FORTNIGHT_MEASURES = ("temp_min", "temp_max", "twilight", "rh_mean")


def build_station_features(
    days: DataFrame,
    measures: Sequence[str] = WEEK_MEASURES,
    bands: Sequence[LagBand] = LIFE_STAGE_BANDS,
    cycles: bool = False,
    count: int = 0,
) -> DataFrame:
    """Add phenology, lag band means and weekly means to station days. All windows share one shuffle by station.

    Pass the row ``count`` from before deduplication so that a large table reuses that step's partitioning.
    """
    phenology = with_phenology(
        repartition_by_key(
            with_twilight(days).repartition("station_id"), count, "station_id"
        ),
        cycles,
    )
    return with_week_means(with_band_means(phenology, bands), measures)


def _build_labelled_features(
    history: History,
    run_date: date,
    keep: Callable[[DataFrame], DataFrame] | None = None,
    **feature_options
) -> DataFrame:
    weather = history.weather.filter(col("obs_date").between(HISTORY_START, run_date))
    captures = history.captures.filter(
        col("capture_date").between(HISTORY_START, run_date)
    )
    municipalities = history.municipalities.select(
        "municipality_id", "altitude_m", "station_id"
    )
    municipalities_with_plots = municipalities.join(
        history.plots.select("municipality_id").distinct(),
        "municipality_id",
        "left_semi",
    )
    count, visits = weather.count(), label_visit_days(captures, history.plots).join(
        municipalities, "municipality_id"
    )
    if keep:
        visits = keep(visits)
        visits = repartition_by_key(visits, visits.count(), "municipality_id")

    def join_features_to_visits(
        stations: Column, join_fn: Callable[..., DataFrame]
    ) -> DataFrame:
        days = deduplicate_station_days(weather.filter(stations), count)
        days = days.join(
            municipalities_with_plots.select("station_id").distinct(),
            "station_id",
            "left_semi",
        )
        return join_fn(
            build_station_features(days, count=count, **feature_options),
            visits.filter(stations),
            on="station_id",
            series="municipality_id",
            day="obs_date",
            event_day="capture_date",
            tolerance_days=VISIT_VALID_DAYS,
            count=count,
        )

    # Avoid reshuffling the wide feature rows, except for hot stations whose join fan-out is too large for one task.
    fanout_counts = (
        weather.groupBy("station_id")
        .count()
        .join(municipalities_with_plots, "station_id")
    )
    hot_stations = hot_keys(fanout_counts, "station_id", partitions.TASK_ROWS)
    is_hot = col("station_id").isin(hot_stations)
    non_hot_features = join_features_to_visits(~is_hot, asof_lookup)
    return (
        non_hot_features.unionByName(join_features_to_visits(is_hot, asof_join))
        if hot_stations
        else non_hot_features
    )


def training_features(
    history: History,
    run_date: date,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build the risk model's training table, using the next week's observed weather as a proxy for the forecast.

    Materialising the labelled visit days with ``keep`` frees the captures' shuffle data before the weather shuffle.
    """
    return _build_labelled_features(history, run_date, keep).select(
        "municipality_id",
        "altitude_m",
        "obs_date",
        *PHENOLOGY_COLUMNS,
        *WEATHER_FEATURES,
        *MOTH_LAGS,
        "capped_sum",
        "label",
    )


def fortnight_features(history: History, run_date: date) -> DataFrame:
    """Build the same training rows with five fortnight bands, twilight temperature and lagged labels as features."""
    return _build_labelled_features(
        history,
        run_date,
        measures=_FORTNIGHT_MEASURES,
        bands=FORTNIGHT_BANDS,
        cycles=True,
    ).select(
        *("municipality_id", "obs_date", *PHENOLOGY_COLUMNS, "capped_sum", "label"),
        *prefixed("past", _FORTNIGHT_MEASURES),
        *prefixed("next", _FORTNIGHT_MEASURES),
        *band_columns(FORTNIGHT_BANDS),
        *LABEL_LAGS,
    )


def find_affected_municipalities(
    history: History, stations: DataFrame, plots: DataFrame
) -> DataFrame:
    """Return the municipalities whose features depend on any of the given ``station_id`` or ``plot_id`` values."""
    by_weather = history.municipalities.join(
        stations.select("station_id").distinct(), "station_id", "left_semi"
    )
    by_traps = history.plots.join(
        plots.select("plot_id").distinct(), "plot_id", "left_semi"
    )
    return (
        by_weather.select("municipality_id")
        .union(by_traps.select("municipality_id"))
        .dropna()
        .distinct()
    )
