"""Model features, from station weather to the balanced training set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from phenorisk.model import training_set
from phenorisk.model.training_set import Balance
from phenorisk.operators.scaling import z_score_columns
from phenorisk.plans import features, scoring
from phenorisk.plans.features import MODEL_FEATURES
from phenorisk.plans.weather import deduplicate_station_days
from phenorisk.plans.weather_means import (
    LIFE_STAGE_BANDS,
    WEEK_MEASURES,
    band_columns,
    prefixed,
)
from phenorisk.settings import RUN_DATE, SEED
from phenorisk.sources.schemas import MUNICIPALITY_DAY_KEY, STATION_DAY_KEY
from phenorisk.sources.store import read_history, read_table


def _load_station_features(
    spark: SparkSession, data_dir: str, **feature_options
) -> DataFrame:
    weather = read_table(spark, data_dir, "weather_daily")
    row_count = weather.count()
    return features.build_station_features(
        deduplicate_station_days(weather, row_count), count=row_count, **feature_options
    )


def weekly_weather_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean weather over the past week and the next week for every station and day."""
    measures = (*WEEK_MEASURES, "radiation", "twilight")
    means = _load_station_features(spark, data_dir, measures=measures)
    return means.select(
        *STATION_DAY_KEY, *prefixed("past", measures), *prefixed("next", measures)
    )


def lagged_band_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean conditions over the pupal (``near``) and larval (``far``) lag bands for every station and day."""
    means = _load_station_features(spark, data_dir)
    return means.select(*STATION_DAY_KEY, *band_columns(LIFE_STAGE_BANDS))


def fortnight_features(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Build an alternative training table with five fortnight bands, twilight temperature and lagged labels."""
    return features.fortnight_features(read_history(spark, data_dir), run_date)


def scoring_features(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Return each municipality's model features for ``as_of`` (default: the latest capture date)."""
    forecasts = read_table(spark, data_dir, "forecasts")
    return scoring.build_current_features(
        read_history(spark, data_dir), forecasts, as_of
    ).select(*scoring.SCORING_COLUMNS)


def _load_training_vectors(
    spark: SparkSession, data_dir: str, run_date: date
) -> tuple[DataFrame, Balance]:
    training_rows, _ = training_set.build_training_rows(
        read_history(spark, data_dir), run_date
    )
    vectors, _, balance = training_set.standardise_training_rows(training_rows)
    return vectors, balance


def training_vectors(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the standardised feature matrix with its labels, before class balancing."""
    vectors, _ = _load_training_vectors(spark, data_dir, run_date)
    return vectors.select(
        *MUNICIPALITY_DAY_KEY, "label", *z_score_columns(MODEL_FEATURES)
    )


def synthetic_minority_rows(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, seed: int = SEED
) -> DataFrame:
    """Return the synthetic minority-class rows, each with the keys of the two real rows it was interpolated from."""
    vectors, balance = _load_training_vectors(spark, data_dir, run_date)
    return training_set.oversample_minority(vectors, balance, seed).select(
        "sample_no",
        "label",
        col("base.municipality_id").alias("base_municipality_id"),
        col("base.obs_date").alias("base_date"),
        col("neighbour.municipality_id").alias("neighbour_municipality_id"),
        col("neighbour.obs_date").alias("neighbour_date"),
        "step",
        *z_score_columns(MODEL_FEATURES),
    )


def balanced_training_set(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, seed: int = SEED
) -> DataFrame:
    """Return the random forest's training set: the oversampled minority class and the undersampled majority class."""
    vectors, balance = _load_training_vectors(spark, data_dir, run_date)
    return training_set.balance_classes(vectors, balance, seed).select(
        *MUNICIPALITY_DAY_KEY,
        col("sample_no").isNotNull().alias("synthetic"),
        "label",
        *z_score_columns(MODEL_FEATURES),
    )
