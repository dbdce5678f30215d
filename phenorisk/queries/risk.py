"""Queries for published risk history and the coverage of the next risk map."""

from pyspark.sql import DataFrame, SparkSession

from phenorisk.plans import published, scoring
from phenorisk.queries.traps import capture_day_lags
from phenorisk.sources.store import read_history, read_table


def prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate published predictions to one row per municipality and date, handling reruns and failed estimates."""
    return published.deduplicate_predictions(read_table(spark, data_dir, "predictions"))


def prediction_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate published predictions against trap data: hits, misses, false alarms and Brier score per date."""
    return published.prediction_skill(
        prediction_history(spark, data_dir), capture_day_lags(spark, data_dir)
    )


def risk_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each municipality's continuous at-risk periods, which are when growers apply treatments."""
    return published.risk_episodes(prediction_history(spark, data_dir))


def warning_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each trap-confirmed outbreak had a published warning, and its lead time in days."""
    outbreaks = published.find_confirmed_outbreaks(capture_day_lags(spark, data_dir))
    return published.warning_lead_times(prediction_history(spark, data_dir), outbreaks)


def outbreak_areas(
    spark: SparkSession, data_dir: str, *, radius_km: float = 8.0
) -> DataFrame:
    """Cluster neighbouring at-risk municipalities into areas per date, so that they can coordinate treatment."""
    municipalities = read_table(spark, data_dir, "municipalities")
    return published.find_outbreak_areas(
        prediction_history(spark, data_dir), municipalities, radius_km
    )


def risk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each municipality's risk will be scored or interpolated, or why the map will exclude it."""
    return scoring.risk_coverage(read_history(spark, data_dir))
