"""Climate similarity between municipalities on the scoring date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from phenorisk.operators.joins import filter_by_values
from phenorisk.operators.neighbours import Search
from phenorisk.operators.scaling import z_score_columns
from phenorisk.plans import climate, published, scoring
from phenorisk.plans.features import CLIMATE_FEATURES
from phenorisk.queries.traps import monitored_municipalities
from phenorisk.settings import SEED
from phenorisk.sources.scratch import checkpoint
from phenorisk.sources.store import read_history, read_table


def _load_climate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    features = scoring.build_current_features(
        read_history(spark, data_dir), read_table(spark, data_dir, "forecasts")
    )
    return climate.climate_vectors(features)


def _load_latest_scores(
    spark: SparkSession, data_dir: str, vectors: DataFrame
) -> DataFrame:
    return checkpoint(
        published.get_latest_donor_scores(
            read_table(spark, data_dir, "predictions"), vectors
        )
    )


def climate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's current climate as z-scores, so those with and without traps can be compared."""
    return _load_climate_vectors(spark, data_dir).select(
        "municipality_id", "donor", *z_score_columns(CLIMATE_FEATURES)
    )


def nearest_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three monitored municipalities most similar in climate to each unmonitored one."""
    return climate.nearest_donors(_load_climate_vectors(spark, data_dir)).drop("as_of")


def approx_nearest_donors(
    spark: SparkSession, data_dir: str, *, slack: float = 2.0, seed: int = SEED
) -> DataFrame:
    """Find approximate nearest donors. Faster on very large networks, but may return a slightly more distant donor."""
    return climate.nearest_donors(
        _load_climate_vectors(spark, data_dir), Search(slack, seed)
    ).drop("as_of")


def interpolated_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a risk map without a model by interpolating the latest published scores by current climate similarity."""
    vectors = _load_climate_vectors(spark, data_dir)
    return climate.spread_risk(_load_latest_scores(spark, data_dir, vectors), vectors)


def chosen_donor_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    donor_ids: Sequence[int] | None = None,
    max_idle_days: int = 7
) -> DataFrame:
    """Interpolate the selected donors' latest scores to all other municipalities, including those with idle traps.

    Without ``donor_ids``, the donors are municipalities with a capture within ``max_idle_days`` of the latest one.
    """
    vectors = _load_climate_vectors(spark, data_dir)
    if donor_ids is None:
        donors = monitored_municipalities(spark, data_dir).filter(
            col("idle_days") <= max_idle_days
        )
    else:
        donors = filter_by_values(vectors, "municipality_id", donor_ids)
    return climate.spread_from_chosen(
        _load_latest_scores(spark, data_dir, vectors),
        vectors,
        donors.select("municipality_id"),
    )


def interpolation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate interpolation with leave-one-out validation over the monitored municipalities."""
    vectors = _load_climate_vectors(spark, data_dir)
    return climate.leave_one_out(_load_latest_scores(spark, data_dir, vectors), vectors)


def climate_zones(
    spark: SparkSession, data_dir: str, *, zones: int = 8, seed: int = SEED
) -> DataFrame:
    """Cluster municipalities by current climate. Zones with few donors show where new traps are needed."""
    return climate.climate_zones(_load_climate_vectors(spark, data_dir), zones, seed)
