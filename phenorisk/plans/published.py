"""Temporal and spatial analysis of published risk predictions, and their evaluation against trap data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    lag,
    max_by,
    min_by,
    struct,
    when,
)

from phenorisk.functions.flags import ALERT_MOTH_THRESHOLD
from phenorisk.operators.joins import asof_join
from phenorisk.operators.spatial import find_connected_areas
from phenorisk.plans.labels import VISIT_VALID_DAYS
from phenorisk.plans.places import filter_geolocated

# A risk episode ends when the gap between published predictions exceeds this many days.
EPISODE_GAP_DAYS = 7

# Maximum gap between alert days in the same outbreak, and the number of days ahead that a warning covers.
OUTBREAK_GAP_DAYS = WARNING_DAYS = 7


def deduplicate_predictions(predictions: DataFrame) -> DataFrame:
    """Drop failed predictions and deduplicate by municipality and date, keeping each column's maximum across reruns."""
    return (
        predictions.filter(col("probability").isNotNull())
        .groupBy("municipality_id", "risk_date")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("probability", "detected", "at_risk")
            ),
            count("*").alias("stored_rows"),
        )
    )


def get_latest_donor_scores(predictions: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return the latest trap-based (not interpolated) score up to ``as_of`` for each donor in ``vectors``."""
    donors = vectors.filter("donor").select("municipality_id", "as_of")
    trap_scores = deduplicate_predictions(predictions).filter(
        col("detected").isNotNull()
    )
    donor_scores = trap_scores.join(donors, "municipality_id").filter(
        "risk_date <= as_of"
    )
    return donor_scores.groupBy("municipality_id", "as_of").agg(
        *(max_by(name, "risk_date").alias(name) for name in ("probability", "detected"))
    )


def prediction_skill(history: DataFrame, labelled_days: DataFrame) -> DataFrame:
    """Compute the daily confusion matrix and Brier score of published risk against the latest visit's label."""
    labelled_predictions = asof_join(
        history,
        labelled_days.select("municipality_id", "capture_date", "label"),
        on="municipality_id",
        series="municipality_id",
        day="risk_date",
        event_day="capture_date",
        tolerance_days=VISIT_VALID_DAYS,
    )
    predicted_positive = col("at_risk") == 1
    actual_positive = col("label") == 1
    return labelled_predictions.groupBy("risk_date").agg(
        count_if(predicted_positive & actual_positive).alias("hits"),
        count_if(predicted_positive & ~actual_positive).alias("false_alarms"),
        count_if(~predicted_positive & actual_positive).alias("misses"),
        count_if(~predicted_positive & ~actual_positive).alias("quiet"),
        avg((col("probability") - col("label")) ** 2).alias("brier"),
    )


def _with_episode_start(history: DataFrame) -> DataFrame:
    """Add ``start_date``, which for an at-risk row is the first date of its risk episode."""
    date_window = Window.partitionBy("municipality_id").orderBy("risk_date")
    gap_days = datediff("risk_date", lag("risk_date").over(date_window))
    continues_episode = (
        (lag("at_risk").over(date_window) == 1) & (gap_days <= EPISODE_GAP_DAYS)
    ).eqNullSafe(True)
    with_starts = history.withColumn(
        "start_date", when(~continues_episode, col("risk_date"))
    )
    return with_starts.withColumn("start_date", F.max("start_date").over(date_window))


def risk_episodes(history: DataFrame) -> DataFrame:
    """Return one row per municipality and continuous risk episode, with its length and peak."""
    return (
        _with_episode_start(history)
        .filter("at_risk = 1")
        .groupBy("municipality_id", "start_date")
        .agg(
            F.max("risk_date").alias("end_date"),
            count("*").cast("int").alias("published_days"),
            F.max("probability").alias("peak_probability"),
            min_by("risk_date", struct(-col("probability"), "risk_date")).alias(
                "peak_date"
            ),
        )
    )


def find_confirmed_outbreaks(labelled_days: DataFrame) -> DataFrame:
    """Group each municipality's visit days at the alert threshold into outbreaks (``onset_date`` to ``end_date``)."""
    date_window = Window.partitionBy("municipality_id").orderBy("capture_date")
    continues_outbreak = (
        datediff("capture_date", lag("capture_date").over(date_window))
        <= OUTBREAK_GAP_DAYS
    ).eqNullSafe(True)
    return (
        labelled_days.filter(col("capped_sum") == ALERT_MOTH_THRESHOLD)
        .withColumn("onset_date", when(~continues_outbreak, col("capture_date")))
        .withColumn("onset_date", F.max("onset_date").over(date_window))
        .groupBy("municipality_id", "onset_date")
        .agg(
            F.max("capture_date").alias("end_date"),
            count("*").cast("int").alias("confirmed_days"),
        )
    )


def warning_lead_times(history: DataFrame, outbreaks: DataFrame) -> DataFrame:
    """Add each outbreak's warning status, date and lead time, using the latest prediction in the week before onset."""
    effective_from = date_add("risk_date", 1).alias("in_force_from")
    joined = asof_join(
        outbreaks,
        _with_episode_start(history).select(
            "municipality_id", effective_from, "at_risk", "start_date"
        ),
        on="municipality_id",
        series="municipality_id",
        day="onset_date",
        event_day="in_force_from",
        tolerance_days=WARNING_DAYS - 1,
        how="left",
    )
    has_warning = col("at_risk") == 1
    warning_date = when(has_warning, col("start_date"))
    return joined.select(
        *outbreaks.columns,
        when(has_warning.isNull(), "unpublished")
        .when(has_warning, "warned")
        .otherwise("missed")
        .alias("status"),
        warning_date.alias("warning_date"),
        datediff("onset_date", warning_date).alias("lead_days"),
    )


def find_outbreak_areas(
    history: DataFrame, municipalities: DataFrame, radius_km: float
) -> DataFrame:
    """Group each date's at-risk municipalities into connected components, linking those within ``radius_km``."""
    at_risk = history.filter("at_risk = 1").join(
        filter_geolocated(municipalities), "municipality_id"
    )
    areas = find_connected_areas(
        at_risk.withColumnRenamed("municipality_id", "id"), ["risk_date"], radius_km
    )
    return areas.withColumnRenamed("id", "municipality_id")
