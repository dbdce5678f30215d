"""Evaluate random forests on a held-out season and measure feature drift."""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, stddev_pop, when

from phenorisk.model.forest import Trainer
from phenorisk.operators.scaling import MIN_STDDEV
from phenorisk.sources.scratch import checkpoint


class Trial(NamedTuple):
    trees: int
    max_depth: int
    train_rows: int
    test_rows: int
    roc_area: float | None
    brier: float


def split_last_season(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into train (earlier years) and test (last year). Adjacent days are too correlated for a random split."""
    last_year = df.agg(F.max("year")).first()[0]
    return df.filter(col("year") < last_year), df.filter(col("year") == last_year)


def compute_roc_auc(predictions: DataFrame) -> float | None:
    """Return the exact ROC AUC of ``probability`` against ``label``, or None unless both classes are present."""
    if predictions.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(predictions)


def grid_search_forests(
    trainer: Trainer,
    test_df: DataFrame,
    tree_counts: Sequence[int],
    depths: Sequence[int],
) -> list[Trial]:
    """Fit and evaluate a forest for each tree count and depth. Sort by ascending Brier score, then complexity."""

    def run_trial(num_trees: int, depth: int) -> Trial:
        predictions = checkpoint(
            trainer.fit(num_trees, depth).score(test_df).select("label", "probability")
        )
        test_count, brier = predictions.agg(
            count("*"), avg((col("probability") - col("label")) ** 2)
        ).first()
        return Trial(
            num_trees,
            depth,
            trainer.scaling.rows,
            test_count,
            compute_roc_auc(predictions),
            brier,
        )

    trials = (
        run_trial(num_trees, depth) for num_trees, depth in product(tree_counts, depths)
    )
    return sorted(trials, key=lambda trial: (trial.brier, trial.trees, trial.max_depth))


def compute_feature_drift(
    scoring_df: DataFrame, training_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's mean shift from training to scoring data, in training standard deviations."""

    def unpivot_features(df: DataFrame, is_current: bool) -> DataFrame:
        values = [col(name).cast("double").alias(name) for name in features]
        return df.unpivot([], values, "feature", "value").withColumn(
            "current", lit(is_current)
        )

    current = when(col("current"), col("value"))
    reference = when(~col("current"), col("value"))
    return (
        unpivot_features(scoring_df, True)
        .unionByName(unpivot_features(training_df, False))
        .groupBy("feature")
        .agg(
            count_if("current").alias("scoring_rows"),
            (count_if("current") - count(current)).alias("null_rows"),
            avg(current).alias("scoring_mean"),
            avg(reference).alias("training_mean"),
            when(
                stddev_pop(reference) >= MIN_STDDEV,
                (avg(current) - avg(reference)) / stddev_pop(reference),
            ).alias("shift"),
        )
    )
