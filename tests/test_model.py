"""Tests for class balancing and random forest training and evaluation."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from phenorisk.model import evaluation
from phenorisk.model.training_set import balance_classes, standardise_training_rows
from phenorisk.plans.features import MODEL_FEATURES
from tests.tables import collect_sorted_tuples

KEY_COLUMNS = ["municipality_id", "obs_date"]


def roc_area(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    num_negatives = (1 - labels).sum()
    return (
        scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * num_negatives)


def create_random_labeled_df(spark, num_negatives, num_positives):
    labels = np.repeat([0, 1], [num_negatives, num_positives])
    features = (
        np.random.default_rng(1).normal(size=(len(labels), len(MODEL_FEATURES)))
        + labels[:, None] / 2
    )
    pdf = pd.DataFrame(features, columns=MODEL_FEATURES)
    return spark.createDataFrame(
        pdf.assign(municipality_id=pdf.index, obs_date=date(2025, 5, 1), label=labels)
    )


@pytest.mark.parametrize(
    "before, after",
    [
        ((1000, 100), {0: 666, 1: 600}),
        ((3, 100), {0: 60, 1: 66}),
        ((100, 70), {0: 77, 1: 70}),
        ((40, 40), {0: 40, 1: 40}),
        ((40, 1), {0: 1, 1: 1}),
        ((40, 0), {}),
    ],
)
def test_class_counts_after_balancing(spark, before, after):
    vectors_df, _, class_balance = standardise_training_rows(
        create_random_labeled_df(spark, *before)
    )
    assert (
        dict(
            balance_classes(vectors_df, class_balance, seed=1)
            .groupBy("label")
            .count()
            .collect()
        )
        == after
    )


def test_roc_auc_counts_ties_as_half(spark):
    scored_df = spark.createDataFrame(
        [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, probability double"
    )
    assert evaluation.compute_roc_auc(scored_df) == 0.875
    assert evaluation.compute_roc_auc(scored_df.where("label = 1")) is None
