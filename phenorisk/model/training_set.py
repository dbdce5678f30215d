"""Build the random forest's scaled, class-balanced training set from the feature table."""

import logging
import math
from dataclasses import dataclass
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit

from phenorisk.operators.sampling import exact_sample, synthetic_rows
from phenorisk.operators.scaling import Scaling
from phenorisk.plans.features import MODEL_FEATURES, History, training_features
from phenorisk.sources.schemas import MUNICIPALITY_DAY_KEY
from phenorisk.sources.scratch import spool

log = logging.getLogger(__name__)

# Labels and week-ahead data are not yet available for the most recent days.
SETTLING_DAYS = 7

# Minority-to-majority ratios after oversampling, and after the subsequent undersampling of the majority class.
OVERSAMPLED_RATIO = Fraction("0.6")
UNDERSAMPLING_RATIO = Fraction("0.9")

SMOTE_NEIGHBOURS = 5


def build_training_rows(history: History, run_date: date) -> tuple[DataFrame, int]:
    """Return rows at least ``SETTLING_DAYS`` old with no null features, and the number dropped for nulls."""
    labelled = training_features(history, run_date, keep=spool)
    eligible = labelled.filter(col("obs_date") <= run_date - timedelta(SETTLING_DAYS))
    eligible = spool(eligible.select(*MUNICIPALITY_DAY_KEY, "label", *MODEL_FEATURES))
    has_nulls = expr(" OR ".join(f"{name} IS NULL" for name in MODEL_FEATURES))
    total_count, dropped_count = eligible.agg(count("*"), count_if(has_nulls)).first()
    log.info(
        "%d training rows kept, %d dropped for null features",
        total_count - dropped_count,
        dropped_count,
    )
    return eligible.filter(~has_nulls), dropped_count


@dataclass(frozen=True)
class Balance:
    """Row counts per class, before and after resampling."""

    minority_label: int
    minority: int
    majority: int

    @classmethod
    def of(cls, total_count: int, positive_count: int) -> "Balance":
        return cls(
            int(2 * positive_count <= total_count),
            *sorted((positive_count, total_count - positive_count)),
        )

    @property
    def synthetic(self) -> int:
        """The number of synthetic minority rows to generate. SMOTE needs at least two real rows."""
        return (
            max(0, math.floor(OVERSAMPLED_RATIO * self.majority - self.minority))
            if self.minority > 1
            else 0
        )

    @property
    def kept_majority(self) -> int:
        return min(
            self.majority,
            math.floor((self.minority + self.synthetic) / UNDERSAMPLING_RATIO),
        )

    @property
    def balanced_rows(self) -> int:
        return self.minority + self.synthetic + self.kept_majority


def standardise_training_rows(df: DataFrame) -> tuple[DataFrame, Scaling, Balance]:
    """Return rows of key, ``label`` and standardised ``vector``, plus the scaling and class balance from one pass."""
    scaling, positive_count = Scaling.fit_and_count(
        df, MODEL_FEATURES, col("label") == 1
    )
    vectors = df.select(
        *MUNICIPALITY_DAY_KEY, "label", scaling.vector().alias("vector")
    )
    return vectors, scaling, Balance.of(scaling.rows, positive_count)


def oversample_minority(vectors: DataFrame, balance: Balance, seed: int) -> DataFrame:
    """Generate SMOTE rows, each with its ``label`` and the two real rows it was interpolated from."""
    minority_df = vectors.filter(col("label") == balance.minority_label)
    synthetic_df = synthetic_rows(
        minority_df, MUNICIPALITY_DAY_KEY, balance.synthetic, SMOTE_NEIGHBOURS, seed
    )
    return synthetic_df.withColumn("label", lit(balance.minority_label))


def balance_classes(vectors: DataFrame, balance: Balance, seed: int) -> DataFrame:
    """Union all minority rows, a uniform sample of majority rows, and synthetic rows keyed by ``sample_no``."""
    is_minority = col("label") == balance.minority_label
    majority_sample = exact_sample(
        vectors.filter(~is_minority), MUNICIPALITY_DAY_KEY, balance.kept_majority, seed
    )
    real_df = (
        vectors.filter(is_minority)
        .unionByName(majority_sample)
        .withColumn("sample_no", lit(None).cast("long"))
    )
    if not balance.synthetic:
        return real_df
    synthetic_df = oversample_minority(vectors, balance, seed).select(
        "label", "vector", "sample_no"
    )
    return real_df.unionByName(synthetic_df, allowMissingColumns=True)
