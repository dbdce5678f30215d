"""Z-score standardisation using the population standard deviation. Missing values are imputed as 0 (the mean)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    stddev_pop,
    transform,
    when,
)

# A feature with a standard deviation below this is treated as constant and is not divided by it.
MIN_STDDEV = 1e-9


@dataclass(frozen=True)
class Scaling:
    """Scaling statistics, fitted once and reused on new data. The lists are in feature order."""

    rows: int
    features: list[str]
    centres: list[float]
    spreads: list[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaling":
        """Fit on ``df``, whose features must be non-null. An empty input gives the identity scaling."""
        return cls.fit_and_count(df, features, lit(True))[0]

    @classmethod
    def fit_and_count(
        cls, df: DataFrame, features: Sequence[str], condition: Column
    ) -> tuple["Scaling", int]:
        """Fit the scaling and count the rows matching ``condition`` in a single pass."""
        summary = Summarizer.metrics("count", "mean", "variance").summary(
            array_to_vector(array(*features))
        )
        # Summarizer fails on empty input; grouping by a constant returns no rows instead.
        groups = df.groupBy(lit("all")).agg(summary, count_if(condition)).collect()
        if not groups:
            return (
                cls(0, list(features), [0.0] * len(features), [1.0] * len(features)),
                0,
            )
        _, (count, means, sample_variances), match_count = groups[0]
        stddevs = np.sqrt(sample_variances.toArray() * (count - 1) / count)
        scales = np.where(stddevs >= MIN_STDDEV, stddevs, 1.0)
        return (
            cls(count, list(features), means.toArray().tolist(), scales.tolist()),
            match_count,
        )

    def vector(self) -> Column:
        """Return the z-scores of the features as an array column."""
        return array(
            *(
                coalesce((col(name) - mean) / scale, lit(0.0))
                for name, mean, scale in zip(self.features, self.centres, self.spreads)
            )
        )


def standardise_per_date(
    df: DataFrame, date_col: str, features: Sequence[str]
) -> DataFrame:
    """Add a ``vector`` column with the z-scores of ``features``, computed within each ``date_col`` value."""
    z_scores = transform(
        array(*features).cast("array<double>"),
        lambda value, i: when(
            value.isNotNull() & (col("_spreads")[i] >= MIN_STDDEV),
            (value - col("_centres")[i]) / col("_spreads")[i],
        ).otherwise(0.0),
    )
    daily_stats = df.groupBy(date_col).agg(
        array(*map(avg, features)).alias("_centres"),
        array(*map(stddev_pop, features)).alias("_spreads"),
    )
    # Safe to broadcast: one row per date.
    return (
        df.join(broadcast(daily_stats), date_col)
        .withColumn("vector", z_scores)
        .drop("_centres", "_spreads")
    )


def z_score_columns(features: Sequence[str]) -> list[Column]:
    """Return the elements of ``vector`` as columns named ``z_<feature>``."""
    return [expr(f"vector[{index}] AS z_{name}") for index, name in enumerate(features)]
