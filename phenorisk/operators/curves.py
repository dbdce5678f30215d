"""Vectorised logistic curve fitting for many small groups."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, size, sort_array, struct

from phenorisk.operators.kernels import fit_logistic


def fit_logistic_curves(
    points: DataFrame, keys: Sequence[str], l2_penalty: float
) -> DataFrame:
    """Fit ``y = 1 / (1 + exp(-intercept - slope * x))`` per group, for proportions ``y`` between 0 and 1.

    The fit minimises the log loss plus ``l2_penalty`` times the squared coefficients. Each group is collected into one
    row, so its size must be bounded, e.g. to one point per day. All groups in an Arrow batch are solved together.
    """

    @arrow_udf("intercept double, slope double")
    def fit_batch(curves: pa.Array) -> pa.Array:
        x, y = (values.to_numpy() for values in curves.flatten().flatten())
        intercept, slope = fit_logistic(
            curves.value_parent_indices().to_numpy(), x, y, l2_penalty
        )
        return pa.StructArray.from_arrays(
            [intercept, slope], names=["intercept", "slope"]
        )

    curves = points.groupBy(*keys).agg(
        sort_array(collect_list(struct("x", "y"))).alias("curve")
    )
    fitted = curves.select(
        *keys, size("curve").alias("points"), fit_batch("curve").alias("fit")
    )
    return fitted.select(*keys, "points", "fit.intercept", "fit.slope")
