"""Explain random forest predictions as per-feature contributions along each row's decision paths.

A node's ``level`` is the fraction of its training samples with label 1. The change in level at each step of a path
is attributed to the split feature, so the root's level plus the contributions equals the leaf's level.
Contributions are precomputed per leaf, so explaining a row only requires summing over the leaves it reaches.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    sequence,
)

from phenorisk.model.forest import RiskModel
from phenorisk.operators.kernels import as_matrix

CONTRIBUTION_SCHEMA = (
    "municipality_id bigint, feature_no int, feature string, feature_value double, filled boolean, "
    "contribution double, baseline double, probability double"
)


@dataclass(frozen=True)
class LeafCredits:
    """Per-leaf feature contributions. Hyperparameters bound their size: 132 trees of depth 7 take under 4 MB."""

    # Mean positive rate of the root nodes.
    baseline: float
    # One matrix per tree (leaves from left to right, by features), holding its share of the mean contributions.
    trees: list[np.ndarray]

    @classmethod
    def of(cls, nodes: Iterable[Row], num_features: int) -> "LeafCredits":
        """Build from :func:`~phenorisk.model.forest.saved_nodes`, which lists parents before their children."""
        root_levels, trees, pending = [], [], {}
        for node in nodes:
            if node.id == 0:
                root_levels.append(node.level)
                trees.append([])
                contributions = np.zeros(num_features)
            else:
                parent, contributions = pending.pop(node.id)
                contributions[parent.feature] += node.level - parent.level
            if node.left < 0:
                trees[-1].append(contributions)
            else:
                pending |= {
                    child: (node, contributions.copy())
                    for child in (node.left, node.right)
                }
        # A tree with an empty bootstrap sample has no level and is excluded from the forest's mean.
        valid_levels = [level for level in root_levels if level is not None]
        return cls(
            float(np.mean(valid_levels)),
            [np.array(leaves) / len(valid_levels) for leaves in trees],
        )


def compute_feature_contributions(
    model: RiskModel, nodes: Iterable[Row], df: DataFrame, zero_if_null: Iterable[str]
) -> DataFrame:
    """Return the model's input value and its ``contribution`` for each scoring row and feature.

    Nulls are flagged as ``filled`` and imputed with 0 for features in ``zero_if_null``, or the training mean otherwise.
    """
    features = model.scaling.features
    contributions = LeafCredits.of(nodes, len(features))
    trees = df.sparkSession.sparkContext.broadcast(contributions.trees)

    @arrow_udf("array<double>")
    def sum_contributions(leaves: pa.Array) -> pa.Array:
        leaf_indices = as_matrix(leaves).astype(np.intp).T
        return pa.array(
            list(sum(tree[leaf] for tree, leaf in zip(trees.value, leaf_indices)))
        )

    flagged = df.withColumn("filled", array(*map(isnull, features))).fillna(
        0, list(zero_if_null)
    )
    values = (
        coalesce(col(name).cast("double"), lit(mean))
        for name, mean in zip(features, model.scaling.centres)
    )
    explained = model.score(flagged, leaves="leaves").withColumns(
        {
            "feature_no": sequence(lit(1), lit(len(features))),
            "feature": lit(features),
            "feature_value": array(*values),
            "contribution": sum_contributions("leaves"),
        }
    )
    per_feature = inline(
        arrays_zip("feature_no", "feature", "feature_value", "filled", "contribution")
    )
    return explained.select(
        "municipality_id",
        per_feature,
        lit(contributions.baseline).alias("baseline"),
        "probability",
    )
