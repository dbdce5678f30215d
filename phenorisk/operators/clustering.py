"""Reproducible k-means on MLlib, with no empty clusters."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from phenorisk.operators.ordering import number_rows
from phenorisk.operators.sampling import fixed_layout
from phenorisk.sources.scratch import checkpoint

log = logging.getLogger(__name__)

MAX_ITERATIONS = 300
MAX_STARTS = 10

# The fit has converged when no centre moves farther than this. Assumes standardised features.
CENTRE_TOLERANCE = 1e-3


def with_clusters(df: DataFrame, key: str, k: int, seed: int) -> DataFrame:
    """Add ``cluster`` by grouping the ``vector`` arrays into ``k`` clusters, or one per distinct vector if fewer.

    Duplicate vectors are fitted as one weighted point. The data layout depends on the unique ``key`` rather than on
    the vectors, whose low-order bits can vary. A fit that leaves a cluster empty is retried with the next seed.
    """
    points = checkpoint(
        df.groupBy("vector").agg(
            F.min(key).alias(key), count("*").cast("double").alias("weight")
        )
    )
    distinct_count = points.count()
    if distinct_count <= k:
        assignments = number_rows(points, [key], "cluster").select("vector", "cluster")
        return df.join(broadcast(assignments), "vector")

    features = array_to_vector("vector")
    points = fixed_layout(points, [key], distinct_count).withColumn(
        "features", features
    )
    estimator = KMeans(
        k=k,
        maxIter=MAX_ITERATIONS,
        tol=CENTRE_TOLERANCE,
        weightCol="weight",
        predictionCol="cluster",
    )
    for attempt in range(MAX_STARTS):
        model = estimator.setSeed(seed + attempt).fit(points)
        if model.summary.numIter >= MAX_ITERATIONS:
            log.warning(
                "k-means was stopped after %d iterations, before its centres had settled",
                MAX_ITERATIONS,
            )
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(df.withColumn("features", features)).drop("features")
    raise RuntimeError(f"k-means left a cluster empty from each of {MAX_STARTS} starts")
