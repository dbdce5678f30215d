"""Build a Spark session tuned for these jobs. They also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let AQE split joins on skewed keys, such as a station that serves many municipalities.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2000 partitions, Spark otherwise records only the average block size, which hides the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Reply bodies and weather series compress well, so a small shuffle block can still be expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job generates several hundred classes. If the codegen cache evicts them, every micro-batch recompiles them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, with ``settings`` overriding the recommended defaults."""
    builder = SparkSession.builder.appName("phenorisk").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
