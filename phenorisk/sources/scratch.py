"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_local_temp_dir() -> str:
    """Create a local temporary directory that is deleted on process exit. Only for single-machine sessions."""
    temp_dir = tempfile.mkdtemp(prefix="phenorisk-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session without one gets a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = create_local_temp_dir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage for reuse, and clean up its shuffle files."""
    get_checkpoint_dir(frame.sparkSession)
    with _shuffle_cleanup_enabled(frame.sparkSession):
        # A DataFrame reads the cleanup setting at creation, so create a new one with select("*").
        return frame.select("*").checkpoint()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends, instead of at a later garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP).lower() == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, "false")


def spool(frame: DataFrame) -> DataFrame:
    """Materialise ``frame`` as compressed Parquet and read it back.

    Use instead of :func:`checkpoint` for large results whose partitioning and order do not matter. The output
    directory is deleted on process exit, and shuffle files are cleaned up immediately.
    """
    spark = frame.sparkSession
    output_dir = new_run_folder(frame.sparkSession)
    with _shuffle_cleanup_enabled(spark):
        frame.write.parquet(output_dir, compression="zstd")
    path = spark._jvm.org.apache.hadoop.fs.Path(output_dir)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(frame.schema).parquet(output_dir)
