"""Helpers for reading input files as a stream and writing its micro-batches to a table."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from phenorisk.sources.schemas import get_schema_ddl
from phenorisk.sources.store import Store
from phenorisk.sources.table import StoredTable

# State is never evicted, so it must be kept off-heap. Tracking its row count would add a read to every write.
_STATE_SETTINGS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query retains the settings it started with."""
    settings = {
        f"spark.sql.streaming.stateStore.{key}": value
        for key, value in _STATE_SETTINGS.items()
    }
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def read_input_stream(
    store: Store, table_name: str, files_per_batch: int | None
) -> DataFrame:
    """Read an input table's files as a stream, using its declared schema."""
    reader = store.spark.readStream.schema(get_schema_ddl(table_name))
    # By default, Spark skips files modified more than a week before the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A glob pattern lets the path match either a single file or a folder.
    return reader.parquet(f"{store.data_dir}/{{{table_name}.parquet}}")


def stream_into_table(
    table: StoredTable,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
) -> DataFrame:
    """Call ``process_batch`` with each micro-batch and its ID to update ``table``; return the table on termination.

    The checkpoint is stored with the table. After a restart, the last batch may be replayed with the same rows and ID.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", f"{table.path}/stream_progress")
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _state_store_defaults(table.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if not table.exists:
        # No input has arrived yet. Process an empty batch, numbered before the first, to initialize the schema.
        process_batch(table.spark.createDataFrame([], stream_df.schema), -1)
    return table.read()
