"""Tests for shuffle cleanup, which ensures a long job retains shuffle files for only one step at a time."""

import pytest
from pyspark.errors import PySparkException
from phenorisk.sources import scratch
from tests.shuffle_files import leaves_shuffled


def test_spool_cleans_up_shuffle_files_and_restores_session_config(spark):
    df = spark.range(1000).repartition(3)
    original_conf = spark.conf.getAll
    with leaves_shuffled(spark, at_most=0):
        spooled_df = scratch.spool(df)
    assert sorted(spooled_df.collect()) == sorted(df.collect())
    with pytest.raises(PySparkException):
        scratch.spool(df.select("id", "id"))
    assert spark.conf.get(scratch._SHUFFLE_CLEANUP) == original_conf.get(
        scratch._SHUFFLE_CLEANUP, "false"
    )


def test_checkpoint_cleans_up_shuffle_files_and_preserves_partitions(spark):
    df = spark.range(1000).repartition(3, "id").sortWithinPartitions("id")
    with leaves_shuffled(spark, at_most=0):
        checkpointed_df = scratch.checkpoint(df)
    assert checkpointed_df.rdd.glom().collect() == df.rdd.glom().collect()
