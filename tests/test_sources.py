import os
import random
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from phenorisk.sources.commits import CommitLog, ConcurrentWriteError
from phenorisk.sources.layout import Layout
from phenorisk.sources.scratch import new_run_folder
from phenorisk.sources.store import read_table
from phenorisk.sources.table import StoredTable
from tests.comparison import assert_same_rows
from tests.tables import day, collect_sorted_tuples


def create_key_value_df(spark, rows):
    return spark.createDataFrame(rows, "key long, value long").coalesce(1)


@pytest.fixture
def table(spark, store_dir):
    stored_table = StoredTable(spark, store_dir, Layout(["key"], partition="key % 3"))
    stored_table.replace(
        create_key_value_df(spark, [(1, 10), (1, 10), (2, 20), (3, None)])
    )
    return stored_table


def test_write_sequence_matches_in_memory_model(spark, table):
    rng, expected = random.Random(1), collect_sorted_tuples(table.read())
    for step, operation in enumerate(
        ["delete"] * 4 + ["append", "merge", "delete"] * 3, 100
    ):
        new_rows = (
            [(rng.randrange(6), step) for _ in range(2)]
            if operation != "delete"
            else []
        )
        removed_rows = [(rng.randrange(3, 7), 0)] if operation != "append" else []
        if operation == "append":
            table.append(create_key_value_df(spark, new_rows))
        elif operation == "merge":
            table.merge(
                create_key_value_df(spark, new_rows),
                remove=create_key_value_df(spark, removed_rows),
            )
            removed_rows += new_rows
        else:
            table.merge(
                create_key_value_df(spark, []),
                remove=create_key_value_df(spark, removed_rows),
            )
        expected = [
            row for row in expected if row[0] not in dict(removed_rows)
        ] + new_rows
        assert_same_rows(
            StoredTable(spark, table.path).read(), create_key_value_df(spark, expected)
        )
    assert_same_rows(
        spark.read.parquet(*table.folders_in_use()),
        create_key_value_df(spark, expected),
    )


def test_failed_write_leaves_data_and_metadata_unchanged(spark, table):
    original_rows = collect_sorted_tuples(table.read())
    with pytest.raises(PySparkException):
        table.merge(
            create_key_value_df(spark, [(1, 0)]).withColumn(
                "value", raise_error("stopped").cast("long")
            ),
            batch_no=7,
        )
    reopened_table = StoredTable(spark, table.path)
    assert (collect_sorted_tuples(reopened_table.read()), reopened_table.notes) == (
        original_rows,
        {},
    )


def test_snapshot_is_isolated_from_later_writes(spark, table):
    snapshot_df = table.read()
    table.merge(snapshot_df.limit(0), remove=snapshot_df)
    assert (snapshot_df.count(), table.read().count()) == (4, 0)


def test_merge_rewrites_only_affected_partitions_and_read_is_single_scan(
    spark, table, capsys
):
    unaffected_dirs = table.folders_in_use(["0"])
    table.merge(
        create_key_value_df(spark, [(4, 40)]),
        remove=create_key_value_df(spark, [(2, 0)]),
    )
    assert table.folders_in_use(["0"]) == unaffected_dirs
    assert collect_sorted_tuples(table.read(["1", "2"])) == [(1, 10), (1, 10), (4, 40)]
    table.read().explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Exchange" not in plan


def test_replace_partitions_overwrites_entire_partition(spark, table):
    table.replace_partitions(create_key_value_df(spark, [(4, 40)]))
    assert collect_sorted_tuples(table.read()) == [(2, 20), (3, None), (4, 40)]


def test_noop_writes_do_not_commit_new_version(spark, table):
    table.append_missing(create_key_value_df(spark, [(1, 99)]))
    table.merge(create_key_value_df(spark, []), remove=create_key_value_df(spark, []))
    assert StoredTable(spark, table.path).version == 1


def test_stale_writer_raises_concurrent_write_error(spark, store_dir):
    active_log = CommitLog(spark, store_dir)
    stale_log = CommitLog(spark, store_dir)
    for version in range(1, 12):
        active_log.publish({"number": version})
        assert CommitLog(spark, store_dir).current == {"number": version}
    with pytest.raises(ConcurrentWriteError):
        stale_log.publish({"number": 0})


def test_run_folder_is_under_configured_checkpoint_dir(spark):
    assert new_run_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def create_unconfigured_session(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf={}, sparkContext=context)
