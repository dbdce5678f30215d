"""Test that the I/O of a load or batch scales with the incoming data, not the table size."""

from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from phenorisk.jobs.loads import incremental_weather_load
from phenorisk.jobs.repairs import delete_weather_range
from phenorisk.queries.weather import weather_range
from phenorisk.sources.layout import (
    MAX_SMALL_FOLDERS,
    SMALL_FOLDER_BYTES,
    PartitionFolder,
    Layout,
    select_folders_to_compact,
)
from phenorisk.sources.store import LAYOUTS, Store, read_table
from phenorisk.sources.table import StoredTable
from phenorisk.streaming.forecasts import stream_forecasts
from tests.comparison import assert_same_rows, run_equivalent_sql
from tests.tables import (
    day,
    build_forecast_response,
    build_forecast_day,
    create_dataframe,
    append_input_file,
    build_station_response,
    collect_sorted_tuples,
    write_tables,
)

FETCHED_AT = datetime(2025, 5, 9, 9)


def build_weather_payload(payload_id, station_id, *days, max_temp=20):
    body = build_station_response(
        *(("T", "Max", day(day_number), max_temp) for day_number in days)
    )
    return (
        payload_id,
        station_id,
        FETCHED_AT + timedelta(minutes=payload_id),
        "T+TS",
        body,
    )


def get_active_parquet_files(spark, path):
    return {
        file
        for folder in StoredTable(spark, path).folders_in_use()
        for file in Path(folder).glob("*.parquet")
    }


@contextmanager
def unreadable(files):
    """Temporarily overwrite the files with zeros so that any scan of them fails."""
    contents = {file: file.read_bytes() for file in files}
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in contents.items():
            file.write_bytes(content)


@pytest.fixture
def two_stations(tmp_path):
    existing_rows = [
        (station_id, day(day_number), 9)
        for station_id in (1, 2)
        for day_number in (-200, 1, 2)
    ]
    tables = {
        "stations": [(1,), (2,)],
        "weather_daily": existing_rows,
        "weather_payloads": [build_weather_payload(1, 1, 3)],
    }
    return write_tables(tmp_path / "data", **tables)


def test_forecast_batch_reads_and_rewrites_only_affected_buckets(
    spark, tmp_path, store_dir
):
    municipality_ids = range(1000)
    path = f"{store_dir}/forecasts"
    existing_rows = [
        (municipality_id, day(day_number), 9)
        for municipality_id in municipality_ids
        for day_number in range(7)
    ]
    input_dir = write_tables(
        tmp_path / "data",
        municipalities=[(municipality_id,) for municipality_id in municipality_ids],
        forecasts=existing_rows,
    )
    stream_forecasts(spark, input_dir, store_dir=store_dir)
    initial_files = get_active_parquet_files(spark, path)
    affected_uris = (
        StoredTable(spark, path)
        .read_near(create_dataframe(spark, "forecasts", [(5,), (6,)]))
        .inputFiles()
    )
    unaffected_files = {
        file
        for file in initial_files
        if file.as_uri().replace("%3D", "=") not in affected_uris
    }

    append_input_file(
        input_dir,
        "forecast_payloads",
        [
            (
                municipality_id,
                municipality_id,
                FETCHED_AT,
                build_forecast_response(build_forecast_day(day(9))),
            )
            for municipality_id in (5, 6)
        ],
    )
    with unreadable(unaffected_files):
        result_df = stream_forecasts(spark, input_dir, store_dir=store_dir)
    assert_same_rows(result_df, run_equivalent_sql(input_dir, "stream_forecasts"))
    assert (len(initial_files), len(unaffected_files)) == (
        32,
        30,
    ) and initial_files & get_active_parquet_files(spark, path) == unaffected_files


def test_bucket_count_scales_with_table_size(spark, store_dir):
    table = StoredTable(spark, store_dir, Layout.by_hash("id"))
    bucket_counts = []
    for row_count in (10, 300, 20_000):
        table.merge(
            spark.range(row_count).selectExpr(
                "id", f"xxhash64(id, {row_count}) AS value"
            )
        )
        bucket_counts.append(table.layout.buckets)
    assert (
        table.read().filter("value = xxhash64(id, 20000)").count()
        == table.read().count()
        == 20_000
    )
    table.merge(table.read().limit(0), remove=spark.range(20, 20_000))
    assert [*bucket_counts, StoredTable(spark, store_dir).layout.buckets] == [
        1,
        8,
        64,
        2,
    ]
    assert collect_sorted_tuples(table.read(), "id") == [(key,) for key in range(20)]


def test_second_load_does_not_scan_existing_weather(spark, two_stations, store_dir):
    incremental_weather_load(spark, two_stations, store_dir=store_dir)
    append_input_file(
        two_stations,
        "weather_payloads",
        [build_weather_payload(2, 1, 3, 4), build_weather_payload(3, 2, 2, 3)],
    )
    with unreadable(get_active_parquet_files(spark, f"{store_dir}/weather_daily")):
        result_df = incremental_weather_load(spark, two_stations, store_dir=store_dir)
    assert_same_rows(
        result_df, run_equivalent_sql(two_stations, "incremental_weather_load")
    )
    assert collect_sorted_tuples(
        StoredTable(spark, f"{store_dir}/station_marks").read()
    ) == [(1, day(4)), (2, day(3))]


def test_repair_rewinds_or_removes_watermarks(spark, two_stations, store_dir):
    incremental_weather_load(spark, two_stations, store_dir=store_dir)
    deletes = [
        (1, 1, "delete", day(1), day(9), FETCHED_AT),
        (2, 2, "delete", day(-999), day(9), FETCHED_AT),
    ]
    append_input_file(two_stations, "weather_repairs", deletes)
    delete_weather_range(spark, two_stations, store_dir=store_dir)
    assert collect_sorted_tuples(
        StoredTable(spark, f"{store_dir}/station_marks").read()
    ) == [(1, day(-200))]


def test_filtered_load_leaves_other_stations_pending(spark, two_stations, store_dir):
    append_input_file(
        two_stations, "weather_payloads", [build_weather_payload(2, 2, 3)]
    )
    result_df = incremental_weather_load(
        spark, two_stations, store_dir=store_dir, station_ids=[2, 9]
    )
    assert collect_sorted_tuples(
        result_df.filter("loaded"), "station_id", "obs_date"
    ) == [(2, day(3))]
    result_df = incremental_weather_load(spark, two_stations, store_dir=store_dir)
    assert_same_rows(
        result_df, run_equivalent_sql(two_stations, "incremental_weather_load")
    )


def test_file_count_depends_on_data_size_not_task_count(spark, medium_dir, store_dir):
    session, file_counts = spark.newSession(), []
    table = StoredTable(session, store_dir, LAYOUTS["weather_daily"])
    for file_size in ("64m", "16k"):
        session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", file_size)
        table.replace(
            read_table(
                session, medium_dir, "weather_daily", date(2025, 1, 1)
            ).repartition(16)
        )
        file_counts.append(len(get_active_parquet_files(spark, store_dir)))
    assert file_counts[0] == len(table.folders_in_use()) == 3 and file_counts[1] > 9


def test_date_range_prunes_partitions(spark, two_stations, capsys):
    Store(spark, two_stations, two_stations).maintained("weather_daily")
    result_df = weather_range(spark, two_stations, date_from=day(2), date_to=day(9))
    result_df.explain()
    assert "PartitionFilters: [isnotnull(part" in capsys.readouterr().out
    with unreadable(
        file
        for file in get_active_parquet_files(spark, f"{two_stations}/weather_daily")
        if "part=2024" in str(file)
    ):
        assert collect_sorted_tuples(result_df, "station_id", "obs_date") == [
            (1, day(2)),
            (2, day(2)),
        ]


def test_small_appends_are_compacted_without_rewriting_large_folder(spark, store_dir):
    table = StoredTable(spark, store_dir, Layout(["id"], partition="sign(id)"))
    table.replace(spark.range(1, 50_000))
    (large_folder,) = table.folders_in_use()
    for i in range(MAX_SMALL_FOLDERS):
        table.append(spark.range(50_000 + i, 50_001 + i, numPartitions=1))
    assert len(table.folders_in_use()) == 2 and large_folder in table.folders_in_use()
    assert_same_rows(table.read(), spark.range(1, 50_000 + MAX_SMALL_FOLDERS))


@given(st.lists(st.integers(1000, 4000), min_size=1, max_size=20))
def test_compaction_bounds_folder_count_and_write_amplification(sizes):
    folders = {PartitionFolder("0", "large", SMALL_FOLDER_BYTES)}
    rewritten_bytes = 0
    for i, size in enumerate(sizes * 50):
        folders.add(PartitionFolder("0", str(i), size))
        if folders_to_compact := select_folders_to_compact(folders):
            compacted_bytes = sum(folder.size for folder in folders_to_compact)
            folders = folders - set(folders_to_compact) | {
                PartitionFolder("0", f"gathered {i}", compacted_bytes)
            }
            rewritten_bytes = rewritten_bytes + compacted_bytes
    assert len(folders) <= 2 * MAX_SMALL_FOLDERS and rewritten_bytes <= 8 * 50 * sum(
        sizes
    )
