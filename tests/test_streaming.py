"""Test that streaming results match batch results regardless of row order, micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from phenorisk.equivalent_sql import build_statement
from phenorisk.sources.table import StoredTable
from phenorisk.streaming.traps import (
    stream_capture_edits,
    stream_detection,
    stream_weekly_trap_alerts,
)
from phenorisk.streaming.weather import stream_season_heat, stream_weather
from tests.awkward import write_partial_input
from tests.comparison import assert_same_rows, run_sql
from tests.stopping import run_with_restarts
from tests.tables import (
    day,
    append_input_file,
    build_station_response,
    collect_sorted_tuples,
    write_tables,
)

STREAM_INPUT_TABLES = {
    "stream_weather": "weather_payloads",
    "stream_feed_health": "weather_payloads",
    "stream_forecasts": "forecast_payloads",
    "stream_season_heat": "weather_daily",
    "stream_weekly_trap_alerts": "captures",
    "stream_detection": "captures",
}


def test_edits_apply_exactly_once_with_stable_ids(spark, tmp_path, store_dir):
    data_dir, late_rows = write_partial_input(tmp_path / "data", "capture_edits")

    def run_stream():
        return stream_capture_edits(
            spark, data_dir, store_dir=store_dir, files_per_batch=1
        )

    initial_ids = collect_sorted_tuples(
        run_with_restarts(run_stream).filter("origin = 'edit'"),
        "origin_id",
        "capture_id",
    )
    append_input_file(data_dir, "capture_edits", late_rows)
    captures_df = run_stream()

    expected_sql = f"""
        SELECT 'stored' AS origin, capture_id AS origin_id, plot_id, capture_date, moths
        FROM ({build_statement('delete_captures')})
        UNION ALL
        SELECT 'edit', edit_id, plot_id, capture_date, moths
        FROM ({build_statement('capture_entry_validation')}) WHERE status = 'ok'
    """
    assert_same_rows(captures_df.drop("capture_id"), run_sql(data_dir, expected_sql))
    final_ids = dict(
        collect_sorted_tuples(
            captures_df.filter("origin = 'edit'"), "origin_id", "capture_id"
        )
    )
    assert initial_ids and set(initial_ids) < set(final_ids.items())
    assert len(set(final_ids.values())) == len(final_ids)
    assert (
        min(final_ids.values())
        > run_sql(data_dir, "SELECT max(capture_id) FROM captures")[0][0].as_py()
    )


def test_alert_is_retracted_when_weekly_total_drops_below_threshold(
    spark, tmp_path, store_dir
):
    data_dir = write_tables(
        tmp_path / "data",
        plots=[(1,)],
        captures=[(1, 1, day(5), 1), (2, 1, day(11), 2)],
    )
    assert collect_sorted_tuples(
        stream_weekly_trap_alerts(spark, data_dir, store_dir=store_dir)
    ) == [(1, day(5), None, 2, 3)]
    append_input_file(data_dir, "captures", [(3, 1, day(7), -1)])
    assert (
        collect_sorted_tuples(
            stream_weekly_trap_alerts(spark, data_dir, store_dir=store_dir)
        )
        == []
    )


def test_stream_starts_on_empty_source_and_revision_can_lower_degree_days(
    spark, tmp_path, store_dir
):
    (tmp_path / "weather_daily.parquet").mkdir()
    assert stream_season_heat(spark, str(tmp_path), store_dir=store_dir).count() == 0
    for temp_max, expected_dd_cum in [(30, 198.0), (34, 57.1)]:
        append_input_file(
            str(tmp_path), "weather_daily", [(1, day(1), temp_max, None, 29)]
        )
        seasons_df = stream_season_heat(spark, str(tmp_path), store_dir=store_dir)
        assert collect_sorted_tuples(seasons_df, "stored_days", "dd_cum") == [
            (1, expected_dd_cum)
        ]


def test_loads_station_added_after_first_stream_run(spark, tmp_path, store_dir):
    def build_payload(station_id):
        return (
            station_id,
            station_id,
            datetime(2025, 5, 9),
            "T+TS",
            build_station_response(("T", "Max", day(8), 20)),
        )

    data_dir = write_tables(
        tmp_path / "data", stations=[(1,)], weather_payloads=[build_payload(1)]
    )
    assert collect_sorted_tuples(
        stream_weather(spark, data_dir, store_dir=store_dir), "station_id"
    ) == [(1,)]
    append_input_file(data_dir, "stations", [(2,)])
    append_input_file(data_dir, "weather_payloads", [build_payload(2)])
    assert collect_sorted_tuples(
        stream_weather(spark, data_dir, store_dir=store_dir), "station_id"
    ) == [(1,), (2,)]


def test_running_stream_processes_new_files(spark, tmp_path, store_dir):
    data_dir = write_tables(
        tmp_path / "data", plots=[(1, "north", 1)], captures=[(1, 1, day(5), 2)]
    )

    def wait_for_batches(count):
        deadline = time.monotonic() + 120
        while StoredTable(spark, f"{store_dir}/detection").version < count:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_detection,
            spark,
            data_dir,
            store_dir=store_dir,
            every="200 milliseconds",
        )
        try:
            wait_for_batches(1)
            append_input_file(data_dir, "captures", [(2, 1, day(3), 1)])
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_tuples(stream_future.result()) == [(1, day(5), 2, 1, None, 1)]
