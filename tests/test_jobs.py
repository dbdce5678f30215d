"""Tests for job failure recovery, idempotency, quarantining and reporting."""

from datetime import date, datetime

import pyarrow.compute as pc
import pytest

from phenorisk.catalog import entry_points
from phenorisk.equivalent_sql import build_statement
from phenorisk.jobs.captures import append_captures, delete_captures
from phenorisk.jobs.loads import forecast_ingest, incremental_weather_load
from phenorisk.jobs.repairs import (
    delete_weather_range,
    read_repair_ledger,
    weather_repair_replay,
)
from phenorisk.queries.weather import weather_fetch_plan
from phenorisk.sources.store import Store
from tests.comparison import assert_same_rows, run_sql, run_equivalent_sql
from tests.stopping import run_with_restarts
from tests.tables import (
    day,
    append_input_file,
    build_station_response,
    collect_sorted_tuples,
    write_tables,
)

FETCHED_AT = datetime(2025, 5, 9, 9)


@pytest.mark.parametrize(
    "name",
    [
        "append_captures",
        "delete_captures",
        "delete_weather_range",
        "forecast_ingest",
        "rejected_payloads",
        "weather_repair_replay",
    ],
)
def test_jobs_are_idempotent_across_restarts(spark, awkward_dir, store_dir, name):
    result_df = run_with_restarts(
        lambda: entry_points()[name](spark, awkward_dir, store_dir=store_dir)
    )
    assert_same_rows(result_df, run_equivalent_sql(awkward_dir, name))


def test_weather_load_preserves_report_and_quarantine_across_restarts(
    spark, awkward_dir, store_dir
):
    result_df = run_with_restarts(
        lambda: incremental_weather_load(spark, awkward_dir, store_dir=store_dir)
    )
    assert_same_rows(
        result_df, run_equivalent_sql(awkward_dir, "incremental_weather_load")
    )

    store = Store(spark, awkward_dir, store_dir)
    report_df = store.table("weather_load_report").read()
    assert collect_sorted_tuples(
        report_df, "station_id", "days_appended"
    ) == collect_sorted_tuples(result_df.filter("loaded").groupBy("station_id").count())
    rejected_sql = f"SELECT payload_id, reason, body FROM ({build_statement('station_replies')}) WHERE reason IS NOT NULL"
    quarantined_df = (
        store.table("rejected_payloads").read().select("payload_id", "reason", "body")
    )
    assert_same_rows(quarantined_df, run_sql(awkward_dir, rejected_sql))


def test_in_place_daily_loads_are_visible_to_queries(spark, tmp_path):
    body = build_station_response(*(("T", "Max", day(n), 20 + n) for n in range(1, 6)))
    data_dir = write_tables(
        tmp_path,
        stations=[(1,)],
        weather_daily=[(1, day(2), 9)],
        weather_payloads=[(1, 1, FETCHED_AT, "T+TS", body)],
    )
    for run_day in (4, 5):
        weather_df = incremental_weather_load(
            spark, data_dir, store_dir=data_dir, run_date=day(run_day)
        )
        fetch_plan_df = weather_fetch_plan(spark, data_dir, run_date=day(run_day))
        assert collect_sorted_tuples(fetch_plan_df, "fetch_from", "days_behind") == [
            (day(run_day), 0)
        ]
    assert collect_sorted_tuples(weather_df, "obs_date", "temp_max") == [
        (day(2), 9),
        (day(3), 23),
        (day(4), 24),
    ]


def test_repairs_apply_in_order_and_report_reloads_without_data(
    spark, tmp_path, store_dir
):
    queue = [
        ("delete", 1, 2),
        ("reload", 2, 4),
        ("delete", 4, 4),
        ("reload", 5, 6),
        ("delete", 6, 5),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        weather_daily=[(1, day(n), 0) for n in range(1, 7)],
        weather_payloads=[
            (
                1,
                1,
                FETCHED_AT,
                "T+TS",
                build_station_response(
                    ("T", "Max", day(2), 22), ("T", "Max", day(4), 24)
                ),
            )
        ],
        weather_repairs=[
            (
                10 - hour,
                1,
                kind,
                day(start_day),
                day(end_day),
                FETCHED_AT.replace(hour=hour),
            )
            for hour, (kind, start_day, end_day) in enumerate(queue)
        ],
    )
    weather_df = weather_repair_replay(spark, data_dir, store_dir=store_dir)
    expected = [(day(2), 22, True), (day(5), 0, False), (day(6), 0, False)]
    assert (
        collect_sorted_tuples(weather_df, "obs_date", "temp_max", "loaded") == expected
    )
    ledger_df = read_repair_ledger(Store(spark, data_dir, store_dir))
    assert collect_sorted_tuples(
        ledger_df, "repair_id", "outcome", "rows_removed", "rows_inserted"
    ) == [
        (6, "reversed", 0, 0),
        (7, "no_data", 0, 0),
        (8, "applied", 1, 0),
        (9, "applied", 2, 2),
        (10, "applied", 2, 0),
    ]


def test_full_range_delete_removes_station_rows_without_modifying_input(
    spark, tmp_path, store_dir
):
    data_dir = write_tables(
        tmp_path / "data",
        weather_daily=[(1, day(1)), (2, day(1))],
        weather_repairs=[
            (1, 1, "delete", date(1900, 1, 1), date(9999, 12, 31), FETCHED_AT)
        ],
    )
    delete_weather_range(spark, data_dir, store_dir=store_dir)
    assert collect_sorted_tuples(
        Store(spark, data_dir, store_dir).read("weather_daily"), "station_id"
    ) == [(2,)]
    assert Store(spark, data_dir).read("weather_daily").count() == 2


def test_forecast_ingest_filters_by_municipality_ids(spark, awkward_dir):
    forecasts_df = forecast_ingest(spark, awkward_dir, municipality_ids=[2, 3])
    assert set(
        collect_sorted_tuples(
            forecasts_df.filter("payload_id IS NOT NULL"), "municipality_id"
        )
    ) == {(2,), (3,)}


def test_deleted_capture_is_not_reinserted_and_its_id_is_not_reused(
    spark, tmp_path, store_dir
):
    def build_add_edit(edit_id):
        return edit_id, FETCHED_AT, "add", None, 1, "2025-05-08", "BD", "2"

    data_dir = write_tables(
        tmp_path / "data",
        plots=[(1,)],
        captures=[(7, 1, day(1), 0)],
        capture_edits=[build_add_edit(1)],
    )
    assert collect_sorted_tuples(
        append_captures(spark, data_dir, store_dir=store_dir), "capture_id"
    ) == [(7,), (8,)]
    append_input_file(
        data_dir,
        "capture_edits",
        [(2, FETCHED_AT, "delete", 8), (3, FETCHED_AT, "delete", 9), build_add_edit(4)],
    )
    assert collect_sorted_tuples(
        delete_captures(spark, data_dir, store_dir=store_dir), "capture_id"
    ) == [(7,)]
    assert collect_sorted_tuples(
        append_captures(spark, data_dir, store_dir=store_dir), "capture_id", "edit_id"
    ) == [(7, None), (9, 4)]
    assert collect_sorted_tuples(
        delete_captures(spark, data_dir, store_dir=store_dir), "capture_id"
    ) == [(7,), (9,)]
