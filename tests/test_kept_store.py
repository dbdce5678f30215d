"""Tests that incremental runs against a persistent store do not lose data, revert changes or repeat completed work."""

from collections import Counter
from datetime import datetime

import pytest

from phenorisk.equivalent_sql import build_statement
from phenorisk.jobs import loads
from phenorisk.jobs.features import feature_table_refresh, get_affected_municipalities
from phenorisk.jobs.loads import (
    daily_load_log,
    forecast_ingest,
    incremental_weather_load,
)
from phenorisk.jobs.repairs import (
    delete_weather_range,
    repair_ledger,
    weather_repair_replay,
)
from phenorisk.plans.features import training_features
from phenorisk.settings import RUN_DATE
from phenorisk.sources.store import LAYOUTS, Store
from phenorisk.streaming.weather import _record_batch_and_read_history, stream_weather
from tests.comparison import assert_same_rows, run_sql, run_equivalent_sql
from tests.stopping import run_with_restarts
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


def build_weather_payload(payload_id, station_id, *days):
    return (
        payload_id,
        station_id,
        FETCHED_AT,
        "T+TS",
        build_station_response(*(("T", "Max", day(n), 20 + n) for n in days)),
    )


def get_table_versions(spark, data_dir, store_dir):
    return {
        name: Store(spark, data_dir, store_dir).table(name).version for name in LAYOUTS
    }


@pytest.fixture
def unpacked(monkeypatch):
    """Record the payload IDs parsed by each call to ``loads.unpack``."""
    original_unpack, calls = loads.unpack, []

    def spy_unpack(store, feed, payloads):
        responses_df = original_unpack(store, feed, payloads)
        calls.append(
            [
                payload_id
                for (payload_id,) in collect_sorted_tuples(responses_df, "payload_id")
            ]
        )
        return responses_df

    monkeypatch.setattr(loads, "unpack", spy_unpack)
    return calls


def test_applied_delete_is_not_replayed_and_other_stations_stay_pending(
    spark, tmp_path, store_dir
):
    data_dir = write_tables(
        tmp_path / "data",
        stations=[(1,)],
        weather_daily=[(1, day(1), 9), (1, day(2), 99), (2, day(1), 99)],
        weather_payloads=[build_weather_payload(1, 1, 2)],
        weather_repairs=[
            (1, 1, "delete", day(2), day(2), FETCHED_AT),
            (2, 2, "delete", day(1), day(1), FETCHED_AT),
        ],
    )
    weather_df = delete_weather_range(
        spark, data_dir, store_dir=store_dir, station_ids=[1]
    )
    assert collect_sorted_tuples(weather_df, "station_id", "temp_max") == [
        (1, 9),
        (2, 99),
    ]
    incremental_weather_load(spark, data_dir, store_dir=store_dir)
    weather_df = weather_repair_replay(spark, data_dir, store_dir=store_dir)
    assert collect_sorted_tuples(weather_df, "station_id", "temp_max") == [
        (1, 9),
        (1, 22),
    ]


def test_load_parses_only_new_payloads_and_those_with_deferred_days(
    spark, tmp_path, store_dir, unpacked
):
    payloads = [
        build_weather_payload(1, 1, 1, 2),
        build_weather_payload(2, 1, 3, 4),
        build_weather_payload(3, 2, 1),
        (4, 1, FETCHED_AT, "Hr", "<html>"),
    ]
    data_dir = write_tables(
        tmp_path / "data", stations=[(1,)], weather_payloads=payloads
    )
    incremental_weather_load(spark, data_dir, store_dir=store_dir, run_date=day(4))
    append_input_file(
        data_dir, "weather_payloads", [build_weather_payload(5, 1, 5), payloads[0]]
    )
    weather_df = incremental_weather_load(
        spark, data_dir, store_dir=store_dir, run_date=day(6)
    )
    assert unpacked == [[1, 2, 3, 4], [2, 5]]
    assert collect_sorted_tuples(weather_df, "obs_date", "temp_max") == [
        (day(n), 20 + n) for n in range(1, 6)
    ]


def test_forecast_payload_is_reparsed_after_its_municipality_is_added(
    spark, tmp_path, store_dir, unpacked
):
    payloads = [
        (i, i, FETCHED_AT, build_forecast_response(build_forecast_day(day(9))))
        for i in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path / "data", municipalities=[(1,)], forecast_payloads=payloads
    )
    forecast_ingest(spark, data_dir, store_dir=store_dir)
    append_input_file(data_dir, "municipalities", [(2,)])
    assert collect_sorted_tuples(
        forecast_ingest(spark, data_dir, store_dir=store_dir), "municipality_id"
    ) == [(1,), (2,)]
    assert unpacked == [[1, 2], [2]]


def test_daily_load_log_recovers_from_interruptions_and_is_idempotent(
    spark, awkward_dir, store_dir
):
    def run_job():
        return daily_load_log(spark, awkward_dir, store_dir=store_dir)

    run_with_restarts(run_job, stops_per_table=1)
    versions_before = get_table_versions(spark, awkward_dir, store_dir)
    assert_same_rows(run_job(), run_equivalent_sql(awkward_dir, "daily_load_log"))
    assert get_table_versions(spark, awkward_dir, store_dir) == versions_before


def compute_expected_ledger(data_dir):
    """Build the expected ledger by applying repair requests sequentially to a multiset of (station, date) keys."""

    def fetch_rows(sql):
        return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]

    stored = Counter(fetch_rows("SELECT station_id, obs_date FROM weather_daily"))
    fetched = fetch_rows(
        f"SELECT station_id, obs_date FROM ({build_statement('weather_ingest')})"
    )
    queue = fetch_rows("SELECT * FROM weather_repairs ORDER BY requested_at, repair_id")

    def get_matching_keys(keys, request):
        return [
            (station_id, obs_date)
            for station_id, obs_date in keys
            if station_id == request[1] and request[3] <= obs_date <= request[4]
        ]

    def apply_repair(request):
        _, _, kind, date_from, date_to, _ = request
        batch = get_matching_keys(fetched, request) if kind == "reload" else []
        skip_conditions = {
            "ignored": kind not in ("delete", "reload"),
            "reversed": date_from > date_to,
        }
        for outcome, should_skip in (
            skip_conditions | {"no_data": kind == "reload" and not batch}
        ).items():
            if should_skip:
                return outcome, 0, 0
        rows_removed = sum(
            stored.pop(key) for key in get_matching_keys(stored, request)
        )
        stored.update(batch)
        return "applied", rows_removed, len(batch)

    entries = {
        request: (1, *apply_repair(request))
        for request in queue
        if request[5].date() < RUN_DATE
    }
    watermarks = dict(sorted(stored))
    known_stations = {
        station_id for (station_id,) in fetch_rows("SELECT station_id FROM stations")
    }
    stored.update(
        (s, obs_date)
        for s, obs_date in fetched
        if s in known_stations and watermarks.get(s, obs_date.min) < obs_date < RUN_DATE
    )
    entries |= {
        request: (2, *apply_repair(request))
        for request in queue
        if request not in entries
    }
    return sorted(
        (*r[:2], *entry, sum(map(stored.get, get_matching_keys(stored, r))))
        for r, entry in entries.items()
    )


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir"])
def test_repair_ledger_matches_sequential_replay(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert collect_sorted_tuples(
        repair_ledger(spark, data_dir)
    ) == compute_expected_ledger(data_dir)


def test_resumed_stream_loads_deferred_days(spark, tmp_path, store_dir):
    data_dir = write_tables(
        tmp_path / "data",
        stations=[(1,)],
        weather_payloads=[build_weather_payload(1, 1, *range(1, 8))],
    )
    for run_day in (4, 7):
        weather_df = stream_weather(
            spark, data_dir, store_dir=store_dir, run_date=day(run_day)
        )
        assert collect_sorted_tuples(weather_df, "obs_date", "temp_max") == [
            (day(n), 20 + n) for n in range(1, run_day)
        ]


def test_batch_with_outlier_date_reads_only_matching_partitions(
    spark, empty_dir, store_dir
):
    readings_table = Store(spark, empty_dir, store_dir).table("stream_weather_readings")
    for batch_id, days in enumerate([(-400, -200, 1), (-9000, 1)]):
        batch_df = create_dataframe(spark, "weather_daily", [(1, day(n)) for n in days])
        history_df = _record_batch_and_read_history(
            readings_table, batch_df, batch_id, "obs_date"
        )
    assert collect_sorted_tuples(history_df, "obs_date") == [
        (day(-9000),),
        (day(1),),
        (day(1),),
    ]
    assert {path.split("/")[-2] for path in history_df.inputFiles()} == {
        "part=2000-07-01",
        "part=2025-04-01",
    }


def write_orchard_tables(data_dir):
    """Write data across two years for two municipalities, each with a station and a trap. A payload adds a day for station 1."""
    days = [-365, -364, 1, 2]
    return write_tables(
        data_dir,
        stations=[(1,), (2,)],
        municipalities=[(i, "Vega", 300, i) for i in (1, 2)],
        plots=[(i, "north", i) for i in (1, 2)],
        captures=[
            (1000 * plot_id + n, plot_id, day(n), 1) for plot_id in (1, 2) for n in days
        ],
        weather_daily=[
            (station_id, day(n), 20, 15, 11) for station_id in (1, 2) for n in days
        ],
        weather_payloads=[build_weather_payload(1, 1, 3)],
    )


def test_refresh_updates_only_affected_municipalities_and_rerun_is_noop(
    spark, tmp_path, store_dir
):
    data_dir = write_orchard_tables(tmp_path / "data")
    feature_table_refresh(spark, data_dir, store_dir=store_dir, run_date=day(3))
    incremental_weather_load(spark, data_dir, store_dir=store_dir, run_date=day(4))
    assert collect_sorted_tuples(
        get_affected_municipalities(Store(spark, data_dir, store_dir), day(4))
    ) == [(1,)]

    refreshed_df = feature_table_refresh(
        spark, data_dir, store_dir=store_dir, run_date=day(4)
    )
    assert_same_rows(
        refreshed_df,
        training_features(Store(spark, data_dir, store_dir).history(), day(4)),
    )
    versions_before = get_table_versions(spark, data_dir, store_dir)
    feature_table_refresh(spark, data_dir, store_dir=store_dir, run_date=day(5))
    assert get_table_versions(spark, data_dir, store_dir) == versions_before
