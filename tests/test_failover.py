"""Tests that station failover restores each municipality's weather data exactly once across restarts and reruns."""

from datetime import datetime

import pytest

from phenorisk.jobs.failover import station_failover
from phenorisk.jobs.features import feature_table_refresh
from phenorisk.queries.risk import risk_coverage
from phenorisk.sources.store import Store
from tests.tables import (
    day,
    append_input_file,
    build_station_response,
    collect_sorted_tuples,
    write_tables,
)


def build_weather_payload(station_id, *days):
    readings = (
        ("T", statistic, day(n), value)
        for n in days
        for statistic, value in (("Max", 20.1), ("Min", 10.1))
    )
    return (
        station_id,
        station_id,
        datetime(2025, 5, 9),
        "T+TS",
        build_station_response(*readings),
    )


@pytest.fixture
def valley(tmp_path):
    """Write three stations in a line, 11 km apart: 1 is up to date, 2 can be fully backfilled and 3 only partially."""
    return write_tables(
        tmp_path / "data",
        stations=[
            (station_id, None, 0, 0.0, station_id / 10) for station_id in (1, 2, 3)
        ],
        municipalities=[(i, "Vega", 0, i, 0.0, i / 10) for i in (1, 2, 3)]
        + [(4, "Loma", 0, None)],
        captures=[(1, 1, day(3), 0)],
        weather_daily=[
            (station_id, day(n), 20.1, None, 10.1)
            for station_id, n in [(1, 3), (2, 1), (3, 1)]
        ],
        weather_payloads=[
            build_weather_payload(1, 4),
            build_weather_payload(2, 2, 3, 4),
            build_weather_payload(3, 2),
        ],
    )


def test_next_day_run_retries_only_unresolved_municipalities(spark, valley, store_dir):
    station_failover(spark, valley, store_dir=store_dir, run_date=day(4))
    outcomes_df = station_failover(spark, valley, store_dir=store_dir, run_date=day(5))
    assert collect_sorted_tuples(outcomes_df, "municipality_id", "outcome") == [
        (4, "stranded")
    ]
    assert Store(spark, valley, store_dir).table("failover_log").read().count() == 4


def test_reassigned_municipality_gets_training_rows_from_new_station(
    spark, valley, store_dir
):
    append_input_file(valley, "municipalities", [(5, "Soto", 0, None, 0.0, 0.1)])
    append_input_file(valley, "plots", [(1, "north", 5)])
    assert feature_table_refresh(spark, valley, store_dir=store_dir).isEmpty()
    station_failover(spark, valley, store_dir=store_dir)
    refreshed_df = feature_table_refresh(spark, valley, store_dir=store_dir)
    assert collect_sorted_tuples(
        refreshed_df, "municipality_id", "obs_date", "dd_cum"
    ) == [(5, day(3), 5.0)]
