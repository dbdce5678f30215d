"""Test reports on small tables against hand-calculated results."""

from datetime import date, datetime

import pytest

from phenorisk.catalog import entry_points
from phenorisk.jobs.loads import rejected_payloads
from phenorisk.queries.climate import chosen_donor_risk
from phenorisk.queries.features import scoring_features
from phenorisk.queries.feeds import station_readings
from phenorisk.queries.phenology import generation_calendar
from phenorisk.queries.risk import risk_coverage
from phenorisk.queries.traps import capture_day_lags, missed_trap_rounds
from phenorisk.queries.weather import weather_gap_fill
from tests.tables import (
    collect_column,
    day,
    build_forecast_response,
    build_forecast_day,
    build_station_response,
    collect_sorted_tuples,
    write_tables,
)

# (max, mean, min) temperatures. MILD gives 5 degree-days by both methods; HOT gives 198, or 19.4 by the triangle method.
MILD, HOT = (20.1, 15.0, 10.1), (30.0, 29.5, 29.0)
FETCHED_AT = datetime(2025, 5, 1, 9)


@pytest.fixture(scope="module")
def valley(tmp_path_factory):
    """Write a dataset covering four days in May. Station 3 is three times as far from station 1 as station 2 is."""
    revised_response = build_station_response(
        ("T", "Max", day(2), 31), ("T", "Max", day(3), 20), ("T", "Max", day(5), 20)
    )
    return write_tables(
        tmp_path_factory.mktemp("valley"),
        stations=[
            (1, "Hill", 500, 42.0, -2),
            (2, "Ford", 300, 42.1, -2),
            (3, "Mill", None, 42.3, -2),
            (4, "Lost"),
        ],
        municipalities=[
            (1, "Vega", 450, 1),
            (2, "Soto", 320, 2),
            (3, "Arce", 0, 1),
            (4, "Lejos"),
            (5, "Seco", 0, 9),
        ],
        station_distances=[(1, 1, 2.5, -50), (1, 2, 9.0, 150), (5, 9, 1.0, 0)],
        plots=[(1, "north", 1), (2, "South", 1), (3, None, 2), (4, "stray")],
        captures=[
            *[
                (1, 1, day(1), 0),
                (2, 2, day(1), 1),
                (3, 1, day(2), 1),
                (4, 1, day(2), 4),
                (5, 2, day(4), 2),
            ],
            *[(6, 3, day(3), 0), (7, 8, day(4), 9)],
        ],
        capture_edits=[
            (edit_id, FETCHED_AT, "delete", capture_id)
            for edit_id, capture_id in [(2, 4), (1, 4), (1, 4), (3, None)]
        ],
        weather_daily=[
            *[(1, day(1), *MILD), (1, day(2), *HOT), (1, day(4), *MILD)],
            *[(2, day(3), *MILD), (2, day(4), *MILD), (2, day(4), 20.1, 16, 10.1)],
            *[
                (3, day(3), 24.1, 19, 14.1),
                (3, day(4), 8, 9, 10),
                (4, day(1), *MILD),
                (4, day(4), *MILD),
            ],
        ],
        weather_payloads=[(1, 1, FETCHED_AT, "T+TS", revised_response)],
        weather_repairs=[(1, 4, "reload", day(2), day(9), FETCHED_AT)],
        forecasts=[
            *((1, day(number), *HOT) for number in (4, 6, 6, 7, 8)),
            (9, day(5), *HOT),
        ],
        forecast_payloads=[
            (
                payload_id,
                1,
                FETCHED_AT,
                build_forecast_response(build_forecast_day(day(2), temp_max, None)),
            )
            for payload_id, temp_max in [(1, 31), (2, 23)]
        ],
        predictions=[
            *[
                (1, day(-9), 0.6, 0, 1),
                (1, day(-1), 0.9, 0, 1),
                (1, day(1), 0.9, 0, 1),
                (1, day(4), 0.4, 1, 0),
            ],
            (2, day(4), 0.8, 0, 1),
        ],
    )


# Report name -> (space-separated columns to compare, or "" for all; expected rows in sorted order).
EXPECTED = {
    "capture_delete_preview": (
        "",
        [
            (1, 4, 1, day(2), 4, "deletes"),
            (2, 4, 1, day(2), 4, "repeated"),
            (3, None, None, None, None, "not_found"),
        ],
    ),
    "current_generation": (
        "municipality_id dd_cum generation dev_days stale_days dd_to_next",
        [
            (1, 208, 1, 2, 0, 492),
            (2, 10, 0, 2, 0, 90),
            (3, 208, 1, 2, 0, 492),
            (4, *[None] * 5),
            (5, *[None] * 5),
        ],
    ),
    "daily_mean_captures": (
        "",
        [
            (1, day(1), 2, 0.5),
            (1, day(2), 2, 2.5),
            (1, day(4), 1, 2),
            (2, day(3), 1, 0),
        ],
    ),
    "degree_day_method_gap": (
        "station_id dd_total triangle_total differing_days first_difference excess_days",
        [
            (1, 208, 29.4, 2, day(2), 1),
            (2, 10, 10, 0, None, 0),
            (3, 9.8, 9, 0, None, 0),
            (4, 10, 10, 0, None, 0),
        ],
    ),
    "flight_summary": (
        "",
        [
            (1, 2025, 0, 2, 1, day(1), day(1), day(1), 5),
            (1, 2025, 1, 3, 7, day(2), day(2), day(2), 203),
            (2, 2025, 0, 1, 0, None, None, None, None),
        ],
    ),
    "forecast_accuracy": ("", [(1, "temp_max", 2, -3, 4, 5)]),
    "fortnight_features": (
        "municipality_id obs_date generation dd_cum capped_sum label past_twilight band7_dd_cum",
        [
            *[
                (1, day(1), 1, 5, 0, 1, 17.1, None),
                (1, day(2), 1, 203, 3, 0, 23.4, None),
            ],
            (1, day(4), 1, 208, 3, 0, 21.3, None),
            *[
                (2, day(3), 1, 5, 0, 0, 17.1, None),
                (2, day(4), 1, 10, 0, 0, 17.1, None),
            ],
        ],
    ),
    "generation_outlook": (
        "",
        [
            (1, day(6), 198, 406, 1, False),
            (1, day(7), 198, 604, 1, False),
            (1, day(8), 198, 802, 2, True),
        ],
    ),
    "interpolation_check": (
        "municipality_id stored_probability estimate same_class",
        [(1, 0.4, 0.8, False), (2, 0.8, 0.4, False)],
    ),
    "latest_station_reading": (
        "place temp_mean",
        [("Ford", 15), ("Ford", 16), ("Hill", 15), ("Lost", 15), ("Mill", 9)],
    ),
    "municipality_forecast": (
        "municipality_name place forecast_date day_no",
        [
            ("Vega", "Hill", day(number), day_no)
            for number, day_no in [(4, 1), (6, 2), (6, 2), (7, 3), (8, 4)]
        ],
    ),
    "municipality_station": ("", [(1, "Vega", 450, 1, "Hill", 2.5, -50, "26001")]),
    "plot_directory": (
        "",
        [(1, 1, "Vega -  north", 3), (2, 1, "Vega -  South", 2), (3, 2, None, 1)],
    ),
    "prediction_skill": ("", [(day(1), 1, 0, 0, 0, 0.01), (day(4), 0, 1, 0, 1, 0.4)]),
    "reference_integrity": (
        "",
        [
            ("captures.plot_id", 7, 0, 1, 1),
            ("forecasts.municipality_id", 6, 0, 1, 1),
            ("municipalities.station_id", 5, 1, 1, 1),
            ("plots.municipality_id", 4, 1, 0, 0),
            ("predictions.municipality_id", 5, 0, 0, 0),
            ("station_distances.municipality_id", 3, 0, 0, 0),
            ("station_distances.station_id", 3, 0, 1, 1),
            ("weather_daily.station_id", 10, 0, 0, 0),
        ],
    ),
    "reload_suggestions": (
        "",
        [
            (1, day(2), day(3), 1, 0, 1),
            (2, day(4), day(4), 0, 1, 0),
            (3, day(4), day(4), 0, 1, 0),
        ],
    ),
    "repeated_trap_visits": ("", [(1, day(2), 2, 2, 1, 4, 3, 4)]),
    # An imputed max of 21.1 and min of 11.1 give 6.05 degree-days. Station 4 has no coordinates, so it is not imputed.
    "restored_season_heat": (
        "station_id missing_days estimated_days dd_cum restored_dd_cum",
        [(1, 1, 1, 208, pytest.approx(214.05, abs=0.051)), (4, 2, 0, 10, 10)],
    ),
    "risk_coverage": (
        "municipality_id coverage",
        [
            (1, "scored"),
            (2, "scored"),
            (3, "interpolated"),
            (4, "no_station"),
            (5, "no_weather"),
        ],
    ),
    "risk_episodes": (
        "",
        [
            (1, day(-9), day(-9), 1, 0.6, day(-9)),
            (1, day(-1), day(1), 2, 0.9, day(-1)),
            (2, day(4), day(4), 1, 0.8, day(4)),
        ],
    ),
    "station_cross_check": ("", [(3, day(4), "temp_max", 8, 2, 2, 20.1)]),
    "station_directory": (
        "station_id municipalities monitored_municipalities",
        [(1, 2, 1), (2, 1, 1), (3, 0, 0), (4, 0, 0)],
    ),
    "warning_lead_times": ("", [(1, day(2), day(4), 2, "warned", day(-1), 3)]),
    "weather_faults": (
        "",
        [(2, day(4), "conflict", 2), (3, day(4), "temp_swapped", 1)],
    ),
    "weather_gap_fill": ("", [(1, day(3), 2, 21.1, 16, 11.1)]),
    "weather_gaps": ("", [(1, day(3), day(3), 1, False), (4, day(2), day(3), 2, True)]),
    "weather_reconciliation": (
        "",
        [
            (1, day(2), "differs", "temp_max,temp_mean,temp_min"),
            (1, day(3), "missing", None),
        ],
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, valley, name):
    columns, expected = EXPECTED[name]
    rows = collect_sorted_tuples(entry_points()[name](spark, valley), *columns.split())
    assert [
        tuple(round(value, 5) if isinstance(value, float) else value for value in row)
        for row in rows
    ] == expected


def test_monitored_municipality_not_in_donor_ids_is_interpolated(spark, valley):
    risk_df = chosen_donor_risk(spark, valley, donor_ids=[2, 2, 3, 77])
    expected = [(1, 0.8, None, 2), (2, 0.8, 0, None), (3, 0.8, None, 2)]
    assert (
        collect_sorted_tuples(
            risk_df, "municipality_id", "probability", "detected", "nearest_donor_id"
        )
        == expected
    )


def write_single_orchard_tables(data_dir, captures, weather_rows=()):
    return write_tables(
        data_dir,
        municipalities=[(1, "Vega", 450, 1)],
        plots=[(1, "north", 1)],
        captures=[
            (capture_id, 1, *capture) for capture_id, capture in enumerate(captures)
        ],
        weather_daily=[(1, *row) for row in weather_rows],
    )


def test_previous_year_label_leaks_only_into_unguarded_visit(spark, tmp_path):
    # With one moth per visit, every label is 1 except the last three in the series.
    visit_dates = [day(number) for number in (*range(-300, -294), *range(1, 11))]
    lags_df = capture_day_lags(
        spark,
        write_single_orchard_tables(
            tmp_path, [(visit_date, 1) for visit_date in visit_dates]
        ),
    )
    assert (
        collect_column(lags_df, "label_lag_1", "capture_date")
        == [0] * 5 + [1] + [0] * 4 + [1] * 6
    )
    assert (
        collect_column(lags_df, "label_lag_2", "capture_date")
        == [0] * 6 + [0] * 7 + [1] * 3
    )


def test_scoring_lags_use_30_day_lookback_and_leave_missing_values_null(
    spark, tmp_path
):
    data_dir = write_single_orchard_tables(
        tmp_path,
        [(day(0), 9), (day(1), 5), (day(31), 2), (day(31), 7)],
        [(day(31), *MILD)],
    )
    assert collect_sorted_tuples(
        scoring_features(spark, data_dir), "moths_1", "moths_2", "moths_3"
    ) == [(7, 5, None)]


def test_generation_shift_is_relative_to_mean_of_previous_years(spark, tmp_path):
    hot_days = [
        (date(year, 1, start_day), *HOT)
        for year, start_day in [(2023, 20), (2024, 25), (2025, 10)]
    ]
    calendar_df = generation_calendar(
        spark, write_single_orchard_tables(tmp_path, [], hot_days)
    )
    assert collect_sorted_tuples(calendar_df, "year", "generation", "shift_days") == [
        (2023, 1, None),
        (2024, 1, 5),
        (2025, 1, -12.5),
    ]


def test_rejects_json_envelope_injection_and_allows_duplicate_keys(spark, tmp_path):
    # Synthetic response bodies, deliberately corrupted for this test.
    valid_body = '{"datos":[{"valor":1}]}'
    malformed_bodies = [
        f"{valid_body}{suffix}"
        for suffix in (
            '],"x":[',
            "]}}",
            f']}},"values":{{"x":[{valid_body}',
            f",{valid_body}",
        )
    ]
    bodies = ['{"a":1,"a":2,"datos":[3,{"valor":1}]}', *malformed_bodies]
    data_dir = write_tables(
        tmp_path,
        weather_payloads=[
            (n, 1, FETCHED_AT, "VV", body) for n, body in enumerate(bodies)
        ],
    )
    assert collect_sorted_tuples(
        rejected_payloads(spark, data_dir), "payload_id", "reason"
    ) == [(n, "malformed") for n in range(1, 5)]
    assert collect_sorted_tuples(
        station_readings(spark, data_dir), "payload_id", "reading_no", "reading"
    ) == [(0, 1, None), (0, 2, 1)]


def test_missed_rounds_use_municipality_wide_season(spark, tmp_path):
    # 5 May 2025 is a Monday. Plot 1 is visited at both ends of a fortnight, 2 only in a Friday round, and 3 at New Year.
    visits = [
        (1, day(5)),
        (1, day(6)),
        (1, day(12)),
        (1, day(18)),
        (2, day(11)),
        (3, date(2022, 1, 2)),
        (4, day(1)),
    ]
    data_dir = write_tables(
        tmp_path,
        plots=[(1, "north", 7), (2, "south", 7), (3, "east", 8), (4, "west", None)],
        captures=[
            (capture_id, plot_id, capture_date, 0)
            for capture_id, (plot_id, capture_date) in enumerate(visits)
        ],
    )
    assert collect_sorted_tuples(missed_trap_rounds(spark, data_dir)) == [
        (1, 2025, 7, 6, 3, 2, day(7)),
        (2, 2025, 7, 6, 5, 3, day(12)),
        (3, 2021, 8, 1, 0, 0, None),
    ]
