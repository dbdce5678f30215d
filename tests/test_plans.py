"""Test the domain rules against hand-calculated results."""

from datetime import date, datetime

import pytest

from phenorisk.plans import labels, phenology, readings, scoring, weather_means
from phenorisk.plans.weather_means import LagBand
from phenorisk.sources.replies import station_replies
from phenorisk.sources.store import read_history, read_table
from tests.comparison import assert_same_rows, run_sql
from tests.tables import (
    collect_column,
    day,
    create_dataframe,
    build_station_response,
    collect_sorted_tuples,
)

MORNING = datetime(2025, 5, 9, 9)
NOON = datetime(2025, 5, 9, 12)


def fetched(spark, *fetches):
    payloads = [
        (payload_id, 1, fetched_at, "T+TS", build_station_response(*rows))
        for payload_id, (fetched_at, rows) in enumerate(fetches)
    ]
    return readings.pivot_daily_measurements(
        readings.parse_station_readings(
            station_replies(create_dataframe(spark, "weather_payloads", payloads))
        )
    )


def test_skips_only_invalid_values_and_converts_wind_speed(spark):
    rows = [("T", "Max", day(1), value) for value in ("-1.0", "-2.0", "-")]
    rows += [
        ("VV", "Max", day(1), "-"),
        ("VV", "Med", day(1), 2),
        ("VV", "Med", day(1), 3),
    ]
    assert collect_sorted_tuples(
        fetched(spark, (MORNING, rows)), "temp_max", "wind_max", "wind_mean"
    ) == [(-1.5, None, 9.0)]


def test_measurements_are_dropped_without_prerequisite_readings(spark):
    dependent_codes = [("TS", "Med"), ("Hr", "Min"), ("Rg", "Ac"), ("VV", "Med")]
    prerequisite_codes = [("TS", "Max"), ("Hr", "Med"), ("P", "Max"), ("VV", "Max")]
    rows = [(*code, day(1), 5) for code in [("T", "Max"), *dependent_codes]]
    rows += [
        (*code, day(2), 5)
        for code in [("T", "Max"), *dependent_codes, *prerequisite_codes]
    ]
    rows += [
        (*code, day(3), 5)
        for code in [("T", "Min"), *dependent_codes, *prerequisite_codes]
    ]
    daily_df = fetched(spark, (MORNING, rows))
    result = collect_sorted_tuples(
        daily_df, "obs_date", "soil_mean", "rh_min", "radiation", "wind_mean", "rain"
    )
    assert result == [(day(1), None, None, None, None, None), (day(2), 5, 5, 5, 18, 5)]


def test_latest_fetch_replaces_entire_daily_record(spark):
    earlier_readings = [("T", "Max", day(1), 20), ("T", "Min", day(1), 8)]
    daily_df = fetched(
        spark, (NOON, [("T", "Max", day(1), 21)]), (MORNING, earlier_readings)
    )
    assert collect_sorted_tuples(daily_df, "temp_max", "temp_min", "fetched_at") == [
        (21, None, NOON)
    ]


def test_rejection_reasons_for_invalid_responses(spark):
    # Synthetic response bodies, deliberately corrupted for this test.
    reason_by_body = {
        " \n": "empty",
        '{"datos":[{"valor":1},': "malformed",
        '{"datos":[{"valor":1}]}{"datos":[]}': "malformed",
        '{"datos":[{"valor":1}]},{}': "malformed",
        '{"datos":[{"valor":1}]}]': "malformed",
        '{"datos":[{"valor":NaN}]}': "malformed",
        '{"datos":{"valor":1}}': "no_data",
        "3": "no_data",
        '{"datos":[3,{"valor":1}]}': None,
        '{"a":1,"a":2,"datos":[{}]}\n': None,
    }
    payloads = [
        (payload_id, 1, MORNING, "Hr", body)
        for payload_id, body in enumerate(reason_by_body)
    ]
    responses_df = station_replies(
        create_dataframe(spark, "weather_payloads", payloads)
    )
    assert collect_column(responses_df, "reason", order="payload_id") == list(
        reason_by_body.values()
    )


def test_cumulative_degree_days_reset_each_calendar_year_regardless_of_iso_week(spark):
    boundary_dates = (date(2020, 12, 31), date(2021, 1, 1))
    weather_df = create_dataframe(
        spark,
        "weather_daily",
        [(1, obs_date, 25, None, 15) for obs_date in boundary_dates],
    )
    assert collect_sorted_tuples(
        phenology.with_phenology(weather_df), "year", "week", "dd_cum"
    ) == [(2020, 53, 11.1), (2021, 53, 11.1)]


def test_week_means_use_row_based_windows(spark):
    weather_df = create_dataframe(
        spark, "weather_daily", [(1, day(10 * value), value) for value in range(1, 9)]
    )
    means_df = weather_means.with_week_means(weather_df, ["temp_max"])
    assert collect_column(means_df, "past_temp_max", order="obs_date") == [
        1,
        1.5,
        2,
        2.5,
        3,
        3.5,
        4,
        5,
    ]
    assert collect_column(means_df, "next_temp_max", order="obs_date") == [
        4,
        5,
        0,
        0,
        0,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("missing_day, band_heat", [(None, 60), (4, 95)])
def test_band_means_treat_degree_days_of_other_generations_as_zero(
    spark, missing_day, band_heat
):
    state_by_day = {
        1: (0, 800.0),
        2: (0, 950.0),
        3: (1, 1100.0),
        4: (1, 1300.0),
        5: (1, 1400.0),
    }
    daily_df = spark.createDataFrame(
        [
            (1, day(number), *state, 1.0, 1.0, 1.0)
            for number, state in state_by_day.items()
            if number != missing_day
        ],
        "station_id long, obs_date date, generation int, cum_tenths double, "
        "radiation double, rh_mean double, temp_mean double",
    )
    means = collect_column(
        weather_means.with_band_means(daily_df, [LagBand("b", 4, 1)]),
        "b_dd_cum",
        order="obs_date",
    )
    assert (means[0], means[-1]) == (None, band_heat)


@pytest.mark.parametrize("hot_rows", [1, 2, 5, 1000])
def test_labels_are_independent_of_chunk_boundaries(spark, hot_rows):
    counts = [2, 2, 0, 0, 1, 2, 0, 0, 0, 0, 0, 5]
    rows = [
        (100 * plot_id + number, plot_id, day(number), moths)
        for plot_id in (1, 2)
        for number, moths in enumerate(counts)
    ]
    plots_df = create_dataframe(spark, "plots", [(1, "north", 1), (2, "south", 2)])
    labelled_df = labels.label_captures(
        create_dataframe(spark, "captures", rows), plots_df, hot_rows
    )
    assert collect_column(labelled_df, "capped_sum", order="capture_id") == 2 * [
        0,
        0,
        0,
        2,
        1,
        3,
        3,
        2,
        0,
        0,
        0,
        3,
    ]
    assert collect_column(labelled_df, "label", order="capture_id") == 2 * [
        0,
        0,
        1,
        1,
        1,
        1,
        1,
        0,
        1,
        0,
        0,
        0,
    ]


def test_historical_features_match_current_features_for_each_date(spark, awkward_dir):
    history = read_history(spark, awkward_dir)
    dates = [date(2024, 12, 30), date(2025, 1, 2), date(2025, 1, 28)]
    next_week_cols = weather_means.prefixed("next", weather_means.WEEK_MEASURES)
    historical_df = spark.createDataFrame(
        scoring.build_historical_features(history, dates).toArrow()
    )
    for as_of in dates:
        current_df = scoring.build_current_features(
            history, read_table(spark, awkward_dir, "forecasts"), as_of
        )
        assert_same_rows(
            historical_df.filter(historical_df.as_of == as_of).drop(*next_week_cols),
            current_df.drop(*next_week_cols),
        )

    observed_means_sql = """
        SELECT municipality_id, avg(temp_max) AS next_temp_max
        FROM municipalities
        JOIN (SELECT station_id, obs_date, max(temp_max) AS temp_max FROM weather_daily GROUP BY ALL)
            USING (station_id)
        WHERE obs_date BETWEEN '2025-01-02' AND '2025-01-08'
            AND station_id IN (SELECT station_id FROM weather_daily WHERE obs_date IN ('2025-01-01', '2025-01-02'))
        GROUP BY ALL
    """
    new_year_df = historical_df.filter(historical_df.as_of == dates[1]).select(
        "municipality_id", "next_temp_max"
    )
    assert_same_rows(new_year_df, run_sql(awkward_dir, observed_means_sql))
