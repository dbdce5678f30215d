"""Test that large tables are repartitioned to bound task size before grouping, without changing the results."""

import re

import pytest
from phenorisk.model import training_set
from phenorisk.operators import partitions
from phenorisk.plans.features import training_features
from phenorisk.queries import features, traps, weather
from tests.comparison import assert_same_rows, run_equivalent_sql


@pytest.fixture
def check(small_dir, monkeypatch, capsys):
    """Check that a result matches its equivalent SQL and that its last shuffle on ``key_cols`` is sized by row count."""
    monkeypatch.setattr(partitions, "TASK_ROWS", 1000)

    def assert_repartitioned_and_matches_sql(df, query_name, *key_cols):
        df.explain()
        key_pattern = "".join(rf"{column}#\w+, " for column in key_cols)
        shuffle_match = re.search(
            rf"hashpartitioning\({key_pattern}\d+\), (\w+)", capsys.readouterr().out
        )
        assert shuffle_match[1] == "REPARTITION_BY_NUM"
        assert_same_rows(df, run_equivalent_sql(small_dir, query_name))

    return assert_repartitioned_and_matches_sql


def test_partition_count_scales_with_row_count(spark):
    for row_count in (10**6, 10**8):
        num_partitions = partitions.repartition_by_key(
            spark.range(1), row_count, "id"
        ).rdd.getNumPartitions()
        assert row_count / num_partitions <= partitions.TASK_ROWS


def test_weather_faults(spark, small_dir, check):
    check(
        weather.weather_faults(spark, small_dir),
        "weather_faults",
        "station_id",
        "obs_date",
    )


def test_repeated_trap_visits(spark, small_dir, check):
    check(
        traps.repeated_trap_visits(spark, small_dir),
        "repeated_trap_visits",
        "plot_id",
        "capture_date",
    )


def test_daily_mean_captures(spark, small_dir, check):
    check(
        traps.daily_mean_captures(spark, small_dir),
        "daily_mean_captures",
        "municipality_id",
        "capture_date",
    )


def test_capture_day_lags(spark, small_dir, check):
    check(
        traps.capture_day_lags(spark, small_dir), "capture_day_lags", "municipality_id"
    )


@pytest.fixture
def window_shuffles(monkeypatch, capsys):
    """Return a list that records the shuffle origin below each visit-day window when training rows are materialised."""
    monkeypatch.setattr(partitions, "TASK_ROWS", 1000)
    shuffle_origins, original = [], training_set.spool

    def spy(df):
        df.explain()
        shuffle_pattern = (
            r"Window \[lag\(moths.*?Exchange hashpartitioning\(.*?\), (\w+)"
        )
        shuffle_origins.extend(
            re.findall(shuffle_pattern, capsys.readouterr().out, re.DOTALL)
        )
        return original(df)

    monkeypatch.setattr(training_set, "spool", spy)
    return shuffle_origins
