"""Test the physical plan properties that performance at scale depends on."""

from datetime import date

import pytest

from phenorisk.plans.features import training_features
from phenorisk.plans.traps import build_capture_listing
from phenorisk.queries.features import lagged_band_means, scoring_features
from phenorisk.queries.feeds import station_readings
from phenorisk.queries.phenology import degree_days
from phenorisk.queries.traps import recent_captures
from phenorisk.queries.weather import weather_range
from phenorisk.settings import RUN_DATE
from phenorisk.sources.store import read_history


@pytest.fixture(scope="module")
def unbroadcast(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_training_features_avoid_python_udfs_and_single_partition_stages(
    unbroadcast, small_dir, plan_of
):
    plan = plan_of(training_features(read_history(unbroadcast, small_dir), RUN_DATE))
    for operator in (
        "Python",
        "Arrow",
        "SinglePartition",
        "Cartesian",
        "NestedLoop",
        "Broadcast",
    ):
        assert operator not in plan


def test_station_windows_share_one_shuffle_after_daily_aggregation(
    unbroadcast, small_dir, plan_of
):
    assert plan_of(lagged_band_means(unbroadcast, small_dir)).count("Exchange") == 2


def test_scoring_features_join_on_station_id_once(unbroadcast, small_dir, plan_of):
    plan = plan_of(scoring_features(unbroadcast, small_dir))
    assert (
        plan.count("Join [station_id") == 1
        and plan.count("municipalities.parquet") == 1
    )


def test_capture_join_and_row_numbering_share_shuffle_without_hot_keys(
    unbroadcast, small_dir, plan_of
):
    history = read_history(unbroadcast, small_dir)
    plan = plan_of(build_capture_listing(history.captures, history.plots))
    assert "_salt" not in plan and plan.count("Exchange") == 2


def test_scans_prune_unused_columns(unbroadcast, small_dir, plan_of):
    plan = plan_of(degree_days(unbroadcast, small_dir))
    assert (
        "struct<station_id:bigint,obs_date:date,temp_max:double,temp_min:double>"
        in plan
    )


def test_filters_are_pushed_down_to_scan(unbroadcast, small_dir, plan_of):
    plan = plan_of(
        weather_range(
            unbroadcast, small_dir, date_from=date(2025, 3, 1), station_ids=[1, 2]
        )
    )
    assert (
        "GreaterThanOrEqual(obs_date,2025-03-01)" in plan
        and "In(station_id, [1,2])" in plan
    )
    plan = plan_of(scoring_features(unbroadcast, small_dir, as_of=date(2025, 7, 1)))
    assert (
        "GreaterThanOrEqual(obs_date,2025-01-01)" in plan
        and "GreaterThanOrEqual(capture_date,2025-06-01)" in plan
    )


def test_top_n_limit_is_applied_before_shuffle(unbroadcast, small_dir, plan_of):
    plan = plan_of(recent_captures(unbroadcast, small_dir))
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


def test_response_body_matching_schema_is_parsed_once(unbroadcast, small_dir, plan_of):
    plan = plan_of(station_readings(unbroadcast, small_dir).filter("reading > 0"))
    assert (
        plan.count(
            "from_json(StructField(values,MapType(StringType,ArrayType(StructType"
        )
        == 1
    )
