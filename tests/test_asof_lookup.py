"""Tests that weather features are matched to trap visits without shuffling the features, except for hot-key stations."""

import re
from datetime import date, timedelta

import pytest

from phenorisk.operators.joins import asof_join, asof_lookup
from phenorisk.plans import features
from phenorisk.settings import RUN_DATE
from phenorisk.sources.store import read_history
from tests.comparison import assert_same_rows


def test_asof_lookup_matches_asof_join(spark):
    dates = [date(2024, 12, 20) + timedelta(offset) for offset in range(45)]
    days_df = spark.createDataFrame(
        [(key, day) for key in (1, 2, 3, None) for day in dates], "key long, day date"
    )
    visit_offsets = {
        (1, 10): (3, 4, 11, 30),
        (1, 11): (44,),
        (2, 12): (0, 8, 17),
        (None, 13): (5,),
        (4, 14): (5,),
    }
    events = [
        (*keys, dates[offset], offset or None)
        for keys, offsets in visit_offsets.items()
        for offset in offsets
    ]
    events = spark.createDataFrame(events, "key long, series long, at date, value int")
    options = {
        "on": "key",
        "series": "series",
        "day": "day",
        "event_day": "at",
        "tolerance_days": 7,
    }
    result_df = asof_lookup(days_df, events, **options)
    assert result_df.count() == (1 + 7 + 8 + 8) + 1 + 3 * 8
    assert_same_rows(
        result_df, asof_join(days_df, events, **options).select(result_df.columns)
    )


def test_features_of_non_skewed_stations_are_not_shuffled(spark, small_dir, capsys):
    features.fortnight_features(read_history(spark, small_dir), RUN_DATE).explain(
        "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "band7" in columns for columns in exchange_inputs
    )
