"""Tests that trap counts are labelled in bounded partitions, even when most rows belong to one municipality."""

import re

import pytest

from phenorisk.operators import ordering, partitions
from phenorisk.operators.skew import HOT_KEY_THRESHOLD
from phenorisk.plans import labels
from tests.comparison import assert_same_rows


@pytest.fixture
def traps(spark, monkeypatch):
    """Return captures and plots for five municipalities, the first of which is a hot key."""
    monkeypatch.setattr(partitions, "TASK_ROWS", 1500)
    captures_df = spark.range(HOT_KEY_THRESHOLD + 1000).selectExpr(
        "id AS capture_id",
        "if(id < 500, id % 5, 0) AS plot_id",
        "date_add(date '2025-04-01', int(id % 43)) AS capture_date",
        "int(id % 11 div 9 * 2) AS moths",
    )
    return captures_df, spark.range(5).selectExpr(
        "id AS plot_id", "id AS municipality_id"
    )


def test_hot_municipality_is_sorted_in_bounded_range_partitions(traps, monkeypatch):
    partition_sizes = []
    original_number_rows = ordering.number_rows

    def spy_number_rows(*args, **kwargs):
        numbered_df = original_number_rows(*args, **kwargs)
        partition_sizes.extend(
            row[1]
            for row in numbered_df.selectExpr("spark_partition_id()")
            .groupBy(1)
            .count()
            .collect()
        )
        return numbered_df

    monkeypatch.setattr(ordering, "number_rows", spy_number_rows)
    labels.label_visit_days(*traps)
    assert (
        sum(partition_sizes) > HOT_KEY_THRESHOLD
        and max(partition_sizes) < 2 * partitions.TASK_ROWS
    )


def test_visit_days_are_aggregated_without_extra_shuffle(traps, monkeypatch, capsys):
    visit_days_df = labels.label_visit_days(*traps)
    visit_days_df.explain()
    regular_plan, hot_key_plan = capsys.readouterr().out.split("Union")
    assert re.findall(r"Exchange hashpartitioning\(.*?\), (\w+)", regular_plan) == [
        "REPARTITION_BY_NUM"
    ]
    assert re.findall(
        r"Exchange hashpartitioning\(_chunk.*?\), (\w+)", hot_key_plan
    ) == ["REPARTITION_BY_NUM"]

    monkeypatch.setattr(labels, "hot_keys", lambda *_: [])
    assert_same_rows(visit_days_df, labels.label_visit_days(*traps))
