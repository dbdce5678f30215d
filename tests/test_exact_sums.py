"""Tests comparing exact sums and means with ``fractions.Fraction`` across the full range of doubles."""

import itertools
import math
import random
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from phenorisk.operators.exact_sums import compute_exact_totals, divide_total
from phenorisk.queries.feeds import mean_readings
from tests.tables import collect_column, day, collect_sorted_tuples

ROUND_HALF_EVEN_CASES = [
    ([0.01, 0.02], 0.02),
    ([0.02, 0.03], 0.02),
    ([-0.02, -0.03], -0.02),
    ([1.1, 2.2, 0.075], 1.12),
    ([1e300, 3e300], 2e300),
    ([1.7e308, 1.7e308], 1.7e308),
    ([1e17, 1.0, -1e17], 0.33),
    ([1e200, 0.075, -1e200], 0.02),
    ([0.01, 0.0], 0.0),
    ([0.01, 5e-324], 0.01),
    ([0.03, -5e-324], 0.01),
    ([-1e-30], 0.0),
    ([], None),
]


def compute_group_means(spark, groups, **rounding):
    rows = [
        {"group": group_id, "value": value}
        for group_id, values in enumerate(groups)
        for value in [*values, None]
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(5)
    totals_df = compute_exact_totals(df, ["group"], [], col("value"))
    return collect_column(
        totals_df.withColumn(
            "mean", divide_total(col("total"), col("values"), **rounding)
        ),
        "mean",
        "group",
    )


def test_decimal_means_round_exact_ties_to_even(spark):
    groups, expected_means = zip(*ROUND_HALF_EVEN_CASES)
    assert repr(
        compute_group_means(spark, groups, decimals=2, halves_to_even=True)
    ) == repr(list(expected_means))


def generate_random_groups(num_groups):
    """Yield groups of measurement-like, full-precision and extreme-magnitude values, often with a cancelling extreme pair."""
    rng = random.Random(1)
    samplers = [
        lambda: rng.randint(-9000, 9000) / 200,
        lambda: rng.uniform(-1, 1) * 10 ** rng.randint(-5, 14),
        lambda: float(
            f"{rng.randint(-999, 999)}e{rng.choice([-1, 1]) * rng.randint(30, 300)}"
        ),
    ]
    for _ in range(num_groups):
        active_samplers, extreme = samplers[: rng.randint(1, 3)], samplers[2]()
        yield [
            rng.choice(active_samplers)() for _ in range(rng.randint(1, 4))
        ] + rng.choice([[], [extreme, -extreme]])


def away_from_zero(mean):
    return Fraction(
        math.floor(abs(mean) * 100 + Fraction(1, 2)), 100 if mean > 0 else -100
    )


@pytest.mark.parametrize(
    "rounding, expected",
    [
        ({}, Fraction),
        ({"decimals": 2}, away_from_zero),
        ({"decimals": 2, "halves_to_even": True}, lambda mean: round(mean, 2)),
    ],
    ids=["unrounded", "halves away from zero", "halves to even"],
)
def test_means_match_fraction_arithmetic(spark, rounding, expected):
    groups = list(generate_random_groups(1500))
    exact_means = (
        sum(Fraction(repr(value)) for value in values) / len(values)
        for values in groups
    )
    assert compute_group_means(spark, groups, **rounding) == [
        float(expected(mean)) for mean in exact_means
    ]
