from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, corr, lit, struct

from phenorisk.functions import dates, flags, geo, heat, numbers
from phenorisk.functions.draws import uniform


def evaluate(spark, schema, expression, cases):
    """Check ``expression`` against each case: a tuple of inputs matching ``schema``, followed by the expected value."""
    df = spark.createDataFrame([case[:-1] for case in cases], schema).coalesce(1)
    for case, (actual,) in zip(cases, df.select(expression).collect(), strict=True):
        assert actual == (
            pytest.approx(case[-1]) if isinstance(case[-1], float) else case[-1]
        ), case


# High, low, day category, and expected tenths of a degree day for the orchard and triangle methods.
DEGREE_DAY_CASES = [
    (36.0, 35.0, heat.ABOVE, 243, 243),
    (9.0, 2.0, heat.BELOW, 0, 0),
    (20.0, 5.0, heat.CROSSES_LOWER, 24, 33),
    (12.0, 2.0, heat.CROSSES_LOWER, 0, 2),
    (25.0, 15.0, heat.BETWEEN, 111, 99),
    (30.0, 29.0, heat.BETWEEN, 1980, 194),
    (20.0, 20.0, heat.BETWEEN, 99, 99),
    (15.0, 25.0, heat.BETWEEN, 0, 99),
    (36.0, 8.0, heat.CROSSES_BOTH, 119, 119),
    (38.0, 20.0, heat.CROSSES_UPPER, 213, 185),
    (None, 5.0, heat.UNKNOWN, 0, 0),
]


def test_degree_days(spark):
    high, low = col("high"), col("low")
    result = struct(
        heat.classify_day(high, low),
        heat.daily_degree_day_tenths(high, low),
        heat.daily_degree_day_tenths(high, low, "triangle"),
    )
    evaluate(
        spark,
        "high double, low double",
        result,
        [(*case[:2], case[2:]) for case in DEGREE_DAY_CASES],
    )


def test_generation_thresholds_are_inclusive(spark):
    tenths = col("tenths")
    result = struct(
        heat.generation(tenths),
        heat.cycle_generation(tenths),
        heat.tenths_to_next_generation(tenths),
    )
    cases = [
        (0.0, (0, 1, 1000)),
        (999.0, (0, 1, 1)),
        (1000.0, (1, 1, 6000)),
        (6000.0, (1, 2, 1000)),
        (7000.0, (2, 2, 6000)),
    ]
    evaluate(spark, "tenths double", result, cases)


def test_generation_does_not_overflow_on_extreme_degree_days(spark):
    evaluate(
        spark, "tenths double", heat.generation(col("tenths")), [(1e30, 2**31 - 1)]
    )


def test_parse_number(spark):
    valid_cases = [("-3", -3.0), (" 3.1 ", 3.1), ("1e2", 100.0), ("+.5", 0.5)]
    invalid_inputs = [
        "-",
        "",
        "12,5",
        "NaN",
        "Infinity",
        "1e999",
        "5d",
        "0x10",
        "3\n",
        None,
    ]
    evaluate(
        spark,
        "text string",
        numbers.parse_number(col("text")),
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_parse_integer(spark):
    cases = [
        (" 4 ", 4),
        ("+007", 7),
        ("-2147483648", -(2**31)),
        ("2147483648", None),
        ("2.0", None),
        ("\t4", None),
    ]
    evaluate(spark, "text string", numbers.parse_integer(col("text")), cases)


def test_parse_entry_date_selects_format_by_origin(spark):
    visit_date = date(2025, 7, 8)
    cases = [
        ("8/7/2025", "CSV", visit_date),
        ("20250708", "CSVL", visit_date),
        ("2025-7-08", "BD", visit_date),
        ("2025-07-08T7:5:0", "API", visit_date),
        ("2025-07-08 23:59:59", None, visit_date),
        ("2025-07-08", "bd", None),
        ("2025-07-08 24:00:00", "tablet", None),
        ("2025-07-08T07:15:60", "API", None),
        ("29/2/2025", "CSV", None),
        ("0000-01-01", "BD", None),
        ("2025-07-08\n", "BD", None),
    ]
    evaluate(
        spark,
        "text string, origin string",
        dates.parse_entry_date(col("text"), col("origin")),
        cases,
    )


def test_hour_start_ignores_daylight_saving(spark):
    timestamp = lit("2025-03-09 02:30:15.5").cast("timestamp_ntz")
    assert spark.range(1).select(dates.hour_start(timestamp)).first()[0] == datetime(
        2025, 3, 9, 2
    )


@pytest.mark.parametrize(
    "neighbours, estimate",
    [
        ([(0.8, 1.0), (0.4, 2.0), (0.1, 4.0)], pytest.approx(0.585714, abs=1e-6)),
        ([(0.25, 0.0), (0.75, 0.0), (0.1, 4.0)], 0.5),
        ([(0.7, 0.3), (0.7, 0.7), (0.7, 1.1)], 0.7),
    ],
)
def test_inverse_distance_mean(spark, neighbours, estimate):
    df = spark.createDataFrame(neighbours, "value double, distance double")
    assert (
        df.agg(numbers.inverse_distance_mean(col("value"), col("distance"))).first()[0]
        == estimate
    )


def test_great_circle(spark):
    distance = geo.great_circle_km(
        geo.position_km(col("a"), col("b")), geo.position_km(col("c"), col("d"))
    )
    cases = [
        (0.0, 0.0, 0.0, 1.0, 111.194927),
        (0.0, 179.5, 0.0, -179.5, 111.194927),
        (10.0, 20.0, -10.0, -160.0, 20015.0868),
        (None, 0.0, 0.0, 1.0, None),
    ]
    evaluate(spark, "a double, b double, c double, d double", distance, cases)


def test_flags(spark):
    cases = [
        (1, 1, 1, 1),
        (3, None, None, 1),
        (3, -1, 0, 0),
        (None, None, None, 0),
        (2**31 - 1, 1, 0, 1),
    ]
    evaluate(spark, "moths_1 int, moths_2 int, moths_3 int", flags.detected(), cases)
    evaluate(
        spark,
        "probability double",
        flags.at_risk(col("probability")),
        [(0.5, 1), (0.4999, 0)],
    )


def test_draws_are_uniform_and_independent(spark):
    draws_df = spark.range(20_000).select(
        uniform(1, "a", "id").alias("a"), uniform(1, "b", "id").alias("b")
    )
    minimum, maximum, mean, correlation = draws_df.agg(
        F.min("a"), F.max("a"), avg("a"), corr("a", "b")
    ).first()
    assert 0 <= minimum < 0.001 and 0.999 < maximum < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(correlation) < 0.03
