"""Scheduled trap rounds (Monday, Wednesday and Friday) and missed rounds per plot.

The risk label assumes that three consecutive counts span one week, so missed rounds lengthen the period it covers.
Rounds are numbered consecutively across years, so the length of a gap is the difference of two round numbers.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    floor,
    greatest,
    lead,
    least,
    lit,
    pmod,
    struct,
    weekday,
    when,
    year,
    zeroifnull,
)

from phenorisk.operators.skew import auto_salted_join
from phenorisk.plans.traps import filter_assigned_plots
from phenorisk.sources.scratch import checkpoint

ROUNDS_PER_WEEK = 3
# The last round of each week also includes the rest of the weekend.
DAYS_PER_ROUND = 2

_FIRST_MONDAY = date(1900, 1, 1)


def round_number(day: Column) -> Column:
    """Return the number of the round that contains ``day``."""
    round_in_week = least(
        floor(weekday(day) / DAYS_PER_ROUND), lit(ROUNDS_PER_WEEK - 1)
    )
    return (
        ROUNDS_PER_WEEK * floor(datediff(day, lit(_FIRST_MONDAY)) / 7) + round_in_week
    ).cast("int")


def round_start_date(round_no: Column) -> Column:
    offset_days = 7 * floor(round_no / ROUNDS_PER_WEEK) + DAYS_PER_ROUND * pmod(
        round_no, ROUNDS_PER_WEEK
    )
    return date_add(lit(_FIRST_MONDAY), offset_days.cast("int"))


def _missed_run_struct(start: Column, end: Column) -> Column:
    """Encode the missed rounds in ``[start, end)`` as a sortable struct, or null if the range is empty.

    The maximum struct is the longest run, with ties broken by earliest start.
    """
    run = struct((end - start).alias("rounds"), (-start).alias("earliness"))
    return when(end > start, run)


def summarise_missed_rounds(captures: DataFrame, plots: DataFrame) -> DataFrame:
    """Summarise each plot and year: rounds due in its municipality's season, rounds missed and the longest gap."""
    # Deduplicate to one row per plot and round, which bounds a plot's rows however often its trap reports.
    visited_rounds = captures.select(
        "plot_id", round_number(col("capture_date")).alias("round_no")
    ).distinct()
    next_round = lead("round_no").over(
        Window.partitionBy("plot_id", "year").orderBy("round_no")
    )
    visited_rounds = visited_rounds.withColumn(
        "year", year(round_start_date(col("round_no")))
    ).withColumn("following", next_round)
    plot_years = visited_rounds.groupBy("plot_id", "year").agg(
        count("*").cast("int").alias("served"),
        F.min("round_no").alias("first"),
        F.max("round_no").alias("last"),
        F.max(_missed_run_struct(col("round_no") + 1, col("following"))).alias(
            "between_visits"
        ),
    )
    plot_years = checkpoint(plot_years.join(filter_assigned_plots(plots), "plot_id"))
    season_key = ["municipality_id", "year"]
    seasons = plot_years.groupBy(season_key).agg(
        F.min("first").alias("opens"), (F.max("last") + 1).alias("is_over")
    )

    season_start = col("opens")
    season_end = col("is_over")
    longest_gap = greatest(
        _missed_run_struct(season_start, col("first")),
        "between_visits",
        _missed_run_struct(col("last") + 1, season_end),
    )
    return auto_salted_join(plot_years, seasons, season_key, "plot_id", "inner").select(
        "plot_id",
        "year",
        "municipality_id",
        (season_end - season_start).alias("rounds_due"),
        (season_end - season_start - col("served")).alias("rounds_missed"),
        zeroifnull(longest_gap["rounds"]).alias("longest_miss"),
        round_start_date(-longest_gap["earliness"]).alias("miss_from"),
    )
