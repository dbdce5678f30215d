"""Queries for trap counts, pending edits and the risk labels derived from counts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from phenorisk.operators.joins import filter_by_values
from phenorisk.plans import edits, labels, trap_rounds, traps
from phenorisk.settings import HISTORY_START, RUN_DATE
from phenorisk.sources.store import read_table, read_tables


def captures_range(
    spark: SparkSession,
    data_dir: str,
    *,
    date_from: date = HISTORY_START,
    date_to: date = RUN_DATE,
    plot_ids: Sequence[int] | None = None,
    municipality_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return trap counts in an inclusive date range with their municipality, numbered newest first per plot."""
    captures = filter_by_values(
        read_table(spark, data_dir, "captures", date_from, date_to), "plot_id", plot_ids
    )
    plots = filter_by_values(
        read_table(spark, data_dir, "plots"), "municipality_id", municipality_ids
    )
    return traps.build_capture_listing(captures, plots)


def recent_captures(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 20,
    plot_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return each plot's latest trap counts, by visit date rather than entry date."""
    return traps.get_recent_captures(
        filter_by_values(read_table(spark, data_dir, "captures"), "plot_id", plot_ids),
        count,
    )


def daily_mean_captures(
    spark: SparkSession,
    data_dir: str,
    *,
    date_from: date = HISTORY_START,
    date_to: date = RUN_DATE,
    municipality_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Compute the mean count per municipality and day, which technicians monitor as the flight curve."""
    plots = filter_by_values(
        read_table(spark, data_dir, "plots"), "municipality_id", municipality_ids
    )
    return traps.compute_daily_means(
        read_table(spark, data_dir, "captures", date_from, date_to), plots
    )


def monitored_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which municipalities have trap data, and its freshness relative to the scoring date."""
    return traps.get_monitoring_status(
        *read_tables(spark, data_dir, "municipalities", "plots", "captures")
    )


def repeated_trap_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plots counted more than once on the same day. Duplicate entries inflate the risk label."""
    return traps.find_duplicate_visits(read_table(spark, data_dir, "captures"))


def missed_trap_rounds(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarise the missed Monday, Wednesday and Friday trap rounds per plot and season.

    A season runs from the first to the last round completed by any plot in the municipality that year. The risk label
    assumes that three counts span one week, so it is least reliable where ``longest_miss`` is large.
    """
    captures = read_table(spark, data_dir, "captures", HISTORY_START, run_date)
    return trap_rounds.summarise_missed_rounds(
        captures, read_table(spark, data_dir, "plots")
    )


def approx_trap_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts of monitored plots and municipalities, and of plots that caught moths, by period."""
    return traps.coverage(*read_tables(spark, data_dir, "captures", "plots"))


def capture_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the risk label to each trap count: three moths in three consecutive counts, now or within the next three."""
    return labels.label_captures(*read_tables(spark, data_dir, "captures", "plots"))


def capture_day_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum count and label per municipality and visit day, with lagged values from earlier visits."""
    return labels.label_visit_days(*read_tables(spark, data_dir, "captures", "plots"))


def capture_entry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate submitted trap counts. The status is ``ok`` or the first rejection reason."""
    entries = edits.validate_additions(
        *read_tables(spark, data_dir, "capture_edits", "plots")
    )
    return entries.select("edit_id", "plot_id", "capture_date", "moths", "status")


def capture_delete_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what each pending delete would remove, without applying it."""
    return edits.preview_deletes(
        *read_tables(spark, data_dir, "capture_edits", "captures")
    )
