"""Risk labels: whether the traps reach the alert threshold at the current count or within the next few."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, least, lit, when

from phenorisk.functions.flags import ALERT_COUNTS, ALERT_MOTH_THRESHOLD
from phenorisk.operators.ordering import apply_sliding_window
from phenorisk.operators.partitions import repartition_by_key
from phenorisk.operators.skew import HOT_KEY_THRESHOLD, broadcast_if_small, hot_keys
from phenorisk.plans.traps import (
    VISIT_DAY_KEY,
    filter_assigned_plots,
    with_municipality,
)
from phenorisk.sources.scratch import checkpoint

# A trap count is labelled at risk if the alert threshold is reached on it or within this many subsequent counts.
LOOKAHEAD_COUNTS = 3

# A visit's label is valid on the visit day and for this many days after it.
VISIT_VALID_DAYS = 7

# Lag columns for the maximum moth count on the latest visit day and on each of the five before it.
MOTH_LAGS = tuple(f"moths_{number}" for number in range(1, 7))

# Lagged label columns, mapped to their offsets in visit days.
LABEL_LAGS = {"label_lag_1": 5, "label_lag_2": 8}


def _with_labels(counts: DataFrame, in_order: WindowSpec) -> DataFrame:
    rolling_sum = F.sum("moths").over(in_order.rowsBetween(1 - ALERT_COUNTS, 0))
    has_season_history = F.year(
        lag("capture_date", ALERT_COUNTS).over(in_order)
    ) == F.year("capture_date")
    capped_sum = (
        when(has_season_history, least(rolling_sum, lit(ALERT_MOTH_THRESHOLD)))
        .otherwise(0)
        .cast("int")
    )
    reaches_threshold = (
        F.max("capped_sum").over(in_order.rowsBetween(0, LOOKAHEAD_COUNTS))
        == ALERT_MOTH_THRESHOLD
    )
    has_full_lookahead = lead("capture_id", LOOKAHEAD_COUNTS).over(in_order).isNotNull()
    return counts.withColumn("capped_sum", capped_sum).withColumn(
        "label", (has_full_lookahead & reaches_threshold).cast("int")
    )


def filter_captures_by_municipality(
    municipality_ids: list[int],
    captures: DataFrame,
    plots: DataFrame,
    hot_plots: list[int],
) -> DataFrame:
    """Return the given municipalities' captures. Their plots are broadcast, if small enough, to avoid a shuffle."""
    return with_municipality(
        captures,
        broadcast_if_small(plots.filter(col("municipality_id").isin(municipality_ids))),
        hot_plots,
    )


def label_captures(
    captures: DataFrame,
    plots: DataFrame,
    hot_rows: int = HOT_KEY_THRESHOLD,
    summarise: Callable[[DataFrame], DataFrame] = lambda counts: counts,
) -> DataFrame:
    """Return the captures of plots assigned to a municipality, with ``capped_sum`` and ``label`` added.

    A municipality's trap counts are ordered as one sequence across all plots. ``capped_sum`` is the rolling sum of the
    last three counts, capped at the alert threshold, and is 0 for the first three of each year. The final counts have
    an incomplete lookahead window and get label 0.

    ``summarise`` can aggregate the labelled counts within each municipality before any further shuffle.
    """
    plots = filter_assigned_plots(plots)
    plot_row_counts = checkpoint(captures.groupBy("plot_id").count())
    assigned_row_counts = plot_row_counts.join(plots, "plot_id")
    hot_municipalities = hot_keys(assigned_row_counts, "municipality_id", hot_rows)
    hot_plots = hot_keys(plot_row_counts, "plot_id", hot_rows)
    total_rows = _sum_counts(plot_row_counts)
    return apply_sliding_window(
        repartition_by_key(
            with_municipality(captures, plots, hot_plots, total_rows),
            total_rows,
            "municipality_id",
        ),
        key="municipality_id",
        hot=hot_municipalities,
        order=["capture_date", "plot_id", "capture_id"],
        reach=max(ALERT_COUNTS, LOOKAHEAD_COUNTS),
        compute=_with_labels,
        chunk_rows=hot_rows,
        hot_source=(
            filter_captures_by_municipality(
                hot_municipalities, captures, plots, hot_plots
            )
            if hot_municipalities
            else None
        ),
        hot_count=(
            _sum_counts(
                assigned_row_counts.filter(
                    col("municipality_id").isin(hot_municipalities)
                )
            )
            if hot_municipalities
            else 0
        ),
        summarise=summarise,
    )


def _sum_counts(row_counts: DataFrame) -> int:
    return row_counts.agg(F.sum("count")).first()[0] or 0


def _aggregate_daily_max(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*VISIT_DAY_KEY).agg(
        *(F.max(name).alias(name) for name in ("label", "capped_sum", "moths"))
    )


def label_visit_days(captures: DataFrame, plots: DataFrame) -> DataFrame:
    """Return the maximum label and counts per municipality and visit day, with lagged moth counts and labels."""
    daily_max = label_captures(captures, plots, summarise=_aggregate_daily_max)
    visit_window = Window.partitionBy("municipality_id").orderBy("capture_date")
    year = F.year("capture_date")
    return repartition_by_key(daily_max, captures.count(), "municipality_id").select(
        *VISIT_DAY_KEY,
        "label",
        "capped_sum",
        *(
            lag("moths", offset, 0).over(visit_window).alias(name)
            for offset, name in enumerate(MOTH_LAGS)
        ),
        # Use a lagged label only if the visit after it falls in the current row's year.
        *(
            when(
                lag(year, offset - 1).over(visit_window) == year,
                lag("label", offset, 0).over(visit_window),
            )
            .otherwise(0)
            .alias(name)
            for name, offset in LABEL_LAGS.items()
        ),
    )
