"""Trap counts: listings, daily summaries and coverage of the trap network."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    when,
)

from phenorisk.operators.ordering import add_row_number, top_n_per_group
from phenorisk.operators.partitions import repartition_by_key
from phenorisk.operators.skew import hot_keys, salted_join

VISIT_DAY_KEY = ("municipality_id", "capture_date")

# 2**14 HyperLogLog registers keep the standard error of distinct counts below 1%.
SKETCH_BITS = 14


def _newest_first() -> list[Column]:
    return [desc("capture_date"), desc("capture_id")]


def _find_hot_plots(captures: DataFrame) -> list[int]:
    """Find plots with far more captures than manual visits could produce, such as those with automatic traps."""
    return hot_keys(captures.groupBy("plot_id").count(), "plot_id")


def get_last_capture_date(captures: DataFrame) -> date | None:
    """Return the latest capture date across all plots, which is used as the scoring date."""
    return captures.agg(F.max("capture_date")).first()[0]


def with_municipality(
    captures: DataFrame, plots: DataFrame, hot_plots: list[int], row_count: int = 0
) -> DataFrame:
    """Return the captures of ``plots`` with their ``municipality_id``. ``row_count`` sizes the partitions."""
    plot_municipalities = plots.select("plot_id", "municipality_id")
    joined = salted_join(
        captures,
        plot_municipalities,
        "plot_id",
        hot_plots,
        "capture_id",
        count=row_count,
    )
    return joined.select(*captures.columns, "municipality_id")


def filter_assigned_plots(plots: DataFrame) -> DataFrame:
    """Return the plots that belong to a municipality."""
    return plots.filter(col("municipality_id").isNotNull()).select(
        "plot_id", "municipality_id"
    )


def build_capture_listing(captures: DataFrame, plots: DataFrame) -> DataFrame:
    """Return captures of listed plots with their municipality and a per-plot ``recency`` rank, newest first."""
    hot_plots = _find_hot_plots(captures)
    joined = with_municipality(captures, plots, hot_plots)
    return add_row_number(joined, "plot_id", hot_plots, _newest_first(), "recency")


def get_recent_captures(captures: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` captures per plot, with a ``recency`` rank starting at 1."""
    return top_n_per_group(captures, ["plot_id"], _newest_first(), n, "recency")


def aggregate_visit_days(captures: DataFrame, plots: DataFrame) -> DataFrame:
    """Aggregate captures by municipality and date: count (``entries``), sum (``total_moths``), max (``most_moths``)."""
    row_count = captures.count()
    # Pre-aggregate to one row per plot and date, so the join has no hot key.
    per_plot = (
        repartition_by_key(captures, row_count, "plot_id", "capture_date")
        .groupBy("plot_id", "capture_date")
        .agg(
            count("*").alias("entries"),
            F.sum("moths").alias("total"),
            F.max("moths").alias("most"),
        )
    )
    joined = repartition_by_key(per_plot, row_count, "plot_id").join(
        filter_assigned_plots(plots), "plot_id"
    )
    return (
        repartition_by_key(joined, row_count, *VISIT_DAY_KEY)
        .groupBy(*VISIT_DAY_KEY)
        .agg(
            F.sum("entries").alias("entries"),
            F.sum("total").alias("total_moths"),
            F.max("most").alias("most_moths"),
        )
    )


def compute_daily_means(captures: DataFrame, plots: DataFrame) -> DataFrame:
    """Compute the mean moth count per municipality and date."""
    mean = col("total_moths") / col("entries")
    return aggregate_visit_days(captures, plots).select(
        *VISIT_DAY_KEY, "entries", mean.alias("mean_moths")
    )


def summarise_trap_activity(captures: DataFrame, plots: DataFrame) -> DataFrame:
    """Return ``active_plots``, ``first_capture`` and ``last_capture`` for each municipality with captures."""
    per_plot = captures.groupBy("plot_id").agg(
        F.min("capture_date").alias("first"), F.max("capture_date").alias("last")
    )
    return (
        per_plot.join(filter_assigned_plots(plots), "plot_id")
        .groupBy("municipality_id")
        .agg(
            count("*").alias("active_plots"),
            F.min("first").alias("first_capture"),
            F.max("last").alias("last_capture"),
        )
    )


def get_monitoring_status(
    municipalities: DataFrame, plots: DataFrame, captures: DataFrame
) -> DataFrame:
    """Report whether each listed municipality has trap data and how far it lags the latest capture overall."""
    as_of = lit(get_last_capture_date(captures)).cast("date")
    return municipalities.join(
        summarise_trap_activity(captures, plots), "municipality_id", "left"
    ).select(
        "municipality_id",
        col("active_plots").isNotNull().alias("monitored"),
        coalesce("active_plots", lit(0)).alias("active_plots"),
        "first_capture",
        "last_capture",
        as_of.alias("as_of"),
        datediff(as_of, "last_capture").alias("idle_days"),
    )


def find_duplicate_visits(captures: DataFrame) -> DataFrame:
    """Find the (plot, date) pairs that have more than one capture."""
    visits = (
        repartition_by_key(captures, captures.count(), "plot_id", "capture_date")
        .groupBy("plot_id", "capture_date")
        .agg(
            count("*").alias("entries"),
            count_distinct("moths").alias("distinct_counts"),
            F.min("moths").alias("least_moths"),
            F.max("moths").alias("most_moths"),
            F.min("capture_id").alias("first_capture_id"),
            F.max("capture_id").alias("last_capture_id"),
        )
    )
    return visits.filter("entries > 1")


def coverage(captures: DataFrame, plots: DataFrame) -> DataFrame:
    """Estimate distinct counts of monitored plots and municipalities per month, per year and overall.

    Yearly and overall counts are unions of the monthly HyperLogLog sketches, so the captures are scanned only once.
    """
    sketch_inputs = {
        "plots_visited": col("plot_id"),
        "plots_with_catch": when(col("most_moths") > 0, col("plot_id")),
        "municipalities_visited": col("municipality_id"),
    }
    plot_months = captures.groupBy(
        "plot_id", trunc("capture_date", "month").alias("month")
    ).agg(count("*").alias("entries"), F.max("moths").alias("most_moths"))
    monthly_sketches = (
        plot_months.join(plots, "plot_id")
        .groupBy("month")
        .agg(
            F.sum("entries").alias("entries"),
            *(
                hll_sketch_agg(value, SKETCH_BITS).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
    )
    year, month = F.year("month"), F.month("month")
    periods = array(
        format_string("%04d-%02d", year, month), format_string("%04d", year), lit("all")
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("entries").alias("entries"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )
