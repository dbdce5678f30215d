"""Streaming jobs for trap counts and capture edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from phenorisk.functions import flags
from phenorisk.functions.dates import week_start
from phenorisk.jobs.captures import apply_capture_edits, last_capture_id
from phenorisk.operators.ordering import top_n_per_group
from phenorisk.plans.labels import MOTH_LAGS
from phenorisk.plans.traps import VISIT_DAY_KEY, aggregate_visit_days
from phenorisk.sources.commits import CommitLog
from phenorisk.sources.schemas import TABLE_SCHEMAS
from phenorisk.sources.scratch import checkpoint
from phenorisk.sources.store import Store
from phenorisk.streaming.runner import read_input_stream, stream_into_table


def stream_capture_edits(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply inserts and deletes to the stored captures as they arrive, and return each row with its origin.

    New capture IDs depend on arrival order, so deletes apply only to captures that predate the stream.
    """
    store = Store(spark, data_dir, store_dir)
    start_log = CommitLog(spark, store.path("stream_capture_start"))
    if start_log.current is None:
        start_log.publish({"last_capture_id": last_capture_id(store)})

    def process_batch(edits_df: DataFrame, _: int) -> None:
        apply_capture_edits(
            store, edits_df, deletable_up_to=start_log.current["last_capture_id"]
        )

    captures_df = stream_into_table(
        store.maintained("captures"),
        read_input_stream(store, "capture_edits", files_per_batch),
        process_batch,
        every,
    )
    return captures_df.select(
        when(col("edit_id").isNull(), "stored").otherwise("edit").alias("origin"),
        coalesce("edit_id", "capture_id").alias("origin_id"),
        *TABLE_SCHEMAS["captures"],
    )


def stream_weekly_trap_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain an alert per plot and week with at least three moths, retracting it if the total drops below that."""
    store = Store(spark, data_dir, store_dir)
    table = store.table("weekly_trap_alerts")
    weekly_totals_df = (
        read_input_stream(store, "captures", files_per_batch)
        .groupBy("plot_id", week_start(col("capture_date")).alias("week_start"))
        .agg(
            count("*").alias("entries"),
            F.sum("moths").alias("total_moths"),
            F.sum(greatest("moths", lit(0))).alias("highest_possible"),
        )
    )

    def process_batch(updates_df: DataFrame, _: int) -> None:
        # Most weeks could never have reached the threshold, so they have no alert to raise or retract.
        updates_df = checkpoint(
            updates_df.filter(col("highest_possible") >= flags.ALERT_MOTH_THRESHOLD)
        )
        alerts_df = store.read("plots").join(
            updates_df.filter(col("total_moths") >= flags.ALERT_MOTH_THRESHOLD),
            "plot_id",
        )
        table.merge(
            alerts_df.select(
                "plot_id", "week_start", "municipality_id", "entries", "total_moths"
            ),
            remove=updates_df,
        )

    return stream_into_table(table, weekly_totals_df, process_batch, every)


def stream_detection(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each municipality's pest detection flag from its three most recent trap visit days.

    Only those three days are kept as state, since an evicted day can never re-enter the window.
    """
    store = Store(spark, data_dir, store_dir)
    table = store.table("detection")

    def process_batch(captures_df: DataFrame, _: int) -> None:
        visit_days_df = checkpoint(
            aggregate_visit_days(captures_df, store.read("plots")).select(
                *VISIT_DAY_KEY, "most_moths"
            )
        )
        if table.exists:
            existing_df = table.read_near(visit_days_df).join(
                visit_days_df, "municipality_id", "left_semi"
            )
            visit_days_df = existing_df.select(
                "municipality_id", inline("visits")
            ).unionByName(visit_days_df)
            visit_days_df = visit_days_df.groupBy(*VISIT_DAY_KEY).agg(
                F.max("most_moths").alias("most_moths")
            )
        table.merge(_compute_detection_state(visit_days_df))

    return stream_into_table(
        table,
        read_input_stream(store, "captures", files_per_batch),
        process_batch,
        every,
    ).drop("visits")


def _compute_detection_state(visit_days_df: DataFrame) -> DataFrame:
    latest_df = top_n_per_group(
        visit_days_df,
        ["municipality_id"],
        [desc("capture_date")],
        flags.ALERT_COUNTS,
        "recency",
    )
    lag_cols = (
        F.max(when(col("recency") == recency, col("most_moths"))).alias(name)
        for recency, name in enumerate(MOTH_LAGS[: flags.ALERT_COUNTS], 1)
    )
    visits_col = collect_list(struct("capture_date", "most_moths")).alias("visits")
    state_df = latest_df.groupBy("municipality_id").agg(
        visits_col, F.max("capture_date").alias("last_capture"), *lag_cols
    )
    return state_df.withColumn("detected", flags.detected())
