"""Streaming jobs for forecast API responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from phenorisk.functions import flags
from phenorisk.jobs.loads import upsert_latest_forecasts, unpack
from phenorisk.jobs.risk import score_monitored, scoring_rows
from phenorisk.jobs.training import saved_model
from phenorisk.plans import forecasts, scoring
from phenorisk.plans.weather_means import WEEK_MEASURES, prefixed
from phenorisk.settings import RUN_DATE, SEED
from phenorisk.sources.replies import forecast_replies
from phenorisk.sources.scratch import checkpoint
from phenorisk.sources.store import Store
from phenorisk.streaming.runner import read_input_stream, stream_into_table

_NEXT_WEEK_COLUMNS = prefixed("next", WEEK_MEASURES)


def stream_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each municipality's latest forecast issue as responses arrive, and return the full forecasts table.

    Each batch reads and rewrites only the buckets containing its municipalities.
    """
    store = Store(spark, data_dir, store_dir)
    payloads_df = read_input_stream(store, "forecast_payloads", files_per_batch)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upsert_latest_forecasts(store, unpack(store, "forecast", batch_df))

    return stream_into_table(
        store.maintained("forecasts"), payloads_df, process_batch, every
    ).select(*forecasts.LOADED_COLUMNS)


def stream_risk_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    model_dir: str | None = None,
    run_date: date = RUN_DATE,
    seed: int = SEED,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Rescore monitored municipalities as newer forecasts arrive, and return one score per municipality.

    The model, the weather and the trap counts are read once, when the stream starts.
    """
    store = Store(spark, data_dir, store_dir, model_dir)
    table = store.table("risk_updates")
    model = saved_model(store, run_date, seed)
    static_features_df = checkpoint(
        scoring_rows(store).filter("monitored").drop(*_NEXT_WEEK_COLUMNS)
    )

    def process_batch(payloads_df: DataFrame, _: int) -> None:
        existing_df = table.read_near(payloads_df) if table.exists else None
        latest_issues_df = forecasts.newest_issues(
            forecast_replies(payloads_df), existing_df
        )
        weekly_forecasts_df = scoring.aggregate_forecast_week(
            forecasts.issue_days(latest_issues_df),
            by=("municipality_id", *forecasts.ISSUE_ORDER),
        )
        scores_df = score_monitored(
            model, static_features_df.join(weekly_forecasts_df, "municipality_id")
        ).select(
            "municipality_id",
            col("as_of").alias("risk_date"),
            "probability",
            "detected",
            flags.at_risk(col("probability")).alias("at_risk"),
            *forecasts.ISSUE_ORDER,
            *_NEXT_WEEK_COLUMNS,
        )
        table.merge(scores_df)

    return stream_into_table(
        table,
        read_input_stream(store, "forecast_payloads", files_per_batch),
        process_batch,
        every,
    ).drop("fetched_at")
