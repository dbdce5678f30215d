"""Streaming jobs for station API responses and daily weather."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from phenorisk.jobs.loads import append_load_report, unpack
from phenorisk.jobs.marks import current_marks
from phenorisk.operators.skew import broadcast_if_small
from phenorisk.plans import feed_health, readings, weather
from phenorisk.plans.phenology import summarise_seasons
from phenorisk.settings import RUN_DATE
from phenorisk.sources.replies import station_replies
from phenorisk.sources.schemas import STATION_DAY_KEY
from phenorisk.sources.scratch import checkpoint
from phenorisk.sources.store import Store
from phenorisk.sources.table import StoredTable
from phenorisk.streaming.runner import read_input_stream, stream_into_table


def _record_batch_and_read_history(
    history_table: StoredTable, batch_df: DataFrame, batch_id: int, period_col: str
) -> DataFrame:
    """Append ``batch_df`` idempotently, and return the full history of the stations and periods it contains."""
    if not history_table.exists:
        history_table.append(batch_df, batch_no=batch_id)
        return history_table.read()
    if batch_id < history_table.notes["batch_no"]:
        raise RuntimeError(
            f"{history_table.path} is ahead of the stream's saved progress; start again in a new store."
        )
    batch_df = checkpoint(batch_df)
    if batch_id > history_table.notes["batch_no"]:
        history_table.append(batch_df, batch_no=batch_id)
    # Filtering by period enables file skipping within the batch's partitions. Calendar periods are few enough to collect.
    periods = [
        row[period_col] for row in batch_df.select(period_col).distinct().collect()
    ]
    history_df = history_table.read_near(batch_df).filter(col(period_col).isin(periods))
    return history_df.join(
        batch_df.select("station_id", period_col).distinct(),
        ["station_id", period_col],
        "left_semi",
    )


def stream_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    run_date: date = RUN_DATE,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert station days before ``run_date`` as responses arrive, and return the full weather table.

    A day is recomputed from all its readings whenever a new one arrives. Responses from one fetch may therefore
    span batches, and a newer fetch supersedes an older one regardless of arrival order. The cutoff date is fixed per
    call, so this stream is restarted for each run rather than left running. Readings on or after ``run_date`` are
    retained, and merged by the first call with a run date later than their observation date.

    New days are appended. A revised day rewrites only the files of the earlier batch that loaded it.
    """
    store = Store(spark, data_dir, store_dir)
    table = store.maintained("weather_daily")
    watermarks_table = store.table("stream_weather_marks")
    if not watermarks_table.exists:
        watermarks_table.replace(current_marks(store))

    def upsert_completed_days(history_df: DataFrame) -> None:
        station_watermarks_df = weather.join_station_watermarks(
            store.read("stations"), watermarks_table.read()
        )
        incremental_df = checkpoint(
            weather.filter_incremental_rows(
                readings.pivot_daily_measurements(history_df),
                station_watermarks_df,
                run_date,
            )
        )
        append_load_report(store, incremental_df, run_date)
        table.merge(
            weather.to_weather_schema(incremental_df), held_from=run_date.isoformat()
        )

    def process_batch(payloads_df: DataFrame, batch_id: int) -> None:
        readings_df = readings.parse_station_readings(
            unpack(store, "weather", payloads_df)
        ).drop("payload_id", "reading_no")
        with_watermarks_df = readings_df.dropna(subset="obs_date").join(
            broadcast_if_small(watermarks_table.read()), "station_id", "left"
        )
        new_readings_df = with_watermarks_df.filter(
            "last_date IS NULL OR obs_date > last_date"
        ).drop("last_date")
        upsert_completed_days(
            _record_batch_and_read_history(
                history_table, new_readings_df, batch_id, "obs_date"
            )
        )

    history_table = store.table("stream_weather_readings")
    previous_cutoff = table.notes.get("held_from")
    if previous_cutoff and date.fromisoformat(previous_cutoff) < run_date:
        upsert_completed_days(
            history_table.read().filter(
                col("obs_date") >= date.fromisoformat(previous_cutoff)
            )
        )
    return stream_into_table(
        table,
        read_input_stream(store, "weather_payloads", files_per_batch),
        process_batch,
    )


def stream_season_heat(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each station's yearly heat sum and generation as daily weather arrives, including late or revised rows."""
    store = Store(spark, data_dir, store_dir)
    table = store.table("season_heat")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = weather.deduplicate_station_days(batch_df).select(
            *STATION_DAY_KEY, "temp_max", "temp_min", year("obs_date").alias("year")
        )
        history_df = _record_batch_and_read_history(
            store.table("season_heat_days"), daily_df, batch_id, "year"
        )
        table.merge(
            summarise_seasons(weather.deduplicate_station_days(history_df)).drop(
                "cum_tenths"
            )
        )

    temperatures_df = read_input_stream(store, "weather_daily", files_per_batch).select(
        *STATION_DAY_KEY, "temp_max", "temp_min"
    )
    return stream_into_table(table, temperatures_df, process_batch, every)


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly metrics per station for failed responses, incomplete fetches and retry storms."""
    store = Store(spark, data_dir, store_dir)
    table = store.table("feed_health")

    def process_batch(payloads_df: DataFrame, batch_id: int) -> None:
        deliveries_df = feed_health.deliveries(station_replies(payloads_df)).withColumn(
            "day", col("fetched_at").cast("date")
        )
        table.merge(
            feed_health.aggregate_hourly(
                _record_batch_and_read_history(
                    store.table("feed_deliveries"), deliveries_df, batch_id, "day"
                )
            )
        )

    return stream_into_table(
        table,
        read_input_stream(store, "weather_payloads", files_per_batch),
        process_batch,
        every,
    )
