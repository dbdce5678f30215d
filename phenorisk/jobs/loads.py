"""Ingest landed responses from the station and forecast services.

Daily loads record a receipt for every payload they parse. Later runs use the receipts to determine which previously
processed payloads could still change a table, and parse only those and any new payloads.
"""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, lit, zeroifnull

from phenorisk.jobs.marks import current_marks, keep_marks
from phenorisk.operators.joins import filter_by_values
from phenorisk.operators.skew import broadcast_if_small
from phenorisk.plans import forecasts, readings, weather
from phenorisk.settings import RUN_DATE
from phenorisk.sources.replies import (
    PARSERS,
    SOURCE_ID_COLUMNS,
    deduplicate_payloads,
    get_rejected_replies,
)
from phenorisk.sources.scratch import checkpoint
from phenorisk.sources.store import Store

log = logging.getLogger(__name__)


def unpack(store: Store, feed: str, payloads: DataFrame) -> DataFrame:
    """Parse a feed's payloads once and quarantine invalid ones, which are still returned but without content."""
    replies = checkpoint(PARSERS[feed](deduplicate_payloads(payloads)))
    store.table("rejected_payloads").append_missing(get_rejected_replies(replies, feed))
    return replies


def fetched_weather(store: Store, payloads: DataFrame) -> DataFrame:
    """Parse station payloads into one row per station and day."""
    return readings.pivot_daily_measurements(
        readings.parse_station_readings(unpack(store, "weather", payloads))
    )


def _filter_pending_payloads(
    payloads: DataFrame, receipts: DataFrame, to_reprocess: DataFrame
) -> DataFrame:
    """Select the payloads that have no receipt or are listed in ``to_reprocess``, without reading their bodies."""
    join_keys = ["payload_id", "fetched_at"]
    new_keys = payloads.select(join_keys).join(
        receipts.select(join_keys), join_keys, "left_anti"
    )
    pending_keys = broadcast_if_small(
        new_keys.union(to_reprocess.select(join_keys)).distinct()
    )
    # Filter on fetch time so the scan can skip older archive files.
    recent = payloads.filter(
        col("fetched_at").cast("date")
        >= pending_keys.agg(F.min("fetched_at").cast("date")).first()[0]
    )
    return recent.join(pending_keys, join_keys, "left_semi")


def _record_receipts(
    store: Store, feed: str, replies: DataFrame, run_date: date
) -> None:
    receipts = replies.drop("content", "body").withColumn("run_date", lit(run_date))
    store.table(f"{feed}_receipts").append_missing(receipts)


def append_load_report(store: Store, days: DataFrame, run_date: date) -> None:
    """Summarize the ``days`` about to be appended in ``weather_load_report``, with their target table version.

    The report is written first: after a failure between the two writes, a rerun finds the same days and repeats both.
    """
    report = days.groupBy(lit(run_date).alias("run_date"), "station_id").agg(
        F.min("obs_date").alias("date_from"),
        F.max("obs_date").alias("date_to"),
        count("*").alias("days_appended"),
        lit(store.table("weather_daily").version + 1).alias("weather_version"),
    )
    store.table("weather_load_report").replace_partitions(report)


def get_loads_since(store: Store, weather_version: int) -> DataFrame:
    """Return ``station_id`` and ``days_appended`` for every load report entry after ``weather_version``."""
    report = store.table("weather_load_report")
    if not report.exists:
        return store.spark.createDataFrame(
            [], "station_id bigint, days_appended bigint"
        ).limit(0)
    newer_versions = range(
        weather_version + 1, store.table("weather_daily").version + 1
    )
    return report.read(set(map(str, newer_versions))).select(
        "station_id", "days_appended"
    )


def load_weather(store: Store, payloads: DataFrame, run_date: date) -> int:
    """Append each registered station's new days to the weather table, and return the number of rows appended."""
    table = store.maintained("weather_daily")
    receipts = store.table("weather_receipts")
    watermarks = broadcast_if_small(
        weather.join_station_watermarks(store.read("stations"), current_marks(store))
    )
    if receipts.exists:
        candidates = (
            receipts.read()
            .filter(col("date_from") < run_date)
            .join(watermarks, "station_id")
        )
        payloads = _filter_pending_payloads(
            payloads,
            receipts.read(),
            candidates.filter("last_date IS NULL OR date_to > last_date"),
        )

    replies = unpack(store, "weather", payloads)
    new_rows = checkpoint(
        readings.pivot_daily_measurements(
            weather.filter_incremental_rows(
                readings.parse_station_readings(replies), watermarks, run_date
            )
        )
    )
    appended_count = new_rows.count()
    if appended_count:
        append_load_report(store, new_rows, run_date)
        table.append(weather.to_weather_schema(new_rows))
    keep_marks(store)
    _record_receipts(store, "weather", readings.with_date_span(replies), run_date)
    log.info(
        "Appended %d station days; weather_load_report lists them per station",
        appended_count,
    )
    return appended_count


def upsert_latest_forecasts(store: Store, replies: DataFrame) -> int:
    """Upsert each registered municipality's latest forecast if newer than the stored one; return the number updated."""
    latest_forecasts = checkpoint(_get_newer_forecasts(store, replies))
    replaced_count = latest_forecasts.count()
    if replaced_count:
        store.maintained("forecasts").merge(forecasts.issue_days(latest_forecasts))
    log.info("Replaced the forecasts of %d municipalities", replaced_count)
    return replaced_count


def _get_newer_forecasts(store: Store, replies: DataFrame) -> DataFrame:
    newer_forecasts = forecasts.newest_issues(
        replies, held=store.maintained("forecasts").read_near(replies)
    )
    return newer_forecasts.join(
        store.read("municipalities"), "municipality_id", "left_semi"
    )


def load_forecasts(store: Store, payloads: DataFrame, run_date: date) -> int:
    """Upsert the latest forecasts from new payloads and from earlier payloads of newly registered municipalities."""
    receipts = store.table("forecast_receipts")
    if receipts.exists:
        payloads = _filter_pending_payloads(
            payloads, receipts.read(), _get_newer_forecasts(store, receipts.read())
        )
    replies = unpack(store, "forecast", payloads)
    replaced_count = upsert_latest_forecasts(store, replies)
    _record_receipts(store, "forecast", replies, run_date)
    return replaced_count


def _build_feed_log(store: Store, feed: str, run_date: date) -> DataFrame:
    """Compute load metrics for ``run_date`` and current table totals for each source in a feed."""
    id_col = SOURCE_ID_COLUMNS[feed]
    receipts = (
        store.table(f"{feed}_receipts").read().filter(col("run_date") == run_date)
    )
    if feed == "weather":
        sources = store.read("stations")
        existing = store.read("weather_daily")
        date_col = "obs_date"
        report = store.table("weather_load_report")
        written_dfs = (
            [report.read().filter(col("run_date") == run_date)] if report.exists else []
        )
        written_dfs = [
            df.select(id_col, col("days_appended").alias("rows_written"))
            for df in written_dfs
        ]
    else:
        sources = store.read("municipalities")
        existing = store.maintained("forecasts").read()
        date_col = "forecast_date"
        written_dfs = [
            existing.join(receipts, "payload_id", "left_semi").selectExpr(
                id_col, "1 AS rows_written"
            )
        ]
    metric_dfs = [
        sources.selectExpr(id_col, "0 AS rows_written"),
        receipts.selectExpr(
            id_col, "1 AS new_payloads", "int(reason IS NOT NULL) AS unusable"
        ),
        existing.selectExpr(id_col, "1 AS stored_rows", f"{date_col} AS last_date"),
        *written_dfs,
    ]
    counts = (
        zeroifnull(F.sum(c)).alias(c)
        for c in ("new_payloads", "unusable", "rows_written", "stored_rows")
    )
    group_cols = (
        lit(run_date).alias("run_date"),
        lit(feed).alias("feed"),
        col(id_col).alias("source_id"),
    )
    totals = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)
        .groupBy(*group_cols)
        .agg(
            *counts,
            F.max("last_date").alias("last_date"),
            every(col("stored_rows").isNotNull()).alias("only_stored"),
        )
    )
    return totals.filter("NOT only_stored").drop("only_stored")


def weather_ingest(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Ingest all landed station payloads into the ``fetched_weather`` table: one wide row per station and day."""
    store = Store(spark, data_dir, store_dir)
    return store.publish(
        "fetched_weather", fetched_weather(store, store.read("weather_payloads"))
    )


def incremental_weather_load(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    run_date: date = RUN_DATE,
    station_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Run the daily weather load: append the days after each station's watermark and before the run date.

    If ``station_ids`` is set, other stations' payloads remain pending for a later run. Returns the full weather table,
    where ``loaded`` flags the rows ingested from payloads.
    """
    store = Store(spark, data_dir, store_dir)
    load_weather(
        store,
        filter_by_values(store.read("weather_payloads"), "station_id", station_ids),
        run_date,
    )
    return store.maintained("weather_daily").read()


def forecast_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    run_date: date = RUN_DATE,
    municipality_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Run the daily forecast load: upsert the latest valid forecasts. A failed fetch leaves stored forecasts intact.

    Returns the full forecast table, where ``payload_id`` identifies each row's source payload.
    """
    store = Store(spark, data_dir, store_dir)
    load_forecasts(
        store,
        filter_by_values(
            store.read("forecast_payloads"), "municipality_id", municipality_ids
        ),
        run_date,
    )
    return store.maintained("forecasts").read().select(*forecasts.LOADED_COLUMNS)


def rejected_payloads(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid payloads from both services, and list them so they can be refetched."""
    store = Store(spark, data_dir, store_dir)
    rejected_dfs = [
        get_rejected_replies(parse(store.read(f"{feed}_payloads")), feed)
        for feed, parse in PARSERS.items()
    ]
    quarantine = store.table("rejected_payloads")
    quarantine.append_missing(DataFrame.unionByName(*rejected_dfs).distinct())
    return quarantine.read().drop("body")


def daily_load_log(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    run_date: date = RUN_DATE,
    days: int = 2,
) -> DataFrame:
    """Run both daily loads for the given number of ``days`` ending on the run date, and return the log of all runs.

    The log has one row per run, feed and station or municipality, with new and invalid payload counts, rows written,
    and the stored row count and latest date after the run. An earlier day is backfilled only if it is after the last
    logged run date, using the payloads fetched by the end of that day. ``days=1`` performs a single run.
    """
    store = Store(spark, data_dir, store_dir)
    table = store.table("daily_load_log")
    for day in (run_date - timedelta(offset) for offset in reversed(range(days))):
        if day < run_date and day.isoformat() <= table.notes.get("run_date", ""):
            continue
        has_landed = lit(day == run_date) | (col("fetched_at").cast("date") <= day)
        load_forecasts(store, store.read("forecast_payloads").filter(has_landed), day)
        load_weather(store, store.read("weather_payloads").filter(has_landed), day)
        entries = checkpoint(
            DataFrame.unionByName(
                *(_build_feed_log(store, feed, day) for feed in PARSERS)
            )
        )
        if (
            not table.exists
            or not entries.exceptAll(table.read([day.isoformat()])).isEmpty()
        ):
            table.replace_partitions(entries, run_date=day.isoformat())
    return table.read()
