"""Apply requests to delete or reload date ranges in the weather table exactly once.

Each pass writes its requests to a ledger under a step number, then updates the weather table and records the step in
the same commit. Ledger entries become visible only once their step is committed, so each pass is atomic.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from phenorisk.jobs.loads import fetched_weather, load_weather
from phenorisk.jobs.marks import keep_marks
from phenorisk.operators.joins import filter_by_values
from phenorisk.operators.skew import broadcast_if_small
from phenorisk.plans import repairs
from phenorisk.plans.repairs import DELETE, RELOAD
from phenorisk.plans.weather import to_weather_schema
from phenorisk.settings import RUN_DATE
from phenorisk.sources.schemas import STATION_DAY_KEY
from phenorisk.sources.scratch import checkpoint
from phenorisk.sources.store import Store

log = logging.getLogger(__name__)


def read_repair_ledger(store: Store) -> DataFrame:
    """Read the committed ledger entries: each processed request, its ``outcome``, and the rows removed and inserted."""
    last_step = store.table("weather_daily").notes.get("repair_step", 0)
    return store.table("repair_ledger").read().filter(col("step") <= last_step)


def _get_refetched_days(store: Store, queue: DataFrame) -> DataFrame:
    """Return the fetched daily weather for only the stations with a reload request in ``queue``."""
    stations = broadcast_if_small(
        queue.filter(col("repair_kind") == RELOAD).select("station_id").distinct()
    )
    return checkpoint(
        fetched_weather(
            store,
            store.read("weather_payloads").join(stations, "station_id", "left_semi"),
        )
    )


def apply_repairs(store: Store, queue: DataFrame) -> None:
    """Apply unprocessed requests atomically, so a reload never leaves its range deleted but not repopulated."""
    table = store.maintained("weather_daily")
    ledger = store.table("repair_ledger")
    if ledger.exists:
        queue = checkpoint(
            queue.join(read_repair_ledger(store), "repair_id", "left_anti")
        )
    pending_count, reload_count = queue.agg(
        count("*"), count_if(col("repair_kind") == RELOAD)
    ).first()
    if ledger.exists and not pending_count:
        return

    fetched_rows = (
        _get_refetched_days(store, queue) if reload_count else table.read().limit(0)
    )
    requests = checkpoint(
        repairs.with_outcome(
            repairs.with_request_days(queue, table.read(), fetched_rows)
        )
    )
    daily_changes = checkpoint(repairs.compute_daily_changes(requests))
    step = table.notes.get("repair_step", 0) + 1
    audit_cols = {"step": lit(step), "weather_version": lit(table.version + 1)}
    ledger.replace_partitions(
        repairs.build_ledger_entries(requests, daily_changes).withColumns(audit_cols)
    )

    final_changes = daily_changes.filter("decides")
    reloaded_rows = fetched_rows.join(
        final_changes.filter("inserted > 0"), list(STATION_DAY_KEY), "left_semi"
    )
    table.merge(
        to_weather_schema(reloaded_rows), remove=final_changes, repair_step=step
    )
    keep_marks(store)
    log.info(
        "Handled %d weather repairs; repair_ledger tells what each did, or why it was skipped",
        pending_count,
    )


def _repair_and_read_weather(
    store: Store, station_ids: Sequence[int] | None, kinds: Sequence[str] | None = None
) -> DataFrame:
    apply_repairs(
        store,
        filter_by_values(
            filter_by_values(store.read("weather_repairs"), "station_id", station_ids),
            "repair_kind",
            kinds,
        ),
    )
    return store.maintained("weather_daily").read()


def weather_repair_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    station_ids: Sequence[int] | None = None
) -> DataFrame:
    """Apply pending deletes and reloads as if in request order, and return the full weather table.

    If ``station_ids`` is set, other stations' requests remain pending.
    """
    return _repair_and_read_weather(Store(spark, data_dir, store_dir), station_ids)


def reload_weather_range(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    station_ids: Sequence[int] | None = None
) -> DataFrame:
    """Overwrite the requested ranges with refetched data, skipping any with none, and return the full weather table."""
    return _repair_and_read_weather(
        Store(spark, data_dir, store_dir), station_ids, [RELOAD]
    )


def delete_weather_range(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    station_ids: Sequence[int] | None = None
) -> DataFrame:
    """Delete the requested ranges of bad readings, and return the full weather table."""
    return _repair_and_read_weather(
        Store(spark, data_dir, store_dir), station_ids, [DELETE]
    ).drop("loaded")


def repair_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    run_date: date = RUN_DATE
) -> DataFrame:
    """Apply repairs requested before the run date, load weather, apply the remaining repairs, and report on each.

    Returns one row per request: its pass number, its outcome, the rows removed and inserted when it was applied, and
    the current row count in its range. No request is applied twice, so an old one never undoes a later load.
    """
    store = Store(spark, data_dir, store_dir)
    queue = store.read("weather_repairs")
    is_before_run_date = col("requested_at").cast("date") < run_date
    apply_repairs(store, queue.filter(is_before_run_date))
    # Skip the load when restarting after the second pass, as it would reinsert the rows that pass deleted.
    if read_repair_ledger(store).filter(~is_before_run_date).isEmpty():
        load_weather(store, store.read("weather_payloads"), run_date)
    apply_repairs(store, queue)

    entries = repairs.count_rows_in_range(
        read_repair_ledger(store), store.read("weather_daily"), "rows_now"
    )
    pass_no = when(is_before_run_date, 1).otherwise(2).alias("pass_no")
    return entries.select(
        "repair_id",
        "station_id",
        pass_no,
        "outcome",
        "rows_removed",
        "rows_inserted",
        "rows_now",
    )
