"""Restore weather data for municipalities whose station is lagging, so they are not dropped from the risk map.

Loading weather and reassigning stations both overwrite the state that shows which municipalities lacked data. Each run
therefore persists its cases, then its outcomes, under a step number. A restart resumes from the persisted state
instead of recomputing it.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from phenorisk.jobs.loads import load_weather, get_loads_since
from phenorisk.operators.skew import broadcast_if_small
from phenorisk.plans import failover
from phenorisk.plans.traps import get_last_capture_date
from phenorisk.settings import RUN_DATE
from phenorisk.sources.store import Store

log = logging.getLogger(__name__)


def _open_failover_cases(store: Store, run_date: date, as_of: date | None) -> int:
    """Persist the municipalities missing weather, once per run date and scoring date, and return the step number."""
    table = store.table("failover_cases")
    run_key = f"{run_date} {as_of}"
    if table.notes.get("occasion") != run_key:
        version = store.maintained("weather_daily").version
        step = table.notes.get("step", 0) + 1
        cases = failover.find_municipalities_without_weather(
            store.read("municipalities"),
            store.read("weather_daily", as_of, as_of),
            as_of,
        )
        table.replace(cases, occasion=run_key, step=step, weather_version=version)
    return table.notes["step"]


def _resolve_failover_cases(
    store: Store, run_date: date, as_of: date | None
) -> DataFrame:
    """Load weather for the stations with open cases, and determine each case's outcome."""
    cases = store.table("failover_cases")
    lagging_stations = broadcast_if_small(cases.read().select("station_id").distinct())
    load_weather(
        store,
        store.read("weather_payloads").join(
            lagging_stations, "station_id", "left_semi"
        ),
        run_date,
    )
    loads = get_loads_since(store, cases.notes["weather_version"])
    season_weather = store.season_weather(as_of)
    return failover.resolve_failover_outcomes(
        cases.read(), loads, store.read("stations"), season_weather, as_of
    )


def get_reassigned_municipalities(store: Store, step: int) -> DataFrame:
    """Return the ``municipality_id`` values reassigned to another station by failovers after ``step``."""
    failover_log = store.table("failover_log")
    if not failover_log.exists:
        return store.spark.createDataFrame([], "municipality_id bigint").limit(0)
    return (
        failover_log.read()
        .filter((col("step") > step) & (col("outcome") == failover.MOVED))
        .select("municipality_id")
    )


def station_failover(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Load only the stations missing weather on the scoring date, and reassign municipalities still without data.

    Returns one row per municipality that was missing weather. Its ``outcome`` is ``caught_up`` if the load filled the
    gap, ``moved`` if it was reassigned to the nearest station with weather, or ``stranded`` if none was found.
    Reassignments are written to the municipalities table, and ``failover_log`` retains every run's rows. Rerunning
    with the same run date and scoring date is a no-op that returns the same rows.
    """
    store = Store(spark, data_dir, store_dir)
    as_of = get_last_capture_date(store.read("captures"))
    failover_log = store.table("failover_log")
    step = _open_failover_cases(store, run_date, as_of)
    if failover_log.notes.get("step") != step:
        audit_cols = {"step": lit(step), "run_date": lit(run_date)}
        failover_log.append(
            _resolve_failover_cases(store, run_date, as_of).withColumns(audit_cols),
            step=step,
        )

    outcomes = failover_log.read([str(step)]).drop("step", "run_date")
    municipalities = store.maintained("municipalities")
    if municipalities.notes.get("failover_step") != step:
        reassignments = outcomes.filter(col("outcome") == failover.MOVED).select(
            "municipality_id", "station_id"
        )
        municipalities.merge(
            municipalities.read_near(reassignments)
            .drop("station_id")
            .join(reassignments, "municipality_id"),
            failover_step=step,
        )
        log.info(
            "Stored the moves of failover %d; failover_log tells what became of each municipality",
            step,
        )
    return outcomes
