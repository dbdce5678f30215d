"""Build and incrementally refresh the training feature table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from phenorisk.jobs.captures import apply_capture_edits, edit_journal
from phenorisk.jobs.failover import get_reassigned_municipalities
from phenorisk.jobs.loads import get_loads_since
from phenorisk.jobs.repairs import apply_repairs, read_repair_ledger
from phenorisk.plans import features
from phenorisk.plans.repairs import APPLIED
from phenorisk.settings import RUN_DATE
from phenorisk.sources.schemas import MUNICIPALITY_DAY_KEY
from phenorisk.sources.scratch import checkpoint, spool
from phenorisk.sources.store import Store
from phenorisk.sources.table import StoredTable


def _feature_table(store: Store) -> StoredTable:
    return store.table("training_features")


def _get_input_versions(store: Store, run_date: date) -> dict:
    """Return the current input versions, to be recorded in the feature table's metadata."""
    return {
        "run_date": run_date.isoformat(),
        # Version 1 is the unmodified copy of the input.
        "weather_version": max(store.table("weather_daily").version, 1),
        "journal_step": store.table("captures").notes.get("journal_step", 0),
        "failover_step": store.table("municipalities").notes.get("failover_step", 0),
    }


def _rebuild_feature_table(store: Store, run_date: date) -> None:
    _feature_table(store).replace(
        features.training_features(store.history(), run_date),
        **_get_input_versions(store, run_date)
    )


def get_affected_municipalities(store: Store, run_date: date) -> DataFrame:
    """Return the municipalities whose inputs have changed since the feature table was written.

    This covers repairs, loads, station reassignments, trap edits, and rows dated between the old and new run dates.
    """
    input_versions = _feature_table(store).notes
    history = store.history()
    start_date, end_date = sorted(
        [date.fromisoformat(input_versions["run_date"]), run_date]
    )
    is_new_version = col("weather_version") > input_versions["weather_version"]

    def select_keys_in_date_range(
        df: DataFrame, date_col: str, key_col: str
    ) -> DataFrame:
        return df.filter(
            (col(date_col) > start_date) & (col(date_col) <= end_date)
        ).select(key_col)

    stations = (
        read_repair_ledger(store)
        .filter(is_new_version & (col("outcome") == APPLIED))
        .select("station_id")
    )
    stations = stations.union(
        get_loads_since(store, input_versions["weather_version"]).select("station_id")
    )
    plots = (
        edit_journal(store)
        .read()
        .filter(col("step") > input_versions["journal_step"])
        .select("plot_id")
    )
    affected = features.find_affected_municipalities(
        history,
        stations=stations.union(
            select_keys_in_date_range(history.weather, "obs_date", "station_id")
        ),
        plots=plots.union(
            select_keys_in_date_range(history.captures, "capture_date", "plot_id")
        ),
    )
    return affected.union(
        get_reassigned_municipalities(store, input_versions["failover_step"])
    ).distinct()


def _refresh_incrementally(store: Store, run_date: date) -> None:
    """Recompute the affected municipalities, and rewrite only the year partitions that contain changed rows."""
    table = _feature_table(store)
    affected = checkpoint(get_affected_municipalities(store, run_date))
    if affected.isEmpty():
        return
    recomputed = spool(
        features.training_features(
            store.history().of_municipalities(affected), run_date
        )
    )
    existing = (
        table.read()
        .join(affected, "municipality_id", "left_semi")
        .select(recomputed.columns)
    )
    stale_keys = checkpoint(
        existing.select(*MUNICIPALITY_DAY_KEY).join(
            recomputed, list(MUNICIPALITY_DAY_KEY), "left_anti"
        )
    )
    table.merge(
        recomputed.exceptAll(existing),
        remove=stale_keys,
        **_get_input_versions(store, run_date)
    )


def training_features(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    run_date: date = RUN_DATE
) -> DataFrame:
    """Build and store the labelled training table.

    It contains degree-days, generation, weather and trap history per municipality and day.
    """
    store = Store(spark, data_dir, store_dir)
    _rebuild_feature_table(store, run_date)
    return _feature_table(store).read()


def feature_table_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    run_date: date = RUN_DATE
) -> DataFrame:
    """Apply pending weather repairs and trap edits, and recompute features for the affected municipalities only.

    A correction also changes cumulative degree-days and labels on other days, so each affected municipality is
    recomputed in full, as is any with newly loaded days or a reassigned station. If the table does not exist, it is
    built first. Returns the full refreshed table.
    """
    store = Store(spark, data_dir, store_dir)
    table = _feature_table(store)
    if not table.exists:
        _rebuild_feature_table(store, run_date)
    apply_repairs(store, store.read("weather_repairs"))
    apply_capture_edits(store, store.read("capture_edits"))
    _refresh_incrementally(store, run_date)
    return table.read()
