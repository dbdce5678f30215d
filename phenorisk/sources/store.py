"""Storage locations and access for input and job-maintained tables.

A *data directory* holds each immutable input as ``<name>.parquet``, either a file or a directory. A *store* holds
the tables that jobs maintain, each in a directory ``<name>``. The first job to modify an input copies it into the
store; from then on the stored table is the source of truth. Both may use the same directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from phenorisk.sources.history import HISTORY_TABLES, History
from phenorisk.sources.layout import Layout
from phenorisk.sources.schemas import (
    TABLE_SCHEMAS,
    MUNICIPALITY_DAY_KEY,
    STATION_DAY_KEY,
    get_schema_ddl,
)
from phenorisk.sources.scratch import new_run_folder
from phenorisk.sources.table import StoredTable

# Layouts of incrementally updated tables. All other tables are always overwritten in full.
LAYOUTS = {
    "weather_daily": Layout.by_period("quarter", "obs_date", STATION_DAY_KEY),
    "forecasts": Layout.by_hash("municipality_id"),
    "municipalities": Layout.by_hash("municipality_id"),
    "captures": Layout.by_period(
        "quarter", "capture_date", ["capture_id", "capture_date"]
    ),
    "predictions": Layout.by_period("day", "risk_date"),
    "training_features": Layout.by_period("year", "obs_date", MUNICIPALITY_DAY_KEY),
    "trailing_summary": Layout.by_period("quarter", "obs_date", MUNICIPALITY_DAY_KEY),
    # Job audit tables.
    "rejected_payloads": Layout(["feed", "payload_id"], "feed"),
    "weather_receipts": Layout.by_period(
        "quarter", "fetched_at", ["payload_id", "fetched_at"]
    ),
    "forecast_receipts": Layout.by_period(
        "quarter", "fetched_at", ["payload_id", "fetched_at"]
    ),
    "weather_load_report": Layout(partition="weather_version"),
    "daily_load_log": Layout.by_period("day", "run_date"),
    "repair_ledger": Layout(partition="step"),
    "capture_journal": Layout(partition="step"),
    "failover_log": Layout(partition="step"),
    "refused_entries": Layout.by_period(
        "quarter", "submitted_at", ["edit_id", "submitted_at"]
    ),
    # Streaming state and output tables.
    "stream_weather_readings": Layout.by_period("quarter", "obs_date"),
    "season_heat_days": Layout(partition="year"),
    "feed_deliveries": Layout.by_period("quarter", "day"),
    "season_heat": Layout(["station_id", "year"], "year"),
    "feed_health": Layout.by_period(
        "quarter", "hour_start", ["station_id", "hour_start"]
    ),
    "weekly_trap_alerts": Layout.by_period(
        "quarter", "week_start", ["plot_id", "week_start"]
    ),
    "detection": Layout.by_hash("municipality_id"),
    "risk_updates": Layout.by_hash("municipality_id"),
}

# Inputs that jobs modify, mapped to their lineage columns and the default values for copied rows.
_MAINTAINED_INPUTS = {
    "weather_daily": ("false AS loaded",),
    "forecasts": ("NULL::bigint AS payload_id", "NULL::timestamp_ntz AS fetched_at"),
    "captures": ("NULL::bigint AS edit_id",),
    "predictions": (),
    "municipalities": (),
}


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Read an input table with its declared schema, including changes that jobs have stored in the same directory.

    Weather, captures and predictions accept an inclusive date range, which prunes all other periods.
    """
    if name in _MAINTAINED_INPUTS:
        stored_table = StoredTable(spark, f"{data_dir}/{name}")
        if stored_table.exists:
            return stored_table.read(date_from=date_from, date_to=date_to).select(
                *TABLE_SCHEMAS[name]
            )
    df = spark.read.schema(get_schema_ddl(name)).parquet(f"{data_dir}/{name}.parquet")
    return (
        df.filter(LAYOUTS.get(name, Layout()).within(date_from, date_to))
        if date_from or date_to
        else df
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_history(spark: SparkSession, data_dir: str) -> History:
    return History(*read_tables(spark, data_dir, *HISTORY_TABLES))


class Store:
    """Access to the inputs in ``data_dir`` and the tables maintained in ``store_dir``.

    Without ``store_dir``, a job writes to a new directory under ``spark.checkpoint.dir``, which makes it a dry run.
    The model is also saved in the store, unless ``model_dir`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None = None,
        model_dir: str | None = None,
    ):
        self.spark, self.data_dir = spark, data_dir
        self.root = store_dir or new_run_folder(spark)
        self.model_dir = model_dir or self.path("model")
        self._tables: dict[str, StoredTable] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> StoredTable:
        """Return a handle to a stored table, which need not exist yet."""
        if name not in self._tables:
            self._tables[name] = StoredTable(
                self.spark, self.path(name), LAYOUTS.get(name, Layout())
            )
        return self._tables[name]

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a derived table with ``df`` and read it back."""
        self.table(name).replace(df)
        return self.table(name).read()

    def maintained(self, name: str) -> StoredTable:
        """Return the writable copy of an input table, creating it on first use."""
        table = self.table(name)
        if not table.exists:
            table.replace(
                read_table(self.spark, self.data_dir, name).selectExpr(
                    "*", *_MAINTAINED_INPUTS[name]
                )
            )
        return table

    def read(
        self, name: str, date_from: date | None = None, date_to: date | None = None
    ) -> DataFrame:
        """Read an input table, optionally filtered by date, using its maintained copy if one exists."""
        if name in _MAINTAINED_INPUTS and self.table(name).exists:
            return (
                self.table(name)
                .read(date_from=date_from, date_to=date_to)
                .select(*TABLE_SCHEMAS[name])
            )
        return read_table(self.spark, self.data_dir, name, date_from, date_to)

    def season_weather(self, as_of: date | None) -> DataFrame:
        """Read the weather from 1 January through ``as_of``."""
        return self.read("weather_daily", as_of and date(as_of.year, 1, 1), as_of)

    def history(self) -> History:
        return History(*map(self.read, HISTORY_TABLES))
