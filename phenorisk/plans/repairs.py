"""Merge a queue of weather delete and reload requests into one change set, with audit counts per request.

Applying requests sequentially would take one job each. Last-write-wins per station and day, among the requests that
take effect, gives the same result. The rows that a request sees for a day depend only on the previous request for
that day.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    date_add,
    exists,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from phenorisk.operators.ordering import apply_sliding_window
from phenorisk.operators.skew import HOT_KEY_THRESHOLD, hot_keys, auto_salted_join
from phenorisk.sources.schemas import TABLE_SCHEMAS, STATION_DAY_KEY

DELETE, RELOAD = "delete", "reload"
APPLIED, NO_DATA = "applied", "no_data"


def find_covered_days(repairs: DataFrame, kind: str, days: DataFrame) -> DataFrame:
    """Return the station days covered by any request of this ``kind``, within each station's date range in ``days``.

    Overlaps are removed before the ranges are exploded, so each day is generated only once.
    """
    ranges = repairs.filter(col("repair_kind") == kind).groupBy(
        "station_id", "date_from"
    )
    date_bounds = days.groupBy("station_id").agg(
        F.min("obs_date").alias("first"), F.max("obs_date").alias("last")
    )
    clipped = ranges.agg(F.max("date_to").alias("date_to")).join(
        date_bounds, "station_id"
    )
    preceding_window = (
        Window.partitionBy("station_id")
        .orderBy("date_from")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    clipped = clipped.withColumn("end", least("date_to", "last"))
    clipped = clipped.withColumn(
        "start",
        greatest(
            "date_from", "first", date_add(F.max("end").over(preceding_window), 1)
        ),
    )
    obs_date = explode(sequence("start", "end")).alias("obs_date")
    return clipped.filter(col("start") <= col("end")).select("station_id", obs_date)


def with_request_days(
    repairs: DataFrame, weather: DataFrame, fetched: DataFrame
) -> DataFrame:
    """Add a ``days`` array with ``stored`` and ``fetched`` row counts for each date with data in a request's range."""

    def tag_source(days: DataFrame, stored_flag: int) -> DataFrame:
        return days.select(
            *STATION_DAY_KEY,
            lit(stored_flag).alias("stored"),
            lit(1 - stored_flag).alias("fetched"),
        )

    tagged = tag_source(weather, 1).union(tag_source(fetched, 0))
    tagged = tagged.join(
        repairs.select("station_id").distinct(), "station_id", "left_semi"
    )
    daily_counts = tagged.groupBy(*STATION_DAY_KEY).agg(
        F.sum("stored").alias("stored"), F.sum("fetched").alias("fetched")
    )
    # The collected lists are bounded: at most one entry per calendar day.
    days_by_station = daily_counts.groupBy("station_id").agg(
        collect_list(struct("obs_date", "stored", "fetched")).alias("days")
    )
    days_in_range = F.filter(
        "days", lambda day: day.obs_date.between(col("date_from"), col("date_to"))
    )
    joined = auto_salted_join(repairs, days_by_station, "station_id", "repair_id")
    return joined.withColumn("days", coalesce(days_in_range, array()))


def with_outcome(requests: DataFrame) -> DataFrame:
    """Add ``outcome`` to requests that have a ``days`` column. Reloads with no fetched rows are skipped to avoid data loss."""
    kind = col("repair_kind")
    outcome = (
        when(~kind.isin(DELETE, RELOAD), "ignored")
        .when(col("date_from") > col("date_to"), "reversed")
        .when((kind == RELOAD) & ~exists("days", lambda day: day.fetched > 0), NO_DATA)
        .otherwise(APPLIED)
    )
    return requests.withColumn("outcome", outcome)


def compute_daily_changes(
    requests: DataFrame, hot_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Count the rows ``removed`` and ``inserted`` per applied request and day. ``decides`` flags a day's last request."""

    def with_change_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        removed = coalesce(lag("inserted").over(window), "stored")
        return df.withColumns(
            {"removed": removed, "decides": lead("repair_id").over(window).isNull()}
        )

    days = requests.filter(col("outcome") == APPLIED).select(
        *TABLE_SCHEMAS["weather_repairs"], inline("days")
    )
    inserted = when(col("repair_kind") == RELOAD, col("fetched")).otherwise(0)
    days = days.withColumns(
        {"inserted": inserted, "station_day": concat_ws("/", *STATION_DAY_KEY)}
    )
    hot_station_days = hot_keys(
        days.groupBy("station_day").count(), "station_day", hot_rows
    )
    return apply_sliding_window(
        days,
        "station_day",
        hot_station_days,
        ["requested_at", "repair_id"],
        1,
        with_change_columns,
        hot_rows,
    )


def build_ledger_entries(requests: DataFrame, daily_changes: DataFrame) -> DataFrame:
    """Return each request with its ``outcome``, ``rows_removed`` and ``rows_inserted``."""
    totals = daily_changes.groupBy("repair_id").agg(
        *(F.sum(name).alias(f"rows_{name}") for name in ("removed", "inserted"))
    )
    return (
        requests.drop("days")
        .join(totals, "repair_id", "left")
        .fillna(0, ["rows_removed", "rows_inserted"])
    )


def count_rows_in_range(
    repairs: DataFrame, weather: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, the number of ``weather`` rows in each request's date range."""
    total = aggregate("days", lit(0).cast("long"), lambda acc, day: acc + day.stored)
    return (
        with_request_days(repairs, weather, weather.limit(0))
        .withColumn(output_col, total)
        .drop("days")
    )
