"""As-of joins and an optional key filter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    flatten,
    get,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)

from phenorisk.operators.partitions import repartition_by_key


def filter_by_values(df: DataFrame, column: str, values: Sequence | None) -> DataFrame:
    """Return rows whose ``column`` is in ``values``, or all rows if ``values`` is None."""
    return df if values is None else df.filter(col(column).isin(list(values)))


def asof_join(
    days: DataFrame,
    events: DataFrame,
    *,
    on: str,
    series: str,
    day: str,
    event_day: str,
    tolerance_days: int,
    how: str = "inner",
    count: int = 0,
) -> DataFrame:
    """Join each day to the latest event as of that day in every series that matches the join key ``on``.

    ``events`` must have one row per ``series`` and ``event_day``. Each event is exploded over the days on which it is
    the latest and at most ``tolerance_days`` old. This gives a plain equi-join, partitioned by both key and date.
    If given, ``count`` (the approximate row count of ``days``) is used to size the partitions.
    """
    next_event_day = lead(event_day).over(Window.partitionBy(series).orderBy(event_day))
    valid_until = least(
        date_add(event_day, tolerance_days), date_sub(next_event_day, 1)
    )
    daily_events = events.withColumn(day, valid_until).withColumn(
        day, explode(sequence(event_day, day))
    )
    days, daily_events = (
        repartition_by_key(df, count, on, day) for df in (days, daily_events)
    )
    # Force a sort-merge join: size estimates ignore the explode, so Spark could wrongly choose a broadcast join.
    return days.join(daily_events.hint("merge"), [on, day], how)


def asof_lookup(
    days: DataFrame,
    events: DataFrame,
    *,
    on: str,
    series: str,
    day: str,
    event_day: str,
    tolerance_days: int,
    count: int = 0,
) -> DataFrame:
    """Compute an inner :func:`asof_join` without shuffling ``days`` if it is already partitioned by the join key.

    Each series is collected into one row holding its events and the latest event's index for every date, so the date
    range bounds its size. One task processes all days and series for a key; use :func:`asof_join` for hot keys.
    """
    value_cols = (
        name for name in events.columns if name not in (on, series, event_day)
    )
    collected = events.groupBy(on, series).agg(
        sort_array(collect_list(struct(event_day, *value_cols))).alias("_events")
    )

    def forward_fill(event: Column, index: Column) -> Column:
        gap_days = datediff(get("_events", index + 1)[event_day], event[event_day])
        return array_repeat(index, coalesce(gap_days, lit(tolerance_days + 1)))

    lookup_df = repartition_by_key(
        collected.withColumn("_latest", flatten(transform("_events", forward_fill))),
        count,
        on,
    )
    latest_event = get(
        "_events", get("_latest", datediff(day, get("_events", 0)[event_day]))
    )
    joined = days.join(lookup_df.hint("merge"), on).withColumn("_event", latest_event)
    within_tolerance = datediff(day, col("_event")[event_day]) <= tolerance_days
    return joined.filter(within_tolerance).select(*days.columns, series, "_event.*")
