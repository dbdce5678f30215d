"""Hourly health metrics for the station feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if

from phenorisk.functions.dates import hour_start

# A fetch is complete when it has a usable response for each of these request groups.
REQUEST_GROUPS = ("T+TS", "Hr", "P+Rg", "VV")

_FETCH_KEY = ("station_id", "fetched_at")
_PAYLOAD_COLUMNS = (*_FETCH_KEY, "payload_id", "request_group", "usable")


def deliveries(responses: DataFrame) -> DataFrame:
    """Return one row per station payload, with its ``usable`` flag and delivery count."""
    flagged = responses.withColumn("usable", col("reason").isNull())
    return flagged.groupBy(*_PAYLOAD_COLUMNS).agg(count("*").alias("deliveries"))


def aggregate_hourly(delivery_counts: DataFrame) -> DataFrame:
    """Aggregate a union of :func:`deliveries` results by station and hour. Payloads may repeat in the input."""
    usable = col("usable")
    usable_group_count = sum(
        bool_or(usable & (col("request_group") == group)).cast("int")
        for group in REQUEST_GROUPS
    )
    fetches = (
        delivery_counts.groupBy(*_PAYLOAD_COLUMNS)
        .agg(F.sum("deliveries").alias("deliveries"))
        .groupBy(*_FETCH_KEY)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            count("*").alias("payloads"),
            count_if(~usable).alias("unusable"),
            (usable_group_count == len(REQUEST_GROUPS)).alias("complete"),
        )
    )
    return fetches.groupBy(
        "station_id", hour_start(col("fetched_at")).alias("hour_start")
    ).agg(
        *(F.sum(name).alias(name) for name in ("deliveries", "payloads", "unusable")),
        count("*").alias("fetches"),
        count_if("complete").alias("complete_fetches"),
    )
