"""Data quality checks for stored weather: invalid rows, gaps and days revised upstream since they were loaded."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    when,
)

from phenorisk.functions.numbers import inverse_distance_mean
from phenorisk.operators.neighbours import GREAT_CIRCLE_KM, nearest_neighbours
from phenorisk.operators.ordering import top_n_per_group
from phenorisk.operators.partitions import repartition_by_key
from phenorisk.operators.peer_votes import (
    READING_COLUMNS,
    find_peer_outliers,
    with_tile,
)
from phenorisk.operators.sieve import split_by_bloom_filter
from phenorisk.operators.spatial import radius_join, with_crowded_flag
from phenorisk.plans.places import filter_geolocated
from phenorisk.plans.repairs import RELOAD, find_covered_days
from phenorisk.plans.weather import get_watermarks, deduplicate_station_days
from phenorisk.settings import HISTORY_START
from phenorisk.sources.schemas import STATION_DAY_KEY, WEATHER_MEASURES
from phenorisk.sources.scratch import checkpoint

TEMPERATURES = ("temp_max", "temp_mean", "temp_min")

# SQL predicates that flag a stored row as a likely load error.
ROW_QUALITY_CHECKS = {
    "temp_missing": "temp_max IS NULL OR temp_min IS NULL",
    "temp_swapped": "temp_min > temp_max",
    "temp_flat": "temp_min = temp_max",
    "temp_range": "greatest(abs(temp_max), abs(temp_mean), abs(temp_min)) > 60",
    "rh_range": "least(rh_max, rh_mean, rh_min) < 0 OR greatest(rh_max, rh_mean, rh_min) > 100",
    "negative": "least(rain, radiation, wind_max, wind_mean) < 0",
    "wind_order": "wind_mean > wind_max",
}

# Stored and fetched values within this tolerance are treated as equal.
REVISION_TOLERANCE = 0.001


def count_faults(weather: DataFrame) -> DataFrame:
    """Count the rows that fail each quality check, returning one row per station, day and fault."""
    # Measurements are never NaN, so NaN works as a sentinel for null-safe comparison.
    null_safe_exprs = (f"coalesce({name}, double('NaN'))" for name in WEATHER_MEASURES)
    has_conflict = expr(
        " OR ".join(f"min({value}) != max({value})" for value in null_safe_exprs)
    )
    counts = (
        repartition_by_key(weather, weather.count(), *STATION_DAY_KEY)
        .groupBy(*STATION_DAY_KEY)
        .agg(
            *(
                count_if(expr(condition)).alias(fault)
                for fault, condition in ROW_QUALITY_CHECKS.items()
            ),
            when(has_conflict, count("*")).alias("conflict"),
        )
    )
    return counts.unpivot(list(STATION_DAY_KEY), None, "fault", "faulty_rows").filter(
        "faulty_rows > 0"
    )


def _find_missing_date_ranges(station_days: DataFrame) -> DataFrame:
    """Find the missing date ranges between each station's distinct dates."""
    next_date = lead("obs_date").over(
        Window.partitionBy("station_id").orderBy("obs_date")
    )
    ranges = station_days.withColumns(
        {"date_from": date_add("obs_date", 1), "date_to": date_sub(next_date, 1)}
    )
    return ranges.filter("date_from <= date_to").drop("obs_date")


def find_gaps(weather: DataFrame, repairs: DataFrame) -> DataFrame:
    """Find each station's date gaps and flag those fully covered by a single reload request.

    A sweep over gaps and requests in date order avoids a range join: a gap is covered if the maximum end date of
    the requests starting on or before its first day is on or after its last day.
    """
    station_days = (
        weather.filter(col("obs_date") >= HISTORY_START)
        .select(*STATION_DAY_KEY)
        .distinct()
    )
    reloads = repairs.filter(col("repair_kind") == RELOAD)
    reload_ranges = reloads.groupBy("station_id", "date_from").agg(
        F.max("date_to").alias("reaches")
    )
    running_max_end = F.max("reaches").over(
        Window.partitionBy("station_id").orderBy("date_from")
    )
    intervals = (
        _find_missing_date_ranges(station_days)
        .unionByName(reload_ranges, allowMissingColumns=True)
        .withColumn("reaches", running_max_end)
    )
    return intervals.filter(col("date_to").isNotNull()).select(
        "station_id",
        "date_from",
        "date_to",
        (datediff("date_to", "date_from") + 1).alias("missing_days"),
        (col("reaches") >= col("date_to")).eqNullSafe(True).alias("requested"),
    )


def missing_days(weather: DataFrame) -> DataFrame:
    """Return one row per station and date missing between two stored dates."""
    station_days = (
        weather.filter(col("obs_date") >= HISTORY_START)
        .select(*STATION_DAY_KEY)
        .distinct()
    )
    return _find_missing_date_ranges(station_days).select(
        "station_id", explode(sequence("date_from", "date_to")).alias("obs_date")
    )


def _pairs_within_radius(
    left: DataFrame, right: DataFrame, radius_km: float
) -> DataFrame:
    """Join rows whose rounded ``distance`` from ``left.position`` to ``right.there`` is at most ``radius_km``."""
    pairs = radius_join(
        left, right, ("position", "there"), radius_km + GREAT_CIRCLE_KM.tie_margin
    )
    with_distance = pairs.withColumn(
        "distance", F.round("distance_km", GREAT_CIRCLE_KM.decimals)
    )
    return with_distance.filter(col("distance") <= radius_km).drop(
        "position", "there", "distance_km"
    )


def _find_station_pairs(
    query_sites: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Return ``station_id``, ``neighbour_id`` and ``distance`` for the other ``sites`` in range of each query site."""
    neighbours = sites.selectExpr("station_id AS neighbour_id", "position AS there")
    return _pairs_within_radius(
        query_sites.select("station_id", "position"), neighbours, radius_km
    ).filter("station_id != neighbour_id")


def impute_missing_temperatures(
    weather: DataFrame, stations: DataFrame, max_neighbours: int, radius_km: float
) -> DataFrame:
    """Impute temperatures for each missing station day from the nearest stations that measured all three that day.

    Station positions are static, so neighbour pairs are computed once. Dense clusters of hundreds of stations would
    produce too many pairs, so they use a per-day nearest-neighbour index. Both paths select the same neighbours.
    """
    sites = checkpoint(
        with_crowded_flag(
            filter_geolocated(stations).select("station_id", "position"),
            "station_id",
            radius_km,
        )
    )
    missing = checkpoint(missing_days(weather).join(sites, "station_id"))
    complete_days = deduplicate_station_days(
        weather.select(*STATION_DAY_KEY, *TEMPERATURES)
    ).dropna(subset=TEMPERATURES)

    pairs = _find_station_pairs(sites.filter("NOT crowded"), sites, radius_km)
    candidates = missing.select(*STATION_DAY_KEY).join(pairs, "station_id")
    if not missing.filter("crowded").isEmpty():
        knn_inputs = missing.filter("crowded"), complete_days.join(sites, "station_id")
        knn_inputs = (
            df.withColumnsRenamed({"station_id": "id", "position": "vector"})
            for df in knn_inputs
        )
        knn_matches = nearest_neighbours(
            *knn_inputs,
            max_neighbours,
            by=["obs_date"],
            metric=GREAT_CIRCLE_KM,
            within=radius_km,
        )
        candidates = candidates.unionByName(
            knn_matches.withColumnRenamed("id", "station_id").drop("rank")
        )

    neighbour_readings = candidates.join(
        complete_days.withColumnRenamed("station_id", "neighbour_id"),
        ["neighbour_id", "obs_date"],
    )
    nearest = top_n_per_group(
        neighbour_readings,
        STATION_DAY_KEY,
        ["distance", "neighbour_id"],
        max_neighbours,
        "rank",
    )
    estimates = nearest.groupBy(*STATION_DAY_KEY).agg(
        count("*").cast("int").alias("sources"),
        *(
            inverse_distance_mean(col(name), col("distance")).alias(name)
            for name in TEMPERATURES
        ),
    )
    return (
        missing.select(*STATION_DAY_KEY)
        .join(estimates, list(STATION_DAY_KEY), "left")
        .fillna(0, "sources")
    )


def find_outlier_readings(
    weather: DataFrame, stations: DataFrame, radius_km: float, tolerance: float
) -> DataFrame:
    """Find min and max temperatures that differ by over ``tolerance`` from most nearby stations (at least two).

    Co-located stations reporting the same value get the same result, so they are evaluated once, but each still
    counts as a peer. Station positions are static, so location pairs are computed once for all days.
    """
    measures = ["temp_max", "temp_min"]
    row_count = weather.count()
    sites = filter_geolocated(stations).select("station_id", "position")
    locations = with_tile(sites.select("position").distinct(), radius_km)
    locations = checkpoint(locations.withColumn("spot", monotonically_increasing_id()))
    pairs = _pairs_within_radius(
        locations,
        locations.selectExpr("position AS there", "spot AS peer_spot"),
        radius_km,
    )
    station_locations = sites.join(locations, "position").select("station_id", "spot")
    station_days = deduplicate_station_days(
        weather.select(*STATION_DAY_KEY, *measures), row_count
    ).join(station_locations, "station_id")
    readings = station_days.unpivot(
        [*STATION_DAY_KEY, "spot"], measures, "measure", "reading"
    ).dropna()
    outliers = checkpoint(
        find_peer_outliers(readings, len(measures) * row_count, pairs, tolerance)
    )
    candidates, _ = split_by_bloom_filter(
        readings, outliers.select("spot", "obs_date", "measure")
    )
    return candidates.join(outliers, READING_COLUMNS).select(
        "station_id", *outliers.drop("spot").columns
    )


def detect_revisions(fetched: DataFrame, weather: DataFrame) -> DataFrame:
    """Compare fetched rows on or before the watermark, which a daily load would skip, with the stored rows."""

    def has_changed(name: str) -> Column:
        new, old = col(name), col(f"stored.{name}")
        return (new.isNull() != old.isNull()) | (F.abs(new - old) > REVISION_TOLERANCE)

    skipped = fetched.join(get_watermarks(weather), "station_id").filter(
        "obs_date <= last_date"
    )
    stored = deduplicate_station_days(weather).select(
        *STATION_DAY_KEY, struct(*WEATHER_MEASURES).alias("stored")
    )
    changed_measures = concat_ws(
        ",", *(when(has_changed(name), name) for name in WEATHER_MEASURES)
    )
    changed = col("changed")
    status = (
        when(changed.isNull(), "missing")
        .when(changed == "", "same")
        .otherwise("differs")
    )
    joined = skipped.join(stored, list(STATION_DAY_KEY), "left")
    return joined.withColumn(
        "changed", when(col("stored").isNotNull(), changed_measures)
    ).select(*STATION_DAY_KEY, status.alias("status"), "changed")


def reload_suggestions(
    fetched: DataFrame, weather: DataFrame, repairs: DataFrame
) -> DataFrame:
    """Merge missing, faulty and revised days with no reload request into the fewest ranges that cover them exactly."""
    weather = weather.filter(col("obs_date") >= HISTORY_START)
    findings = {
        "missing_days": missing_days(weather),
        "faulty_days": count_faults(weather),
        "revised_days": detect_revisions(fetched, weather).filter("status = 'differs'"),
        "requested": find_covered_days(repairs, RELOAD, weather),
    }
    tagged_findings = (
        df.select(*STATION_DAY_KEY, lit(name).alias("finding"))
        for name, df in findings.items()
    )
    flagged_days = (
        reduce(DataFrame.unionByName, tagged_findings)
        .groupBy(*STATION_DAY_KEY)
        .agg(*(bool_or(col("finding") == name).alias(name) for name in findings))
    )
    # Gaps and islands: date minus row number is constant across consecutive dates.
    island_key = date_sub(
        "obs_date",
        row_number().over(Window.partitionBy("station_id").orderBy("obs_date")),
    )
    ranges = (
        flagged_days.filter("NOT requested")
        .withColumn("run", island_key)
        .groupBy("station_id", "run")
        .agg(
            F.min("obs_date").alias("date_from"),
            F.max("obs_date").alias("date_to"),
            *(count_if(name).alias(name) for name in findings),
        )
    )
    return ranges.drop("run", "requested")
