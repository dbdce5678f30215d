"""Tests that partitions stay balanced when half of the rows share one key, with broadcast joins and AQE disabled."""

import pytest
from pyspark.sql.functions import col, floor, lit, spark_partition_id

from phenorisk.functions.geo import position_km
from phenorisk.operators import skew
from phenorisk.operators.spatial import find_connected_areas
from phenorisk.plans import labels, repairs, scoring
from phenorisk.plans.edits import preview_deletes
from phenorisk.plans.phenology import current_generation
from phenorisk.plans.places import station_distances
from phenorisk.sources.store import read_history
from tests.comparison import assert_same_rows
from tests.tables import day, create_dataframe, collect_sorted_tuples, write_tables

ROWS, TASKS = 4000, 16


@pytest.fixture(scope="module")
def plain(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", TASKS)
    return session


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition of ``df``."""
    sizes = [
        size
        for _, size in df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_preview_deletes_handles_skewed_capture_id(plain, hot):
    capture_id_expr = f"if(id % 2 = 0, {hot}, id) AS capture_id"
    edits_df = plain.range(ROWS, numPartitions=2).selectExpr(
        "id AS edit_id", "'delete' AS edit_kind", capture_id_expr
    )
    preview_df = preview_deletes(
        edits_df, create_dataframe(plain, "captures", [(7, 1, day(1), 0)])
    ).checkpoint()
    assert (
        get_max_partition_fraction(preview_df) < 3 / TASKS
        and preview_df.filter("outcome = 'deletes'").count() == 1
    )


def test_repairs_handle_skewed_station_and_date(plain):
    queue_df = plain.range(ROWS, numPartitions=2).selectExpr(
        *(
            "id AS repair_id",
            "if(id % 2 = 0, 0, id) AS station_id",
            "'delete' AS repair_kind",
        ),
        *(
            f"DATE '{day(1)}' AS {column}"
            for column in ("date_from", "date_to", "requested_at")
        ),
    )
    weather_df = create_dataframe(
        plain, "weather_daily", [(station_id, day(1)) for station_id in range(ROWS)]
    )
    requests_df = repairs.with_outcome(
        repairs.with_request_days(queue_df, weather_df, weather_df.limit(0))
    ).checkpoint()
    changes_df = repairs.compute_daily_changes(requests_df, hot_rows=50).checkpoint()
    assert (
        get_max_partition_fraction(requests_df) < 3 / TASKS
        and get_max_partition_fraction(changes_df) < 3 / TASKS
    )
    assert collect_sorted_tuples(
        changes_df.filter("station_id = 0 AND (removed = 1 OR decides)"), "repair_id"
    ) == [(0,), (ROWS - 2,)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_and_null_keys(plain, how):
    facts_df = plain.range(ROWS, numPartitions=2).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = plain.range(ROWS).selectExpr(
        "nullif(id div 2, 1) AS key", "id AS value"
    )
    joined_df = skew.salted_join(
        facts_df, lookup_df, "key", [0], "id", how
    ).checkpoint()
    assert get_max_partition_fraction(joined_df) < 3 / TASKS
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))


def write_skewed_municipalities(session, output_dir, hot_station_id):
    """Write and read back tables where half of the municipalities share ``hot_station_id`` and the rest have unique stations."""
    data_dir = write_tables(
        output_dir,
        municipalities=[
            {"municipality_id": i, "station_id": i if i % 2 else hot_station_id}
            for i in range(ROWS)
        ],
        weather_daily=[
            (station_id, day(1), 20.0, 15.0, 10.0) for station_id in range(ROWS)
        ],
        plots=[(1, "orchard", 1)],
        captures=[(1, 1, day(1), 0)],
    )
    return read_history(session, data_dir)


@pytest.mark.parametrize("station, with_weather", [(0, ROWS), (None, ROWS // 2)])
def test_generation_and_coverage_handle_skewed_station_id(
    plain, tmp_path, station, with_weather
):
    history = write_skewed_municipalities(plain, tmp_path, station)
    generations_df = current_generation(
        history.weather, history.municipalities, day(1)
    ).checkpoint()
    coverage_df = scoring.risk_coverage(history)
    assert (
        get_max_partition_fraction(generations_df) < 3 / TASKS
        and get_max_partition_fraction(coverage_df) < 3 / TASKS
    )
    assert generations_df.count() == coverage_df.count() == ROWS
    assert (
        generations_df.dropna(subset="dd_cum").count()
        == coverage_df.dropna(subset="weather_date").count()
        == with_weather
    )


def test_connected_areas_handle_skewed_coordinates(plain):
    is_isolated = col("id") % 2
    position = position_km(
        is_isolated * (1 + floor(col("id") / 100)), is_isolated * (col("id") % 100)
    )
    locations_df = plain.range(ROWS, numPartitions=2).select(
        lit(day(1)).alias("day"), "id", position.alias("position")
    )
    areas_df = find_connected_areas(locations_df, ["day"], radius_km=8.0).checkpoint()
    assert get_max_partition_fraction(areas_df) < 3 / TASKS
    has_expected_area = f"if(id % 2 = 0, area_id = 0 AND area_size = {ROWS // 2}, area_id = id AND area_size = 1)"
    assert areas_df.count() == areas_df.filter(has_expected_area).count() == ROWS


@pytest.mark.parametrize("adaptive", ["false", "true"])
def test_station_distances_handle_skewed_coordinates(plain, adaptive):
    session = plain.newSession()
    session.conf.set("spark.sql.shuffle.partitions", TASKS)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for setting in ("enabled", "coalescePartitions.enabled"):
        session.conf.set(f"spark.sql.adaptive.{setting}", adaptive)
    locations = [(i, i % 2 * (1 + i // 100), i % 2 * (i % 100)) for i in range(3000)]
    stations_df = create_dataframe(
        session, "stations", [(i, None, 0, lat, lon) for i, lat, lon in locations]
    )
    municipalities_df = create_dataframe(
        session,
        "municipalities",
        [(i, None, 0, None, lat, lon) for i, lat, lon in locations],
    )
    pairs_df = station_distances(municipalities_df, stations_df, radius_km=30.0)
    assert (
        get_max_partition_fraction(pairs_df) < 3 / TASKS
        and pairs_df.count() == 1500 * 1500 + 1500
    )


@pytest.mark.parametrize("broadcast_rows", [skew.MAX_BROADCAST_ROWS, 0])
def test_tiled_join_matches_inner_join(plain, monkeypatch, broadcast_rows):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    left_df = plain.range(300, numPartitions=2).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 9, 3)) AS key", "id"
    )
    right_df = plain.range(90, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 70, 5)) AS key", "id AS other"
    )
    assert_same_rows(
        skew.tiled_join(left_df, right_df, ["key"], tile_rows=2),
        left_df.join(right_df, "key"),
    )


def test_filters_hot_municipality_captures_without_shuffle(plain):
    captures_df = plain.range(ROWS, numPartitions=2).selectExpr(
        "id AS capture_id", "if(id % 2 = 0, 0, id) AS plot_id"
    )
    plots_df = plain.range(ROWS).selectExpr(
        "id AS plot_id", "id div 2 AS municipality_id"
    )
    filtered_df = labels.filter_captures_by_municipality(
        [0], captures_df, plots_df, hot_plots=[0]
    )
    assert filtered_df.checkpoint().select(spark_partition_id()).distinct().count() == 2
    assert filtered_df.count() == ROWS // 2 + 1
