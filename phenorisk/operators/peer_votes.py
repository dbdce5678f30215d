"""Outlier detection for daily readings against nearby locations, without a row per location pair and day.

Locations are partitioned into spatial tiles. Each location's yearly series is packed into one row and replicated to
every tile that contains one of its peers. A task then compares the series for one tile, measure and year.
"""

import math
import sys
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, floor, struct, xxhash64, year

from phenorisk.operators.partitions import repartition_by_key

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tile width in radii; at this width, a series is replicated to about two tiles. Dense tiles are split further.
TILE_RADII = 6
TILE_LOCATIONS = 512

READING_COLUMNS = ["spot", "obs_date", "measure", "reading"]

_OUTLIER_SCHEMA = "spot long, obs_date date, measure string, reading double, peers int, disagreeing int, peer_median double"


def with_tile(locations: DataFrame, radius_km: float) -> DataFrame:
    """Add a ``tile`` partition key that tends to group nearby positions. It affects performance, never results."""
    cube = [
        floor(col("position")[axis] / max(TILE_RADII * radius_km, 1.0))
        for axis in range(3)
    ]
    row_number = F.row_number().over(Window.partitionBy(*cube).orderBy("position"))
    return locations.withColumn(
        "tile", xxhash64(*cube, ceil(row_number / TILE_LOCATIONS))
    )


def find_peer_outliers(
    readings: DataFrame, row_count: int, peer_pairs: DataFrame, tolerance: float
) -> DataFrame:
    """Return distinct readings that differ by more than ``tolerance`` from a majority, and at least two, of their peers.

    ``readings`` has about ``row_count`` rows with the ``READING_COLUMNS``. ``peer_pairs`` maps each ``spot`` to its
    ``tile`` and every ``peer_spot``, including itself. Differences are rounded to 6 decimals, and a reading is never
    counted as its own peer.
    """
    # Smallest difference that exceeds the tolerance after rounding.
    min_difference = (
        (math.floor(Fraction(str(tolerance)) * 10**6) + 0.5) / 10**6
        if math.isfinite(tolerance)
        else tolerance
    )
    series_key = ["spot", "measure", "year"]
    tile_key = ["tile", "measure", "year"]
    value_counts = (
        repartition_by_key(
            readings.withColumn("year", year("obs_date")), row_count, *series_key
        )
        .groupBy(*READING_COLUMNS, "year")
        .count()
    )
    series = value_counts.groupBy(series_key).agg(
        collect_list(struct("obs_date", "reading", "count")).alias("days")
    )
    series = series.select(*series_key, "days.obs_date", "days.reading", "days.count")
    targets_by_peer = (
        peer_pairs.groupBy("tile", "peer_spot")
        .agg(collect_list("spot"))
        .toDF("tile", "spot", "judges")
    )
    tiles = repartition_by_key(
        series.join(targets_by_peer, "spot"), row_count, *tile_key
    ).groupBy(tile_key)
    return tiles.applyInArrow(
        lambda tile: _find_tile_outliers(tile, min_difference), _OUTLIER_SCHEMA
    )


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column, returning the parent row indices and the elements."""
    lists = lists.combine_chunks()
    return lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy(
        zero_copy_only=False
    )


def _pivot_readings(
    tile: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pivot a tile into series-by-date matrices, placing a location's distinct same-day readings in separate series.

    Returns the source row of each series, the dates, the readings matrix and the counts matrix.
    """
    row_idx, dates = _flatten_lists(tile["obs_date"])
    dates, date_idx = np.unique(dates, return_inverse=True)
    flat_idx = row_idx * len(dates) + date_idx
    order = np.argsort(flat_idx)
    rank_in_day = np.arange(len(order)) - np.searchsorted(
        flat_idx[order], flat_idx[order]
    )
    series_ids, series_idx = np.unique(
        rank_in_day * len(tile) + row_idx[order], return_inverse=True
    )
    readings = np.zeros((len(series_ids), len(dates)))
    counts = np.zeros((len(series_ids), len(dates)), np.int32)
    readings[series_idx, date_idx[order]] = _flatten_lists(tile["reading"])[1][order]
    counts[series_idx, date_idx[order]] = _flatten_lists(tile["count"])[1][order]
    return series_ids % len(tile), dates, readings, counts


def _weighted_medians(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the frequency-weighted median of each column."""
    order = values.argsort(axis=0)
    sorted_values = np.take_along_axis(values, order, 0)
    cum_weights = np.take_along_axis(weights, order, 0).cumsum(axis=0)
    low, high = (
        (cum_weights <= middle).sum(axis=0)
        for middle in ((cum_weights[-1] - 1) // 2, cum_weights[-1] // 2)
    )
    columns = np.arange(values.shape[1])
    return sorted_values[low, columns] / 2 + sorted_values[high, columns] / 2


def _find_tile_outliers(tile: pa.Table, min_difference: float) -> pa.Table:
    source_rows, dates, readings, counts = _pivot_readings(tile)
    location_ids, (peer_rows, target_ids) = tile["spot"].to_numpy()[
        source_rows
    ], _flatten_lists(tile["judges"])
    # Start with typed empty arrays: in some years, only peers outside the tile have readings.
    results = [
        (
            location_ids[:0],
            dates[:0],
            readings[0, :0],
            counts[0, :0],
            counts[0, :0],
            readings[0, :0],
        )
    ]
    for series_idx in np.flatnonzero(np.isin(location_ids, target_ids)):
        peer_idx = np.flatnonzero(
            np.isin(source_rows, peer_rows[target_ids == location_ids[series_idx]])
        )
        values = readings[peer_idx]
        weights = counts[peer_idx] - (peer_idx == series_idx)[:, None]
        num_peers = weights.sum(axis=0, dtype=np.int32)
        num_disagreeing = (
            weights * (np.abs(values - readings[series_idx]) >= min_difference)
        ).sum(axis=0, dtype=np.int32)
        date_idx = np.flatnonzero(
            (counts[series_idx] > 0)
            & (num_disagreeing >= 2)
            & (num_disagreeing > num_peers - num_disagreeing)
        )
        peer_stats = (
            num_peers[date_idx],
            num_disagreeing[date_idx],
            _weighted_medians(values[:, date_idx], weights[:, date_idx]),
        )
        results.append(
            (
                np.full(len(date_idx), location_ids[series_idx]),
                dates[date_idx],
                readings[series_idx, date_idx],
                *peer_stats,
            )
        )
    column_names = [
        "spot",
        "obs_date",
        "reading",
        "peers",
        "disagreeing",
        "peer_median",
    ]
    outliers = pa.table(
        [np.concatenate(column) for column in zip(*results)], column_names
    )
    return outliers.add_column(
        2, "measure", pa.repeat(tile["measure"][0], len(outliers))
    )
