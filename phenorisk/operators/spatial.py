"""Geospatial radius joins and connected components, implemented as equi-joins on a 3D grid enclosing the Earth."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftleft,
    sqrt,
)
from pyspark.sql.types import StructType

from phenorisk.functions.geo import EARTH_RADIUS_KM, great_circle_km
from phenorisk.operators.kernels import DistanceMetric, find_component_roots
from phenorisk.operators.neighbours import nearest_neighbours
from phenorisk.operators.skew import broadcast_if_small, auto_salted_join, tiled_join
from phenorisk.sources.scratch import checkpoint

# Bits per axis in a cube ID, which packs three grid indices into one long.
_AXIS_BITS = 21

# Components are first merged within tiles 2**6 cubes wide; each later pass widens the tiles by the same factor.
TILE_BITS = 6

# A cube with more distinct positions than this is searched through an index rather than scanned.
CROWDED_CUBE = 256


def _chord_km(arc_km: float) -> float:
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


class _Grid:
    """A uniform grid of cubes over the Earth's bounding box."""

    def __init__(self, side_km: float):
        self.side = side_km
        self.last_index = math.floor(2 * EARTH_RADIUS_KM / side_km)
        if self.last_index >= 2**_AXIS_BITS:
            raise ValueError("The radius is too small for a grid around the Earth.")

    def _index(self, coordinate: Column) -> Column:
        index = floor((coordinate + EARTH_RADIUS_KM) / self.side)
        return greatest(least(index, lit(self.last_index)), lit(0))

    @staticmethod
    def _pack(indices: Sequence[Column]) -> Column:
        return sum(
            shiftleft(index, axis * _AXIS_BITS) for axis, index in enumerate(indices)
        )

    def cube_of(self, position: Column) -> Column:
        return self._pack([self._index(position[axis]) for axis in range(3)])

    @staticmethod
    def tile_of(cube_col: str, bits: int) -> Column:
        """Return the ID of the enclosing tile, ``2**bits`` cubes wide, by clearing the low bits of each cube index."""
        axis_mask = (2**_AXIS_BITS - 1) >> bits << bits
        return col(cube_col).bitwiseAND(
            sum(axis_mask << axis * _AXIS_BITS for axis in range(3))
        )

    def spread(
        self, places: DataFrame, position: Column, radius_km: float, output_col: str
    ) -> DataFrame:
        """Explode each location into one row per cube within ``radius_km`` that touches the Earth's surface."""
        max_chord = _chord_km(radius_km) + 1e-6
        index_cols = [f"_step_{axis}" for axis in range(3)]
        gap_squared = centre_squared = lit(0.0)
        for axis, index_col in enumerate(index_cols):
            index_range = sequence(
                self._index(position[axis] - max_chord),
                self._index(position[axis] + max_chord),
            )
            places = places.withColumn(index_col, explode(index_range))
            centre = (col(index_col) + 0.5) * self.side - EARTH_RADIUS_KM
            gap = greatest(F.abs(centre - position[axis]) - self.side / 2, lit(0.0))
            gap_squared = gap_squared + gap * gap
            centre_squared = centre_squared + centre * centre
        on_surface = (
            F.abs(sqrt(centre_squared) - EARTH_RADIUS_KM)
            <= self.side * math.sqrt(3) / 2 + 1e-6
        )
        candidates = places.filter((gap_squared <= max_chord * max_chord) & on_surface)
        return candidates.withColumn(
            output_col, self._pack([col(index_col) for index_col in index_cols])
        ).drop(*index_cols)


def radius_join(
    left: DataFrame, right: DataFrame, position_cols: tuple[str, str], radius_km: float
) -> DataFrame:
    """Join rows at most ``radius_km`` apart and add ``distance_km``. Pass the smaller table as ``right``.

    ``position_cols`` names each side's :func:`~phenorisk.functions.geo.position_km` column. Only rows that share a
    cube are compared, so the cost scales with the output size. Dense cubes are distributed across all tasks.
    """
    left_pos, right_pos = (col(name) for name in position_cols)
    grid = _Grid(max(_chord_km(radius_km), 0.01))
    left = left.withColumn("_cube", grid.cube_of(left_pos))
    right = grid.spread(right, right_pos, radius_km, "_cube")
    pairs = tiled_join(left, right, ["_cube"])
    with_distance = pairs.drop("_cube").withColumn(
        "distance_km", great_circle_km(left_pos, right_pos)
    )
    return with_distance.filter(col("distance_km") <= radius_km)


def with_crowded_flag(places: DataFrame, key: str, radius_km: float) -> DataFrame:
    """Add a ``crowded`` flag marking locations that a radius join on ``position`` would pair with a dense cube."""
    grid = _Grid(max(_chord_km(radius_km), 0.01))
    position = col("position")
    dense_cubes = (
        places.groupBy(grid.cube_of(position).alias("cube"))
        .count()
        .filter(col("count") > CROWDED_CUBE)
    )
    near_dense = grid.spread(places, position, radius_km, "cube").join(
        broadcast_if_small(dense_cubes), "cube", "left_semi"
    )
    flagged = near_dense.select(key, lit(True).alias("crowded")).distinct()
    return places.join(flagged, key, "left").fillna(False, "crowded")


def find_connected_areas(
    places: DataFrame, by: Sequence[str], radius_km: float
) -> DataFrame:
    """Find connected components (areas) within each ``by`` group, linking locations at most ``radius_km`` apart.

    ``places`` has the ``by`` columns, a long ``id`` and a ``position``. Returns the ``by`` columns, ``id``,
    ``area_id`` (the area's lowest id) and ``area_size``.

    Cubes are small enough that all locations within one are connected, so cubes serve as the graph's nodes and the
    pairs within a dense cluster are never enumerated. A tile holds a bounded number of cubes, so its components are
    computed in one task, and only cross-tile edges carry over to the next, coarser tiling. Two passes cover the
    Earth at a radius of 8 km, regardless of the graph's diameter.
    """
    grid = _Grid(_chord_km(radius_km) / math.sqrt(3) * (1 - 1e-9))
    points = checkpoint(
        places.select(
            *by, "id", "position", grid.cube_of(col("position")).alias("cube")
        )
    )
    edges = _find_cube_edges(points, by, grid, radius_km)
    cubes = points.groupBy(*by, "cube").agg(
        F.min("id").alias("id"), count("*").alias("size")
    )
    cubes = cubes.withColumn("area", col("cube"))
    for bits in range(TILE_BITS, grid.last_index.bit_length() + TILE_BITS, TILE_BITS):
        edges = checkpoint(edges.distinct())
        tile = grid.tile_of("cube", bits)
        other_tile = grid.tile_of("other", bits)
        roots = checkpoint(
            _find_tile_components(
                edges.filter(tile == other_tile).withColumn("tile", tile), by
            )
        )
        cubes = _relabel(cubes, "area", roots, by)
        edges = _relabel(
            _relabel(edges.filter(tile != other_tile), "cube", roots, by),
            "other",
            roots,
            by,
        )
    cubes = checkpoint(cubes)
    areas = cubes.groupBy(*by, "area").agg(
        F.min("id").alias("area_id"), F.sum("size").alias("area_size")
    )
    # Salt both joins: one area can cover much of the map, and one cube can hold many of the locations.
    labelled = auto_salted_join(
        cubes.select(*by, "cube", "area"), areas, [*by, "area"], "cube", "inner"
    )
    return auto_salted_join(points, labelled, [*by, "cube"], "id", "inner").select(
        *by, "id", "area_id", "area_size"
    )


def _find_cube_edges(
    points: DataFrame, by: Sequence[str], grid: _Grid, radius_km: float
) -> DataFrame:
    """Return edges (``cube``, ``other``) between cubes with at least one pair of points within ``radius_km``."""
    join_keys = [*by, "other"]
    distinct_points = checkpoint(
        points.groupBy(*by, "cube", "position").agg(F.min("id").alias("id"))
    )
    probes = grid.spread(distinct_points, col("position"), radius_km, "other").filter(
        "other > cube"
    )
    candidates = distinct_points.select(
        *by, col("cube").alias("other"), "id", col("position").alias("vector")
    )
    dense_cubes = broadcast_if_small(
        candidates.groupBy(join_keys)
        .count()
        .filter(col("count") > CROWDED_CUBE)
        .select(join_keys)
    )

    def match_by_scan(probe_df: DataFrame) -> DataFrame:
        same_cube = [col(f"probe.{name}") == col(f"offer.{name}") for name in join_keys]
        within_radius = great_circle_km(col("position"), col("vector")) <= radius_km
        return probe_df.alias("probe").join(
            candidates.alias("offer"), [*same_cube, within_radius], "left_semi"
        )

    if dense_cubes.isEmpty():
        return match_by_scan(probes).select(*join_keys, "cube")
    dense_probes = probes.join(dense_cubes, join_keys, "left_semi")
    neighbours = nearest_neighbours(
        dense_probes.withColumnRenamed("position", "vector"),
        candidates.join(dense_cubes, join_keys, "left_semi"),
        1,
        by=join_keys,
        metric=DistanceMetric(decimals=10, sphere_radius=EARTH_RADIUS_KM),
        within=radius_km,
    )
    dense_matches = dense_probes.join(neighbours, [*join_keys, "id"], "left_semi")
    return (
        match_by_scan(probes.join(dense_cubes, join_keys, "left_anti"))
        .unionByName(dense_matches)
        .select(*join_keys, "cube")
    )


def _find_tile_components(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Map each cube in ``edges`` (``node``) to the smallest cube connected to it within its tile (``root``)."""

    def label_components(tile: pa.Table) -> pa.Table:
        nodes, roots = find_component_roots(
            tile["cube"].to_numpy(), tile["other"].to_numpy()
        )
        return pa.table(
            {
                **{name: pa.repeat(tile[name][0], len(nodes)) for name in by},
                "node": nodes,
                "root": roots,
            }
        )

    schema = (
        StructType([edges.schema[name] for name in by])
        .add("node", "long")
        .add("root", "long")
    )
    return edges.groupBy(*by, "tile").applyInArrow(label_components, schema)


def _relabel(
    df: DataFrame, column: str, roots: DataFrame, by: Sequence[str]
) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", column), [*by, column], "left")
    return joined.withColumn(column, coalesce("root", column)).drop("root")
