"""Positions and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql.functions import array, asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def position_km(lat: Column, lon: Column) -> Column:
    """Convert latitude and longitude to Earth-centred ``[x, y, z]`` in kilometres; null if either is null.

    Grids and searches over these positions need no special handling for the poles or the antimeridian.
    """
    lat_rad, lon_rad = radians(lat), radians(lon)
    xy_radius = EARTH_RADIUS_KM * cos(lat_rad)
    position = array(
        xy_radius * cos(lon_rad),
        xy_radius * sin(lon_rad),
        EARTH_RADIUS_KM * sin(lat_rad),
    )
    return when(lat.isNotNull() & lon.isNotNull(), position)


def great_circle_km(position_a: Column, position_b: Column) -> Column:
    """Compute the great-circle distance between two :func:`position_km` values from their chord length."""
    dx, dy, dz = (position_a[axis] - position_b[axis] for axis in range(3))
    half_chord = sqrt(dx * dx + dy * dy + dz * dz) / (2 * EARTH_RADIUS_KM)
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
