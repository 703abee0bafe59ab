"""Spherical geometry and map grid functions. Angles are in degrees, distances in metres."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    asinh,
    atan2,
    cos,
    floor,
    least,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
    tan,
)

from skysweep.functions import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180
CELLS_PER_DEGREE = 4000


def is_valid_position(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Check that coordinates are in range and not the (0, 0) logged before a GPS fix."""
    lat, lon = F.abs(lat), F.abs(lon)
    return (lat <= 90) & (lon <= 180) & (lat + lon > 0)


def cell_index(degrees: ColumnOrName) -> Column:
    """Return the grid row or column index of a coordinate. Cells are about 28 m wide."""
    return floor(as_column(degrees) * CELLS_PER_DEGREE + 0.5)


def distance_m(
    from_lat: ColumnOrName,
    from_lon: ColumnOrName,
    to_lat: ColumnOrName,
    to_lon: ColumnOrName,
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_half_dlat = sin(radians(as_column(to_lat) - as_column(from_lat)) / 2)
    sin_half_dlon = sin(radians(as_column(to_lon) - as_column(from_lon)) / 2)
    cos_product = cos(radians(from_lat)) * cos(radians(to_lat))
    half_angle = asin(
        sqrt(F.pow(sin_half_dlat, 2) + cos_product * F.pow(sin_half_dlon, 2))
    )
    # For antipodal points, rounding error can push the asin argument above 1, producing NaN.
    return nanvl(half_angle, lit(math.pi / 2)) * (2 * EARTH_RADIUS_M)


def bearing(
    from_lat: ColumnOrName,
    from_lon: ColumnOrName,
    to_lat: ColumnOrName,
    to_lon: ColumnOrName,
) -> Column:
    """Compute the initial great-circle bearing, clockwise from north, from -180 to 180."""
    lat1 = radians(from_lat)
    lat2 = radians(to_lat)
    dlon = radians(as_column(to_lon) - as_column(from_lon))
    east = sin(dlon) * cos(lat2)
    north = cos(lat1) * sin(lat2) - sin(lat1) * cos(lat2) * cos(dlon)
    return F.degrees(atan2(east, north))


def to_cartesian(lat: ColumnOrName, lon: ColumnOrName) -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z``, continuous across the poles and antimeridian."""
    lat, lon = radians(lat), radians(lon)
    axis_distance = cos(lat) * EARTH_RADIUS_M
    return {
        "x": axis_distance * cos(lon),
        "y": axis_distance * sin(lon),
        "z": sin(lat) * EARTH_RADIUS_M,
    }


def mercator_tile(lat: ColumnOrName, lon: ColumnOrName, zoom: int) -> dict[str, Column]:
    """Return ``tile_x`` and ``tile_y`` of the Web Mercator tile containing a position."""
    num_tiles = 2**zoom
    return {
        "tile_x": least(
            floor((as_column(lon) + 180) * num_tiles / 360), lit(num_tiles - 1)
        ),
        "tile_y": floor((1 - asinh(tan(radians(lat))) / math.pi) * num_tiles / 2),
    }
