"""Spatial binning for proximity joins: a 3D cube grid for points and offsets for map cells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, floor, lit, sequence

from skysweep.operators.groups import repartition_across_cluster

AXES = ("x", "y", "z")
CUBE_KEYS = tuple(f"cube_{axis}" for axis in AXES)

_PATCH_BITS = 6


def with_cube(points: DataFrame, cube_size: float) -> DataFrame:
    """Add the grid coordinates of the cube that contains each point."""
    return points.withColumns(
        {f"cube_{axis}": floor(col(axis) / cube_size) for axis in AXES}
    )


def explode_to_nearby_cubes(
    points: DataFrame, cube_size: float, radius: float
) -> DataFrame:
    """Replicate each point to every cube within ``radius``.

    Joining the result to ``with_cube`` output on the cube keys matches each pair of points within
    ``radius`` exactly once.
    """
    for axis in AXES:
        low, high = (
            floor((col(axis) + offset) / cube_size) for offset in (-radius, radius)
        )
        points = points.withColumn(f"cube_{axis}", explode(sequence(low, high)))
    return points


def explode_to_nearby_cells(
    cells: DataFrame, keys: Sequence[str], radius: int
) -> DataFrame:
    """Replicate each row to every map cell within ``radius``, adding offsets ``dy`` and ``dx``.

    Rows are first repartitioned by ``keys`` and map patch, so a downstream aggregation combines
    nearly all of the copies map-side, before its shuffle.
    """
    patch = expr(
        f"struct(shiftright(cell_y, {_PATCH_BITS}), shiftright(cell_x, {_PATCH_BITS}))"
    )
    offset = explode(lit(list(range(-radius, radius + 1))))
    return (
        repartition_across_cluster(cells, *keys, patch)
        .withColumn("dy", offset)
        .withColumn("dx", offset)
        .withColumns({"cell_y": expr("cell_y + dy"), "cell_x": expr("cell_x + dx")})
    )
