"""Exact DBSCAN clustering of geographic points that scales to very dense areas.

Space is partitioned into a grid of cubes small enough that any two points in the same cube are
neighbours (Gan and Tao, "DBSCAN revisited", 2015). A cube with enough points therefore contains
only core points and needs no internal pairwise comparison. It remains to determine which nearby
cubes are connected:

* if either cube is sparse, its points are compared with the points of the other cube;
* two dense cubes are compared by bounding box, subdividing until the result is conclusive.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, floor, struct

from skysweep.functions.geo import EARTH_RADIUS_M, to_cartesian
from skysweep.operators.components import connected_components, grid_id, relabel
from skysweep.operators.joins import lookup
from skysweep.operators.proximity import (
    AXES,
    CUBE_KEYS,
    with_cube,
    explode_to_nearby_cubes,
)
from skysweep.workspace import materialize

MAX_SPARSE_LOCATIONS = 16

_LOCATION_KEYS = ("lat", "lon")
_MIN_RADIUS_M = 11
# SQL templates for the per-axis distance between two points and between two bounding boxes.
_POINT_GAP = "a.{axis} - b.{axis}"
_BOX_GAP = "greatest(a.low_{axis} - b.high_{axis}, b.low_{axis} - a.high_{axis}, 0)"


def assign_density_clusters(
    points: DataFrame,
    radius_m: float,
    min_neighbours: int,
    max_sparse_locations: int = MAX_SPARSE_LOCATIONS,
) -> DataFrame:
    """Add ``role`` and ``cluster`` to points that have a unique ``name``, ``lat`` and ``lon``.

    A core point has at least ``min_neighbours`` neighbours, excluding itself. A border point has a
    core neighbour, and all other points are noise. Each cluster is labelled with the minimum name
    among its core points, and a border point is assigned to the adjacent cluster with the minimum
    label.
    """
    if radius_m < _MIN_RADIUS_M:
        raise ValueError(f"Cube numbers need a radius of at least {_MIN_RADIUS_M} m.")
    chord_m = 2 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M))
    cube_size = chord_m / math.sqrt(3) * (1 - 1e-6)
    locations = _aggregate_locations(
        points, cube_size, max(max_sparse_locations, min_neighbours)
    )
    neighbours = materialize(_find_sparse_neighbours(locations, chord_m))
    neighbour_counts = neighbours.groupBy(*_LOCATION_KEYS).agg(
        F.sum("other.weight").alias("company")
    )
    cores = materialize(
        locations.join(neighbour_counts, list(_LOCATION_KEYS), "left")
        .where(f"crowded OR company > {min_neighbours}")
        .select(*_LOCATION_KEYS, "name", "cube")
    )

    other_cores = cores.selectExpr("lat AS other_lat", "lon AS other_lon")
    core_neighbours = lookup(neighbours, other_cores, other_cores.columns, "semi")
    edges = (
        lookup(core_neighbours, cores, _LOCATION_KEYS, "semi")
        .selectExpr("cube AS a", "other.cube AS b")
        .unionByName(
            _find_linked_dense_cubes(locations.where("crowded"), cube_size, chord_m)
        )
        .where("a.id != b.id")
        .selectExpr("a.id AS src", "a.at AS src_at", "b.id AS dst", "b.at AS dst_at")
    )
    roles = _assign_roles(
        cores, core_neighbours, connected_components(edges.distinct())
    )
    return lookup(points, roles, _LOCATION_KEYS, "left").fillna({"role": "noise"})


def _assign_roles(
    cores: DataFrame, core_neighbours: DataFrame, cube_components: DataFrame
) -> DataFrame:
    """Return the ``role`` and ``cluster`` of each core or border location."""
    core_cubes = cores.selectExpr(
        *_LOCATION_KEYS, "cube.id AS part", "name AS core_name"
    )
    neighbour_cubes = core_neighbours.selectExpr(
        *_LOCATION_KEYS, "other.cube.id AS part"
    ).distinct()
    labelled = relabel(
        core_cubes.unionByName(neighbour_cubes, allowMissingColumns=True),
        cube_components,
        "part",
    )
    cluster_names = labelled.groupBy("part").agg(F.min("core_name").alias("cluster"))
    return (
        lookup(labelled, cluster_names, ["part"])
        .groupBy(*_LOCATION_KEYS)
        .agg(
            expr("if(count(core_name) > 0, 'core', 'border')").alias("role"),
            F.min("cluster").alias("cluster"),
        )
    )


def _aggregate_locations(
    points: DataFrame, cube_size: float, max_sparse_locations: int
) -> DataFrame:
    """Return each distinct location with its point count, its cube and a dense-cube flag."""
    locations = points.groupBy(*_LOCATION_KEYS).agg(
        count("*").alias("weight"), F.min("name").alias("name")
    )
    cube = struct(grid_id(*CUBE_KEYS).alias("id"), array(*CUBE_KEYS).alias("at"))
    binned = with_cube(locations.withColumns(to_cartesian(*_LOCATION_KEYS)), cube_size)
    binned = binned.withColumn("cube", cube).drop(*CUBE_KEYS)
    density_flags = binned.groupBy("cube").agg(
        (count("*") > max_sparse_locations).alias("crowded")
    )
    return materialize(lookup(binned, density_flags, ["cube"]))


def _distance_join(a: DataFrame, b: DataFrame, radius: float) -> DataFrame:
    """Return row pairs, as structs ``a`` and ``b``, within ``radius`` in ``x``, ``y``, ``z``."""
    probes = explode_to_nearby_cubes(
        a.withColumn("a", struct("*")), 3 * radius, radius * (1 + 1e-6)
    )
    targets = with_cube(b.withColumn("b", struct("*")), 3 * radius)
    pairs = lookup(
        probes.select(*CUBE_KEYS, "a"), targets.select(*CUBE_KEYS, "b"), CUBE_KEYS
    )
    return pairs.where(_within_distance_sql(radius, _POINT_GAP)).select("a", "b")


def _within_distance_sql(radius: float, gap_template: str) -> str:
    return (
        " + ".join(f"pow({gap_template.format(axis=axis)}, 2)" for axis in AXES)
        + f" <= {radius**2}D"
    )


def _find_sparse_neighbours(locations: DataFrame, chord_m: float) -> DataFrame:
    """Pair each location in a sparse cube with every neighbour (``other``), including itself."""
    projected = locations.drop("name")
    return _distance_join(
        projected.where("NOT crowded"), projected, chord_m
    ).selectExpr(
        "a.lat",
        "a.lon",
        "a.cube",
        "b.lat AS other_lat",
        "b.lon AS other_lon",
        "struct(b.cube, b.weight) AS other",
    )


def _find_linked_dense_cubes(
    locations: DataFrame, box_size: float, chord_m: float
) -> DataFrame:
    """Return the pairs of dense cubes, ``a`` and ``b``, connected by neighbouring points."""
    linked_dfs = [locations.selectExpr("cube AS a", "cube AS b").where("false")]
    if locations.isEmpty():
        return linked_dfs[0]
    boxes = _compute_bounding_boxes(locations, box_size)
    pairs = _distance_join(boxes, boxes, 3 * chord_m).where("a.cube.id < b.cube.id")
    while True:
        pairs = materialize(
            pairs.where(_within_distance_sql(chord_m, _BOX_GAP))
            .withColumn("sure", expr(_within_distance_sql(chord_m, _POINT_GAP)))
            .withColumn("cubes", expr("named_struct('a', a.cube, 'b', b.cube)"))
        )
        if pairs.isEmpty():
            return reduce(DataFrame.unionByName, linked_dfs)
        confirmed = pairs.where("sure").select("cubes").distinct()
        linked_dfs.append(confirmed.select("cubes.*"))
        pairs = lookup(pairs, confirmed, ["cubes"], "anti")
        box_size /= 2
        child_boxes = _compute_bounding_boxes(locations, box_size).selectExpr(
            "parent", "struct(*) AS half"
        )
        for side in ("a", "b"):
            pairs = lookup(
                pairs.withColumn("parent", col(f"{side}.box")), child_boxes, ["parent"]
            )
            pairs = pairs.withColumn(side, col("half")).select("a", "b")


def _compute_bounding_boxes(locations: DataFrame, box_size: float) -> DataFrame:
    """Return the bounds of the locations in each grid box, with one representative point."""

    def box_index(size: float) -> Column:
        return array(*(floor(col(axis) / size) for axis in AXES))

    return (
        locations.groupBy(
            "cube",
            box_index(box_size).alias("box"),
            box_index(2 * box_size).alias("parent"),
        )
        .agg(
            *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
            F.min(struct(*AXES)).alias("member"),
        )
        .select("*", "member.*")
        .drop("member")
    )
