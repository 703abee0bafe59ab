"""Point-in-polygon tests and rasterization for site boundaries.

Containment uses the even-odd rule on planar lat/lon coordinates, and points on an edge count as
inside. Edges are indexed by latitude strip, so each point is tested only against the few edges in
its own strip.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    lit,
    sequence,
    when,
)

from skysweep.functions.geo import CELLS_PER_DEGREE
from skysweep.operators.groups import repartition_across_cluster
from skysweep.operators.joins import lookup

_STRIPS_PER_SPAN = 32

_IS_VALID_BOUNDARY = """
    size(boundary) >= 3 AND forall(boundary, v -> abs(v.lat) + abs(v.lon) < double('infinity'))
"""
_EDGES = """
    zip_with(boundary, concat(slice(boundary, 2, size(boundary)), slice(boundary, 1, 1)),
             (a, b) -> named_struct('y1', a.lat, 'x1', a.lon, 'y2', b.lat, 'x2', b.lon))
"""
_SPANS_LAT = "lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)"
_LON_AT_LAT = "e.x1 + try_divide((lat - e.y1) * (e.x2 - e.x1), e.y2 - e.y1)"
_CONTAINS = f"""
    size(filter(edges, e -> (e.y1 > lat) != (e.y2 > lat) AND lon < {_LON_AT_LAT})) % 2 = 1
    OR exists(edges, e -> {_SPANS_LAT}
                          AND lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                          AND (e.x2 - e.x1) * (lat - e.y1) = (e.y2 - e.y1) * (lon - e.x1))
"""


def build_site_polygons(sites: DataFrame) -> DataFrame:
    """Return the sites with a valid boundary: at least three vertices and no missing coordinates.

    Each row includes the bounding box and ``span``, its longer side rounded up to a power of two.
    """
    bounding_boxes = sites.where(_IS_VALID_BOUNDARY).selectExpr(
        "site_id",
        "boundary",
        "array_min(boundary.lat) AS south",
        "array_max(boundary.lat) AS north",
        "array_min(boundary.lon) AS west",
        "array_max(boundary.lon) AS east",
    )
    return bounding_boxes.selectExpr(
        "*", "pow(2, ceil(log2(greatest(north - south, east - west, 1e-5)))) AS span"
    )


def with_inside(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``inside``: whether each point is within its site, or null without a valid boundary."""
    polygons = build_site_polygons(sites)
    points_with_span = lookup(
        points, polygons.select("site_id", "span"), ["site_id"], "left"
    )
    points_with_edges = _with_edges(points_with_span, polygons, "left")
    is_inside = when(col("span").isNotNull(), expr(_CONTAINS).eqNullSafe(True))
    return points_with_edges.select(*points.columns, is_inside.alias("inside"))


def join_containing_sites(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Return one row per point and ``site_id`` whose boundary contains it.

    Each site is indexed by the tiles its bounding box overlaps (at most four), at a grid
    resolution matched to its size. Each point probes its tile at each of the few resolutions used.
    """
    polygons = build_site_polygons(sites).withColumn(
        "side", expr("pow(8, ceil(log2(span) / 3))")
    )
    tile_sizes = polygons.agg(collect_set("side")).first()[0]
    tile_index = (
        polygons.drop("boundary")
        .withColumn(
            "row", expr("explode(sequence(floor(south / side), floor(north / side)))")
        )
        .withColumn(
            "column", expr("explode(sequence(floor(west / side), floor(east / side)))")
        )
    )
    probes = points.withColumn(
        "side", explode(lit(tile_sizes).cast("array<double>"))
    ).selectExpr("*", "floor(lat / side) AS row", "floor(lon / side) AS column")
    candidates = lookup(probes, tile_index, ["side", "row", "column"]).where(
        "lat BETWEEN south AND north AND lon BETWEEN west AND east"
    )
    return (
        _with_edges(candidates, polygons, "inner")
        .where(_CONTAINS)
        .select(*points.columns, "site_id")
    )


def rasterize_sites(sites: DataFrame) -> DataFrame:
    """Return ``site_id``, ``cell_y`` and ``cell_x`` for each map cell centred inside a site."""

    def explode_cell_range(low: Column, high: Column) -> Column:
        first = floor(low * CELLS_PER_DEGREE)
        last = ceil(high * CELLS_PER_DEGREE)
        return explode(sequence(first, last))

    polygons = build_site_polygons(sites)
    scanlines = polygons.select(
        "site_id",
        "span",
        explode_cell_range(col("south"), col("north")).alias("cell_y"),
    ).withColumn("lat", col("cell_y") / CELLS_PER_DEGREE)
    intersections = expr(
        f"""flatten(transform(filter(edges, e -> {_SPANS_LAT}),
                              e -> if(e.y1 = e.y2, array(e.x1, e.x2), array({_LON_AT_LAT}))))"""
    )
    return (
        repartition_across_cluster(
            _with_edges(scanlines, polygons, "inner"), "site_id", "cell_y"
        )
        .withColumn(
            "cell_x",
            explode_cell_range(array_min(intersections), array_max(intersections)),
        )
        .withColumn("lon", col("cell_x") / CELLS_PER_DEGREE)
        .where(_CONTAINS)
        .select("site_id", "cell_y", "cell_x")
    )


def _strip_index(lat: Column) -> Column:
    return floor(lat / col("span") * _STRIPS_PER_SPAN)


def _with_edges(points: DataFrame, polygons: DataFrame, how: str) -> DataFrame:
    strip_range = sequence(_strip_index(col("edge.y1")), _strip_index(col("edge.y2")))
    edges_by_strip = (
        polygons.select("site_id", "span", explode(expr(_EDGES)).alias("edge"))
        .withColumn("strip", explode(strip_range))
        .groupBy("site_id", "strip")
        .agg(collect_list("edge").alias("edges"))
    )
    points_with_strip = points.withColumn("strip", _strip_index(col("lat")))
    return lookup(points_with_strip, edges_by_strip, ["site_id", "strip"], how)
