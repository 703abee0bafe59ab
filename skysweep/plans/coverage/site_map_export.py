"""Export each site's flight tracks, transmitter locations and coverage cells to one GeoJSON file.

Files have one line per vertex, and a feature's first and last lines carry its opening and closing
JSON. This avoids collecting a whole site or an unbounded track into one row on write or read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    floor,
    format_string,
    from_json,
    isnull,
    lit,
    pmod,
    posexplode,
    regexp_extract,
    repeat,
    struct,
    to_json,
    when,
    xxhash64,
)

from skysweep.functions.geo import CELLS_PER_DEGREE
from skysweep.model.sites import with_site
from skysweep.operators.ordered import (
    following,
    last_non_null,
    previous,
    running_count,
    scan,
    seq_block,
)
from skysweep.plans.coverage.best_server_map import best_server_map
from skysweep.plans.flights.track_simplification import track_simplification
from skysweep.plans.transmitters.transmitter_locations import transmitter_locations
from skysweep.sinks.text_files import TextFiles, read_records
from skysweep.sources.tables import read_tables
from skysweep.workspace import materialize, new_scratch_path

# (east, north) offsets from the cell centre in half cells, counter-clockwise from the south-west.
_CORNER_OFFSETS = ((-1, -1), (1, -1), (1, 1), (-1, 1), (-1, -1))
# Number of hash buckets for a site's features, and number of lines per block of its file.
_NUM_FEATURE_BLOCKS = 256
_BLOCK_LINES = 4096


def export_site_maps(
    packets: DataFrame,
    telemetry: DataFrame,
    captures: DataFrame,
    access_points: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Write ``maps/<site>.geojson`` and return the file listing.

    Every feature has the properties ``layer``, ``name`` and ``dbm``.
    """
    tracks = with_site(track_simplification(telemetry), captures).selectExpr(
        "site_id",
        "'track' AS layer",
        "capture_id || '/' || flight_no AS name",
        "seq",
        "lon",
        "lat",
    )
    transmitters = (
        transmitter_locations(packets, captures)
        .dropna()
        .selectExpr(
            "site_id",
            "'transmitter' AS layer",
            "sourcemac AS name",
            "peak AS dbm",
            "lon",
            "lat",
        )
    )
    points = transmitters.withColumn("seq", lit(0))
    vertices = tracks.unionByName(points, allowMissingColumns=True)
    vertices = vertices.unionByName(
        _build_cell_polygons(best_server_map(packets, captures, access_points))
    )
    lines = materialize(_format_geojson_lines(materialize(vertices)))
    return TextFiles(out_dir, "maps", ".geojson", owner="site_id").write(
        lines, ["line_no"]
    )


def read_site_maps(listing: DataFrame) -> DataFrame:
    """Parse the listed files into one row per feature vertex."""
    header_pattern = r'"properties":(\{.*\}),"geometry":\{"type":"(\w+)"'
    position_pattern = r"\[([^\[\],]+),([^\[\],]+)\][\]},]*\z"
    properties = regexp_extract("text", header_pattern, 1)
    feature = from_json(properties, "layer string, name string, dbm long")
    feature = feature.withField("geometry", regexp_extract("text", header_pattern, 2))
    lines = read_records(listing, csv_quotes=False).select(
        col("site_id").cast("long"),
        floor(col("record_no") / _BLOCK_LINES).alias("block"),
        "record_no",
        when(properties != "", feature.withField("start", col("record_no"))).alias(
            "feature"
        ),
        regexp_extract("text", position_pattern, 1).cast("double").alias("lon"),
        regexp_extract("text", position_pattern, 2).cast("double").alias("lat"),
    )
    return scan(
        lines, ["site_id"], ["record_no"], feature=last_non_null("feature")
    ).selectExpr(
        "site_id",
        "feature.layer",
        "feature.name",
        "record_no - feature.start + 1 AS vertex_no",
        "feature.geometry",
        "lon",
        "lat",
        "feature.dbm",
    )


def _build_cell_polygons(cells: DataFrame) -> DataFrame:
    corners = posexplode(lit([list(corner) for corner in _CORNER_OFFSETS])).alias(
        "seq", "corner"
    )
    return cells.select("*", corners).selectExpr(
        "site_id",
        "'coverage' AS layer",
        "cell_y || '/' || cell_x AS name",
        "best_dbm AS dbm",
        "seq",
        f"(2 * cell_x + corner[0]) / {2 * CELLS_PER_DEGREE} AS lon",
        f"(2 * cell_y + corner[1]) / {2 * CELLS_PER_DEGREE} AS lat",
    )


def _format_geojson_lines(vertices: DataFrame) -> DataFrame:
    """Format each vertex as a line of ``text``, using adjacent rows to find feature boundaries."""
    feature_key = struct("layer", "name")
    bucket = pmod(xxhash64(feature_key), _NUM_FEATURE_BLOCKS)
    # Only tracks can be long enough to need dedicated blocks.
    block = struct(bucket, when(col("layer") == "track", col("name")), seq_block())
    ordered_vertices = scan(
        vertices.withColumn("block", block),
        ["site_id"],
        ["layer", "name", "seq"],
        line_no=running_count(),
        before=previous(feature_key),
        after=following(feature_key),
    )

    is_first = ~feature_key.eqNullSafe(col("before"))
    is_last = ~feature_key.eqNullSafe(col("after"))
    depth = when(col("layer") == "coverage", 2).when(is_first & is_last, 0).otherwise(1)
    feature_header = format_string(
        '{"type":"Feature","properties":%s,"geometry":{"type":"%s","coordinates":%s',
        to_json(struct("layer", "name", "dbm"), {"ignoreNullFields": "false"}),
        lit(["Point", "LineString", "Polygon"])[depth],
        repeat(lit("["), depth),
    )
    text = concat_ws(
        "",
        when(isnull("before"), '{"type":"FeatureCollection","features":['),
        when(is_first, feature_header),
        to_json(array("lon", "lat")),
        when(is_last, concat(repeat(lit("]"), depth), lit("}}"))),
        when(isnull("after"), "]}\n").otherwise(",\n"),
    )
    return ordered_vertices.select(
        col("site_id").cast("string"),
        floor(col("line_no") / _BLOCK_LINES).alias("block"),
        "line_no",
        text.alias("text"),
    )


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    tables = read_tables(
        spark, data_dir, "packets", "telemetry", "captures", "access_points"
    )
    return read_site_maps(
        export_site_maps(*tables, out_dir or new_scratch_path(spark, "maps"))
    )
