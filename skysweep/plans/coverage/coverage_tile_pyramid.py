"""Aggregate the whole archive into web map tiles at every zoom level.

Distinct transmitter counts are not additive across zoom levels, so each level is built from rows
at (tile, transmitter) grain. Levels are rolled up in batches, each from the nearest finer level,
and the row count drops quickly as tiles get larger.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from skysweep.functions.geo import mercator_tile
from skysweep.model.packets import samples
from skysweep.sinks.tables import write_table
from skysweep.sources.tables import read_table
from skysweep.workspace import new_scratch_path

MAX_ZOOM = 20
_MAX_LATITUDE_DEGREES = 85
_LEVELS_PER_STEP = 5


def build_tile_pyramid(packets: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    tile_stats = (
        samples(packets)
        .where(F.abs("lat") <= _MAX_LATITUDE_DEGREES)
        .withColumns(mercator_tile("lat", "lon", max_zoom))
        .groupBy("tile_x", "tile_y", "sourcemac")
        .agg(count("*").alias("samples"), F.max("signal").alias("peak"))
        .withColumn("zoom", lit(max_zoom))
    )
    levels = [tile_stats]
    for zoom in range(max_zoom, 0, -_LEVELS_PER_STEP):
        coarsest_zoom = max(zoom - _LEVELS_PER_STEP, 0)
        levels.append(_roll_up_zoom_levels(tile_stats, zoom - 1, coarsest_zoom))
        tile_stats = _roll_up_zoom_levels(tile_stats, coarsest_zoom, coarsest_zoom)
    return (
        reduce(DataFrame.unionByName, levels)
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(
            F.sum("samples").alias("samples"),
            count("*").alias("transmitters"),
            F.max("peak").alias("peak"),
            expr("min_by(sourcemac, struct(~peak, sourcemac))").alias("peak_mac"),
        )
    )


def _roll_up_zoom_levels(
    tile_stats: DataFrame, first_zoom: int, last_zoom: int
) -> DataFrame:
    return (
        tile_stats.withColumn(
            "wider", expr(f"explode(sequence({first_zoom}, {last_zoom}))")
        )
        .groupBy(
            expr("shiftright(tile_x, zoom - wider) AS tile_x"),
            expr("shiftright(tile_y, zoom - wider) AS tile_y"),
            expr("wider AS zoom"),
            "sourcemac",
        )
        .agg(F.sum("samples").alias("samples"), F.max("peak").alias("peak"))
    )


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ``tiles`` table, partitioned by zoom level."""
    tiles = build_tile_pyramid(read_table(spark, data_dir, "packets")).hint(
        "rebalance", "zoom"
    )
    return write_table(
        tiles, out_dir or new_scratch_path(spark, "pyramid"), "tiles", "zoom"
    )
