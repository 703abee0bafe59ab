"""Dead zones: connected cells where no registered access point reaches the service threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, min_by

from skysweep.model.packets import CELL_KEYS
from skysweep.model.sites import (
    SERVICE_DBM,
    SITE_CELL_KEYS,
    aggregate_cell_signals,
    with_registered,
)
from skysweep.operators.components import connected_components, grid_id, relabel
from skysweep.operators.joins import lookup
from skysweep.sources.tables import read_tables
from skysweep.workspace import materialize


def coverage_holes(
    packets: DataFrame, captures: DataFrame, access_points: DataFrame
) -> DataFrame:
    """Return one row per weak cell, identifying each hole by its cell with the minimum grid ID."""
    weak_cells = materialize(
        with_registered(aggregate_cell_signals(packets, captures), access_points)
        .groupBy(*SITE_CELL_KEYS)
        .agg(expr("max(if(registered, peak, NULL))").alias("best_dbm"))
        .where(f"best_dbm IS NULL OR best_dbm < {SERVICE_DBM}")
    )
    labels = connected_components(
        _build_adjacency_edges(weak_cells), within=["site_id"]
    )
    labelled_cells = relabel(
        weak_cells.withColumn("hole", grid_id(*CELL_KEYS)), labels, "hole"
    )
    holes = labelled_cells.groupBy("site_id", "hole").agg(
        F.min("cell_y").alias("hole_y"),
        min_by("cell_x", grid_id(*CELL_KEYS)).alias("hole_x"),
        count("*").alias("hole_cells"),
    )
    return lookup(labelled_cells, holes, ["site_id", "hole"]).select(
        *SITE_CELL_KEYS, "hole_y", "hole_x", "hole_cells", "best_dbm"
    )


def _build_adjacency_edges(cells: DataFrame) -> DataFrame:
    north_east_neighbours = (
        cells.withColumns({"src": grid_id(*CELL_KEYS), "src_at": array(*CELL_KEYS)})
        .withColumn("north", expr("explode(array(0, 1))"))
        .withColumns(
            {"cell_y": expr("cell_y + north"), "cell_x": expr("cell_x + 1 - north")}
        )
    )
    return north_east_neighbours.join(cells, list(SITE_CELL_KEYS), "semi").withColumns(
        {"dst": grid_id(*CELL_KEYS), "dst_at": array(*CELL_KEYS)}
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_holes(
        *read_tables(spark, data_dir, "packets", "captures", "access_points")
    )
