"""Measure how much of each site has been surveyed and list the cells that still need a flight."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, try_divide

from skysweep.model.packets import CELL_KEYS, samples
from skysweep.model.sites import SITE_CELL_KEYS, with_site
from skysweep.operators.polygons import rasterize_sites, build_site_polygons
from skysweep.sinks.tables import write_table
from skysweep.sources.tables import read_tables
from skysweep.workspace import materialize, new_scratch_path


def survey_completeness(
    sites: DataFrame, captures: DataFrame, packets: DataFrame, out_dir: str
) -> DataFrame:
    """Write the ``unsurveyed_cells`` table and return one row per site with a valid boundary."""
    surveyed_cells = samples(packets).select("capture_id", *CELL_KEYS).distinct()
    visits = (
        with_site(surveyed_cells, captures)
        .groupBy(*SITE_CELL_KEYS)
        .agg(count("*").alias("visits"))
    )
    cells = materialize(
        rasterize_sites(sites).join(visits, list(SITE_CELL_KEYS), "left")
    )
    write_table(
        cells.where("visits IS NULL").select(*SITE_CELL_KEYS),
        out_dir,
        "unsurveyed_cells",
    )
    counts = cells.groupBy("site_id").agg(
        count("*").alias("cells"),
        count("visits").alias("surveyed"),
        expr("count_if(visits >= 2)").alias("resurveyed"),
    )
    return (
        build_site_polygons(sites)
        .select("site_id")
        .join(counts, "site_id", "left")
        .fillna(0)
        .withColumn("share", try_divide("surveyed", "cells"))
    )


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    tables = read_tables(spark, data_dir, "sites", "captures", "packets")
    return survey_completeness(
        *tables, out_dir or new_scratch_path(spark, "completeness")
    )
