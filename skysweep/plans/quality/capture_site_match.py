"""Infer each capture's site from its GPS track and report it alongside the pilot-logged site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from skysweep.model.telemetry import (
    get_fixes_with_duplicates,
    deduplicate_messages,
    usable,
)
from skysweep.operators.polygons import join_containing_sites
from skysweep.sources.tables import read_tables


def capture_site_match(
    telemetry: DataFrame, sites: DataFrame, captures: DataFrame
) -> DataFrame:
    """Match each capture to the site containing the most of its fixes, breaking ties by lowest ID."""
    fixes = deduplicate_messages(
        usable(get_fixes_with_duplicates(telemetry)), "lat", "lon"
    )
    matches = (
        join_containing_sites(fixes, sites)
        .groupBy("capture_id", "site_id")
        .count()
        .groupBy("capture_id")
        .agg(
            expr("min_by(site_id, struct(-count, site_id))").alias("matched_site_id"),
            F.max("count").alias("inside"),
        )
    )
    return (
        fixes.groupBy("capture_id")
        .agg(count("*").alias("fixes"))
        .join(matches, "capture_id", "left")
        .join(
            captures.selectExpr("capture_id", "site_id AS logged_site_id"),
            "capture_id",
            "left",
        )
        .fillna({"inside": 0})
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture_site_match(
        *read_tables(spark, data_dir, "telemetry", "sites", "captures")
    )
