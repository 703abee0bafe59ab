"""Strongest and second-strongest registered access point for each cell of a site."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number

from skysweep.model.sites import (
    SERVICE_DBM,
    SITE_CELL_KEYS,
    aggregate_cell_signals,
    with_registered,
)
from skysweep.sources.tables import read_tables


def best_server_map(
    packets: DataFrame, captures: DataFrame, access_points: DataFrame
) -> DataFrame:
    """Return the top two registered access points per cell by peak signal.

    ``usable`` counts the registered access points that reach ``SERVICE_DBM`` in the cell.
    """
    cell_signals = with_registered(
        aggregate_cell_signals(packets, captures), access_points
    )
    usable_counts = cell_signals.groupBy(*SITE_CELL_KEYS).agg(
        F.expr(f"count_if(registered AND peak >= {SERVICE_DBM})").alias("usable")
    )
    # Spark also applies the rank limit before the shuffle, so dense cells do not cause skew.
    strongest_first = Window.partitionBy(*SITE_CELL_KEYS).orderBy(
        desc("peak"), "sourcemac"
    )
    top_server_exprs = {
        "best_mac": "max(if(place = 1, sourcemac, NULL))",
        "best_dbm": "max(if(place = 1, peak, NULL))",
        "second_mac": "max(if(place = 2, sourcemac, NULL))",
        "second_dbm": "max(if(place = 2, peak, NULL))",
    }
    top_servers = (
        cell_signals.where("registered")
        .withColumn("place", row_number().over(strongest_first))
        .where("place <= 2")
        .groupBy(*SITE_CELL_KEYS)
        .agg(*(F.expr(expr).alias(name) for name, expr in top_server_exprs.items()))
    )
    return usable_counts.join(top_servers, list(SITE_CELL_KEYS), "left").select(
        *SITE_CELL_KEYS, *top_server_exprs, "usable"
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_server_map(
        *read_tables(spark, data_dir, "packets", "captures", "access_points")
    )
