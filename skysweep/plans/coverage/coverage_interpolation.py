"""Heat maps with the cells between flight lanes interpolated from nearby measured cells.

Each measured cell is replicated to its neighbouring cells, so a single aggregation replaces a
neighbourhood join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from skysweep.model.packets import CELL_KEYS
from skysweep.model.sites import SITE_MAC_KEYS, aggregate_cell_signals
from skysweep.operators.proximity import explode_to_nearby_cells
from skysweep.sources.tables import read_tables


def coverage_interpolation(
    packets: DataFrame, captures: DataFrame, radius: int = 2, min_sources: int = 3
) -> DataFrame:
    """Interpolate with inverse-square distance weighting. ``sources`` is 0 for measured cells."""
    measured_cells = aggregate_cell_signals(packets, captures).select(
        *SITE_MAC_KEYS, *CELL_KEYS, "mean_dbm"
    )
    return (
        explode_to_nearby_cells(measured_cells, SITE_MAC_KEYS, radius)
        .withColumn("weight", expr("try_divide(1, dy * dy + dx * dx)"))
        .groupBy(*SITE_MAC_KEYS, *CELL_KEYS)
        .agg(
            expr("max(if(weight IS NULL, mean_dbm, NULL))").alias("measured"),
            expr("sum(weight * mean_dbm) / sum(weight)").alias("estimated"),
            count("weight").alias("neighbours"),
        )
        .where(f"measured IS NOT NULL OR neighbours >= {min_sources}")
        .selectExpr(
            *SITE_MAC_KEYS,
            *CELL_KEYS,
            "coalesce(measured, estimated) AS dbm",
            "int(if(measured IS NULL, neighbours, 0)) AS sources",
        )
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_interpolation(*read_tables(spark, data_dir, "packets", "captures"))
