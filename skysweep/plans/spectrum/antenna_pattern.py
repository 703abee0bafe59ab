"""Estimate each rig's antenna pattern by bearing relative to its heading, to reveal blind spots.

Access points with known locations are the references, and signals are corrected for path loss.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr, floor, pmod

from skysweep.functions.geo import bearing
from skysweep.model.packets import samples
from skysweep.model.sites import with_capture_columns, with_registered_location
from skysweep.sources.tables import read_tables

# Bearings are unreliable below this range; distances above it are position errors.
_NEAREST_M, _FARTHEST_M = 20, 1000


def antenna_pattern(
    packets: DataFrame,
    captures: DataFrame,
    access_points: DataFrame,
    num_sectors: int = 12,
) -> DataFrame:
    """Return the mean distance-corrected signal level per rig and sector.

    Sectors are numbered clockwise, with sector 0 centred on the rig's heading.
    """
    samples_with_heading = samples(packets).where("heading BETWEEN 0 AND 360")
    sector_width = 360 / num_sectors
    relative_bearing = pmod(
        bearing("lat", "lon", "entry.lat", "entry.lon") - col("heading"), 360
    )
    sector = (
        floor((relative_bearing + sector_width / 2) / sector_width) % num_sectors
    ).cast("int")
    return (
        with_registered_location(
            with_capture_columns(samples_with_heading, captures, "rig_id", "site_id"),
            access_points,
        )
        .where(col("ground_m").between(_NEAREST_M, _FARTHEST_M))
        .groupBy("rig_id", sector.alias("sector"))
        .agg(
            count("*").alias("samples"),
            count_distinct("sourcemac").alias("access_points"),
            expr("avg(signal + 20 * log10(ground_m))").alias("level_db"),
        )
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return antenna_pattern(
        *read_tables(spark, data_dir, "packets", "captures", "access_points")
    )
