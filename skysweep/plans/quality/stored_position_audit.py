"""Compare stored packet positions with telemetry to detect each capture's position encoding.

Most loggers store degrees divided by 60. At 100 degrees of longitude and beyond, they store the
hundreds digit plus the remainder divided by 60. Some loggers store plain degrees.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from skysweep.functions.geo import distance_m, is_valid_position
from skysweep.functions.units import packet_degrees
from skysweep.model.geotags import get_recent_fixes
from skysweep.model.packets import replace_nans_with_null
from skysweep.model.report import SECOND_KEYS
from skysweep.model.telemetry import get_fixes_with_duplicates, usable
from skysweep.operators.joins import lookup
from skysweep.sources.tables import read_tables

TOLERANCE_M = 50


def stored_position_audit(
    packets: DataFrame, telemetry: DataFrame, tolerance_m: float = TOLERANCE_M
) -> DataFrame:
    """Return the count and ``share`` of packets matching each encoding (``reading``), per capture."""
    counts = count_encoding_matches(
        packets, usable(get_fixes_with_duplicates(telemetry)), tolerance_m
    )
    capture_total = F.sum("packets").over(Window.partitionBy("capture_id"))
    return counts.withColumn("share", col("packets") / capture_total)


def count_encoding_matches(
    packets: DataFrame, fixes: DataFrame, tolerance_m: float = TOLERANCE_M
) -> DataFrame:
    """Count packets per capture by the first encoding (``reading``) that puts them near their fix."""
    positions = (
        replace_nans_with_null(packets.select(*SECOND_KEYS, "lat", "lon"))
        .dropna()
        .where("lat != 0 OR lon != 0")
        .groupBy(*SECOND_KEYS, "lat", "lon")
        .count()
    )
    return (
        lookup(positions, get_recent_fixes(fixes), SECOND_KEYS, "left")
        .groupBy("capture_id", _detect_encoding(tolerance_m).alias("reading"))
        .agg(F.sum("count").alias("packets"))
    )


def get_position_decodings() -> dict[str, tuple[Column, Column]]:
    """Map each encoding to expressions for ``lat`` and ``lon`` in degrees, most common first."""
    fraction = col("lon") % 1
    hundreds_lon = (col("lon") - fraction) * 100 + packet_degrees(fraction)
    return {
        "times_60": (packet_degrees("lat"), packet_degrees("lon")),
        "hundreds": (packet_degrees("lat"), hundreds_lon),
        "degrees": (col("lat"), col("lon")),
    }


def _detect_encoding(tolerance_m: float) -> Column:
    encoding = when(isnull("fix"), "no_fix")
    for name, (lat, lon) in get_position_decodings().items():
        within_tolerance = distance_m(lat, lon, "fix.lat", "fix.lon") <= tolerance_m
        encoding = encoding.when(is_valid_position(lat, lon) & within_tolerance, name)
    return encoding.otherwise("mismatch")


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_position_audit(*read_tables(spark, data_dir, "packets", "telemetry"))
