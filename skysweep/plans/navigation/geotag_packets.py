"""Geotag each packet with the latest autopilot fix, unless that fix is stale."""

from pyspark.sql import DataFrame, SparkSession

from skysweep.model.geotags import (
    FIX_VALUES,
    MAX_FIX_AGE_MS,
    get_recent_fixes,
    get_surrounding_fixes,
)
from skysweep.model.report import SECOND_KEYS
from skysweep.model.telemetry import get_fixes_with_duplicates
from skysweep.operators.joins import hashed_lookup
from skysweep.sources.tables import read_tables


def geotag_packets(
    packets: DataFrame, telemetry: DataFrame, max_age_ms: int | None = MAX_FIX_AGE_MS
) -> DataFrame:
    """Left join each packet to its latest fix. With ``max_age_ms=None``, fixes never expire."""
    fixes = get_fixes_with_duplicates(telemetry)
    if max_age_ms is None:
        timestamped_packets = packets.where("ts_sec IS NOT NULL")
        geotags = get_surrounding_fixes(timestamped_packets, fixes).selectExpr(
            *SECOND_KEYS, "earlier AS fix"
        )
    else:
        geotags = get_recent_fixes(fixes, max_age_ms)
    return hashed_lookup(packets, geotags, SECOND_KEYS, "left").selectExpr(
        "capture_id",
        "seq",
        "fix.seq AS fix_seq",
        "try_multiply(ts_sec, 1000) - fix.recv_ms AS age_ms",
        *(f"fix.{field}" for field in FIX_VALUES),
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return geotag_packets(*read_tables(spark, data_dir, "packets", "telemetry"))
