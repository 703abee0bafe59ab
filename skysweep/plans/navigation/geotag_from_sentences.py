"""Geotag packets from logged NMEA sentences, for rigs that do not record telemetry."""

from pyspark.sql import DataFrame, SparkSession

from skysweep.model.geotags import FIX_VALUES, MAX_FIX_AGE_MS, get_recent_fixes
from skysweep.model.packets import IS_VALID
from skysweep.model.report import SECOND_KEYS
from skysweep.operators.joins import lookup
from skysweep.plans.navigation.nmea_log_to_fixes import usable_sentence_fixes
from skysweep.sources.tables import read_tables


def geotag_from_sentences(
    packets: DataFrame, nmea_lines: DataFrame, max_age_ms: int = MAX_FIX_AGE_MS
) -> DataFrame:
    """Return one row per valid packet in the captures that have an NMEA log.

    Each packet is matched to the latest valid sentence with a usable position, unless that sentence
    is older than ``max_age_ms``. ``fix_seq`` identifies the matched log line.
    """
    logged_captures = nmea_lines.select("capture_id").distinct()
    valid_packets = lookup(
        packets.where(IS_VALID), logged_captures, ["capture_id"], "semi"
    )
    fixes = usable_sentence_fixes(nmea_lines)
    return lookup(
        valid_packets, get_recent_fixes(fixes, max_age_ms), SECOND_KEYS, "left"
    ).selectExpr(
        "capture_id",
        "seq",
        "fix.seq AS fix_seq",
        *(f"fix.{name}" for name in FIX_VALUES),
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return geotag_from_sentences(*read_tables(spark, data_dir, "packets", "nmea_lines"))
