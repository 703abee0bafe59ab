"""Compare a site's consecutive flights to find new, missing, stronger and weaker transmitters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysweep.model.packets import filter_measured_packets
from skysweep.model.sites import CAPTURE_ORDER, with_capture_columns
from skysweep.operators.joins import lookup
from skysweep.operators.ordered import day_block, following, previous, scan
from skysweep.sources.tables import read_tables

# Emit each peak twice: as the current value for its own flight and the previous value for the next.
_COMPARISON_ROLES_SQL = """
    inline(array(
        named_struct('later', capture_id, 'earlier', id_before, 'now', peak, 'past', NULL),
        named_struct('later', id_after, 'earlier', capture_id, 'now', NULL, 'past', peak)))
"""


def resurvey_changes(
    packets: DataFrame, captures: DataFrame, min_change_db: int = 10
) -> DataFrame:
    measured = filter_measured_packets(packets)
    peaks = measured.groupBy("capture_id", "sourcemac").agg(
        F.max("signal").alias("peak")
    )
    flights = with_capture_columns(
        measured.select("capture_id").distinct(), captures, "site_id", "started_at"
    )
    adjacent_flights = scan(
        flights.withColumn("block", day_block("started_at")),
        ["site_id"],
        CAPTURE_ORDER,
        id_before=previous("capture_id"),
        id_after=following("capture_id"),
    )
    change_type_sql = f"""CASE WHEN past IS NULL THEN 'new'
                      WHEN now IS NULL THEN 'gone'
                      WHEN now - past >= {min_change_db} THEN 'stronger'
                      WHEN past - now >= {min_change_db} THEN 'weaker' END"""
    return (
        lookup(peaks, adjacent_flights, ["capture_id"])
        .selectExpr("site_id", "sourcemac", _COMPARISON_ROLES_SQL)
        .where("later IS NOT NULL AND earlier IS NOT NULL")
        .groupBy("site_id", "sourcemac", "later", "earlier")
        .agg(F.max("now").alias("now"), F.max("past").alias("past"))
        .selectExpr(
            "later AS capture_id",
            "sourcemac",
            "site_id",
            "earlier AS previous_capture_id",
            f"{change_type_sql} AS change",
            "past AS previous_peak",
            "now AS peak",
        )
        .where("change IS NOT NULL")
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return resurvey_changes(*read_tables(spark, data_dir, "packets", "captures"))
