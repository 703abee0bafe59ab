"""Sessionize each track into ground, hover and cruise phases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from skysweep.model.telemetry import (
    FLIGHT_GAP_MS,
    get_fixes_with_duplicates,
    deduplicate_messages,
    with_smoothed_speed,
)
from skysweep.operators.spells import sessionize
from skysweep.sources.tables import read_table


def flight_phases(
    telemetry: DataFrame, min_airborne_alt_m: float = 2, min_cruise_speed: float = 1
) -> DataFrame:
    """Classify phases by altitude and smoothed speed; ``mean_speed`` uses the unsmoothed speed."""
    fixes = with_smoothed_speed(
        deduplicate_messages(
            get_fixes_with_duplicates(telemetry), "recv_ms", "alt", "speed"
        )
    )
    phase = (
        when(col("alt") < min_airborne_alt_m, "ground")
        .when(col("speed_ema") < min_cruise_speed, "hover")
        .otherwise("cruise")
    )
    fixes_with_phase = fixes.withColumn("phase", phase)
    return sessionize(
        fixes_with_phase, ["capture_id"], "phase", {"speed": F.sum}, FLIGHT_GAP_MS
    ).selectExpr(
        "capture_id",
        "first_seq",
        "last_seq",
        "phase",
        "start_ms",
        "end_ms",
        "length AS fixes",
        "speed / length AS mean_speed",
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_phases(read_table(spark, data_dir, "telemetry"))
