"""Validate the framing and checksum of every logged NMEA sentence and count errors per capture."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, substring_index, when

from skysweep.functions.nmea import classify_line, extract_sentence_body
from skysweep.sinks.tables import quarantine
from skysweep.sources.tables import read_table
from skysweep.workspace import new_scratch_path


def audit_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write ``damaged_lines`` and return line counts per capture, verdict and sentence type."""
    quarantine_damaged_lines(lines, out_dir)
    classified = lines.withColumn("verdict", classify_line("line"))
    sentence_type = when(
        col("verdict") == "ok", substring_index(extract_sentence_body("line"), ",", 1)
    )
    return classified.groupBy(
        "capture_id", "verdict", sentence_type.alias("sentence_type")
    ).agg(count("*").alias("lines"), F.min("seq").alias("first_seq"))


def quarantine_damaged_lines(lines: DataFrame, out_dir: str) -> None:
    """Write lines with invalid framing or checksums to ``damaged_lines``, with their ``verdict``."""
    damaged_lines = lines.withColumn("verdict", classify_line("line")).where(
        "verdict != 'ok'"
    )
    quarantine(damaged_lines, out_dir, "damaged_lines")


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    lines = read_table(spark, data_dir, "nmea_lines")
    return audit_lines(lines, out_dir or new_scratch_path(spark, "line-audit"))
