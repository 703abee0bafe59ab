"""Normalize packet addresses, units and coordinates; reject invalid, duplicate and re-uploaded rows.

Rows are classified on their raw values, so rows that become equal only after normalization are all
kept. A single shuffle by capture and hour classifies every row and feeds both output tables.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, translate, when

from skysweep.functions.units import nan_to_null
from skysweep.model.packets import valid_packets, replace_nans_with_null
from skysweep.operators.groups import repartition_across_cluster
from skysweep.operators.joins import lookup
from skysweep.operators.ordered import hour_block, seq_block
from skysweep.plans.quality.duplicate_captures import FRAME_COLUMNS, duplicate_captures
from skysweep.plans.quality.repaired_positions import (
    infer_position_encodings,
    with_decoded_position,
)
from skysweep.schemas import PACKET_FIELDS
from skysweep.sinks.tables import quarantine, write_table
from skysweep.sources.tables import read_tables
from skysweep.workspace import materialize, new_scratch_path, run_concurrently

# Frequencies in this range were logged in MHz instead of kHz.
_MHZ_RANGE = (2400, 7125)

_OUTCOME_SQL = """
    CASE WHEN ts_sec IS NULL THEN 'no_time'
         WHEN sourcemac IS NULL THEN 'no_mac'
         WHEN seq > first_seq THEN 'repeat'
         WHEN in_original THEN 'copy'
         ELSE 'kept' END
"""


def clean_packets(
    packets: DataFrame, telemetry: DataFrame, lines: DataFrame, out_dir: str
) -> DataFrame:
    """Write the cleaned ``packets`` table and the raw ``rejected`` rows with their ``outcome``.

    Return the outcome of every row, along with the cleaned values of accepted rows.
    """
    spark = packets.sparkSession
    classified, encodings = run_concurrently(
        spark,
        lambda: materialize(_with_outcome(packets, _find_duplicate_frames(packets))),
        lambda: materialize(infer_position_encodings(packets, telemetry, lines)),
    )
    accepted = with_decoded_position(
        replace_nans_with_null(classified.where("outcome = 'kept'")), encodings
    )
    accepted, rejected = accepted.withColumns(
        _build_cleaned_columns()
    ), classified.where("outcome != 'kept'")
    cleaned, _ = run_concurrently(
        spark,
        lambda: write_table(
            accepted.select("capture_id", "seq", *PACKET_FIELDS), out_dir, "packets"
        ),
        lambda: quarantine(rejected, out_dir, "rejected"),
    )
    rejected_outcomes = spark.read.parquet(f"{out_dir}/rejected").drop(*PACKET_FIELDS)
    cleaned = cleaned.withColumn("outcome", lit("kept"))
    return rejected_outcomes.unionByName(cleaned, allowMissingColumns=True)


def _with_outcome(packets: DataFrame, duplicate_frames: DataFrame) -> DataFrame:
    """Add ``outcome`` to the raw rows. Duplicate frames are unioned in as temporary marker rows."""
    value_columns = {
        name: nan_to_null(name) if data_type == "double" else col(name)
        for name, data_type in PACKET_FIELDS.items()
    }
    frame_keys = [
        *(value_columns.pop(name) for name in FRAME_COLUMNS),
        "capture_id",
        "block",
    ]
    content_keys = [*frame_keys, *value_columns.values()]
    combined = (
        packets.unionByName(
            duplicate_frames.withColumn("copied", lit(True)), allowMissingColumns=True
        )
        # Rows without a timestamp are never deduplicated, so any partitioning works for them.
        .withColumn("block", coalesce(hour_block(), seq_block()))
    )
    return (
        repartition_across_cluster(combined, "capture_id", "block")
        .withColumn("first_seq", F.min("seq").over(Window.partitionBy(*content_keys)))
        .withColumn(
            "in_original", F.max("copied").over(Window.partitionBy(*frame_keys))
        )
        .where("copied IS NULL")
        .select(
            "capture_id", "seq", expr(_OUTCOME_SQL).alias("outcome"), *PACKET_FIELDS
        )
    )


def _find_duplicate_frames(packets: DataFrame) -> DataFrame:
    """Return the frames of each re-uploaded capture that also appear in its original."""
    duplicate_pairs = duplicate_captures(packets).where("duplicate_of IS NOT NULL")
    duplicate_pairs = materialize(duplicate_pairs.select("capture_id", "duplicate_of"))
    frames = valid_packets(packets).select(
        "capture_id", struct(*FRAME_COLUMNS).alias("frame")
    )
    reuploaded_frames = lookup(frames, duplicate_pairs, ["capture_id"]).distinct()
    original_frames = frames.withColumnRenamed("capture_id", "duplicate_of")
    original_frames = lookup(
        original_frames,
        duplicate_pairs.select("duplicate_of"),
        ["duplicate_of"],
        "semi",
    )
    shared_frames = lookup(
        reuploaded_frames, original_frames, ["duplicate_of", "frame"], "semi"
    )
    return shared_frames.select("capture_id", "frame.*")


def _build_cleaned_columns() -> dict[str, Column]:
    frequency = col("frequency")
    has_lock = expr("NOT (lat <=> 0 AND lon <=> 0)")
    return {
        "sourcemac": translate(
            "sourcemac", string.ascii_lowercase, string.ascii_uppercase
        ),
        "frequency": when(frequency.between(*_MHZ_RANGE), frequency * 1000).when(
            frequency > 0, frequency
        ),
        "signal": expr("if(signal < 0, signal, NULL)"),
        "lat": col("place.lat"),
        "lon": col("place.lon"),
        "alt": when(has_lock, col("alt")),
        "heading": when(has_lock, col("heading")),
    }


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    tables = read_tables(spark, data_dir, "packets", "telemetry", "nmea_lines")
    return clean_packets(*tables, out_dir or new_scratch_path(spark, "clean"))
