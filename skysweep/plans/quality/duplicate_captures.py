"""Detect captures that were re-uploaded under another ID, either complete or truncated.

A capture is a duplicate of the highest-ranked capture that contains nearly all of its frames.
Captures are ranked by descending frame count, then by ascending ID.

Comparing every pair of captures that share a frame would be quadratic in the number of copies.
Instead, each frame is mapped to the top-ranked capture containing it. An original must contain most
of a capture's frames, so it cannot outrank the top-ranked captures of most of those frames. This
yields one candidate per capture, which is the original if it meets the overlap threshold. Only if
it does not are all possible originals looked up, using the capture's rarest frames.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, min_by, struct

from skysweep.model.packets import valid_packets
from skysweep.operators.groups import repartition_across_cluster
from skysweep.operators.joins import lookup, salted_join
from skysweep.sources.tables import read_table
from skysweep.workspace import materialize

# Columns that identify the same received frame across uploads.
FRAME_COLUMNS = ("ts_sec", "sourcemac", "frequency", "signal")


def duplicate_captures(packets: DataFrame, min_overlap_percent: int = 90) -> DataFrame:
    """Return one row per capture that has frames; ``duplicate_of`` is null for originals."""
    frames = materialize(_deduplicate_frames(packets))
    frame_counts = frames.groupBy("capture_id").agg(count("*").alias("frames"))

    shared_frames = materialize(
        lookup(frames.where("holders > 1"), frame_counts, ["capture_id"]).selectExpr(
            "named_struct('order', -frames, 'id', capture_id) AS capture",
            f"(frames * {min_overlap_percent} + 99) div 100 AS needed",
            "frame",
            "holders",
        )
    )
    top_overlaps = materialize(
        _count_shared_frames(shared_frames, _find_top_candidates(shared_frames))
    )
    matches = top_overlaps.where("shared >= needed")
    unresolved = top_overlaps.where("shared < needed").select("capture")
    if not unresolved.isEmpty():
        fallback_overlaps = _count_shared_frames(
            shared_frames, _find_all_candidates(shared_frames, unresolved)
        )
        matches = matches.unionByName(fallback_overlaps.where("shared >= needed"))

    best_matches = matches.groupBy(col("capture.id").alias("capture_id")).agg(
        F.min("original")["id"].alias("duplicate_of"),
        min_by("shared", "original").alias("shared"),
    )
    return frame_counts.join(best_matches, "capture_id", "left")


def _deduplicate_frames(packets: DataFrame) -> DataFrame:
    """Return each capture's distinct frames; ``holders`` counts the captures containing each frame.

    Both steps share one shuffle. It is partitioned by minute and source MAC, which compresses well.
    """
    minute = expr("ts_sec div 60").alias("minute")
    frames = valid_packets(packets).select(*FRAME_COLUMNS, minute, "capture_id")
    capture_count = count("*").over(Window.partitionBy(*FRAME_COLUMNS, "minute"))
    return (
        repartition_across_cluster(frames, "minute", "sourcemac")
        .distinct()
        .select(
            "capture_id",
            struct(*FRAME_COLUMNS).alias("frame"),
            capture_count.alias("holders"),
        )
    )


def _find_top_candidates(shared_frames: DataFrame) -> DataFrame:
    """Return the highest-ranked candidate ``original`` for each capture that has one."""
    top_capture_per_frame = shared_frames.groupBy("frame").agg(
        F.min("capture").alias("original")
    )
    rank_window = Window.partitionBy("capture").orderBy("original")
    return (
        lookup(shared_frames, top_capture_per_frame, ["frame"])
        .where("original < capture")
        .groupBy("capture", "needed", "original")
        .count()
        .withColumn("led", F.sum("count").over(rank_window))
        .where("led >= needed")
        .groupBy("capture")
        .agg(F.min("original").alias("original"))
    )


def _find_all_candidates(shared_frames: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Return the higher-ranked captures that contain any of an unresolved capture's rarest frames.

    This is prefix filtering: enough frames are probed that a capture containing none of them
    cannot reach the overlap threshold.
    """
    unresolved_frames = lookup(shared_frames, unresolved, ["capture"], "semi")
    most_common_first = Window.partitionBy("capture").orderBy(desc("holders"))
    rare_buckets = (
        unresolved_frames.groupBy("capture", "needed", "holders")
        .count()
        .withColumn("as_common", F.sum("count").over(most_common_first))
        .where("as_common >= needed")
        .select("capture", "holders")
    )
    probe_frames = lookup(
        unresolved_frames, rare_buckets, ["capture", "holders"], "semi"
    ).select("capture", "frame")
    return (
        salted_join(
            probe_frames,
            shared_frames.selectExpr("capture AS original", "frame"),
            ["frame"],
        )
        .where("original < capture")
        .select("capture", "original")
        .distinct()
    )


def _count_shared_frames(shared_frames: DataFrame, candidates: DataFrame) -> DataFrame:
    candidate_frames = lookup(shared_frames, candidates, ["capture"])
    original_frames = shared_frames.selectExpr("capture AS original", "frame")
    return (
        lookup(candidate_frames, original_frames, ["original", "frame"], "semi")
        .groupBy("capture", "needed", "original")
        .agg(count("*").alias("shared"))
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_captures(read_table(spark, data_dir, "packets"))
