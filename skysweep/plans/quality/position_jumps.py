"""Detect position glitches: fixes that the rig could not have reached from the previous fix."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, struct, try_subtract

from skysweep.functions.geo import distance_m
from skysweep.model.telemetry import (
    get_fixes_with_duplicates,
    deduplicate_messages,
    usable,
)
from skysweep.operators.ordered import following, previous, scan
from skysweep.sources.tables import read_table


def position_jumps(telemetry: DataFrame, max_speed_mps: float = 50) -> DataFrame:
    """Return the jumps, flagging each as a ``spike`` if the track is plausible without that fix."""

    def distance_between(start: str, end: str) -> Column:
        return distance_m(f"{start}.lat", f"{start}.lon", f"{end}.lat", f"{end}.lon")

    def is_reachable(start: str, end: str) -> Column:
        elapsed_s = expr(
            f"greatest(1, (double({end}.recv_ms) - {start}.recv_ms) / 1000)"
        )
        return distance_between(start, end) <= elapsed_s * max_speed_mps

    fixes = deduplicate_messages(
        usable(get_fixes_with_duplicates(telemetry)), "recv_ms", "lat", "lon"
    )
    fixes_with_neighbors = scan(
        fixes.withColumn("fix", struct("recv_ms", "lat", "lon")),
        ["capture_id"],
        ["seq"],
        before=previous("fix"),
        after=following("fix"),
    )
    return fixes_with_neighbors.where(~is_reachable("before", "fix")).select(
        "capture_id",
        "seq",
        distance_between("before", "fix").alias("distance_m"),
        try_subtract("recv_ms", "before.recv_ms").alias("elapsed_ms"),
        is_reachable("before", "after").eqNullSafe(True).alias("spike"),
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return position_jumps(read_table(spark, data_dir, "telemetry"))
