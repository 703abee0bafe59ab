"""Match position fixes to each second of a capture.

Packet timestamps have one-second resolution, so the as-of join only needs to be computed per
second rather than per packet. Packets can then be joined to the result with a plain equi-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, sequence, struct

from skysweep.model.report import SECOND_KEYS
from skysweep.operators.groups import repartition_across_cluster
from skysweep.operators.ordered import following, hour_block, last_non_null, scan

MAX_FIX_AGE_MS = 2000
FIX_VALUES = ("lat", "lon", "alt", "heading")


def _fix_struct() -> Column:
    """Pack a fix into a struct that sorts by timestamp, then by arrival order."""
    return struct("recv_ms", "seq", *FIX_VALUES)


def get_recent_fixes(fixes: DataFrame, max_age_ms: int = MAX_FIX_AGE_MS) -> DataFrame:
    """Return the latest ``fix`` as of the start of each second, if at most ``max_age_ms`` old."""
    return (
        fixes.withColumn("first", expr("ceil(recv_ms / 1000)"))
        .withColumn("last", expr(f"floor((recv_ms + {max_age_ms}D) / 1000)"))
        .where("first <= last")
        .withColumn("ts_sec", explode(sequence("first", "last")))
        .groupBy(*SECOND_KEYS)
        .agg(F.max(_fix_struct()).alias("fix"))
    )


def get_surrounding_fixes(
    packets: DataFrame, fixes: DataFrame, offset_ms: int = 0
) -> DataFrame:
    """Return the previous and next fix for each second that has packets, with no age limit.

    The reference time is ``offset_ms`` into the second. ``earlier`` is the last fix at or before
    that time and ``later`` is the first fix after it.
    """
    fix_second = expr(f"ceil((recv_ms - {offset_ms}D) / 1000) AS ts_sec")
    packet_seconds = packets.select(*SECOND_KEYS).distinct()
    events = (
        fixes.select(
            "capture_id",
            fix_second,
            _fix_struct().alias("fix"),
            lit(False).alias("is_moment"),
        )
        .unionByName(
            packet_seconds.withColumn("is_moment", lit(True)), allowMissingColumns=True
        )
        .withColumn("block", hour_block())
    )
    # The scan reuses this partitioning by capture and block, avoiding a second shuffle.
    timeline = (
        repartition_across_cluster(events, "capture_id", "block")
        .groupBy("capture_id", "block", "ts_sec", "is_moment")
        .agg(F.max("fix").alias("earlier"), F.min("fix").alias("later"))
    )
    filled = scan(
        timeline,
        ["capture_id"],
        ["ts_sec", "is_moment"],
        earlier=last_non_null("earlier"),
        later=following("later"),
    )
    return filled.where("is_moment").select(*SECOND_KEYS, "earlier", "later")
