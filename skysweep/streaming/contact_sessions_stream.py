"""Sessionize packets into the periods during which each transmitter is in range of a rig.

Each packet starts as a one-second session. Each micro-batch appends its own sessions, and the table
merges them with earlier ones by the same gap rule, so a late packet can extend a session or merge
two.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor
from pyspark.sql.streaming import StreamingQuery

from skysweep.model.packets import IS_VALID
from skysweep.sinks.store import Store, Table
from skysweep.streaming.runner import make_append_handler, for_each_batch

MAX_GAP_S = 30

_CONTACT_KEYS = ("capture_id", "sourcemac")


def build_sessions_table(max_gap_s: int = MAX_GAP_S) -> Table:
    return Table(
        "sessions",
        "capture_id string, sourcemac string, first_ts long, last_ts long, packets long, peak long",
        combine=lambda sessions: merge_sessions(sessions, max_gap_s),
    )


def start(
    packets: DataFrame,
    out_dir: str,
    every: str | None = None,
    max_gap_s: int = MAX_GAP_S,
) -> StreamingQuery:
    packet_sessions = packets.where(IS_VALID).selectExpr(
        *_CONTACT_KEYS,
        "ts_sec AS first_ts",
        "ts_sec AS last_ts",
        "1L AS packets",
        "if(signal < 0, signal, NULL) AS peak",
    )
    process_batch = make_append_handler(
        Store(packets.sparkSession, out_dir), build_sessions_table(max_gap_s)
    )
    return for_each_batch(packet_sessions, out_dir, every, process_batch)


def result(spark: SparkSession, out_dir: str, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """Read the sessions; ``max_gap_s`` must be at least the gap the stream was started with."""
    return Store(spark, out_dir).read(build_sessions_table(max_gap_s))


def merge_sessions(sessions: DataFrame, max_gap_s: int) -> DataFrame:
    """Merge a contact's sessions that overlap or are at most ``max_gap_s`` apart.

    Sessions that start in the same gap-sized time bucket always merge, so they are pre-aggregated
    map-side. This leaves at most one row per bucket to sort, regardless of how many packets a
    contact has.
    """
    buckets = _aggregate_session_groups(
        sessions.withColumn("group", floor(col("first_ts") / (max_gap_s + 1)))
    )
    window = Window.partitionBy(*_CONTACT_KEYS).orderBy("first_ts")
    prev_end_ts = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn(
        "opens", col("first_ts").cast("double") - prev_end_ts > max_gap_s
    )
    return _aggregate_session_groups(
        flagged.withColumn("group", count_if("opens").over(window))
    )


def _aggregate_session_groups(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(*_CONTACT_KEYS, "group").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("packets").alias("packets"),
        F.max("peak").alias("peak"),
    )
