"""Maintain a live table of each rig's latest position, heading and smoothed speed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from skysweep.model.sites import with_capture_columns
from skysweep.sinks.store import Store, Table
from skysweep.streaming.fixes import (
    SpeedState,
    new_messages,
    smoothed_fixes,
    with_telemetry_state,
)
from skysweep.streaming.runner import make_append_handler, for_each_batch

STATUS = Table(
    "status",
    "rig_id long, capture_id string, seq long, recv_ms long, lat double, lon double, alt double, "
    "heading double, knots double, fixes long",
    combine=lambda fixes: _get_latest_fixes(fixes, "rig_id"),
)


def start(
    telemetry: DataFrame, captures: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    def build_status_updates(batch: DataFrame) -> DataFrame:
        fixes = smoothed_fixes(new_messages(batch)).withColumn("fixes", lit(1))
        return with_capture_columns(
            _get_latest_fixes(fixes, "capture_id"), captures, "rig_id"
        )

    stream = with_telemetry_state(telemetry, SpeedState)
    handler = make_append_handler(Store(telemetry.sparkSession, out_dir), STATUS)
    return for_each_batch(stream, out_dir, every, handler, prepare=build_status_updates)


def result(spark: SparkSession, out_dir: str) -> DataFrame:
    return Store(spark, out_dir).read(STATUS)


def _get_latest_fixes(fixes: DataFrame, key: str) -> DataFrame:
    """Return the latest fix per key, ordered by the rig's clock, with the total ``fixes`` count."""
    fix_columns = (
        "recv_ms",
        "capture_id",
        "seq",
        "lat",
        "lon",
        "alt",
        "heading",
        "knots",
    )
    fix = struct(*(name for name in fix_columns if name != key))
    latest = fixes.groupBy(key).agg(
        F.max(fix).alias("fix"), F.sum("fixes").alias("fixes")
    )
    return latest.select(key, "fix.*", "fixes")
