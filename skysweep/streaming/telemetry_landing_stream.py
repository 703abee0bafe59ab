"""Ingest raw telemetry: store positions, quarantine malformed ones and count messages by outcome."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import StreamingQuery

from skysweep.model.telemetry import (
    IS_COMPLETE,
    IS_HEARTBEAT,
    IS_POSITION,
    first_missing_field,
)
from skysweep.sinks.tables import quarantine, write_table
from skysweep.streaming.fixes import HeartbeatState, new_messages, with_telemetry_state
from skysweep.streaming.runner import (
    batch_partition_path,
    for_each_batch,
    read_appended,
)
from skysweep.workspace import run_concurrently

_OUTCOME_SQL = f"""
    CASE WHEN {IS_HEARTBEAT} THEN 'heartbeat'
         WHEN NOT past_gate THEN 'before_heartbeat'
         WHEN {IS_POSITION} AND {IS_COMPLETE} THEN 'accepted'
         WHEN {IS_POSITION} THEN 'malformed'
         ELSE 'other_type' END
"""
_OUTCOME_COUNTS_SCHEMA = (
    "capture_id string, outcome string, bad_field string, messages long, first_seq long, "
    "last_seq long"
)


def start(
    telemetry: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each batch to the ``accepted``, ``malformed`` and ``accounts`` tables."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        messages = batch.withColumn("outcome", expr(_OUTCOME_SQL)).withColumn(
            "bad_field", when(col("outcome") == "malformed", first_missing_field())
        )
        accepted = messages.where("outcome = 'accepted'").select(*telemetry.columns)
        rejected = messages.where("outcome = 'malformed'").select(
            *telemetry.columns, "bad_field"
        )
        outcome_counts = _merge_outcome_counts(
            messages.selectExpr(
                "*", "1 AS messages", "seq AS first_seq", "seq AS last_seq"
            )
        )
        run_concurrently(
            batch.sparkSession,
            lambda: write_table(
                accepted, out_dir, batch_partition_path("accepted", batch_id)
            ),
            lambda: quarantine(
                rejected, out_dir, batch_partition_path("malformed", batch_id)
            ),
            lambda: write_table(
                outcome_counts, out_dir, batch_partition_path("accounts", batch_id)
            ),
        )

    stream = with_telemetry_state(telemetry, HeartbeatState)
    return for_each_batch(stream, out_dir, every, write_batch, prepare=new_messages)


def result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return message counts by capture and outcome."""
    return _merge_outcome_counts(
        read_appended(spark, out_dir, "accounts", _OUTCOME_COUNTS_SCHEMA)
    )


def _merge_outcome_counts(outcome_counts: DataFrame) -> DataFrame:
    return outcome_counts.groupBy("capture_id", "outcome", "bad_field").agg(
        F.sum("messages").alias("messages"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    )
