"""Join the packet and telemetry streams to geotag each packet with the latest fix.

Rigs can upload weeks late and set their clocks back, so no watermark can determine when a packet's
fix is final. Packets are written immediately with the best known fix and upserted only if a later
batch provides a better one. Each batch reads back only the (minute, capture) keys it contains.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from skysweep.model.geotags import FIX_VALUES, get_recent_fixes
from skysweep.model.packets import valid_packets
from skysweep.model.telemetry import convert_position_messages
from skysweep.operators.groups import repartition_across_cluster
from skysweep.sinks.store import Store, Table
from skysweep.streaming.fixes import HeartbeatState, new_messages, with_telemetry_state
from skysweep.streaming.runner import for_each_batch, make_merge_handler
from skysweep.workspace import run_concurrently

_MINUTE_KEYS = ("minute", "capture_id")
_SECOND_KEYS = (*_MINUTE_KEYS, "ts_sec")
_PACKET_KEYS = (*_SECOND_KEYS, "seq", "sourcemac", "frequency", "signal")
_FIX_SCHEMA = (
    "minute long, capture_id string, ts_sec long, "
    "fix struct<recv_ms: long, seq: long, lat: double, lon: double, alt: double, heading: double>"
)


def _max_per_group(df: DataFrame, keys: tuple[str, ...], *values: str) -> DataFrame:
    """Return each group's maximum values. Shuffles by minute, since those rows compress well."""
    return (
        repartition_across_cluster(df, *_MINUTE_KEYS)
        .groupBy(*keys)
        .agg(*(F.max(name).alias(name) for name in values))
    )


FIXES = Table(
    "fixes",
    _FIX_SCHEMA,
    key=_MINUTE_KEYS,
    combine=lambda df: _max_per_group(df, _SECOND_KEYS, "fix"),
)
TAGGED_PACKETS = Table(
    "tagged",
    f"{_FIX_SCHEMA}, seq long, sourcemac string, frequency double, signal long",
    key=_MINUTE_KEYS,
    combine=lambda df: _max_per_group(df, _PACKET_KEYS, "fix"),
)


def start(
    packets: DataFrame, telemetry: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    packet_stream = _with_minute(valid_packets(packets)).select(*_PACKET_KEYS)
    stream = packet_stream.unionByName(
        with_telemetry_state(telemetry, HeartbeatState), allowMissingColumns=True
    )
    handler = make_merge_handler(Store(packets.sparkSession, out_dir), _merge_batch)
    return for_each_batch(stream, out_dir, every, handler)


def result(spark: SparkSession, out_dir: str) -> DataFrame:
    fix_columns = (f"fix.{name}" for name in FIX_VALUES)
    tagged = Store(spark, out_dir).read(TAGGED_PACKETS)
    return tagged.selectExpr("capture_id", "seq", "fix.seq AS fix_seq", *fix_columns)


def _merge_batch(store: Store, batch: DataFrame) -> None:
    fixes = convert_position_messages(
        new_messages(batch.where("ts_sec IS NULL")).where("past_gate")
    )
    merge_arrivals(store, batch.where("ts_sec IS NOT NULL"), fixes)


def merge_arrivals(store: Store, packets: DataFrame, fixes: DataFrame) -> None:
    """Store new valid packets and fixes, and retag stored packets that now have a better fix.

    A single shuffle co-locates new packets, stored packets and fixes, and partitions the output.
    """
    new_packets = _with_minute(packets).select(*_PACKET_KEYS)
    stored_fixes = store.partial_results(FIXES, new_packets)
    new_fixes = store.append(
        FIXES, FIXES.combine(_with_minute(get_recent_fixes(fixes))), arranged=True
    )
    stored_packets = store.partial_results(TAGGED_PACKETS, new_fixes)
    candidate_fixes = stored_fixes.union(new_fixes).withColumnRenamed("fix", "offer")
    combined = (
        new_packets.withColumn("is_new", lit(True))
        .unionByName(
            stored_packets.withColumnRenamed("fix", "former"), allowMissingColumns=True
        )
        .unionByName(candidate_fixes, allowMissingColumns=True)
    )
    upserts = (
        _max_per_group(combined, _PACKET_KEYS, "is_new", "former", "offer")
        .withColumn("fix", F.max("offer").over(Window.partitionBy(*_SECOND_KEYS)))
        .where(
            "sourcemac IS NOT NULL AND (is_new OR nvl2(former, fix > former, fix IS NOT NULL))"
        )
    )
    store.append(TAGGED_PACKETS, upserts, arranged=True)


def _with_minute(df: DataFrame) -> DataFrame:
    return df.withColumn("minute", expr("ts_sec div 60"))
