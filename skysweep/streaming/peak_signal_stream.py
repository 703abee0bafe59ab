"""Incrementally aggregate each transmitter's per-second peak signal from the packet stream.

Late packets are never dropped, so no one-second window is ever final and a streaming aggregation
would accumulate unbounded state. The stored table holds that state instead: each batch appends
its partial peaks and counts, and the table merges them with those of earlier batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skysweep.model.packets import valid_packets, with_channel
from skysweep.sinks.store import Store, Table
from skysweep.streaming.runner import make_append_handler, for_each_batch


def _merge_peaks(peaks: DataFrame) -> DataFrame:
    return peaks.groupBy(
        "capture_id", "ts_sec", "sourcemac", "frequency", "channel"
    ).agg(F.max("peak").alias("peak"), F.sum("packets").alias("packets"))


PEAKS = Table(
    "peaks",
    "capture_id string, ts_sec long, sourcemac string, frequency double, channel int, peak long, "
    "packets long",
    combine=_merge_peaks,
)


def start(packets: DataFrame, out_dir: str, every: str | None = None) -> StreamingQuery:
    stream = with_channel(valid_packets(packets)).selectExpr(
        "*", "signal AS peak", "1L AS packets"
    )
    handler = make_append_handler(Store(packets.sparkSession, out_dir), PEAKS)
    return for_each_batch(stream.select(*PEAKS.columns), out_dir, every, handler)


def result(spark: SparkSession, out_dir: str) -> DataFrame:
    return Store(spark, out_dir).read(PEAKS)
