"""Compute arrival rates, redeliveries and clock steps per capture and message type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct, try_subtract

from skysweep.operators import quantiles
from skysweep.operators.ordered import previous, scan, seq_block
from skysweep.sources.tables import read_table

_SERIES_KEYS = ("capture_id", "kind")


def message_rates(telemetry: DataFrame) -> DataFrame:
    """Summarize the ``recv_ms`` intervals between consecutive messages of the same type."""
    messages = (
        telemetry.withColumn("block", seq_block())
        .repartition("capture_id", "block")
        .groupBy("capture_id", "block", "seq", "recv_ms", "msg_type")
        .agg(count("*").alias("deliveries"))
        # Wrap msg_type in a struct to make it a null-safe join key.
        .withColumn("kind", struct("msg_type"))
    )
    histogram = (
        scan(messages, _SERIES_KEYS, ["seq"], before_ms=previous("recv_ms"))
        .withColumn("interval_ms", try_subtract("recv_ms", "before_ms"))
        .groupBy("capture_id", "msg_type", "interval_ms")
        .agg(count("*").alias("n"), F.sum("deliveries").alias("deliveries"))
    )
    return (
        quantiles.rank_histogram(histogram, ["capture_id", "msg_type"], "interval_ms")
        .groupBy("capture_id", "msg_type")
        .agg(
            F.sum("n").alias("messages"),
            expr("sum(deliveries - n)").alias("redelivered"),
            quantiles.median("interval_ms").alias("median_ms"),
            F.max("interval_ms").alias("max_ms"),
            expr("sum(if(interval_ms < 0, n, 0))").alias("backwards"),
        )
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_rates(read_table(spark, data_dir, "telemetry"))
