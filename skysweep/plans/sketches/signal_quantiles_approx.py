"""Compute the fleet-wide distribution of per-second peak signals for each channel and month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from skysweep.functions.clock import utc_month
from skysweep.functions.radio import wifi_band
from skysweep.model.packets import filter_measured_packets, with_channel
from skysweep.operators import quantiles
from skysweep.sources.tables import read_table

_GROUP_KEYS = ("month", "band", "channel")


def compute_signal_quantiles(
    packets: DataFrame, percentiles: tuple[int, ...] = (5, 50, 95)
) -> DataFrame:
    """Compute peak signal percentiles per month, band and channel from a histogram.

    Signals are integer decibels, so a histogram is smaller than any quantile sketch. It is also
    mergeable, and its quantiles are exact.
    """
    peaks = (
        filter_measured_packets(packets)
        .where(wifi_band("frequency").isNotNull())
        .groupBy("capture_id", "ts_sec", "sourcemac", "frequency")
        .agg(F.max("signal").alias("peak"))
    )
    histogram = (
        with_channel(peaks)
        .withColumn("month", utc_month("ts_sec"))
        .groupBy(*_GROUP_KEYS, "peak")
        .agg(count("*").alias("n"))
    )
    return (
        quantiles.rank_histogram(histogram, _GROUP_KEYS, "peak")
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum("n").alias("peaks"),
            *(quantiles.percentile("peak", p).alias(f"p{p:02d}") for p in percentiles),
        )
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_signal_quantiles(read_table(spark, data_dir, "packets"))
