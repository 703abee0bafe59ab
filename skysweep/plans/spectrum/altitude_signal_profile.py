"""Profile signal strength and the number of detected transmitters by altitude."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor

from skysweep.model.packets import MAX_HEIGHT_M, samples, with_channel
from skysweep.model.sites import with_site
from skysweep.operators import quantiles
from skysweep.sources.tables import read_tables

_LAYER_KEYS = ["site_id", "band", "layer_m"]
_PERCENTILES = (10, 50, 90)


def altitude_signal_profile(
    packets: DataFrame, captures: DataFrame, step_m: int = 10
) -> DataFrame:
    """Return one row per site, band and altitude bin; ``layer_m`` is the bin's lower bound."""
    binned_samples = (
        with_channel(samples(packets))
        .where(f"band IS NOT NULL AND abs(alt) <= {MAX_HEIGHT_M}")
        .withColumn("layer_m", floor(col("alt") / step_m) * step_m)
    )

    def count_samples_by(column: str) -> DataFrame:
        per_capture = binned_samples.groupBy(
            "capture_id", "band", "layer_m", column
        ).count()
        grouped = with_site(per_capture, captures).groupBy(*_LAYER_KEYS, column)
        return grouped.agg(F.sum("count").alias("n"))

    signal_stats = (
        quantiles.rank_histogram(count_samples_by("signal"), _LAYER_KEYS, "signal")
        .groupBy(*_LAYER_KEYS)
        .agg(
            expr("sum(n * double(signal)) / sum(n)").alias("mean_dbm"),
            *(quantiles.percentile("signal", p).alias(f"p{p}") for p in _PERCENTILES),
        )
    )
    transmitter_counts = (
        count_samples_by("sourcemac")
        .groupBy(*_LAYER_KEYS)
        .agg(F.sum("n").alias("samples"), count("*").alias("transmitters"))
    )
    return transmitter_counts.join(signal_stats, _LAYER_KEYS)


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return altitude_signal_profile(*read_tables(spark, data_dir, "packets", "captures"))
