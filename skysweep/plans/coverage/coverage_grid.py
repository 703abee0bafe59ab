"""Per-transmitter signal heat map over a site's cells, aggregated across all flights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log10

from skysweep.functions.radio import dbm_to_milliwatts
from skysweep.model.packets import CELL_KEYS, samples
from skysweep.model.sites import SITE_CELL_KEYS, with_site
from skysweep.operators import quantiles
from skysweep.sources.tables import read_tables

_TRANSMITTER_CELL_KEYS = [*SITE_CELL_KEYS, "sourcemac"]


def coverage_grid(packets: DataFrame, captures: DataFrame) -> DataFrame:
    """Aggregate signal statistics per site, cell and transmitter.

    ``power_dbm`` is averaged in milliwatts because received power is additive on a linear scale.
    """
    samples_df = samples(packets)
    histogram = (
        with_site(samples_df, captures)
        .groupBy(*_TRANSMITTER_CELL_KEYS, "signal")
        .agg(count("*").alias("n"))
    )
    mean_power_mw = F.sum(col("n") * dbm_to_milliwatts("signal")) / F.sum("n")
    signal_stats = (
        quantiles.rank_histogram(histogram, _TRANSMITTER_CELL_KEYS, "signal")
        .groupBy(*_TRANSMITTER_CELL_KEYS)
        .agg(
            F.max("signal").alias("peak"),
            quantiles.median("signal").alias("median_dbm"),
            (log10(mean_power_mw) * 10).alias("power_dbm"),
        )
    )
    per_capture = samples_df.groupBy("capture_id", *CELL_KEYS, "sourcemac").agg(
        count("*").alias("samples"), F.max("ts_sec").alias("last_ts")
    )
    capture_stats = (
        with_site(per_capture, captures)
        .groupBy(*_TRANSMITTER_CELL_KEYS)
        .agg(
            F.sum("samples").alias("samples"),
            count("*").alias("captures"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    return capture_stats.join(signal_stats, _TRANSMITTER_CELL_KEYS).select(
        *_TRANSMITTER_CELL_KEYS,
        "samples",
        "captures",
        "peak",
        "median_dbm",
        "power_dbm",
        "last_ts"
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_grid(*read_tables(spark, data_dir, "packets", "captures"))
