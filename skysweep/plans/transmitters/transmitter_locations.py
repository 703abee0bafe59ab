"""Estimate each transmitter's location as the power-weighted centroid of its sample positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from skysweep.functions.radio import dbm_to_milliwatts
from skysweep.model.packets import filter_known_senders, samples
from skysweep.model.sites import SITE_MAC_KEYS, with_site
from skysweep.sources.tables import read_tables


def transmitter_locations(
    packets: DataFrame, captures: DataFrame, min_samples: int = 5
) -> DataFrame:
    per_capture = (
        filter_known_senders(samples(packets))
        .withColumn("power", dbm_to_milliwatts("signal"))
        .groupBy("capture_id", "sourcemac")
        .agg(
            expr("sum(power * lat)").alias("weighted_lat"),
            expr("sum(power * lon)").alias("weighted_lon"),
            F.sum("power").alias("power"),
            count("*").alias("samples"),
            F.max("signal").alias("peak"),
        )
    )
    return (
        with_site(per_capture, captures)
        .groupBy(*SITE_MAC_KEYS)
        .agg(
            expr("try_divide(sum(weighted_lat), sum(power))").alias("lat"),
            expr("try_divide(sum(weighted_lon), sum(power))").alias("lon"),
            F.sum("samples").alias("samples"),
            count("*").alias("captures"),
            F.max("peak").alias("peak"),
        )
        .where(col("samples") >= min_samples)
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return transmitter_locations(*read_tables(spark, data_dir, "packets", "captures"))
