"""Count each site's registered and unregistered access points by their latest encryption type."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, upper

from skysweep.model.devices import ACCESS_POINT_TYPE, device_records
from skysweep.model.sites import CAPTURE_ORDER, with_capture_columns, with_registered
from skysweep.sources.tables import read_tables


def encryption_census(
    devices: DataFrame, captures: DataFrame, access_points: DataFrame
) -> DataFrame:
    """Return counts by encryption type, with their ``share`` per site and registration status."""
    records = (
        device_records(devices, "device_type", "crypt")
        .where(col("device_type") == ACCESS_POINT_TYPE)
        .fillna({"crypt": "unknown"})
    )
    latest_encryption = (
        with_capture_columns(records, captures, "site_id", "started_at")
        .groupBy("site_id", upper("devmac").alias("sourcemac"))
        .agg(max_by("crypt", struct(*CAPTURE_ORDER, "seq")).alias("crypt"))
    )
    group_total = F.sum("access_points").over(
        Window.partitionBy("site_id", "registered")
    )
    return (
        with_registered(latest_encryption, access_points)
        .groupBy("site_id", "registered", "crypt")
        .agg(count("*").alias("access_points"))
        .withColumn("share", col("access_points") / group_total)
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return encryption_census(
        *read_tables(spark, data_dir, "devices", "captures", "access_points")
    )
