"""Compute each capture's record counts and report dimensions without writing the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from skysweep.model.packets import IS_VALID
from skysweep.model.report import (
    LEADING_HEADERS,
    SECOND_KEYS,
    SERIES_KEYS,
    with_series_keys,
)
from skysweep.sources.tables import read_tables


def capture_summary(packets: DataFrame, devices: DataFrame) -> DataFrame:
    """Return one row per capture that has packets or device records.

    A capture with no valid packets has no report, so ``report_rows`` and ``report_columns`` are null.
    """
    series = (
        with_series_keys(packets)
        .groupBy("capture_id", *SERIES_KEYS)
        .agg(count("*").alias("packets"))
    )
    invalid_packets = packets.where(f"NOT ({IS_VALID})").select("capture_id")
    seconds = packets.where(IS_VALID).select(*SECOND_KEYS).distinct()
    return summarize(
        series.unionByName(invalid_packets, allowMissingColumns=True), seconds, devices
    )


def summarize(series: DataFrame, seconds: DataFrame, devices: DataFrame) -> DataFrame:
    """Build the summary from per-series ``packets`` counts and one row per reported second.

    A ``series`` row with null ``packets`` only ensures that its capture appears in the output.
    """
    device_macs = devices.select("capture_id", "devmac").distinct()
    return (
        series.select("capture_id", "packets")
        .unionByName(seconds.select(*SECOND_KEYS), allowMissingColumns=True)
        .unionByName(device_macs, allowMissingColumns=True)
        .groupBy("capture_id")
        .agg(
            expr("coalesce(sum(packets), 0) AS valid_packets"),
            expr("count(devmac) AS device_macs"),
            expr("nullif(count(ts_sec), 0) AS report_rows"),
            expr(
                f"nullif(count(packets), 0) + {len(LEADING_HEADERS)} AS report_columns"
            ),
        )
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture_summary(*read_tables(spark, data_dir, "packets", "devices"))
